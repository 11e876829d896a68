"""Filter interactions against applying the filters one after another."""

from __future__ import annotations

import random
from itertools import permutations

from ratewise.llm import filter_audit
from tests.llm.rows import DOCS, documents, odd_texts, prose, split_words

LABELS = "doc_id long, quality int, toxic int, part string"


def failures_by_hand(rows):
    """(part, doc_id, failures) of each row, by looking at all others."""
    out = []
    for doc_id, text, lang in rows:
        words, text = split_words(text), text or ""
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                 "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text
                                                 for i, t, _ in rows)}
        out.append((lang or "", doc_id, {k for k, v in fails.items() if v}))
    return out


def audit_by_hand(rows, labels):
    found = failures_by_hand(rows)
    out, totals = {}, {}
    good = {i for i, quality, _, _ in labels if quality == 1}
    toxic = {i for i, _, t, _ in labels if t == 1}
    for part in {p for p, _, _ in found}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in found if p == part]
            for step, own in enumerate(order, 1):
                failing = sum(p == part and own in f for p, _, f in found)
                gone = [i for i, f in left if own in f]
                left = [(i, f) for i, f in left if own not in f]
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone),
                    sum(p == part and f == {own} for p, _, f in found),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
                totals[part, own] = totals.get((part, own), 0) + len(gone)
    return sorted((*key, *values, totals[key[0], key[1][key[2] - 1]]) for key, values in out.items())


def test_audit_counts_what_filters_remove_in_turn(spark):
    draw = random.Random(2)
    texts = odd_texts() + [draw.choice([prose(9, 130), prose(10, 120).upper(), prose(11, 110) + " $",
                                        prose(12, 20) * 6, prose(9, 130) + " a", "ä" * 50])
                           for _ in range(150)]
    rows = [(i, t, draw.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    rows += rows[:30] + [(None, t, "en") for t in texts[:12]]  # repeated rows, rows without id
    draw.shuffle(rows)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None]), "x") for i in range(0, 160, 2)]
    docs = spark.createDataFrame([(i, t, lang, "s", 1, "n", 1) for i, t, lang in rows], DOCS)
    found = filter_audit.audit(docs.repartition(7), spark.createDataFrame(labels + labels[:9], LABELS))
    assert sorted(tuple(r) for r in found.collect()) == audit_by_hand(rows, labels)


def test_texts_that_begin_alike_are_told_apart(spark):
    start = prose(4, 900)
    texts = [start + prose(i % 40, 30) for i in range(200)] + [start] * 50 + [start[:-1]] * 3
    found = filter_audit.failed_filters(documents(spark, texts).repartition(9)).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"] for r in found if "E" in r["fails"]} == {
        i for i, t in enumerate(texts) if t in texts[:i]}


def test_no_documents(spark):
    labels = spark.createDataFrame([], LABELS)
    assert not filter_audit.audit(documents(spark, []), labels).collect()


def test_trie_holds_whole_texts():
    draw = random.Random(3)
    texts = {bytes(draw.choices(b"ab", k=draw.randrange(12))) for _ in range(500)}
    trie = filter_audit.Trie()
    for text in texts:
        assert trie.end(text)[2] is None
        trie.end(text)[2] = text
    assert dict(trie.texts()) == {text: text for text in texts}
