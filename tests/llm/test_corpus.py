"""Operators that compare texts with one another, against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from ratewise.llm import jaccard_join, line_dedup, repeated_bytes, source_mix, words
from ratewise.llm.components import connected_components
from tests.llm.rows import documents, lower, odd_texts, prose, split_words
from tests.test_plans import plan_of


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")


def least_reachable(n: int, links) -> list[int]:
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_components_of_chains_and_stars(spark, work):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), work)
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, work, size, percent):
    draw, texts = random.Random(size), odd_texts()
    for base in range(12):
        words = prose(base, draw.choice([9, 30, 90, 250])).split()
        for _ in range(9):  # a chain of edits, so that ends may differ more than neighbours
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = "edit" + str(draw.random())
    sets = []
    for words in map(split_words, map(lower, texts)):
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = least_reachable(len(texts), links)
    found = jaccard_join.similar_groups(documents(spark, texts), work, size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [
        (i, len(s), g) for i, (s, g) in enumerate(zip(sets, expected))]


def test_texts_of_similar_sets_are_picked_without_sending_any(spark, work):
    texts = [prose(i, 30) for i in range(300)]
    docs = documents(spark, [*texts, None, ""]).selectExpr("CAST(doc_id AS STRING) AS id", "text")
    docs = docs.unionByName(docs.where("id = '7'")).unionByName(docs.where("id = '9'").selectExpr("NULL AS id", "text"))
    docs.write.parquet(f"{work}/docs")
    docs = spark.read.parquet(f"{work}/docs")
    sets = jaccard_join._elements(docs, docs.where("id IN ('7', '20', '111')").select("id").distinct(), 3)
    needed = {int(jaccard_join._node(s)) for i in (7, 20, 111) for s in words.shingle_sets(
        words.Texts(np.frombuffer(texts[i].encode(), np.uint8), np.array([0, len(texts[i])])), 3)}
    found = [r["node"] for r in sets.select("node").collect()]
    assert needed <= set(found) and len(found) == len(set(found)) < 30
    sent = [line for line in plan_of(sets).split("Exchange\n")[1:] if "text" in line.split("\n\n")[0]]
    assert not sent


@pytest.mark.parametrize("task_contexts", [repeated_bytes.TASK_CONTEXTS, 2])
def test_removed_bytes_match_brute_force(spark, work, monkeypatch, task_contexts):
    monkeypatch.setattr(repeated_bytes, "TASK_CONTEXTS", task_contexts)
    shared = prose(9, 60)
    texts = odd_texts() + ["ab" * 180, "x" + shared + prose(10, 50), prose(11, 70) + shared,
                           *(prose(30 + i, 40) + shared[i:] + prose(40 + i, 40) for i in range(6)),
                           shared[:199], shared[5:230] + "é" + shared[:300]]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    found = {r.doc_id: r for r in repeated_bytes.remove_repeats(documents(spark, texts), work).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, dtype=bool)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum())
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), int(gone.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_lines_stay_once(spark, work):
    line, rest = prose(20, 12), prose(21, 12)
    near = prose(22, 12).replace("\n", " ") + " " + prose(23, 90).replace("\n", " ")
    texts = [f"{line}\nhello there\n{rest}", f"hello there\n  {line.upper()}.\nown words are in this line",
             None, "", f"\n{rest}\n{rest}\n", near, near + " added"]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, texts), work).collect()}
    assert [got[i].n_removed_lines for i in range(5)] == [0, 2, 0, 0, 2]
    assert got[1].text == "own words are in this line"
    assert got[4].text == "\n" and got[2].text is None and got[0].text == texts[0]
    assert got[5].text == near and got[0].tile == 1


def test_short_lines_stay_once(spark, work):
    texts = ["All rights reserved.\n* * *\nYes", "yes!\n* * *\nNo", "all rights reserved\n\nno\nrights reserved"]
    got = line_dedup.dedup_lines(documents(spark, texts), work).collect()
    assert {r.doc_id: r.text for r in got} == {
        0: texts[0], 1: "* * *\nNo", 2: "\nrights reserved"}


def test_pipeline_keeps_few_words_of_their_own(spark):
    line = prose(26, 12)
    docs = documents(spark, [line, line + "\nonly here", line + "\n \n", None])
    got = corpus_pipeline.line_dedup(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in got} == {
        0: (line, len(line)), 1: ("only here", 9), 3: (None, None)}


def test_edit_distances_of_words():
    one = np.array([1, 2, 3, 4, 5])
    others = np.array([[1, 2, 3, 4, 5], [2, 3, 4, 5, 6], [9, 9, 9, 9, 9], [1, 3, 2, 4, 5]])
    assert line_dedup.edit_distances(one, others).tolist() == [0, 2, 5, 2]


def test_near_lines_are_those_with_few_edits():
    draw = np.random.default_rng(3)
    for length in (5, 12, 40):
        one = draw.integers(0, 1000, length)
        others = np.stack([np.roll(one, draw.integers(0, 3)) for _ in range(60)])
        changed = draw.random(others.shape) < draw.random((60, 1)) / 3
        others = np.where(changed, draw.integers(0, 1000, others.shape), others)
        expected = line_dedup.edit_distances(one, others) <= 0.2 * length + 1e-9
        assert line_dedup._near(one, others).tolist() == expected.tolist()


def edits(one, other) -> int:
    """Edit distance by the textbook."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, start=1):
        before, row = row, [i]
        for j, b in enumerate(other, start=1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_edit_distances_match_the_textbook():
    draw = random.Random(8)
    for longest in [8] * 300 + [90] * 20:
        one, other = ([draw.randrange(5) for _ in range(draw.randint(0, longest))] for _ in range(2))
        distance, most = edits(one, other), draw.randint(0, longest)
        ends = np.array(one, dtype=np.int64), np.array([other], dtype=np.int64)
        assert line_dedup.edit_distances(*ends)[0] == distance
        assert (line_dedup.edit_distances(*ends, most=np.array([most]))[0] <= most) == (distance <= most)


def test_near_lines_of_other_lengths():
    draw = random.Random(4)
    one = [draw.randrange(9) for _ in range(20)]
    others = [one[draw.randrange(5):draw.randrange(14, 21)] + [9] * draw.randrange(6) for _ in range(80)]
    table = np.zeros((80, 26), dtype=np.int64)
    for row, other in zip(table, others):
        row[:len(other)] = other
    found = line_dedup._near(np.array(one), table, np.array([len(other) for other in others]))
    assert found.tolist() == [5 * edits(one, other) <= max(20, len(other)) for other in others]
    assert 0 < found.sum() < 80


def test_lines_with_a_word_more_or_less_are_near(spark, work):
    line = prose(24, 100).replace("\n", " ")
    texts = [line, line + " more", line.split(" ", 1)[1]]
    got = line_dedup.dedup_lines(documents(spark, texts), work).collect()
    assert {r.doc_id: r.n_removed_lines for r in got} == {0: 0, 1: 1, 2: 1}


def test_all_near_lines_are_found(spark, work):
    draw, lines = random.Random(6), []
    for base, length in enumerate([4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 19, 20, 24, 33, 60] * 4):
        line = prose(100 + base, length).split()
        lines.append(line)
        for _ in range(3):  # about as many edits as near lines may have
            other = list(line)
            for _ in range(draw.randint(1, length // 5 + 1)):
                at = draw.randrange(len(other))
                other[at:at + draw.randint(0, 1)] = draw.choice([[], [f"new{draw.randrange(10**9)}"]])
            lines.append(other)
    links = [(i, j) for i, j in combinations(range(len(lines)), 2) if i // 4 == j // 4
             and 5 * edits(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j]))]
    expected = [int(group != i) for i, group in enumerate(least_reachable(len(lines), links))]
    got = line_dedup.dedup_lines(documents(spark, [" ".join(line) for line in lines]), work).collect()
    assert [r.n_removed_lines for r in sorted(got, key=lambda r: r.doc_id)] == expected
    assert sum(expected) > 50


def test_fill_reaches_the_budget():
    draw = random.Random(1)
    for _ in range(200):
        sizes = sorted(draw.sample(range(60), 6))
        counts = [draw.randint(1, 5) for _ in sizes]
        total = sum(s * c for s, c in zip(sizes, counts))
        budget = draw.randint(0, total)
        taken = source_mix.fill(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert budget - 60 < sum(s * t for s, t in zip(sizes, taken)) <= budget


def test_mix_meets_targets_and_reruns_agree(spark, work):
    texts = [prose(i, 1 + i * 7 % 50) for i in range(300)] + [None, ""]
    docs = documents(spark, texts, sources=("a", "b", "c", "c", "c", "c", None))
    first = source_mix.mix_sources(docs, work + "/1").collect()
    again = source_mix.mix_sources(docs.repartition(7), work + "/2").collect()
    assert sorted(first) == sorted(again) and len(first) == len(texts)
    targets = {(r.source_size, r.target) for r in first}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(s for s, _ in targets))
    for size, target in targets:
        own = [r for r in first if (r.source_size, r.target) == (size, target)]
        assert target <= 2 * size and sum(r.taken for r in own) == pytest.approx(target, abs=1)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    empty = source_mix.mix_sources(docs.limit(0), work + "/3")
    assert empty.count() == 0


def test_lines_are_sent_with_enough_pairs():
    """Made-up lines as near as can be share a first pair, and may be alike by their bits."""
    draw, sizes = random.Random(9), range(4, 40)
    vocabulary = [int(x) for x in words.mix(np.arange(1, 400, dtype=np.uint64))]
    for n in [n for n in sizes for _ in range(30)]:
        one = draw.choices(vocabulary, k=n)
        other = list(one)
        for _ in range(n // 5):
            place = draw.randrange(len(other))
            kind = draw.choice(["drop", "replace"])
            other[place:place + 1] = [] if kind == "drop" else [draw.choice(vocabulary)]
        count = np.array([len(one), len(other)])
        hashes = np.array(one + other, dtype=np.uint64)
        none = np.zeros(0, dtype=np.uint64)
        owner, pair = line_dedup.first_pairs(count, hashes, none, none)
        assert one == other or n < 5 or set(pair[owner == 0]) & set(pair[owner == 1])
        bits = np.zeros(2, dtype=line_dedup.PAIR)
        bits["bits"], bits["count"] = line_dedup.word_parity(count, hashes), count
        assert line_dedup.alike(bits[:1], bits[1:]).all()


def test_only_lines_that_may_be_near_share_a_tile():
    draw = np.random.default_rng(3)
    one, other = draw.integers(0, 2**64, (2, 100), dtype=np.uint64)
    # Four made-up lines with a pair in common: two of them differ in a word, and so do the others.
    lines = np.stack([one, one, other, other])
    lines[[1, 3], 50] += np.uint64(1 << 40)
    rows = np.zeros(4, dtype=line_dedup.PAIR)
    rows["hash"], rows["line"], rows["count"] = 7, [10, 20, 30, 40], 100
    rows["bits"] = line_dedup.word_parity(np.full(4, 100), lines.ravel())
    tile, line = line_dedup.meeting_lines(rows[[2, 0, 3, 1]])
    tiles = {}
    for t, found in zip(tile.tolist(), line.tolist()):
        tiles.setdefault(t, []).append(found)
    assert sorted(map(sorted, tiles.values())) == [[10, 20], [30, 40]]
    assert not len(line_dedup.meeting_lines(rows[[0, 2]])[0])
    assert not len(line_dedup.meeting_lines(rows[:0])[0])


def test_stages_take_repeated_ids_and_any_column_name(spark):
    texts = [prose(40 + i, 60) for i in range(6)] + [None, ""]
    rows = [(i, t, None, "a", 0, "x", 1, "y") for i, t in enumerate(texts)]
    rows += [rows[2], (None, prose(50, 60), None, "a", 0, "x", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "n_removed_lines string, copies int, _gone string")
    deduped = corpus_pipeline.line_dedup(spark, docs, "")
    assert deduped.columns == docs.columns
    assert {r.doc_id for r in deduped.collect()} == {None, *range(8)}
    assert corpus_pipeline.near_copies(spark, docs, "").count() == len(rows)
    mix = corpus_pipeline.source_mix(spark, docs, "").collect()
    assert mix and all(r.copies >= 1 for r in mix)
    assert len([r for r in mix if r.doc_id == 2]) in (0, 2)


def test_long_lines_are_told_apart_before_their_words_are_sent():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 2**63, 75).astype(np.uint64)
    most = len(one) // line_dedup.WORDS_PER_EDIT
    near, other = one.copy(), draw.integers(0, 2**63, (200, len(one))).astype(np.uint64)
    near[:most] = other[0, :most]
    lines = np.stack([one, near, *other])
    parity = line_dedup._parities(np.full(len(lines), len(one)), lines.ravel())
    odd = line_dedup._odd_slots(parity[1:], parity[0])
    assert odd[0] <= 2 * most
    assert (odd[1:] > 2 * most).all()
