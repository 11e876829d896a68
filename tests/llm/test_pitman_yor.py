"""The language model: exact counts, probabilities that add up to one, held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import pitman_yor
from tests.llm.rows import documents, lower, odd_texts, prose, split_words


@pytest.fixture
def small_shares(monkeypatch):
    """Few common words and pairs, so that small texts have rare ones as well."""
    monkeypatch.setattr(pitman_yor, "COMMON", 500)


def sentences(draw, n):
    """Made-up texts in which some words are always followed by the same ones."""
    names = prose(7, 400).split()
    return [" ".join(f"the {draw.choice(names)} went to {draw.choice(names[:9])} and"
                     for _ in range(draw.randint(1, 40))) for _ in range(n)]


def test_counts_and_base_score(spark, scratch, small_shares):
    texts = odd_texts() + sentences(random.Random(1), 60)
    train, all_ = texts[::2], texts
    model = pitman_yor.train(documents(spark, train), f"{scratch}/lm-base")
    found = {r["doc_id"]: r for r in pitman_yor.score(
        documents(spark, all_), model, f"{scratch}/lm-base-scores").collect()}
    split = lambda t: [*split_words(lower(t)), None]
    counts = Counter(w for t in train for w in split(t))
    total = sum(counts.values())
    assert (model.n_tokens, model.n_words, len(found)) == (total, len(counts), len(all_))
    for i, text in enumerate(all_):
        own = split(text)
        assert found[i]["n_tokens"] == len(own)
        assert found[i]["n_known"] == sum(w in counts for w in own)
        assert math.isclose(found[i]["base_score"], sum(
            math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)


def test_probabilities_add_up(spark, scratch, small_shares):
    texts = sentences(random.Random(2), 80)
    model = pitman_yor.train(documents(spark, texts), f"{scratch}/lm-sum")
    # Scores of texts that differ in their last word, less the end that follows, are a
    # distribution over all words and a new one, whatever word comes before.
    every = [*sorted({w for t in texts for w in t.split()}), "unheard-of"]
    common, rare = every[every.index("the")], min(every[:-1], key=" ".join(texts).split().count)
    asked = [f"{start}{w}" for start in ("", f"{common} ", f"{rare} ") for w in every]
    rows = {asked[r["doc_id"]]: r["score"] for r in pitman_yor.score(
        documents(spark, asked), model, f"{scratch}/lm-sum-scores").collect()}
    words = {r["key"]: r for r in model.rare.collect()}
    rests = {(r["before"], r["word"]): r["rest"] for r in model.others.collect()}
    assert words and rests

    def number(word):
        hashed = pitman_yor.words.Texts(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))
        return pitman_yor.numbered(pitman_yor.tokens(hashed)[0], model.hashes)[0 if word else -1]

    def after(before, word):
        """Log probability of a word after another, from the tables of the model."""
        known = before >= 0 or before in words
        opens = model.opens[before] if before >= 0 else words[before]["opens"] if known else 0
        n = model.common[before] if before >= 0 else words[before]["n"] if known else 0
        base = model.base[word] if word >= 0 else words[word]["base"] if word in words else model.new
        key = pitman_yor.pair_key(np.array([before]), np.array([word]))[0]
        at = np.flatnonzero(model.pair_keys == key)
        gain = model.gains[at[0]] if len(at) else math.log10(
            1 + rests.get((before, word), 0) / 10 ** (opens + base))
        return opens + base + gain - math.log10(n + pitman_yor.STRENGTH)

    end = number("")
    for start in ("", common, rare):
        before = number(start)
        lead = after(end, before) if start else 0
        total = 10 ** after(before, end) + sum(
            10 ** (rows[f"{start} {w}".strip()] - lead - after(number(w), end)) for w in every)
        assert math.isclose(total, 1, rel_tol=1e-6)


def test_rare_words_are_contexts_and_dishes(spark, scratch, small_shares):
    """What follows a rare word counts, and so does which rare word follows."""
    names = prose(11, 3000).split()
    rare = sorted({f"{a}{b}" for a, b in zip(names, names[1:])})[:400]
    pairs = list(zip(rare[::2], rare[1::2]))
    texts = [f"the {a} {b} went on and on" for a, b in pairs for _ in range(2)]
    model = pitman_yor.train(documents(spark, texts), f"{scratch}/lm-rare")
    asked = [f"{a} {b}" for a, b in pairs[:50]] + [f"{a} {b}" for (a, _), (_, b) in zip(pairs[:50], pairs[1:51])]
    scores = {r["doc_id"]: r["score"] for r in pitman_yor.score(
        documents(spark, asked), model, f"{scratch}/lm-rare-scores").collect()}
    assert all(scores[i] > scores[i + 50] + 1 for i in range(50))


def test_held_out_texts_are_likelier_than_by_single_words(spark, scratch, small_shares):
    draw = random.Random(3)
    model = pitman_yor.train(documents(spark, sentences(draw, 200)), f"{scratch}/lm-held")
    new = sentences(draw, 40)
    mixed = [" ".join(random.Random(i).sample(t.split(), len(t.split()))) for i, t in enumerate(new)]
    scores = {r["doc_id"]: r for r in pitman_yor.score(
        documents(spark, new + mixed), model, f"{scratch}/lm-held-scores").collect()}
    sums = [sum(scores[i]["score"] for i in part) for part in (range(40), range(40, 80))]
    assert sums[0] > 0.8 * sum(scores[i]["base_score"] for i in range(40))
    assert sums[0] > 0.8 * sums[1]  # the order of words counts


def test_nothing_to_learn_from(spark, scratch):
    model = pitman_yor.train(documents(spark, []), f"{scratch}/lm-none")
    row, = pitman_yor.score(documents(spark, ["a b"]), model, f"{scratch}/lm-none-scores").collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (3, 0, 0, 0)
    assert not pitman_yor.score(documents(spark, []), model, f"{scratch}/lm-none-rows").collect()


def test_seating_opens_as_many_tables_as_expected():
    """One dish that no parent makes unlikely: a new table weighs as if ``pull`` customers sat there."""
    tables = pitman_yor.seat(np.full(4000, 200), np.full(4000, 2.0), np.random.default_rng(1))
    draw, single = random.Random(1), []
    for _ in range(2000):
        t = 1
        for n in range(1, 200):
            t += draw.random() < 2 / (n - pitman_yor.DISCOUNT * t + 2)
        single.append(t)
    assert abs(tables.mean() - sum(single) / len(single)) < 0.5
