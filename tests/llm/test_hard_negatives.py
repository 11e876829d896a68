"""Hard negatives against a search of all rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratewise.llm import hard_negatives

VECTORS = "id long, label int, vector array<long>, rank int"


def by_hand(rows, anchors, low=80, high=100):
    """Every anchor's positives and their negatives, by sorting all rows."""
    out = []
    for a, label, v, _ in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w, _ in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            near = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p]
            out += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(near[:5], 1)]
    return sorted(out)


def mined(spark, rows, anchors, scratch, name):
    frame = [spark.createDataFrame(r, VECTORS) for r in (rows, anchors)]
    found = hard_negatives.mine_negatives(*frame, f"{scratch}/negatives-{name}")
    return sorted(tuple(r) for r in found.collect())


def test_negatives_are_those_of_a_full_search(spark, scratch):
    draw = random.Random(5)
    middles = [[draw.randint(-60, 60) for _ in range(6)] for _ in range(9)]
    rows = [(i, draw.randrange(3), [x + draw.randint(-9, 9) for x in draw.choice(middles)], 1)
            for i in range(3000)]
    rows += [(4000 + i, i % 3, middles[0], 1) for i in range(700)]  # equal vectors, equal scores
    anchors = rows[::150] + [(9999, 1, [0] * 6, 1), (9998, 7, [1] * 6, 1)]
    assert mined(spark, rows, anchors, scratch, "all") == by_hand(rows, anchors)


def test_large_and_short_vectors(spark, scratch):
    big = hard_negatives.LARGEST
    rows = [(1, 0, [big, big], 1), (2, 0, [big, big - 1], 1), (3, 1, [big - 1, big - 1], 1),
            (4, 1, [big], 1), (5, 1, [], 1), (6, 0, [-big, 1], 1)]
    assert mined(spark, rows, rows[:1], scratch, "big") == [
        (1, 2, 1, 3, big * (2 * big - 1), big * 2 * (big - 1))]


def test_no_rows(spark, scratch):
    assert mined(spark, [], [], scratch, "none") == []
    assert mined(spark, [(1, 0, [1], 1)], [], scratch, "no-anchor") == []


def test_vectors_in_steps(spark):
    inf, nan = float("inf"), float("nan")
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(
        [[0.5, -0.001, 3e38], [nan], [inf], [None], None, []])], "i int, v array<float>")
    kept = {r[0]: r[1] for r in rows.where(hard_negatives.finite(F.col("v"))).select(
        "i", hard_negatives.whole_numbers(F.col("v"))).collect()}
    assert kept == {0: [128, -1, hard_negatives.LARGEST], 5: []}
