"""Trust scores and weighted product ratings: fixed vectors and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators import scoring
from ratewise.operators import scoring_sql as Q
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

REVIEW_SCHEMA = ("reviewer_id string, asin string, reviewer_name string, helpful array<int>, "
                 "review_text string, overall float, summary string, unix_review_time bigint, "
                 "review_time string")


def reviews_from_counts(spark, counts_by_reviewer):
    """Review rows giving each reviewer the star counts listed for stars 1..5."""
    rows = []
    for rid, counts in counts_by_reviewer.items():
        for star, c in enumerate(counts, start=1):
            for i in range(c):
                rows.append((rid, f"p{star}-{i}", None, None, None, float(star), None, 0, None))
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


# Star counts 1..5, then normal balance, uniform balance, activity,
# normal score, uniform score and units of the normal model.
VECTORS = [
    ((0, 0, 0, 0, 1), 0.0, 0.0, 0.268941, 0.0, 0.0, 0),
    ((0, 0, 1, 0, 0), 0.0, 0.0, 0.268941, 0.0, 0.0, 0),
    ((0, 0, 1, 0, 1), 0.462366, 0.25, 0.268941, 0.124349, 0.067235, 12),
    ((0, 1, 1, 1, 0), 1.0, 0.5, 0.268941, 0.268941, 0.134471, 26),
    ((0, 0, 0, 4, 1), 0.139785, 0.25, 0.268941, 0.037594, 0.067235, 3),
    ((1, 1, 1, 1, 1), 0.569892, 1.0, 0.268941, 0.153268, 0.268941, 15),
    ((0, 0, 0, 0, 7), 0.0, 0.0, 0.5, 0.0, 0.0, 0),
    ((0, 0, 0, 0, 8), 0.059140, 0.0, 0.5, 0.029570, 0.0, 2),
    ((1, 2, 4, 2, 1), 1.0, 0.75, 0.5, 0.5, 0.375, 49),
    ((1, 2, 5, 2, 1), 0.902248, 0.681818, 0.731059, 0.659596, 0.498449, 65),
    ((0, 0, 75, 0, 0), 0.340502, 0.0, 0.999998, 0.340501, 0.0, 34),
    ((7, 24, 38, 24, 7), 1.0, 0.675, 1.0, 1.0, 0.675, 99),
]


@pytest.fixture(scope="module")
def vector_reviews(spark):
    return reviews_from_counts(spark, {f"u{i}": v[0] for i, v in enumerate(VECTORS)})


def test_score_vectors(spark, vector_reviews):
    normal = {r.reviewer_id: r for r in scoring.normal_balance(vector_reviews).collect()}
    uniform = {r.reviewer_id: r for r in scoring.uniform_balance(vector_reviews).collect()}
    act = {r.reviewer_id: r for r in scoring.activity_weight(vector_reviews).collect()}
    ns = {r.reviewer_id: r for r in scoring.reviewer_scores(vector_reviews).collect()}
    us = {r.reviewer_id: r for r in scoring.reviewer_scores_uniform(vector_reviews).collect()}
    for i, (counts, nb, ub, a, nscore, uscore, units) in enumerate(VECTORS):
        rid = f"u{i}"
        assert normal[rid].balance == pytest.approx(nb, abs=1e-6), counts
        assert uniform[rid].balance == pytest.approx(ub, abs=1e-6), counts
        assert act[rid].activity == pytest.approx(a, abs=1e-6), counts
        assert ns[rid].score == pytest.approx(nscore, abs=1e-6), counts
        assert us[rid].score == pytest.approx(uscore, abs=1e-6), counts
        assert ns[rid].units == units, counts


def test_perfect_ten_is_just_below_one(vector_reviews):
    rows = {r.reviewer_id: r.balance for r in scoring.normal_balance(vector_reviews).collect()}
    assert rows["u8"] == 0.9999999999999999


def test_smooth_activity_is_half_at_ten(spark):
    df = reviews_from_counts(spark, {"a": (0, 0, 10, 0, 0), "b": (0, 0, 11, 0, 0)})
    act = {r.reviewer_id: r.activity for r in scoring.activity_weight(df, stepped=False).collect()}
    assert act["a"] == pytest.approx(0.5)
    assert 0.5 < act["b"] < 1


def test_invalid_ratings_are_skipped(spark):
    rows = [("u", "p", None, None, None, v, None, 0, None) for v in (4.9, 0.0, 6.0, None)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    (row,) = scoring.reviewer_histograms(df).collect()
    assert (row.c1, row.c2, row.c3, row.c4, row.c5, row.n_reviews) == (0, 0, 0, 1, 0, 1)


def test_end_to_end_example(spark):
    triples = [("u1", "p1", 3), ("u1", "p2", 4), ("u1", "p3", 2), ("u2", "p1", 5), ("u2", "p2", 3),
               ("u3", "p1", 5), ("u4", "p4", 5), ("u5", "p1", 5), ("u6", "p1", 1)]
    df = spark.createDataFrame(
        [(r, p, None, None, None, float(s), None, 0, None) for r, p, s in triples], REVIEW_SCHEMA)
    units = {r.reviewer_id: r.units for r in scoring.reviewer_scores(df).collect()}
    assert units == {"u1": 26, "u2": 12, "u3": 0, "u4": 0, "u5": 0, "u6": 0}
    got = {r.asin: (r.avg_rating, r.weighted_rating, r.n_reviews)
           for r in scoring.product_scores(df).collect()}
    assert got["p1"] == (3.8, pytest.approx(138 / 38), 5)
    assert got["p2"] == (3.5, pytest.approx(140 / 38), 2)
    assert got["p3"] == (2.0, 2.0, 1)
    assert got["p4"] == (5.0, 0.0, 1)


def test_null_reviewer_is_one_reviewer(spark):
    rows = [(None, "p1", None, None, None, 3.0, None, 0, None),
            (None, "p2", None, None, None, 4.0, None, 0, None),
            (None, "p3", None, None, None, 2.0, None, 0, None)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    (row,) = scoring.reviewer_scores(df).collect()
    assert row.reviewer_id is None and row.n_reviews == 3 and row.units == 26
    weights = {r.asin: r.total_weight for r in scoring.product_scores(df).collect()}
    assert weights == {"p1": 26, "p2": 26, "p3": 26}


def test_weighted_rating_properties(spark, sf_mid):
    ps = scoring.product_scores(read_table(spark, sf_mid, "raw_reviews"))
    bad = ps.where(
        (F.col("weighted_rating") != 0.0)
        & ((F.col("weighted_rating") < 1 - 1e-9) | (F.col("weighted_rating") > 5 + 1e-9)))
    assert bad.count() == 0
    hist_total = ps.agg(F.sum("n_reviews")).first()[0]
    valid = (read_table(spark, sf_mid, "raw_reviews")
             .where(F.floor("overall").between(1, 5)).count())
    assert hist_total == valid


CASES = [
    ("reviewer_histograms", scoring.reviewer_histograms, Q.REVIEWER_HISTOGRAMS_SQL,
     ["reviewer_id", "c1", "c2", "c3", "c4", "c5", "n_reviews"]),
    ("normal_balance", scoring.normal_balance, Q.NORMAL_BALANCE_SQL,
     ["reviewer_id", "n_reviews", "balance"]),
    ("uniform_balance", scoring.uniform_balance, Q.UNIFORM_BALANCE_SQL,
     ["reviewer_id", "n_reviews", "balance"]),
    ("activity_weight", scoring.activity_weight, Q.ACTIVITY_WEIGHT_SQL,
     ["reviewer_id", "n_reviews", "activity"]),
    ("activity_weight_smooth", lambda df: scoring.activity_weight(df, stepped=False),
     Q.ACTIVITY_WEIGHT_SMOOTH_SQL, ["reviewer_id", "n_reviews", "activity"]),
    ("reviewer_scores", scoring.reviewer_scores, Q.REVIEWER_SCORES_SQL,
     ["reviewer_id", "score", "units", "c1", "c2", "c3", "c4", "c5", "n_reviews"]),
    ("reviewer_scores_uniform", scoring.reviewer_scores_uniform, Q.REVIEWER_SCORES_UNIFORM_SQL,
     ["reviewer_id", "score", "units", "n_reviews"]),
    ("attach_reviewer_scores", scoring.attach_reviewer_scores, Q.ATTACH_REVIEWER_SCORES_SQL,
     ["reviewer_id", "asin", "overall", "star", "reviewer_score", "units"]),
    ("product_histograms", scoring.product_histograms, Q.PRODUCT_HISTOGRAMS_SQL,
     ["asin", "c1", "c2", "c3", "c4", "c5", "w1", "w2", "w3", "w4", "w5", "n_reviews",
      "total_weight"]),
    ("product_scores", scoring.product_scores, Q.PRODUCT_SCORES_SQL,
     ["asin", "avg_rating", "weighted_rating", "c1", "c5", "w1", "w5", "n_reviews",
      "total_weight"]),
    ("product_scores_uniform", scoring.product_scores_uniform, Q.PRODUCT_SCORES_UNIFORM_SQL,
     ["asin", "avg_rating", "weighted_rating", "n_reviews", "total_weight"]),
    ("product_scores_smooth", scoring.product_scores_smooth, Q.PRODUCT_SCORES_SMOOTH_SQL,
     ["asin", "avg_rating", "weighted_rating", "n_reviews", "total_weight"]),
    ("scoring_model_comparison", scoring.scoring_model_comparison,
     Q.SCORING_MODEL_COMPARISON_SQL,
     ["asin", "avg_rating", "n_reviews", "normal_rating", "uniform_rating", "difference"]),
]


@pytest.mark.parametrize("name,fn,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(request, spark, name, fn, sql, columns, which):
    sf_dir = request.getfixturevalue(which)
    got = fn(read_table(spark, sf_dir, "raw_reviews"))
    assert_same_rows(got, duck(sf_dir, sql), columns)
