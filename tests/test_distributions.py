"""Rating distributions, histograms and rating shifts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators import distributions as D
from ratewise.operators import distributions_sql as Q
from ratewise.operators import scoring, shifts
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


def _counts_to_rows(spark, counts, values):
    """A one-column frame ``overall`` holding each value as often as its count."""
    total = sum(counts)
    expr = None
    upper = 0
    for value, count in zip(values, counts):
        upper += count
        cond = F.col("id") < upper
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return spark.range(total).select(expr.cast("float").alias("overall"))


def test_published_rating_mean(spark):
    counts = [6757694, 4286384, 7073655, 15509942, 49208827]
    reviews = _counts_to_rows(spark, counts, [1.0, 2.0, 3.0, 4.0, 5.0])
    rows = {r.overall: r for r in D.rating_summary(reviews).collect()}
    assert rows[5.0].mean == pytest.approx(4.160428333876291, rel=1e-15)
    assert rows[5.0].share == pytest.approx(0.5940, abs=5e-5)
    assert rows[1.0].total == sum(counts)


def test_published_half_star_shares(spark):
    counts = [1831, 7702, 19894, 48707, 107941, 245643, 495257, 750529, 331302]
    values = [1.0 + 0.5 * i for i in range(9)]
    averages = (_counts_to_rows(spark, counts, values)
                .select(F.col("overall").cast("double").alias("avg_rating"),
                        F.lit(5).alias("n_reviews")))
    dist = D.half_star_distribution(averages)
    shares = {r.stars: r.share for r in dist.collect()}
    expected = [0.09, 0.38, 0.99, 2.42, 5.37, 12.23, 24.65, 37.36, 16.49]
    for v, pct in zip(values, expected):
        assert shares[v] * 100 == pytest.approx(pct, abs=0.005)
    above = {r.stars: r.share for r in D.share_at_or_above(dist).collect()}
    assert above[4.5] == pytest.approx(0.5385, abs=5e-5)
    assert above[4.0] == pytest.approx(0.7851, abs=5e-5)
    assert above[1.0] == 1.0


def test_half_star_edges(spark):
    values = [0.0, 1.0, 1.2499, 1.25, 4.75, 5.0, 5.25, 5.26, None]
    df = spark.createDataFrame([(v, 1) for v in values], "avg_rating double, n_reviews int")
    got = {r.stars: r.n_products for r in D.half_star_distribution(df).collect()}
    assert got[1.0] == 2 and got[1.5] == 1 and got[5.0] == 3
    assert sum(got.values()) == 6 and len(got) == 9


def test_equal_width_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "v double")
    rows = {r.bin: r.n_products for r in D.equal_width_histogram(df, "v", 4).collect()}
    assert rows == {1: 1, 2: 0, 3: 1, 4: 1}
    flat = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    out = D.equal_width_histogram(flat, "v", 2).orderBy("bin").collect()
    assert (out[0].lower, out[-1].upper) == (2.5, 3.5)
    assert sum(r.n_products for r in out) == 2
    empty = spark.createDataFrame([], "v double")
    assert D.equal_width_histogram(empty, "v", 3).count() == 0


def test_zero_histogram_gives_null_shares(spark):
    df = spark.createDataFrame(
        [("p", 0, 0, 0, 0, 2, 0, 0, 0, 0, 0, 2, 0)],
        "asin string, c1 long, c2 long, c3 long, c4 long, c5 long, w1 long, w2 long, w3 long, "
        "w4 long, w5 long, n_reviews long, total_weight long")
    rows = D.product_histogram_shares(df).collect()
    assert [r.star for r in rows] == [5, 4, 3, 2, 1]
    assert all(r.weighted_share is None for r in rows)
    assert rows[0].plain_share == 1.0


def _ps(spark, sf_dir):
    return scoring.product_scores(read_table(spark, sf_dir, "raw_reviews"))


CASES = [
    ("rating_counts", lambda s, d: D.rating_counts(read_table(s, d, "raw_reviews")),
     Q.RATING_COUNTS_SQL, ["overall", "n"]),
    ("rating_summary", lambda s, d: D.rating_summary(read_table(s, d, "raw_reviews")),
     Q.RATING_SUMMARY_SQL, ["overall", "n", "share", "total", "mean"]),
    ("product_averages", lambda s, d: D.product_averages(read_table(s, d, "raw_reviews")),
     Q.PRODUCT_AVERAGES_SQL, ["asin", "avg_rating", "n_reviews"]),
    ("half_star_distribution",
     lambda s, d: D.half_star_distribution(D.product_averages(read_table(s, d, "raw_reviews"))),
     Q.HALF_STAR_DISTRIBUTION_SQL, ["stars", "n_products", "share"]),
    ("share_at_or_above",
     lambda s, d: D.share_at_or_above(
         D.half_star_distribution(D.product_averages(read_table(s, d, "raw_reviews")))),
     Q.SHARE_AT_OR_ABOVE_SQL, ["stars", "n_at_or_above", "share"]),
    ("half_star_comparison", lambda s, d: D.half_star_comparison(_ps(s, d)),
     Q.HALF_STAR_COMPARISON_SQL, ["stars", "n_plain", "n_weighted"]),
    ("score_change_histogram", lambda s, d: D.score_change_histogram(_ps(s, d)),
     Q.SCORE_CHANGE_HISTOGRAM_SQL, ["bin", "lower", "upper", "n_products"]),
    ("rating_series_histogram", lambda s, d: D.rating_series_histogram(_ps(s, d)),
     Q.RATING_SERIES_HISTOGRAM_SQL, ["series", "bin", "lower", "upper", "n_products"]),
    ("product_histogram_shares", lambda s, d: D.product_histogram_shares(_ps(s, d)),
     Q.PRODUCT_HISTOGRAM_SHARES_SQL, ["asin", "star", "plain_share", "weighted_share"]),
    ("reviewer_histogram_shares",
     lambda s, d: D.reviewer_histogram_shares(
         scoring.reviewer_histograms(read_table(s, d, "raw_reviews"))),
     Q.REVIEWER_HISTOGRAM_SHARES_SQL, ["reviewer_id", "star", "share"]),
    ("reviewer_weight_distribution",
     lambda s, d: D.reviewer_weight_distribution(
         scoring.reviewer_scores(read_table(s, d, "raw_reviews"))),
     Q.REVIEWER_WEIGHT_DISTRIBUTION_SQL, ["units", "n_reviewers", "n_reviews", "share_of_reviews"]),
    ("score_shift", lambda s, d: shifts.score_shift(_ps(s, d)), Q.SCORE_SHIFT_SQL,
     ["asin", "avg_rating", "weighted_rating", "inflation", "change", "n_reviews"]),
    ("products_with_min_reviews", lambda s, d: shifts.products_with_min_reviews(_ps(s, d)),
     Q.PRODUCTS_WITH_MIN_REVIEWS_SQL,
     ["asin", "avg_rating", "weighted_rating", "n_reviews", "total_weight"]),
    ("largest_rating_drops", lambda s, d: shifts.largest_rating_drops(_ps(s, d)),
     Q.LARGEST_RATING_DROPS_SQL,
     ["rank", "asin", "avg_rating", "weighted_rating", "inflation", "n_reviews", "total_weight"]),
    ("zero_weight_products",
     lambda s, d: shifts.zero_weight_products(read_table(s, d, "raw_reviews"), _ps(s, d)),
     Q.ZERO_WEIGHT_PRODUCTS_SQL, ["asin", "avg_rating", "n_reviews", "n_reviewers"]),
]


@pytest.mark.parametrize("name,fn,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(request, spark, name, fn, sql, columns, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, sf_dir), duck(sf_dir, sql), columns)


def test_positions_survive_repartitioning(spark, sf_mid):
    ps = _ps(spark, sf_mid)
    a = {r.asin: r.rank for r in shifts.largest_rating_drops(ps).collect()}
    b = {r.asin: r.rank for r in shifts.largest_rating_drops(ps.repartition(3)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_positions_with_ties_and_empty_input(spark):
    from ratewise.functions.ordering import with_position
    df = spark.createDataFrame([(1, "b"), (1, "a"), (0, None), (2, "c"), (1, "a")], "k int, v string")
    rows = with_position(df, [F.col("k"), F.col("v").asc_nulls_last()], partitions=3).collect()
    assert sorted(r.position for r in rows) == [1, 2, 3, 4, 5]
    by_pos = sorted(rows, key=lambda r: r.position)
    assert [(r.k, r.v) for r in by_pos][:1] == [(0, None)] and by_pos[-1].k == 2
    assert [r.v for r in by_pos[1:4]] == ["a", "a", "b"]
    empty = spark.createDataFrame([], "k int")
    assert with_position(empty, [F.col("k")]).count() == 0
