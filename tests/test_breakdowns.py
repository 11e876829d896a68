"""Brand and category breakdowns and their extremes."""

from __future__ import annotations

import pytest

from ratewise.operators import breakdowns as B
from ratewise.operators import breakdowns_sql as Q
from ratewise.operators import scoring
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CATALOG_SCHEMA = ("asin string, title string, price float, "
                  "sales_rank array<struct<category:string,rank:int>>, brand string, "
                  "categories array<array<string>>")
SCORES_SCHEMA = "asin string, avg_rating double, weighted_rating double, n_reviews long"


def _ps(spark, sf_dir):
    return scoring.product_scores(read_table(spark, sf_dir, "raw_reviews"))


def test_primary_path_cases(spark):
    rows = [("a", None, None, None, None, None),
            ("b", None, None, [], None, []),
            ("c", None, None, [("Home", 3), ("Home", 9), ("Toys", 1)], None, [[]]),
            ("d", None, None, None, None, [["x", "y"], ["z"]])]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = {r.asin: (r.categories, r.sales_rank) for r in B.primary_category_path(df).collect()}
    assert got["a"] == (None, None)
    assert got["b"] == (None, {})
    assert got["c"] == ([], {"Home": 3, "Toys": 1})
    assert got["d"] == (["x", "y"], None)


def test_repeated_names_explode_twice(spark):
    df = spark.createDataFrame([("a", None, None, None, None, [["x", "x"]])], CATALOG_SCHEMA)
    rows = B.explode_categories(df).orderBy("position").collect()
    assert [(r.position, r.category) for r in rows] == [(1, "x"), (2, "x")]


def test_brand_rules(spark):
    catalog = spark.createDataFrame(
        [("p1", None, None, None, "Acme", None), ("p1", None, None, None, "Acme", None),
         ("p2", None, None, None, "acme", None), ("p3", None, None, None, None, None),
         ("p4", None, None, None, "", None), ("p5", None, None, None, "Acme", None)],
        CATALOG_SCHEMA)
    scores = spark.createDataFrame(
        [("p1", 4.0, 3.0, 5), ("p2", 3.0, 3.0, 5), ("p3", 5.0, 0.0, 7), ("p4", 2.0, 2.5, 9),
         ("p5", 4.0, 4.0, 4)], SCORES_SCHEMA)
    got = {r.brand: r for r in B.brand_shift(catalog, scores).collect()}
    assert got["Acme"].n_products == 1 and got["Acme"].avg_inflation == 1.0
    assert got[None].avg_inflation == 5.0
    assert got[""].avg_inflation == -0.5
    assert sorted(r.position for r in got.values()) == [1, 2, 3, 4]
    assert got[None].position == 4  # ties on count: null brand last


def test_extremes_threshold(spark):
    groups = spark.createDataFrame(
        [("a", 0.1, 100, 1), ("b", 0.2, 101, 2), ("c", -0.3, 150, 3)],
        "brand string, avg_inflation double, n_products long, position long")
    rows = B.extreme_groups(groups, "brand", min_products=101, k=15).collect()
    low = [(r.position, r.brand) for r in rows if r.side == "low"]
    high = [(r.position, r.brand) for r in rows if r.side == "high"]
    assert sorted(low) == [(1, "c"), (2, "b")] and sorted(high) == [(1, "c"), (2, "b")]


def test_extremes_pick_the_ends(spark):
    groups = spark.createDataFrame([(f"g{i}", float(i), 200, i) for i in range(10)],
                                   "brand string, avg_inflation double, n_products long, position long")
    rows = B.extreme_groups(groups, "brand", k=3).collect()
    assert sorted((r.position, r.brand) for r in rows if r.side == "low") == [
        (1, "g0"), (2, "g1"), (3, "g2")]
    assert sorted((r.position, r.brand) for r in rows if r.side == "high") == [
        (1, "g7"), (2, "g8"), (3, "g9")]


CASES = [
    ("explode_categories", lambda s, d: B.explode_categories(read_table(s, d, "catalog")),
     Q.EXPLODE_CATEGORIES_SQL, ["asin", "position", "category"]),
    ("attach_product_scores",
     lambda s, d: B.attach_product_scores(read_table(s, d, "catalog"), _ps(s, d)),
     Q.ATTACH_PRODUCT_SCORES_SQL,
     ["asin", "brand", "categories", "avg_rating", "weighted_rating", "n_reviews"]),
    ("brand_breakdown", lambda s, d: B.brand_shift(read_table(s, d, "catalog"), _ps(s, d)),
     Q.BRAND_BREAKDOWN_SQL, ["brand", "avg_inflation", "n_products", "position"]),
    ("category_breakdown", lambda s, d: B.category_shift(read_table(s, d, "catalog"), _ps(s, d)),
     Q.CATEGORY_BREAKDOWN_SQL, ["category", "avg_inflation", "n_products", "position"]),
    ("category_path_breakdown",
     lambda s, d: B.category_path_shift(read_table(s, d, "catalog"), _ps(s, d)),
     Q.CATEGORY_PATH_BREAKDOWN_SQL, ["category_path", "avg_inflation", "n_products"]),
    ("brand_extremes",
     lambda s, d: B.extreme_groups(B.brand_shift(read_table(s, d, "catalog"), _ps(s, d)), "brand"),
     Q.BRAND_EXTREMES_SQL, ["side", "position", "brand", "avg_inflation", "n_products"]),
    ("category_extremes",
     lambda s, d: B.extreme_groups(B.category_shift(read_table(s, d, "catalog"), _ps(s, d)),
                                   "category"),
     Q.CATEGORY_EXTREMES_SQL, ["side", "position", "category", "avg_inflation", "n_products"]),
]


@pytest.mark.parametrize("name,fn,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(request, spark, name, fn, sql, columns, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(spark, sf_dir), duck(sf_dir, sql), columns)


def test_sales_rank_without_category_is_dropped(spark):
    df = spark.createDataFrame([("a", None, None, [(None, 3), ("Toys", 5), ("Toys", 7)], None, None)],
                               CATALOG_SCHEMA)
    (row,) = B.primary_category_path(df).collect()
    assert row.sales_rank == {"Toys": 5}
