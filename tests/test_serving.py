"""Serving tables, page assemblies, lookups and quality reports."""

from __future__ import annotations

import os

import pytest

from ratewise.operators import lookups as L
from ratewise.operators import quality, scoring, serving
from ratewise.operators import serving_sql as Q
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

REVIEW_SCHEMA = ("reviewer_id string, asin string, reviewer_name string, helpful array<int>, "
                 "review_text string, overall float, summary string, unix_review_time bigint, "
                 "review_time string")


def _tables(spark, sf_dir):
    reviews = read_table(spark, sf_dir, "raw_reviews")
    scores = scoring.reviewer_scores(reviews)
    sr = serving.serving_reviews(reviews, scores)
    reviewers = serving.serving_reviewers(reviews, scores)
    products = serving.serving_products(read_table(spark, sf_dir, "catalog"),
                                        scoring.product_scores(reviews))
    return reviews, scores, sr, reviewers, products


SR_COLS = ["reviewer_id", "asin", "reviewer_name", "helpful_yes", "helpful_total", "review_text",
           "overall", "summary", "unix_review_time", "review_time", "reviewer_score"]

CASES = [
    ("serving_reviews", lambda t: t[2], Q.SERVING_REVIEWS_SQL, SR_COLS),
    ("serving_reviews_collapsed", lambda t: serving.serving_reviews_collapsed(t[2]),
     Q.SERVING_REVIEWS_COLLAPSED_SQL, SR_COLS),
    ("top_reviews_per_product", lambda t: serving.top_reviews_per_product(t[2]),
     Q.TOP_REVIEWS_PER_PRODUCT_SQL,
     ["asin", "rank", "reviewer_id", "reviewer_name", "overall", "summary", "review_text",
      "reviewer_score", "unix_review_time"]),
    ("repeated_reviews", lambda t: quality.repeated_reviews(t[0]), Q.REPEATED_REVIEWS_SQL,
     ["reviewer_id", "asin", "reviewer_name", "helpful", "review_text", "overall", "summary",
      "unix_review_time", "review_time", "copies"]),
]


@pytest.mark.parametrize("name,fn,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(request, spark, name, fn, sql, columns, which):
    sf_dir = request.getfixturevalue(which)
    assert_same_rows(fn(_tables(spark, sf_dir)), duck(sf_dir, sql), columns, rel=1e-6)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_request_log_matches_reference_sql(request, spark, which):
    sf_dir = request.getfixturevalue(which)
    _, _, sr, reviewers, products = _tables(spark, sf_dir)
    requests = read_table(spark, sf_dir, "lookup_requests")
    assert_same_rows(L.resolve_lookup_requests(requests, products, reviewers, sr),
                     duck(sf_dir, Q.RESOLVE_LOOKUP_REQUESTS_SQL), ["request_id", "route", "found"])
    assert_same_rows(L.lookup_reviews(requests, sr), duck(sf_dir, Q.LOOKUP_REVIEWS_SQL),
                     ["request_id", "reviewer_id", "asin", "overall", "summary", "review_text",
                      "reviewer_score"], rel=1e-6)
    found = {r.request_id for r in L.resolve_lookup_requests(requests, products, reviewers, sr)
             .where("found").collect()}
    hits = ({r.request_id for r in L.lookup_products(requests, products).collect()}
            | {r.request_id for r in L.lookup_reviewers(requests, reviewers).collect()}
            | {r.request_id for r in L.lookup_reviews(requests, sr).collect()})
    assert hits == found


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_quality_reports_match_reference_sql(request, spark, which):
    sf_dir = request.getfixturevalue(which)
    reviews = read_table(spark, sf_dir, "raw_reviews")
    catalog = read_table(spark, sf_dir, "catalog")
    assert_same_rows(quality.review_quality_report(reviews, catalog),
                     duck(sf_dir, Q.REVIEW_QUALITY_REPORT_SQL), ["check", "n_rows"])
    assert_same_rows(quality.catalog_quality_report(catalog),
                     duck(sf_dir, Q.CATALOG_QUALITY_REPORT_SQL), ["check", "n_rows"])


def test_serving_products_and_reviewers(spark, sf_odd):
    reviews, scores, sr, reviewers, products = _tables(spark, sf_odd)
    ps = {r.asin: r for r in scoring.product_scores(reviews).collect()}
    catalog = read_table(spark, sf_odd, "catalog").collect()
    titles = {}
    for row in catalog:
        titles.setdefault(row.asin, set()).add(row.title)
    got = products.collect()
    assert {r.asin for r in got} == set(ps) & set(titles)
    for r in got:
        assert r.title in titles[r.asin]
        assert r.histogram == {s: getattr(ps[r.asin], f"c{s}") for s in range(1, 6)}
        assert r.weighted_histogram == {s: getattr(ps[r.asin], f"w{s}") for s in range(1, 6)}
        assert r.categories is not None
    assert reviewers.count() == scores.count()


def test_latest_name_rules(spark):
    # Made-up reviewers and names for the test.
    rows = [("u", "p1", "Old", None, None, 5.0, None, 10, None),
            ("u", "p2", None, None, None, 5.0, None, 30, None),
            ("u", "p3", "Ann", None, None, 1.0, None, 20, None),
            ("u", "p4", "Bob", None, None, 1.0, None, 20, None),
            ("v", "p1", None, None, None, 3.0, None, 5, None)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    names = {r.reviewer_id: r.reviewer_name for r in serving.latest_names(df).collect()}
    assert names == {"u": "Bob", "v": None}


def test_profiles_and_single_lookups(spark, sf_mid):
    _, _, sr, reviewers, products = _tables(spark, sf_mid)
    pages = serving.product_profiles(products, sr, k=3)
    n_products = products.count()
    assert pages.select("asin").distinct().count() == n_products
    assert pages.groupBy("asin").count().where("count > 3").count() == 0
    top = serving.top_reviews_per_product(sr, k=3)
    some = top.where("rank = 1 AND asin IS NOT NULL").first()
    one = serving.top_reviews(sr, some.asin, k=3).collect()
    assert [r.rank for r in one] == list(range(1, len(one) + 1))
    assert one[0].reviewer_score == some.reviewer_score
    scores = [r.reviewer_score for r in one]
    assert scores == sorted(scores, reverse=True)
    recent = serving.reviews_by_reviewer(sr, sr.where("reviewer_id IS NOT NULL").first().reviewer_id, k=4).collect()
    times = [r.unix_review_time for r in recent]
    assert times == sorted(times, reverse=True) and len(recent) <= 4
    assert serving.top_reviews(sr, "no-such-product").count() == 0
    profiles = serving.reviewer_profiles(reviewers, sr, k=2)
    assert profiles.select("reviewer_id").distinct().count() == reviewers.count()


def test_search_strips_white_space(spark):
    products = spark.createDataFrame([("B1", "t", 4.0, 3.0)],
                                     "asin string, title string, avg_rating double, weighted_rating double")
    requests = spark.createDataFrame(
        [(1, "search", " B1\t\n", None), (2, "search", "b1", None), (3, "product", "B1", None),
         (4, "product", " B1", None), (5, "search", "", None), (6, "search", None, None)],
        "request_id long, route string, asin string, reviewer_id string")
    got = sorted(r.request_id for r in L.lookup_products(requests, products).collect())
    assert got == [1, 3]


def test_repeated_reviews_match_plain_grouping(spark, sf_odd):
    reviews = read_table(spark, sf_odd, "raw_reviews")
    cols = list(reviews.columns)
    plain = reviews.groupBy(*cols).count().where("count > 1").withColumnRenamed("count", "copies")
    assert_same_rows(quality.repeated_reviews(reviews), plain, [*cols, "copies"])
    assert plain.count() > 0
