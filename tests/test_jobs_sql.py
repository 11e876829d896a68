"""Whole queries over the table folders compared with their reference SQL."""

from __future__ import annotations

import pytest

from ratewise.operators import serving_sql
from ratewise.plans import jobs
from ratewise.sources import reviews_sql, tuple_text_sql
from tests.conftest import assert_same_rows, duck

SPLIT = ["reviewer_id", "asin", "reviewer_name", "helpful_yes", "helpful_total", "review_text",
         "overall", "summary", "unix_review_time", "review_time"]
NINE = ["reviewer_id", "asin", "reviewer_name", "helpful", "review_text", "overall", "summary",
        "unix_review_time", "review_time"]

CASES = [
    ("read_reviews", reviews_sql.READ_REVIEWS_SQL, ["line_id", *NINE]),
    ("ingest_reviews", reviews_sql.INGEST_REVIEWS_SQL, ["line_id", *SPLIT]),
    ("rating_counts_from_json", reviews_sql.RATING_COUNTS_FROM_JSON_SQL, ["overall", "n"]),
    ("split_helpful_votes", reviews_sql.SPLIT_HELPFUL_VOTES_SQL, SPLIT),
    ("segment_reviews", reviews_sql.SEGMENT_REVIEWS_SQL, NINE),
    ("import_product_scores_text", tuple_text_sql.IMPORT_PRODUCT_SCORES_TEXT_SQL,
     ["asin", "avg_rating", "weighted_rating", "c1", "c2", "c3", "c4", "c5",
      "w1", "w2", "w3", "w4", "w5", "n_reviews"]),
    ("import_reviewer_scores_text", tuple_text_sql.IMPORT_REVIEWER_SCORES_TEXT_SQL,
     ["reviewer_id", "score", "c1", "c2", "c3", "c4", "c5"]),
    ("import_group_shift_text", tuple_text_sql.IMPORT_GROUP_SHIFT_TEXT_SQL,
     ["brand", "avg_inflation", "n_products"]),
    ("publish_serving_tables", serving_sql.PUBLISH_SERVING_TABLES_SQL, ["table", "n_rows"]),
    ("incremental_serving_upsert", reviews_sql.INCREMENTAL_SERVING_UPSERT_SQL,
     ["asin", "avg_rating", "weighted_rating", "n_reviews"]),
    ("compact_serving_store", reviews_sql.COMPACT_SERVING_STORE_SQL, ["table", "n_rows"]),
    ("top_reviews", serving_sql.TOP_REVIEWS_SQL,
     ["rank", "reviewer_id", "reviewer_name", "overall", "summary", "review_text",
      "reviewer_score"]),
    ("reviews_by_reviewer", serving_sql.REVIEWS_BY_REVIEWER_SQL,
     ["rank", "asin", "overall", "summary", "review_text", "unix_review_time", "reviewer_score"]),
]


@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_job_matches_reference_sql(request, spark, name, sql, columns, which):
    sf_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, sf_dir)
    assert got.columns == columns
    assert_same_rows(got, duck(sf_dir, sql), columns, rel=1e-6)
