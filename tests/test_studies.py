"""Studies of trust weighting and category leaders: reference SQL, odd rows and plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ratewise.operators import breakdowns, scoring, serving, studies, studies_sql
from ratewise.plans import jobs
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [("habitual_rater_check", studies_sql.HABITUAL_RATER_CHECK_SQL),
         ("rating_forecast_test", studies_sql.RATING_FORECAST_TEST_SQL),
         ("highlight_choice_comparison", studies_sql.HIGHLIGHT_CHOICE_COMPARISON_SQL),
         ("category_leaders", studies_sql.CATEGORY_LEADERS_SQL)]


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_study_matches_reference_sql(request, spark, name, sql, which):
    sf_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, sf_dir)
    expected = duck(sf_dir, sql)
    assert list(expected.columns) == got.columns and len(expected)
    assert_same_rows(got, expected, got.columns)


def test_later_reviews_leave_past_ratings_alone(spark, sf_mid):
    reviews = read_table(spark, sf_mid, "raw_reviews")
    later = F.col("unix_review_time") >= studies.CUTOFF
    before = studies.rating_forecast_test(reviews).collect()
    # Every later review is now by another author and has one star less.
    changed = studies.rating_forecast_test(reviews.withColumns({
        "reviewer_id": F.when(later, F.lit("someone")).otherwise(F.col("reviewer_id")),
        "overall": F.when(later & (F.col("overall") >= 2), F.col("overall") - 1).otherwise(F.col("overall"))}))
    gaps = [{r.rating: r.mean_error for r in rows} for rows in (before, changed.collect())]
    assert gaps[1]["plain"] - gaps[0]["plain"] == pytest.approx(gaps[1]["weighted"] - gaps[0]["weighted"])


def test_no_reviews(spark, sf_mid):
    none = read_table(spark, sf_mid, "raw_reviews").where("false")
    assert sorted(tuple(r) for r in studies.habitual_rater_check(none).collect()) == [
        (d, 0, None, None) for d in ("fell", "rose", "same")]
    assert {tuple(r)[1:] for r in studies.rating_forecast_test(none).collect()} == {(0, None, None)}
    assert {tuple(r)[1:] for r in studies.highlight_choice_comparison(none).collect()} == {
        (0, 0, 0, None, None, None)}


def test_leaders_of_a_small_category(spark):
    scores = spark.createDataFrame(
        [("A", 5.0, 0.0, 3), ("B", 4.0, 4.5, 9), ("b", 4.0, 4.5, 9), ("C", 4.0, 4.0, 10), ("D", 1.0, 5.0, 1)],
        "asin string, avg_rating double, weighted_rating double, n_reviews long")
    catalog = spark.createDataFrame(
        [(a, [["x", "x", None], ["z"]]) for a in "AABbCD"] + [("A", []), ("B", None), ("Q", [["x"]])],
        "asin string, categories array<array<string>>")
    found = breakdowns.category_leaders(catalog, scores, min_reviews=2, k=3)
    assert {(r.category, r.rank, r.asin, r.plain_rank) for r in found.collect()} == {
        (c, *row) for c in ("x", None) for row in ((1, "B", 3), (2, "b", 4), (3, "C", 2))}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_stay_out_of_the_reviewer_shuffle(spark, sf_mid):
    reviews = read_table(spark, sf_mid, "raw_reviews")
    lines = plan_of(serving.top_scored_reviews(reviews, scoring.reviewer_scores(reviews))).splitlines()
    scan, = [i for i, line in enumerate(lines) if "FileScan" in line and "review_text" in line]
    depth, joins = re.search("[A-Za-z]", lines[scan]).start(), []
    for line in lines[scan - 1::-1]:
        start = re.search("[A-Za-z]|$", line).start()
        if start < depth:
            depth = start
            joins += [line] if "Join" in line else []
    # They join the chosen rows, by product, author and day, and nothing else.
    assert len(joins) == 1 and "_asin" in joins[0]


def test_both_models_in_one_pass(spark, sf_mid):
    reviews = read_table(spark, sf_mid, "raw_reviews")
    plan = plan_of(scoring.scoring_model_comparison(reviews))
    assert plan.count("FileScan") == 2 and len(re.findall(r"\bExchange\b", plan)) <= 4
