"""Physical plan checks: pruned scans, JVM-only expressions, limits below shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from ratewise.plans import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_reads_three_columns(spark, sf_mid):
    plan = plan_of(jobs.product_scores(spark, sf_mid))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<reviewer_id:string,asin:string,overall:float>" in scans
    allowed = {"reviewer_id:string", "asin:string", "overall:float"}
    for s in scans:
        fields = s.removeprefix("ReadSchema: struct<").removesuffix(">").split(",")
        assert set(fields) <= allowed, s


@pytest.mark.parametrize("name", [
    "product_scores", "reviewer_scores", "product_averages", "half_star_comparison",
    "serving_reviews", "serving_products", "top_reviews_per_product", "lookup_products",
    "resolve_lookup_requests", "review_quality_report", "read_reviews",
    "reviewer_profiles", "attach_product_scores",
])
def test_no_python_evaluation(spark, sf_mid, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_mid))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_literal_and_page_parsers_are_arrow_batched(spark, sf_mid):
    for name in ("read_literal_records", "extract_page_highlights", "extract_page_totals",
                 "page_highlight_bias"):
        plan = plan_of(getattr(jobs, name)(spark, sf_mid))
        assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_pages_are_parsed_once(spark, sf_mid):
    plan = jobs.pages_src.page_histograms(jobs._pages(spark, sf_mid))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("ArrowEvalPython") == 1


def test_top_k_limits_before_the_shuffle(spark, sf_mid):
    plan = plan_of(jobs.top_reviews_per_product(spark, sf_mid))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_breakdown_windows_are_bounded(spark, sf_mid):
    plan = plan_of(jobs.brand_extremes(spark, sf_mid))
    assert "TakeOrderedAndProject" in plan
