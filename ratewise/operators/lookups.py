"""Answering the review browser's request log against the serving tables.

Each lookup is a join of the whole request log with a serving table, so one
job answers any number of requests; a miss yields no row. The heavily
requested product only repeats one key on the request side, which adaptive
execution splits when it grows large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import ratings as R


def product_key() -> Column:
    """The product a request names: search terms lose surrounding white space."""
    return F.when(F.col("route") == "search", R.strip_space(F.col("asin"))) \
            .when(F.col("route") == "product", F.col("asin"))


def lookup_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Product searches and product-page requests that find a product.

    Matching is exact and case-sensitive; empty and null keys miss.
    Columns: request_id, asin, title, avg_rating, weighted_rating.
    """
    req = (requests.where(F.col("route").isin("search", "product"))
           .select("request_id", product_key().alias("asin"))
           .where(F.col("asin").isNotNull() & (F.col("asin") != "")))
    found = products.select("asin", "title", "avg_rating", "weighted_rating")
    return req.join(found, "asin", "inner").select(
        "request_id", "asin", "title", "avg_rating", "weighted_rating")


def lookup_reviewers(requests: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviewer-page requests that find a reviewer (exact id; null misses).

    Columns: request_id, reviewer_id, reviewer_name, score, histogram.
    """
    req = requests.where(F.col("route") == "reviewer").select("request_id", "reviewer_id")
    found = reviewers.where(F.col("reviewer_id").isNotNull()).select(
        "reviewer_id", "reviewer_name", "score", "histogram")
    return req.join(found, "reviewer_id", "inner").select(
        "request_id", "reviewer_id", "reviewer_name", "score", "histogram")


def lookup_reviews(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Single-review requests: the first review of the (reviewer, product) pair.

    First means first in recency order. Columns: request_id, reviewer_id,
    asin, overall, summary, review_text, reviewer_score.
    """
    req = (requests.where(F.col("route") == "review")
           .select("request_id", "reviewer_id", "asin")
           .where(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull()))
    wanted = req.select("reviewer_id", "asin").distinct()
    candidates = serving.join(wanted, ["reviewer_id", "asin"], "left_semi")
    order = R.recency_order(serving.columns)
    rank = F.row_number().over(Window.partitionBy("reviewer_id", "asin").orderBy(*order))
    first = candidates.withColumn("_rank", rank).where(F.col("_rank") == 1).select(
        "reviewer_id", "asin", "overall", "summary", "review_text", "reviewer_score")
    return req.join(first, ["reviewer_id", "asin"], "inner").select(
        "request_id", "reviewer_id", "asin", "overall", "summary", "review_text",
        "reviewer_score")


def resolve_lookup_requests(requests: DataFrame, products: DataFrame, reviewers: DataFrame,
                            serving: DataFrame) -> DataFrame:
    """Whether each logged request would find its page.

    Columns: request_id, route, found.
    """
    req = requests.select(
        "request_id", "route",
        product_key().alias("_pk"),
        F.when(F.col("route") == "reviewer", F.col("reviewer_id")).alias("_rk"),
        F.when(F.col("route") == "review", F.col("reviewer_id")).alias("_vr"),
        F.when(F.col("route") == "review", F.col("asin")).alias("_va"))
    pk = products.select(F.col("asin").alias("_pk"), F.lit(True).alias("_pf"))
    rk = reviewers.where(F.col("reviewer_id").isNotNull()).select(
        F.col("reviewer_id").alias("_rk"), F.lit(True).alias("_rf"))
    vk = (serving.where(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull())
          .select(F.col("reviewer_id").alias("_vr"), F.col("asin").alias("_va")).distinct()
          .withColumn("_vf", F.lit(True)))
    # Every request meets only the table of its route, and none joins on a null key.
    is_pair = F.col("_vr").isNotNull() & F.col("_va").isNotNull()
    parts = [(F.col("_pk").isNotNull(), pk, ["_pk"], "_pf"), (F.col("_rk").isNotNull(), rk, ["_rk"], "_rf"),
             (is_pair, vk, ["_vr", "_va"], "_vf")]
    out = req.where(F.col("_pk").isNull() & F.col("_rk").isNull() & ~is_pair).select(
        "request_id", "route", F.lit(False).alias("found"))
    for own, table, keys, found in parts:
        out = out.unionByName(req.where(own).join(table, keys, "left").select(
            "request_id", "route", F.coalesce(F.col(found), F.lit(False)).alias("found")))
    return out
