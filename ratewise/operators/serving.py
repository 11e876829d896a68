"""Serving tables for product and reviewer pages, and the page assemblies.

Every "top k per key" here is ``row_number() <= k`` over a window partitioned
by the key. Spark plans that filter as a group limit below the shuffle
(WindowGroupLimit), so each map task keeps at most k rows per key before
anything moves; a product holding a tenth of all reviews never ships them all.

Recency order, used to list a reviewer's reviews and to break score ties:
unix_review_time descending, then reviewer_id, asin, summary and review_text
ascending, nulls last. Rows still tied are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import ratings as R
from ratewise.operators.breakdowns import first_rank_per_category, primary_path
from ratewise.sources.reviews import SPLIT_COLUMNS, split_helpful_votes

SERVING_REVIEW_COLUMNS = [*SPLIT_COLUMNS, "reviewer_score"]
TOP_COLUMNS = ["asin", "rank", "reviewer_id", "reviewer_name", "overall", "summary", "review_text",
               "reviewer_score", "unix_review_time"]


def _split(reviews: DataFrame) -> DataFrame:
    return split_helpful_votes(reviews) if "helpful" in reviews.columns else reviews


def serving_reviews(reviews: DataFrame, reviewer_scores: DataFrame) -> DataFrame:
    """Every review whose author has a trust score, carrying that score.

    Authors match exactly, null to null; reviews of authors without a
    valid-star review drop out; repeated rows stay. Columns: the review
    fields with the vote pair split, then reviewer_score.
    """
    scores = reviewer_scores.select(F.col("reviewer_id").alias("_rid"),
                                    F.col("score").alias("reviewer_score"))
    r = _split(reviews).select(*SPLIT_COLUMNS)
    joined = r.join(scores, r["reviewer_id"].eqNullSafe(scores["_rid"]), "inner")
    return joined.select(*SERVING_REVIEW_COLUMNS)


def latest_names(reviews: DataFrame) -> DataFrame:
    """Each reviewer's display name: the non-null name of the latest review.

    Ties on time go to the greatest name. Columns: reviewer_id, reviewer_name.
    """
    latest = F.max(F.when(F.col("reviewer_name").isNotNull(),
                          F.struct("unix_review_time", "reviewer_name")))
    return (reviews.groupBy("reviewer_id").agg(latest.alias("_latest"))
            .select("reviewer_id", F.col("_latest.reviewer_name").alias("reviewer_name")))


def serving_reviewers(reviews: DataFrame, reviewer_scores: DataFrame) -> DataFrame:
    """One row per scored reviewer with display name, star histogram and score.

    Columns: reviewer_id, reviewer_name, histogram (map<int,bigint>), score.
    """
    names = latest_names(reviews).withColumnRenamed("reviewer_id", "_rid")
    joined = reviewer_scores.join(names, reviewer_scores["reviewer_id"].eqNullSafe(names["_rid"]),
                                  "left")
    return joined.select("reviewer_id", "reviewer_name",
                         R.histogram_map("c").alias("histogram"), "score")


def catalog_fields(catalog: DataFrame) -> DataFrame:
    """One normalised catalog row per asin: title, sales_rank map, brand, first path."""
    sr = catalog["sales_rank"]
    if not str(catalog.schema["sales_rank"].dataType).startswith("Map"):
        sr = first_rank_per_category(sr)
    dtype = catalog.schema["categories"].dataType
    nested = hasattr(dtype, "elementType") and hasattr(dtype.elementType, "elementType")
    path = primary_path("categories") if nested else F.col("categories")
    rows = catalog.select("asin", F.struct(
        F.col("title"), sr.alias("sales_rank"), F.col("brand"),
        F.coalesce(path, F.array().cast("array<string>")).alias("categories")).alias("f"))
    # A product listed more than once: one of its rows, chosen by content so
    # that a rebuild picks the same one.
    pick = F.xxhash64(F.col("f.title"), F.col("f.brand"), F.to_json(F.col("f.sales_rank")),
                      F.col("f.categories"))
    return (rows.where(F.col("asin").isNotNull())
            .groupBy("asin").agg(F.max_by("f", pick).alias("f"))
            .select("asin", "f.*"))


def serving_products(catalog: DataFrame, product_scores: DataFrame) -> DataFrame:
    """Products present in both the catalog and the scores, with catalog fields.

    Columns: asin, title, sales_rank, brand, categories (first path, [] when
    none), avg_rating, histogram, weighted_rating, weighted_histogram.
    """
    fields = catalog_fields(catalog)
    scores = product_scores.select("asin", "avg_rating", "weighted_rating",
                                   R.histogram_map("c").alias("histogram"),
                                   R.histogram_map("w").alias("weighted_histogram"))
    return fields.join(scores, "asin", "inner").select(
        "asin", "title", "sales_rank", "brand", "categories", "avg_rating", "histogram",
        "weighted_rating", "weighted_histogram")


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key in ``order``, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k) \
             .withColumn("rank", F.col("rank").cast("int"))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One survivor per key: the first row in ``order`` (the effect of loading by upsert)."""
    return first_per_key(df, keys, order, 1).drop("rank")


def trust_order(columns: list[str] | None = None) -> list[Column]:
    """Author trust descending, then recency order."""
    return [F.col("reviewer_score").desc_nulls_last(), *R.recency_order(columns)]


def serving_reviews_collapsed(serving: DataFrame) -> DataFrame:
    """The original review store keyed by (asin, 32-bit author score).

    Reviews of one product by equally scored authors overwrite each other; the
    survivor is the first in recency order. Columns as serving_reviews.
    """
    keyed = serving.withColumn("_score32", F.col("reviewer_score").cast("float"))
    first = latest_per_key(keyed, ["asin", "_score32"], R.recency_order(keyed.columns))
    return first.select(*SERVING_REVIEW_COLUMNS)


def top_reviews_per_product(serving: DataFrame, k: int = 10) -> DataFrame:
    """Each product's reviews by its most trusted authors, ranks 1..k.

    Columns: asin, rank, reviewer_id, reviewer_name, overall, summary,
    review_text, reviewer_score, unix_review_time.
    """
    top = first_per_key(serving, ["asin"], trust_order(serving.columns), k)
    return top.select(*TOP_COLUMNS)


def best_by_trust(reviews: DataFrame, reviewer_scores: DataFrame, k: int,
                  ties: list[Column]) -> DataFrame:
    """Each product's first ``k`` reviews by author trust, with ``reviewer_score`` and ``rank``.

    ``ties`` orders reviews of equal trust: unix_review_time descending and reviewer_id
    ascending, nulls last, then anything. Narrow rows meet the reviewers' scores and are
    ranked by these three. Only then the other columns are fetched, for the authors
    and days that can be among the first ``k``, and rows tied so far are told apart.
    Reviews of authors without a score take no part.
    """
    scores = reviewer_scores.select(F.col("reviewer_id").alias("_rid"), F.col("score").alias("reviewer_score"))
    narrow = reviews.select("asin", "reviewer_id", "unix_review_time")
    scored = narrow.join(scores, narrow["reviewer_id"].eqNullSafe(scores["_rid"]))
    order = [F.col("reviewer_score").desc_nulls_last(), F.col("unix_review_time").desc_nulls_last(),
             F.col("reviewer_id").asc_nulls_last()]
    place = F.rank().over(Window.partitionBy("asin").orderBy(*order))
    wanted = scored.withColumn("_place", place).where(F.col("_place") <= k).select(
        F.col("asin").alias("_asin"), "_rid", F.col("unix_review_time").alias("_time"),
        "reviewer_score").distinct()
    full = reviews.join(wanted, reviews["asin"].eqNullSafe(wanted["_asin"])
                        & reviews["reviewer_id"].eqNullSafe(wanted["_rid"])
                        & reviews["unix_review_time"].eqNullSafe(wanted["_time"]))
    return first_per_key(full.drop("_asin", "_rid", "_time"), ["asin"], [order[0], *ties], k)


def top_scored_reviews(reviews: DataFrame, reviewer_scores: DataFrame, k: int = 10) -> DataFrame:
    """``top_reviews_per_product`` from reviews that carry no score yet."""
    rows = _split(reviews).select(*SPLIT_COLUMNS)
    return best_by_trust(rows, reviewer_scores, k, R.recency_order(rows.columns)).select(*TOP_COLUMNS)


def product_profiles(products: DataFrame, serving: DataFrame, k: int = 10) -> DataFrame:
    """Every product page: display title, both ratings and its top k reviews.

    A null or empty title reads 'Product'; a product without reviews gives one
    row with null rank. Columns: asin, display_title, avg_rating,
    weighted_rating, rank, reviewer_id, reviewer_name, summary, review_text, overall.
    """
    return product_pages(products, top_reviews_per_product(serving, k))


def product_pages(products: DataFrame, top: DataFrame) -> DataFrame:
    """Every product page, from products and their top reviews; columns as ``product_profiles``."""
    top = top.where(F.col("asin").isNotNull())
    title = F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("Product")) \
             .otherwise(F.col("title"))
    pages = products.select("asin", title.alias("display_title"), "avg_rating", "weighted_rating")
    return pages.join(top.drop("reviewer_score", "unix_review_time"), "asin", "left").select(
        "asin", "display_title", "avg_rating", "weighted_rating", "rank", "reviewer_id",
        "reviewer_name", "summary", "review_text", "overall")


def reviewer_profiles(reviewers: DataFrame, serving: DataFrame, k: int = 10) -> DataFrame:
    """Every reviewer page: name, score, histogram and the k most recent reviews.

    A reviewer without reviews gives one row with null rank. Columns:
    reviewer_id, reviewer_name, score, histogram, rank, asin, summary,
    review_text, overall.
    """
    recent = first_per_key(serving, ["reviewer_id"], R.recency_order(serving.columns), k).select(
        F.col("reviewer_id").alias("_rid"), "rank", "asin", "summary", "review_text", "overall")
    joined = reviewers.join(recent, reviewers["reviewer_id"].eqNullSafe(recent["_rid"]), "left")
    return joined.select("reviewer_id", "reviewer_name", "score", "histogram", "rank", "asin",
                         "summary", "review_text", "overall")


def _numbered(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    # At most k rows reach the window.
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_reviews(serving: DataFrame, asin: str, k: int = 10) -> DataFrame:
    """One product's reviews by descending author trust, ranks 1..min(k, n).

    Columns: rank, reviewer_id, reviewer_name, overall, summary, review_text,
    reviewer_score.
    """
    rows = serving.where(F.col("asin") == F.lit(asin))
    return _numbered(rows, trust_order(serving.columns), k).select(
        "rank", "reviewer_id", "reviewer_name", "overall", "summary", "review_text",
        "reviewer_score")


def reviews_by_reviewer(serving: DataFrame, reviewer_id: str, k: int = 10) -> DataFrame:
    """Up to k reviews by one reviewer, most recent first.

    Columns: rank, asin, overall, summary, review_text, unix_review_time,
    reviewer_score.
    """
    rows = serving.where(F.col("reviewer_id") == F.lit(reviewer_id))
    return _numbered(rows, R.recency_order(serving.columns), k).select(
        "rank", "asin", "overall", "summary", "review_text", "unix_review_time", "reviewer_score")
