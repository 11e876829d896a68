"""How far trust weighting moves each product's rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.ordering import with_position
from ratewise.operators.scoring import star_rows


def score_shift(product_scores: DataFrame) -> DataFrame:
    """Both sign conventions of the rating shift.

    inflation = avg_rating - weighted_rating (the breakdowns' sign) and
    change = weighted_rating - avg_rating (the histogram's sign). A zero-weight
    product has inflation equal to its whole avg_rating.
    Columns: asin, avg_rating, weighted_rating, inflation, change, n_reviews.
    """
    return product_scores.select(
        "asin", "avg_rating", "weighted_rating",
        (F.col("avg_rating") - F.col("weighted_rating")).alias("inflation"),
        (F.col("weighted_rating") - F.col("avg_rating")).alias("change"),
        "n_reviews")


def products_with_min_reviews(product_scores: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Products with at least ``min_reviews`` valid-star reviews (inclusive).

    Columns: asin, avg_rating, weighted_rating, n_reviews, total_weight.
    """
    return (product_scores.where(F.col("n_reviews") >= min_reviews)
            .select("asin", "avg_rating", "weighted_rating", "n_reviews", "total_weight"))


def largest_rating_drops(product_scores: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Products with enough reviews ranked by how far weighting lowers them.

    rank 1, 2, ... by inflation descending, ties by asin ascending with null
    last. Columns: rank, asin, avg_rating, weighted_rating, inflation,
    n_reviews, total_weight.
    """
    kept = products_with_min_reviews(product_scores, min_reviews).withColumn(
        "inflation", F.col("avg_rating") - F.col("weighted_rating"))
    ranked = with_position(kept, [F.col("inflation").desc(), F.col("asin").asc_nulls_last()],
                           name="rank")
    return ranked.select("rank", "asin", "avg_rating", "weighted_rating", "inflation",
                         "n_reviews", "total_weight")


def zero_weight_products(reviews: DataFrame, product_scores: DataFrame) -> DataFrame:
    """Products whose weighted rating is 0 because no reviewer carries weight.

    n_reviewers counts the distinct reviewer ids among the product's
    valid-star rows, null counting as one reviewer.
    Columns: asin, avg_rating, n_reviews, n_reviewers.
    """
    zero = product_scores.where(F.col("total_weight") == 0).select("asin", "avg_rating", "n_reviews")
    rows = star_rows(reviews).select("asin", "reviewer_id")
    # Only rows of zero-weight products go on to the distinct count.
    keys = zero.select(F.col("asin").alias("_zasin"))
    rows = rows.join(keys, rows["asin"].eqNullSafe(keys["_zasin"]), "left_semi")
    pairs = rows.distinct()
    reviewers = pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviewers"))
    reviewers = reviewers.withColumnRenamed("asin", "_asin")
    joined = zero.join(reviewers, zero["asin"].eqNullSafe(reviewers["_asin"]), "left")
    return joined.select("asin", "avg_rating", "n_reviews",
                         F.coalesce("n_reviewers", F.lit(0)).cast("bigint").alias("n_reviewers"))
