"""Studies of what trust weighting does: habits, forecasts and highlighted reviews.

All three work on narrow rows (reviewer, product, star, time). Review texts are read
only to settle ties between highlighted reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import ratings as R
from ratewise.operators.scoring import product_scores, reviewer_scores, star_rows
from ratewise.operators.serving import best_by_trust, first_per_key

# 2013-01-01 UTC.
CUTOFF = 1356998400


def _fixed_rows(like: DataFrame, name: str, values: tuple) -> DataFrame:
    """One row for each of a few values, to be joined with results that may lack some."""
    kind = "int" if isinstance(values[0], int) else "string"
    return like.sparkSession.createDataFrame([(v,) for v in values], f"{name} {kind}")


def reviewer_habits(reviews: DataFrame) -> DataFrame:
    """The mean star of each product's reviewers on all other products.

    A reviewer's stars are summed per product and over all products, and the habit is the
    difference of both, so reviews never meet reviews. Columns: reviewer_id, asin, habit (null for
    reviewers of a single product).
    """
    own = star_rows(reviews).groupBy("reviewer_id", "asin").agg(
        F.sum("star").alias("stars"), F.count("*").alias("n"))
    total = own.groupBy("reviewer_id").agg(F.sum("stars").alias("all_stars"), F.sum("n").alias("all_n")) \
               .withColumnRenamed("reviewer_id", "_rid")
    return own.join(total, own["reviewer_id"].eqNullSafe(total["_rid"])).select(
        "reviewer_id", "asin",
        F.try_divide(F.col("all_stars") - F.col("stars"), F.col("all_n") - F.col("n")).alias("habit"))


def habitual_rater_check(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Whether products whose rating falls under trust weighting have reviewers who rate high anyway.

    A product's habit is the mean of its reviewers' habits. Columns: direction ('fell',
    'same', 'rose'), n_products, avg_inflation, avg_habit.
    """
    habits = reviewer_habits(reviews).groupBy("asin").agg(F.avg("habit").alias("habit")) \
        .withColumnRenamed("asin", "_asin")
    scores = product_scores(reviews).where((F.col("n_reviews") >= min_reviews) & (F.col("total_weight") > 0))
    inflation = F.col("avg_rating") - F.col("weighted_rating")
    direction = F.when(inflation > 0, "fell").when(inflation < 0, "rose").otherwise("same")
    found = (scores.join(habits, scores["asin"].eqNullSafe(habits["_asin"]), "left")
             .groupBy(direction.alias("direction")).agg(
                 F.count("*").alias("n_products"), F.avg(inflation).alias("avg_inflation"),
                 F.avg("habit").alias("avg_habit")))
    return _fixed_rows(reviews, "direction", ("fell", "same", "rose")).join(found, "direction", "left").select(
        "direction", F.coalesce("n_products", F.lit(0)).alias("n_products"), "avg_inflation", "avg_habit")


def rating_forecast_test(reviews: DataFrame, cutoff: int = CUTOFF, min_reviews: int = 5) -> DataFrame:
    """How well plain and weighted ratings before ``cutoff`` foresee the reviews after it.

    Reviewers' trust also comes from past reviews alone. Columns: rating ('plain', 'weighted'),
    n_products, mean_error (rating minus later mean star), mean_absolute_error.
    """
    past = product_scores(reviews.where(F.col("unix_review_time") < cutoff)).where(
        (F.col("n_reviews") >= min_reviews) & (F.col("total_weight") > 0))
    later = star_rows(reviews.where(F.col("unix_review_time") >= cutoff)).groupBy(
        F.col("asin").alias("_asin")).agg(F.avg("star").alias("later"))
    pairs = past.join(later, past["asin"].eqNullSafe(later["_asin"]))
    both = pairs.select("later", F.explode(F.create_map(
        F.lit("plain"), "avg_rating", F.lit("weighted"), "weighted_rating")).alias("rating", "value"))
    error = F.col("value") - F.col("later")
    found = both.groupBy("rating").agg(F.count("*").alias("n_products"), F.avg(error).alias("mean_error"),
                                       F.avg(F.abs(error)).alias("mean_absolute_error"))
    return _fixed_rows(reviews, "rating", ("plain", "weighted")).join(found, "rating", "left").select(
        "rating", F.coalesce("n_products", F.lit(0)).alias("n_products"), "mean_error", "mean_absolute_error")


def _ties() -> list[Column]:
    return [F.col("unix_review_time").desc_nulls_last(),
            *(F.col(c).asc_nulls_last() for c in ("reviewer_id", "summary", "review_text", "star"))]


def highlight_choice_comparison(reviews: DataFrame, k: int = 8) -> DataFrame:
    """Stars of all reviews, of those highlighted by votes and of those highlighted by author trust.

    Each product highlights ``k`` reviews either way. Columns: star, total, by_votes,
    by_trust, and the share of each count in its sum over all stars.
    """
    rows = reviews.withColumn("star", R.star("overall")).where("star IS NOT NULL").select(
        "asin", "star", "reviewer_id", "unix_review_time", "summary", "review_text",
        F.coalesce(F.get("helpful", F.lit(0)), F.lit(0)).alias("votes"))
    by_votes = first_per_key(rows, ["asin"], [F.col("votes").desc(), *_ties()], k)
    by_trust = best_by_trust(rows, reviewer_scores(reviews), k, _ties())
    counts = _fixed_rows(reviews, "star", R.STARS)
    for name, chosen in (("total", rows), ("by_votes", by_votes), ("by_trust", by_trust)):
        counts = counts.join(chosen.groupBy("star").agg(F.count("*").alias(name)), "star", "left")
    # Five rows.
    sums = counts.fillna(0).groupBy().agg(
        F.collect_list(F.struct("star", "total", "by_votes", "by_trust")).alias("all"),
        *[F.sum(c).alias(f"{c}_sum") for c in ("total", "by_votes", "by_trust")])
    return sums.select(F.inline("all"), *[f"{c}_sum" for c in ("total", "by_votes", "by_trust")]).select(
        "star", "total", "by_votes", "by_trust",
        *[F.try_divide(F.col(c).cast("double"), F.col(f"{c}_sum")).alias(f"{c}_share")
          for c in ("total", "by_votes", "by_trust")])
