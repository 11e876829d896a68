"""Reviewer trust scores and trust-weighted product ratings.

Plan shape of ``product_scores`` (one lazy plan, all JVM-side):

    reviews (reviewer_id, asin, overall)  -- three columns reach the scan
      -> star = floor(overall) in 1..5
      -> partial + final aggregate by reviewer_id    (five conditional counts)
      -> trust score and weight units per reviewer   (projection)
      -> join back to the star rows on reviewer_id   (null-safe; AQE splits a
                                                      prolific reviewer's rows)
      -> partial + final aggregate by asin           (ten conditional sums)

A null reviewer_id is one reviewer and a null asin one product, as in the
original RDD jobs, where None is an ordinary key. Repeated rows all count.
Rows without a valid star (null, 0.0, 6.0) are left out of histograms, scores
and product ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import ratings as R
from ratewise.functions import trust as T


def star_rows(reviews: DataFrame) -> DataFrame:
    """(reviewer_id, asin, star) for every review with a valid star."""
    return (reviews
            .select("reviewer_id", "asin", R.star("overall").alias("star"))
            .where(F.col("star").isNotNull()))


def reviewer_histograms(reviews: DataFrame) -> DataFrame:
    """Per reviewer: c1..c5 (rows per star, zeros kept) and n_reviews.

    Ratings 4.9, 0, 6 and null give one four-star review.
    Columns: reviewer_id, c1, c2, c3, c4, c5, n_reviews.
    """
    hist = star_rows(reviews).groupBy("reviewer_id").agg(*R.star_counts("star", "c"))
    return hist.withColumn("n_reviews", R.total_of("c"))


def _with_score(hist: DataFrame, model: str) -> DataFrame:
    scored = hist.withColumn("score", T.trust_score(model, "c", "n_reviews"))
    return scored.select("reviewer_id", "score", T.weight_units("score").alias("units"),
                         "c1", "c2", "c3", "c4", "c5", "n_reviews")


def normal_balance(reviews: DataFrame) -> DataFrame:
    """Per reviewer: overlap of the star history with the bell-shaped ideal.

    Columns: reviewer_id, n_reviews, balance.
    """
    return reviewer_histograms(reviews).select(
        "reviewer_id", "n_reviews", T.normal_balance("c").alias("balance"))


def uniform_balance(reviews: DataFrame) -> DataFrame:
    """Per reviewer: overlap of the star history with the flat ideal.

    Columns: reviewer_id, n_reviews, balance.
    """
    return reviewer_histograms(reviews).select(
        "reviewer_id", "n_reviews", T.uniform_balance("c").alias("balance"))


def activity_weight(reviews: DataFrame, stepped: bool = True) -> DataFrame:
    """Per reviewer: logistic weight of the review count.

    ``stepped=True`` is the staircase the scoring model uses; ``False`` the
    smooth sigmoid. Columns: reviewer_id, n_reviews, activity.
    """
    return reviewer_histograms(reviews).select(
        "reviewer_id", "n_reviews", T.activity("n_reviews", stepped).alias("activity"))


def reviewer_scores(reviews: DataFrame, model: str = "normal") -> DataFrame:
    """Trust score of every reviewer with at least one valid-star review.

    ``model`` is "normal" (balance against the bell-shaped ideal times stepped
    activity, the model all jobs use), "uniform" or "smooth".
    Columns: reviewer_id, score, units, c1..c5, n_reviews.
    """
    return _with_score(reviewer_histograms(reviews), model)


def reviewer_scores_uniform(reviews: DataFrame) -> DataFrame:
    """The alternative trust score: uniform balance times stepped activity."""
    return reviewer_scores(reviews, "uniform")


def _units_table(scores: DataFrame) -> DataFrame:
    """(reviewer_id, units) from a score table, deriving units from score if absent."""
    if "units" in scores.columns:
        return scores.select("reviewer_id", F.col("units").cast("bigint").alias("units"))
    return scores.select("reviewer_id", T.weight_units("score").alias("units"))


def attach_reviewer_scores(reviews: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Every review with its author's trust score and weight units.

    Reviewers match exactly, null to null. An author without a score (no
    valid-star review) gives a null score and 0 units.
    Columns: reviewer_id, asin, overall, star, reviewer_score, units.
    """
    if scores is None:
        scores = reviewer_scores(reviews)
    s = scores.select(F.col("reviewer_id").alias("_rid"), F.col("score").alias("reviewer_score"),
                      F.col("units").alias("_units"))
    r = reviews.select("reviewer_id", "asin", "overall", R.star("overall").alias("star"))
    joined = r.join(s, r["reviewer_id"].eqNullSafe(s["_rid"]), "left")
    return joined.select("reviewer_id", "asin", "overall", "star", "reviewer_score",
                         F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"))


def product_histograms(reviews: DataFrame, scores: DataFrame | None = None,
                       model: str = "normal") -> DataFrame:
    """Per product: reviews per star (c1..c5) and authors' weight units per star (w1..w5).

    ``scores`` is any (reviewer_id, score[, units]) table; by default the
    reviewer scores of ``model`` over the same reviews. Authors missing from
    it weigh 0. Columns: asin, c1..c5, w1..w5, n_reviews, total_weight.
    """
    rows = star_rows(reviews)
    if scores is None:
        scores = _with_score(
            rows.groupBy("reviewer_id").agg(*R.star_counts("star", "c"))
                .withColumn("n_reviews", R.total_of("c")),
            model)
    units = _units_table(scores).withColumnRenamed("reviewer_id", "_rid")
    weighted = rows.join(units, rows["reviewer_id"].eqNullSafe(units["_rid"]), "left")
    weighted = weighted.withColumn("units", F.coalesce("units", F.lit(0)))
    hist = weighted.groupBy("asin").agg(*R.star_counts("star", "c"),
                                        *R.star_sums("star", "units", "w"))
    return hist.withColumns({"n_reviews": R.total_of("c"), "total_weight": R.total_of("w")})


def ratings_from_histograms(hist: DataFrame) -> DataFrame:
    """Plain and weighted mean stars from c1..c5 and w1..w5.

    avg_rating = sum(s * c_s) / n_reviews; weighted_rating = sum(s * w_s) /
    total_weight, and 0.0 when total_weight is 0 (no trusted review).
    """
    return hist.select(
        "asin",
        (R.star_sum("c").cast("double") / F.col("n_reviews").cast("double")).alias("avg_rating"),
        F.coalesce(F.try_divide(R.star_sum("w").cast("double"), F.col("total_weight").cast("double")),
                   F.lit(0.0)).alias("weighted_rating"),
        "c1", "c2", "c3", "c4", "c5", "w1", "w2", "w3", "w4", "w5",
        "n_reviews", "total_weight")


def product_scores(reviews: DataFrame, scores: DataFrame | None = None,
                   model: str = "normal") -> DataFrame:
    """Every product's plain mean rating beside its trust-weighted rating.

    Each valid-star review weighs floor(score * 100) of its author. Columns:
    asin, avg_rating, weighted_rating, c1..c5, w1..w5, n_reviews, total_weight.
    """
    return ratings_from_histograms(product_histograms(reviews, scores, model))


def product_scores_uniform(reviews: DataFrame) -> DataFrame:
    """Product ratings weighted by the uniform-balance trust score."""
    return product_scores(reviews, model="uniform")


def product_scores_smooth(reviews: DataFrame) -> DataFrame:
    """Product ratings weighted by trust scores with the smooth activity curve."""
    return product_scores(reviews, model="smooth")


def scoring_model_comparison(reviews: DataFrame) -> DataFrame:
    """Each product's weighted rating under the normal and the uniform model.

    Reviewers are scored by both models at once, so reviews meet them only once.
    Columns: asin, avg_rating, n_reviews, normal_rating, uniform_rating,
    difference (uniform - normal).
    """
    models = ("normal", "uniform")
    rows = star_rows(reviews)
    units = reviewer_histograms(reviews).select(
        F.col("reviewer_id").alias("_rid"),
        *[T.weight_units(T.trust_score(m, "c", "n_reviews")).alias(m) for m in models])
    star = F.col("star").cast("bigint")
    sums = rows.join(units, rows["reviewer_id"].eqNullSafe(units["_rid"])).groupBy("asin").agg(
        F.sum(star).alias("stars"), F.count("*").alias("n_reviews"),
        *[F.sum(m).alias(m) for m in models], *[F.sum(star * F.col(m)).alias(f"{m}_stars") for m in models])
    rating = {m: F.coalesce(F.try_divide(F.col(f"{m}_stars").cast("double"), F.col(m).cast("double")),
                            F.lit(0.0)) for m in models}
    return sums.select(
        "asin", (F.col("stars").cast("double") / F.col("n_reviews")).alias("avg_rating"), "n_reviews",
        *[rating[m].alias(f"{m}_rating") for m in models],
        (rating["uniform"] - rating["normal"]).alias("difference"))
