"""How ratings and product averages are distributed.

All counts are aggregates with a partial (map-side) step, so a product or a
rating value holding a large share of the rows never lands whole in one task.
The only windows run over small fixed tables (nine half-star bins, five stars).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import ratings as R
from ratewise.session import checkpoint_root


def rating_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per exact overall value; null is one group and every row counts.

    Columns: overall, n.
    """
    return reviews.groupBy("overall").agg(F.count(F.lit(1)).alias("n"))


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Count and share of each non-null rating, the total and the weighted mean.

    Rows with a null rating are left out. mean = sum(overall * n) / total, the
    same on every row. Columns: overall, n, share, total, mean.
    """
    checkpoint_root(reviews.sparkSession)
    # One row per rating value, kept so the totals below do not rescan the reviews.
    counts = (reviews.where(F.col("overall").isNotNull())
              .groupBy("overall").agg(F.count(F.lit(1)).alias("n"))).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).scalar()
    weighted = counts.agg(F.sum(F.col("overall").cast("double") * F.col("n"))).scalar()
    return counts.select(
        "overall", "n",
        (F.col("n") / total).alias("share"),
        total.cast("bigint").alias("total"),
        (weighted / total).alias("mean"))


def product_averages(reviews: DataFrame) -> DataFrame:
    """Mean rating and row count of every product (null asin is one product).

    The mean covers every non-null overall value, invalid ones included, and
    is null when all are null; the count includes every row.
    Columns: asin, avg_rating, n_reviews.
    """
    return reviews.groupBy("asin").agg(
        F.avg(F.col("overall").cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_reviews"))


def _bins_table(spark) -> DataFrame:
    """The nine displayed half-star values as a column ``stars``."""
    return spark.range(9).select((F.lit(1.0) + F.col("id") * F.lit(0.5)).alias("stars"))


def half_star_distribution(averages: DataFrame, min_reviews: int = 0,
                           value: str = "avg_rating") -> DataFrame:
    """Products per displayed half-star value of their mean rating, with shares.

    Only products with n_reviews >= min_reviews count. Nine rows, stars 1.0 to
    5.0, empty bins with 0; share is null when no product is binned.
    Columns: stars, n_products, share.
    """
    binned = (averages.where(F.col("n_reviews") >= min_reviews)
              .select(R.half_star_bin(value).alias("stars"))
              .where(F.col("stars").isNotNull())
              .groupBy("stars").agg(F.count(F.lit(1)).alias("n")))
    # Nine rows: a fixed, bounded table.
    out = F.broadcast(_bins_table(averages.sparkSession)).join(binned, "stars", "left")
    out = out.withColumn("n_products", F.coalesce("n", F.lit(0)).cast("bigint"))
    everything = F.sum("n_products").over(Window.partitionBy())
    return out.select("stars", "n_products",
                      F.try_divide(F.col("n_products"), everything).alias("share"))


def share_at_or_above(distribution: DataFrame) -> DataFrame:
    """Share of products displaying at least each half-star value.

    Takes the nine rows of ``half_star_distribution``.
    Columns: stars, n_at_or_above, share.
    """
    from_top = Window.orderBy(F.col("stars").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    at_or_above = F.sum("n_products").over(from_top)
    return distribution.select(
        "stars",
        at_or_above.cast("bigint").alias("n_at_or_above"),
        F.try_divide(at_or_above, F.sum("n_products").over(everything)).alias("share"))


def half_star_comparison(product_scores: DataFrame, min_reviews: int = 0) -> DataFrame:
    """Half-star counts of plain and trust-weighted ratings side by side.

    A weighted rating of 0.0 (no trusted review) falls in no bin.
    Columns: stars, n_plain, n_weighted.
    """
    kept = product_scores.where(F.col("n_reviews") >= min_reviews)
    plain = R.half_star_bin("avg_rating")
    weighted = R.half_star_bin("weighted_rating")
    both = kept.select(F.explode(F.array(
        F.struct(plain.alias("stars"), F.lit(1).alias("p"), F.lit(0).alias("w")),
        F.struct(weighted.alias("stars"), F.lit(0).alias("p"), F.lit(1).alias("w")))).alias("b"))
    counts = (both.select("b.*").where(F.col("stars").isNotNull())
              .groupBy("stars").agg(F.sum("p").alias("np"), F.sum("w").alias("nw")))
    out = F.broadcast(_bins_table(product_scores.sparkSession)).join(counts, "stars", "left")
    return out.select("stars",
                      F.coalesce("np", F.lit(0)).cast("bigint").alias("n_plain"),
                      F.coalesce("nw", F.lit(0)).cast("bigint").alias("n_weighted"))


def _bin_of(value: Column, lo: Column, width: Column, bins: int) -> Column:
    return F.least(F.lit(bins), (F.lit(1) + F.floor((value - lo) / width)).cast("int"))


def equal_width_histogram(df: DataFrame, value: str, bins: int,
                          series: str | None = None) -> DataFrame:
    """Equal-width bins from each series' least to greatest value.

    lo and hi are the series' extremes (widened by 0.5 each way when equal),
    w = (hi - lo) / bins, and a value falls in bin min(bins, 1 + floor((v - lo) / w)).
    Every bin 1..bins appears, empty ones with 0; a series without values
    gives no rows. Columns: [series,] bin, lower, upper, n_products.

    The values are read twice (extremes, then bins), so the narrow value
    column is first kept in the session's reliable checkpoint folder rather
    than computing its upstream twice.
    """
    checkpoint_root(df.sparkSession)
    vals = df.select(*([series] if series else []), F.col(value).cast("double").alias("_v")) \
             .where(F.col("_v").isNotNull()).checkpoint(eager=True)
    keys = [series] if series else []
    stats = (vals.groupBy(*keys).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"))
             .where(F.col("_lo0").isNotNull()))
    stats = stats.select(
        *keys,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if series:
        # One row per series: a bounded table, safe to broadcast.
        binned = vals.join(F.broadcast(stats), series)
        lo, w = F.col("_lo"), F.col("_w")
    else:
        lo = stats.select("_lo").scalar()
        w = stats.select("_w").scalar()
        binned = vals
    counts = (binned.select(*keys, _bin_of(F.col("_v"), lo, w, bins).alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_n")))
    grid = stats.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_products"))


def score_change_histogram(product_scores: DataFrame, min_reviews: int = 0,
                           bins: int = 100) -> DataFrame:
    """How much trust weighting moves product ratings, in equal bins.

    change = weighted_rating - avg_rating; zero-weight products count with
    change = -avg_rating. Columns: bin, lower, upper, n_products.
    """
    kept = (product_scores.where(F.col("n_reviews") >= min_reviews)
            .select((F.col("weighted_rating") - F.col("avg_rating")).alias("change")))
    return equal_width_histogram(kept, "change", bins)


def rating_series_histogram(product_scores: DataFrame, min_reviews: int = 0,
                            bins: int = 25) -> DataFrame:
    """Plain and weighted ratings in equal bins, each over its own range.

    Zero weighted ratings are included. Columns: series, bin, lower, upper, n_products.
    """
    kept = product_scores.where(F.col("n_reviews") >= min_reviews)
    long = kept.select(F.explode(F.array(
        F.struct(F.lit("plain").alias("series"), F.col("avg_rating").alias("value")),
        F.struct(F.lit("weighted").alias("series"), F.col("weighted_rating").alias("value")),
    )).alias("s")).select("s.*")
    return equal_width_histogram(long, "value", bins, series="series")


def product_histogram_shares(product_scores: DataFrame) -> DataFrame:
    """Each product's plain and weighted histograms as shares, star 5 down to 1.

    A histogram with zero total gives null shares for all five stars.
    Columns: asin, star, plain_share, weighted_share.
    """
    parts = [F.struct(F.lit(s).alias("star"),
                      F.try_divide(F.col(f"c{s}"), F.col("n_reviews")).alias("plain_share"),
                      F.try_divide(F.col(f"w{s}"), F.col("total_weight")).alias("weighted_share"))
             for s in (5, 4, 3, 2, 1)]
    return (product_scores.select("asin", F.explode(F.array(*parts)).alias("s"))
            .select("asin", "s.star",
                    F.col("s.plain_share").cast("double").alias("plain_share"),
                    F.col("s.weighted_share").cast("double").alias("weighted_share")))


def reviewer_histogram_shares(histograms: DataFrame) -> DataFrame:
    """Each reviewer's histogram as shares, star 5 down to 1.

    Columns: reviewer_id, star, share.
    """
    parts = [F.struct(F.lit(s).alias("star"),
                      F.try_divide(F.col(f"c{s}"), F.col("n_reviews")).alias("share"))
             for s in (5, 4, 3, 2, 1)]
    return (histograms.select("reviewer_id", F.explode(F.array(*parts)).alias("s"))
            .select("reviewer_id", "s.star", F.col("s.share").cast("double").alias("share")))


def reviewer_weight_distribution(reviewer_scores: DataFrame) -> DataFrame:
    """How many reviewers, and how many of their reviews, carry each weight.

    One row per weight unit 0..100 (a score of exactly 1 gives 100), empty
    units with 0; share_of_reviews is the units' part of all valid-star
    reviews. Shows how much of the data trust weighting sets aside (unit 0).
    Columns: units, n_reviewers, n_reviews, share_of_reviews.
    """
    counts = reviewer_scores.groupBy("units").agg(F.count(F.lit(1)).alias("_r"),
                                                  F.sum("n_reviews").alias("_n"))
    grid = reviewer_scores.sparkSession.range(0, 101).select(F.col("id").alias("units"))
    # 101 rows: a bounded table.
    out = F.broadcast(grid).join(counts, "units", "left")
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return out.select("units", F.coalesce("_r", F.lit(0)).cast("bigint").alias("n_reviewers"),
                      n.alias("n_reviews"),
                      F.try_divide(n, F.sum(n).over(Window.partitionBy())).cast("double")
                       .alias("share_of_reviews"))
