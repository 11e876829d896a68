"""The highlight study: do the reviews a shop highlights represent all reviews?

A random sample of products is crawled; each crawl item holds the product's
review histogram and the histogram of its highlighted reviews. Summing both
over the sample and comparing star shares shows the bias. Sums are one global
aggregate (partial per task), so the five result rows never gather the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions import ratings as R


def _counts_map(entries: Column) -> Column:
    """map<int,bigint> of stars 1..5 from a list of (star, count); absent stars 0."""
    parts = []
    for s in R.STARS:
        hit = F.get(F.filter(entries, lambda x: F.trim(x["star"]) == str(s)), 0)["count"]
        parts += [F.lit(s), F.coalesce(hit, F.lit(0.0)).cast("bigint")]
    return F.when(entries.isNotNull(), F.create_map(*parts))


def read_crawl(crawl_items: DataFrame) -> DataFrame:
    """Crawl items with clean product codes and five-star integer histograms.

    A null list gives a null map. Columns: asin, total, highlighted.
    """
    return crawl_items.select(R.strip_space("asin").alias("asin"),
                              _counts_map(F.col("total")).alias("total"),
                              _counts_map(F.col("helpful")).alias("highlighted"))


def _star_rows(sums: DataFrame) -> DataFrame:
    """Five rows (star, total, highlighted, shares) from one row of ten sums."""
    all_t = sum((F.col(f"t{s}") for s in R.STARS[1:]), F.col("t1"))
    all_h = sum((F.col(f"h{s}") for s in R.STARS[1:]), F.col("h1"))
    rows = F.array(*[F.struct(F.lit(s).alias("star"), F.col(f"t{s}").alias("total"),
                              F.col(f"h{s}").alias("highlighted"),
                              F.try_divide(F.col(f"t{s}"), all_t).cast("double").alias("total_share"),
                              F.try_divide(F.col(f"h{s}"), all_h).cast("double")
                               .alias("highlighted_share"))
                     for s in R.STARS])
    return sums.select(F.explode(rows).alias("r")).select("r.*")


def _sums(crawl: DataFrame) -> DataFrame:
    return crawl.agg(
        *[F.coalesce(F.sum(F.col("total")[s]), F.lit(0)).cast("bigint").alias(f"t{s}")
          for s in R.STARS],
        *[F.coalesce(F.sum(F.col("highlighted")[s]), F.lit(0)).cast("bigint").alias(f"h{s}")
          for s in R.STARS])


def crawl_star_totals(crawl: DataFrame) -> DataFrame:
    """All items' total and highlighted counts summed per star (five rows).

    Takes the rows of ``read_crawl``. Columns: star, total, highlighted.
    """
    return _star_rows(_sums(crawl)).select("star", "total", "highlighted")


def highlight_bias(crawl: DataFrame) -> DataFrame:
    """Each star's share of all reviews beside its share of highlighted reviews.

    A share is null when its column sums to 0. Columns: star, total,
    highlighted, total_share, highlighted_share.
    """
    return _star_rows(_sums(crawl))


def latest_readable(page_items: DataFrame) -> DataFrame:
    """Per product, its latest fetch with a readable total.

    Latest is greatest fetched_at, ties by greatest fetch_id. Takes
    ``page_histograms(..., keep_fetched_at=True)``. Columns: asin, total,
    highlighted.
    """
    readable = page_items.where(F.col("total_count").isNotNull())
    latest = F.max_by(F.struct("total", "highlighted"), F.struct("fetched_at", "fetch_id"))
    return (readable.groupBy("asin").agg(latest.alias("l"))
            .select("asin", "l.total", "l.highlighted"))


def page_highlight_bias(page_items: DataFrame) -> DataFrame:
    """Star shares of all and of highlighted reviews, from stored pages.

    Only each product's latest readable fetch counts.
    """
    return highlight_bias(latest_readable(page_items))


def sample_products(catalog: DataFrame, n: int = 2000, seed: int = 0) -> DataFrame:
    """``n`` distinct catalog products drawn at random without replacement.

    Each distinct asin gets a pseudo-random key from (seed, asin); the n
    smallest keys win. A product listed twice is no likelier, and the draw
    does not depend on partitioning. Columns: asin.
    """
    codes = catalog.select("asin").where(F.col("asin").isNotNull()).distinct()
    keyed = codes.withColumn("_k", F.xxhash64(F.lit(seed), F.col("asin")))
    return keyed.orderBy("_k", "asin").limit(n).select("asin")


def write_sample(sample: DataFrame, path: str) -> None:
    """Write a sample list as one text file, one asin per line (a bounded result)."""
    sample.orderBy("asin").select(F.col("asin").alias("value")).coalesce(1) \
        .write.mode("errorifexists").text(path)
