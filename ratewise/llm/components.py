"""Connected components of a table of links, without gathering any component.

Every round joins each node to the least node that it or its neighbours know,
first for larger neighbours, then for smaller ones (alternating stars). Long
chains shorten by a factor each round, and every step is an aggregation or a
join with one row per link. Rounds are written to the shared folder, so a lost
executor costs only its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.grouping import stored


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (its least node) for each node of ``a``-``b`` links.

    Links of a node with itself, and those with a null end, are left out.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                         F.least("a", "b").alias("low")).distinct()
    state = None
    for turn in range(1_000_000):
        pairs = stored(pairs, f"{work_dir}/{turn}")
        count, digest = pairs.agg(F.count("*"), F.sum(
            F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if (count, digest) == state or not count:
            break
        state = (count, digest)

        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            "high", F.least("high", "least").alias("least"))
        larger = (both.where("low > high").join(least, "high")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").select(F.col("low").alias("high"),
                                                       F.col("least").alias("low"))
        pairs = (smaller.unionByName(smallest.withColumnRenamed("least", "low"))
                 .where("high != low").distinct())
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
