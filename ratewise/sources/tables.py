"""Access to the Parquet tables a deployment keeps under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the review site, one Parquet table each.
TABLES = (
    "raw_reviews",
    "review_lines",
    "catalog",
    "catalog_lines",
    "product_pages",
    "crawl_items",
    "lookup_requests",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
