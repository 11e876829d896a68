"""Single pages answered from published tables.

A page asks for one product, reviewer or review. Published tables are clustered by
key and carry Bloom filters on it, so a lookup reads the row groups that
may hold the key and leaves the rest. Whole request logs are better answered by the joins of
``operators.lookups``.

Tables are those of ``incremental.store_tables`` (merges applied) or of one generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import ratings as R


def find_products(tables: dict[str, DataFrame], asins: list[str]) -> DataFrame:
    """The served products with the given codes; codes match exactly."""
    return tables["serving_products"].where(F.col("asin").isin(asins))


def find_reviewers(tables: dict[str, DataFrame], reviewer_ids: list[str]) -> DataFrame:
    """The served reviewers with the given ids."""
    return tables["serving_reviewers"].where(F.col("reviewer_id").isin(reviewer_ids))


def find_review(tables: dict[str, DataFrame], reviewer_id: str, asin: str) -> DataFrame:
    """The reviewer's latest review of the product, or no row."""
    rows = tables["serving_reviews"].where((F.col("asin") == asin) & (F.col("reviewer_id") == reviewer_id))
    return rows.orderBy(*R.recency_order(rows.columns)).limit(1)
