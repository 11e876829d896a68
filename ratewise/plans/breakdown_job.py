"""Brand and category breakdown jobs over a catalog and a product score table.

Each job reads the catalog and the product scores written by the scoring job,
writes the groups as Parquet and as tuple text in order of support (ascending
product count), and returns the written groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import breakdowns
from ratewise.sources import tuple_text


def _run(spark: SparkSession, groups: DataFrame, group: str, out_dir: str,
         single_file: bool) -> DataFrame:
    out_dir = out_dir.rstrip("/")
    groups.write.mode("errorifexists").parquet(f"{out_dir}/{group}_shift")
    written = spark.read.parquet(f"{out_dir}/{group}_shift")
    tuple_text.write_lines(tuple_text.group_shift_lines(written, group),
                           f"{out_dir}/{group}_shift_text", order_by="position",
                           single_file=single_file)
    return written


def brand_breakdown_job(spark: SparkSession, catalog_path: str, scores_path: str, out_dir: str,
                        min_reviews: int = 5, single_file: bool = False) -> DataFrame:
    """Mean rating inflation per brand, written in order of support."""
    groups = breakdowns.brand_shift(spark.read.parquet(catalog_path),
                                    spark.read.parquet(scores_path), min_reviews)
    return _run(spark, groups, "brand", out_dir, single_file)


def category_breakdown_job(spark: SparkSession, catalog_path: str, scores_path: str,
                           out_dir: str, min_reviews: int = 5,
                           single_file: bool = False) -> DataFrame:
    """Mean rating inflation per category name, written in order of support."""
    groups = breakdowns.category_shift(spark.read.parquet(catalog_path),
                                       spark.read.parquet(scores_path), min_reviews)
    return _run(spark, groups, "category", out_dir, single_file)


def category_path_breakdown_job(spark: SparkSession, catalog_path: str, scores_path: str,
                                out_dir: str, min_reviews: int = 5) -> DataFrame:
    """Mean rating inflation per whole category path, written as Parquet in order of support."""
    groups = breakdowns.category_path_shift(spark.read.parquet(catalog_path),
                                            spark.read.parquet(scores_path), min_reviews)
    path = f"{out_dir.rstrip('/')}/category_path_shift"
    breakdowns.order_by_support(groups, "category_path").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
