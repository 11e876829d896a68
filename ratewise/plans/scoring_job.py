"""Scoring jobs that read and write locations.

``alternate_scores`` is the whole scoring run: it scores every reviewer,
writes that table, then rescores every product from the written reviewer
table (so reviewer histograms are computed once), and exports both tables as
tuple text. ``product_averages_job`` writes plain product means as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import distributions, scoring
from ratewise.sources import tuple_text


def alternate_scores(spark: SparkSession, reviews_path: str, out_dir: str,
                     model: str = "normal", single_file: bool = False) -> DataFrame:
    """Score reviewers and products from the review table at ``reviews_path``.

    Writes below ``out_dir``: ``reviewer_scores`` and ``product_scores``
    (Parquet) and ``reviewer_scores_text`` and ``product_scores_text`` (tuple
    text, optionally one file each). Returns the written product scores.
    """
    out_dir = out_dir.rstrip("/")
    reviews = spark.read.parquet(reviews_path)
    scoring.reviewer_scores(reviews, model).write.mode("errorifexists").parquet(
        f"{out_dir}/reviewer_scores")
    reviewers = spark.read.parquet(f"{out_dir}/reviewer_scores")
    scoring.product_scores(reviews, reviewers).write.mode("errorifexists").parquet(
        f"{out_dir}/product_scores")
    products = spark.read.parquet(f"{out_dir}/product_scores")
    tuple_text.write_lines(tuple_text.reviewer_score_lines(reviewers),
                           f"{out_dir}/reviewer_scores_text", single_file=single_file)
    tuple_text.write_lines(tuple_text.product_score_lines(products),
                           f"{out_dir}/product_scores_text", single_file=single_file)
    return products


def product_averages_job(spark: SparkSession, reviews_path: str, out_dir: str,
                         single_file: bool = False) -> DataFrame:
    """Mean rating and count of every product, written as 'asin, mean, count' text.

    Writes ``product_averages`` (Parquet) and ``product_averages_text`` below
    ``out_dir`` and returns the written table.
    """
    out_dir = out_dir.rstrip("/")
    averages = distributions.product_averages(spark.read.parquet(reviews_path))
    averages.write.mode("errorifexists").parquet(f"{out_dir}/product_averages")
    written = spark.read.parquet(f"{out_dir}/product_averages")
    tuple_text.write_lines(tuple_text.product_average_lines(written),
                           f"{out_dir}/product_averages_text", single_file=single_file)
    return written
