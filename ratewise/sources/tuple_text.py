"""Text interchange of result tables.

Five layouts carry results between jobs and to people:

    rating counts      (5.0, 4)
    product averages   p1, 3.800000, 5
    reviewer scores    (u'u3', 0.0, {1: 0, 2: 0, 3: 0, 4: 0, 5: 1})
    product scores     (u'p3', 2.0, 2.0, {1: 0, ...}, {1: 0, ...}, 1)
    group shift        (u'Acme', 0.25, 120)

Tuple lines are Python literals: strings in either quote style with an
optional u prefix, None for null, numbers in any exact form. Writers emit
double-quoted strings and shortest round-trip numbers, so reading a line back
gives exactly the values written. Readers skip lines with fewer fields than
the layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.literals import literal_json, py_histogram, py_number, py_str, py_tuple


# Formatting ------------------------------------------------------------

def rating_count_lines(counts: DataFrame) -> DataFrame:
    """``(overall, n)`` per row of rating_counts. Columns: overall, line."""
    return counts.select("overall", py_tuple(py_number(F.col("overall")),
                                             py_number(F.col("n"))).alias("line"))


def product_average_lines(averages: DataFrame) -> DataFrame:
    """``asin, mean, count`` with the mean to six decimals. Columns: asin, line."""
    mean = F.when(F.col("avg_rating").isNull(), F.lit("None")).otherwise(
        F.format_string("%.6f", F.col("avg_rating")))
    line = F.concat_ws(", ", F.coalesce(F.col("asin"), F.lit("None")), mean,
                       F.col("n_reviews").cast("string"))
    return averages.select("asin", line.alias("line"))


def reviewer_score_lines(scores: DataFrame) -> DataFrame:
    """``(reviewer_id, score, {1: c1, ..., 5: c5})``. Columns: reviewer_id, line."""
    line = py_tuple(py_str(F.col("reviewer_id")), py_number(F.col("score")), py_histogram("c"))
    return scores.select("reviewer_id", line.alias("line"))


def product_score_lines(scores: DataFrame) -> DataFrame:
    """``(asin, avg, weighted, {c}, {w}, n_reviews)``. Columns: asin, line."""
    line = py_tuple(py_str(F.col("asin")), py_number(F.col("avg_rating")),
                    py_number(F.col("weighted_rating")), py_histogram("c"), py_histogram("w"),
                    py_number(F.col("n_reviews")))
    return scores.select("asin", line.alias("line"))


def group_shift_lines(groups: DataFrame, group: str = "brand") -> DataFrame:
    """``(group, avg_inflation, n_products)`` with the group's position.

    Columns: position, line.
    """
    line = py_tuple(py_str(F.col(group)), py_number(F.col("avg_inflation")),
                    py_number(F.col("n_products")))
    return groups.select("position", line.alias("line"))


def write_lines(lines: DataFrame, path: str, order_by: str | None = None,
                single_file: bool = False) -> None:
    """Write the ``line`` column as text files at ``path``, which must not exist yet.

    With ``order_by`` the files follow that order (part files in range order);
    ``single_file`` funnels the rows through one writer and is meant for small
    results only.
    """
    out = lines
    if order_by is not None:
        out = out.orderBy(order_by)
    out = out.select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


# Parsing ---------------------------------------------------------------

def _parsed(spark: SparkSession, path: str, fields: int) -> DataFrame:
    text = spark.read.text(path)
    parsed = text.select(F.try_parse_json(literal_json(F.col("value"))).alias("v"))
    size = F.json_array_length(F.to_json(F.col("v")))
    return parsed.where(F.col("v").isNotNull() & (size >= fields))


def _get(index: int, type_: str) -> Column:
    return F.try_variant_get(F.col("v"), f"$[{index}]", type_)


def _hist(index: int, prefix: str) -> list[Column]:
    m = F.try_variant_get(F.col("v"), f"$[{index}]", "map<string,bigint>")
    return [F.coalesce(m[str(s)], F.lit(0)).cast("bigint").alias(f"{prefix}{s}") for s in range(1, 6)]


def read_rating_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rating-count tuple text back to rows. Columns: overall, n."""
    return _parsed(spark, path, 2).select(_get(0, "float").alias("overall"),
                                          _get(1, "bigint").alias("n"))


def read_reviewer_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reviewer-score tuple text back to rows. Columns: reviewer_id, score, c1..c5."""
    return _parsed(spark, path, 3).select(
        _get(0, "string").alias("reviewer_id"), _get(1, "double").alias("score"), *_hist(2, "c"))


def read_product_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Product-score tuple text back to rows.

    Columns: asin, avg_rating, weighted_rating, c1..c5, w1..w5, n_reviews.
    """
    return _parsed(spark, path, 6).select(
        _get(0, "string").alias("asin"), _get(1, "double").alias("avg_rating"),
        _get(2, "double").alias("weighted_rating"), *_hist(3, "c"), *_hist(4, "w"),
        _get(5, "bigint").alias("n_reviews"))


def read_group_shift_lines(spark: SparkSession, path: str, group: str = "brand") -> DataFrame:
    """Group-shift tuple text back to rows. Columns: <group>, avg_inflation, n_products."""
    return _parsed(spark, path, 3).select(
        _get(0, "string").alias(group), _get(1, "double").alias("avg_inflation"),
        _get(2, "bigint").alias("n_products"))


def read_product_average_lines(spark: SparkSession, path: str) -> DataFrame:
    """``asin, mean, count`` lines back to rows. Columns: asin, avg_rating, n_reviews.

    The asin is everything before the last two separators, so codes holding
    ", " survive.
    """
    text = spark.read.text(path)
    m = F.regexp_extract_all(F.col("value"), F.lit(r"^(.*), ([^,]*), ([^,]*)$"), F.lit(1))
    parts = text.select(
        F.regexp_extract("value", r"^(.*), ([^,]*), ([^,]*)$", 1).alias("a"),
        F.regexp_extract("value", r"^(.*), ([^,]*), ([^,]*)$", 2).alias("m"),
        F.regexp_extract("value", r"^(.*), ([^,]*), ([^,]*)$", 3).alias("n"),
        F.size(m).alias("_ok"))
    parts = parts.where(F.col("_ok") > 0)
    return parts.select(
        F.when(F.col("a") != "None", F.col("a")).alias("asin"),
        F.when(F.col("m") != "None", F.col("m").try_cast("double")).alias("avg_rating"),
        F.col("n").try_cast("bigint").alias("n_reviews"))
