"""Dump files as they are delivered, loaded straight into typed tables.

A dump is a folder (or any path pattern) of text files, gzipped or not: JSON objects
for reviews, Python dict literals for the catalog. Only line feeds end lines. Files
are read and parsed once, and every line ends up in exactly one place: the typed
rows or the quarantine. Both lie in one Parquet table, partitioned by
``readable``, so a reader of either skips the other's files.

Spark can't split a gzipped file. For few large ones, ``partitions`` spreads the lines over
that many tasks before the costly parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.breakdowns import primary_path
from ratewise.sources.catalog import literal_records
from ratewise.sources.reviews import parse_review_lines, split_helpful_votes

# Typed columns of each dump's table.
COLUMNS = {
    "reviews": "reviewer_id string, asin string, reviewer_name string, helpful_yes int, helpful_total int, "
               "review_text string, overall float, summary string, unix_review_time bigint, review_time string",
    "catalog": "asin string, title string, price double, sales_rank map<string,int>, brand string, "
               "categories array<string>",
}


def read_dump_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Every line of the dump's files: ``source_file``, ``line``.

    source_file is the file's name, or the folder's value where files lie in folders named
    ``source_file=...``.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if "source_file" in text.columns:
        name = F.col("source_file").cast("string")
    else:
        name = F.col("_metadata.file_name")
    lines = text.select(name.alias("source_file"), F.col("value").alias("line"))
    return lines.repartition(partitions) if partitions else lines


def _schema(dump: str) -> str:
    return f"source_file string, {COLUMNS[dump]}, line string, readable boolean"


def _parsed(lines: DataFrame, dump: str) -> DataFrame:
    """Typed columns and ``readable`` beside every line; products keep their first category path."""
    if dump == "reviews":
        return split_helpful_votes(parse_review_lines(lines))
    records = literal_records(lines).withColumn("categories", primary_path("categories"))
    return records.withColumns({"line": F.col("corrupt_record"), "readable": F.col("corrupt_record").isNull()})


def load_dump(lines: DataFrame, dump: str, out: str) -> None:
    """Parse the lines of ``dump`` ('reviews' or 'catalog') into the table ``out``/``dump``."""
    names = [column.split()[0] for column in _schema(dump).split(", ")]
    (_parsed(lines, dump).withColumn("line", F.when(~F.col("readable"), F.col("line"))).select(names)
     .write.mode("errorifexists").partitionBy("readable").parquet(f"{out.rstrip('/')}/{dump}"))


def _loaded(spark: SparkSession, out: str, dump: str) -> DataFrame:
    return spark.read.schema(_schema(dump)).parquet(f"{out.rstrip('/')}/{dump}")


def typed_rows(spark: SparkSession, out: str, dump: str) -> DataFrame:
    """The typed rows of a loaded dump, with their source_file."""
    return _loaded(spark, out, dump).where("readable").drop("line", "readable")


def quarantined_lines(spark: SparkSession, out: str, dump: str) -> DataFrame:
    """The lines of a loaded dump that give no row: ``source_file``, ``line``."""
    return _loaded(spark, out, dump).where("NOT readable").select("source_file", "line")


def line_account(spark: SparkSession, out: str, dump: str) -> DataFrame:
    """What became of each file's lines.

    Columns: source_file, n_lines, n_rows, n_quarantined, n_products (distinct non-null asin).
    A file without any line is not listed.
    """
    # Counted by product first, so a file's products never meet in one task.
    products = _loaded(spark, out, dump).groupBy("source_file", "asin").agg(
        F.count("*").alias("lines"), F.count_if("readable").alias("rows"))
    return products.groupBy("source_file").agg(
        F.sum("lines").alias("n_lines"), F.sum("rows").alias("n_rows"),
        F.sum(F.col("lines") - F.col("rows")).alias("n_quarantined"),
        F.count("asin").alias("n_products"))


def ingest_dumps(spark: SparkSession, reviews: str, catalog: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Load both dumps into ``out``/reviews and ``out``/catalog and account for every line.

    Columns: dump ('reviews' or 'catalog'), then those of ``line_account``.
    """
    accounts = []
    for dump, path in (("reviews", reviews), ("catalog", catalog)):
        load_dump(read_dump_lines(spark, path, partitions), dump, out)
        accounts.append(line_account(spark, out, dump).select(F.lit(dump).alias("dump"), "*"))
    return accounts[0].unionByName(accounts[1])
