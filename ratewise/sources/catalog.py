"""Catalog dumps: Python dict literals and normalised JSON lines.

The metadata dump holds one Python dict literal per line (single quotes, u''
prefixes, \\x escapes, None). Each line goes through the standard literal
parser once, in an Arrow-batched helper that returns strict JSON; field access
and typing are variant operations on the JVM. A line counts when, ignoring
surrounding white space, it is one complete dict literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.literals import literal_json
from ratewise.operators.breakdowns import primary_path
from ratewise.session import checkpoint_root

# Dump keys, the columns they fill and their types.
CATALOG_FIELDS = (
    ("asin", "asin", "string"),
    ("title", "title", "string"),
    ("price", "price", "double"),
    ("salesRank", "sales_rank", "map<string,int>"),
    ("brand", "brand", "string"),
    ("categories", "categories", "array<array<string>>"),
)
PRODUCT_JSON_SCHEMA = ("asin string, title string, price float, salesRank map<string,int>, "
                       "brand string, categories array<string>")


def _parsed(lines: DataFrame, line: str) -> DataFrame:
    v = F.try_parse_json(literal_json(F.col(line)))
    staged = lines.withColumn("_v", v)
    ok = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    return staged.withColumn("_ok", ok)


def _field(key: str, type_: str) -> Column:
    return F.when(F.col("_ok"), F.try_variant_get(F.col("_v"), f"$.{key}", type_))


def literal_records(catalog_lines: DataFrame) -> DataFrame:
    """The fields of every line, or its text in ``corrupt_record``; line_id and source_file stay."""
    staged = _parsed(catalog_lines, "line")
    cols = [_field(key, type_).alias(col) for key, col, type_ in CATALOG_FIELDS]
    corrupt = F.when(~F.col("_ok"), F.col("line")).alias("corrupt_record")
    keep = [c for c in ("line_id", "source_file") if c in catalog_lines.columns]
    return staged.select(*keep, *cols, corrupt)


def read_literal_records(catalog_lines: DataFrame) -> DataFrame:
    """One row per dump line; unreadable lines keep their text in corrupt_record.

    categories holds all paths as given. Columns: line_id, asin, title, price,
    sales_rank, brand, categories, corrupt_record.
    """
    return literal_records(catalog_lines.select("line_id", "line"))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed catalog rows, unreadable lines) of parsed dump records.

    Typed rows keep only the first category path: null when the key is
    absent, None or an empty list, and [] for [[]].
    Typed columns: line_id, asin, title, price, sales_rank, brand, categories.
    Unreadable columns: line_id, source_file, line.
    """
    typed = records.where(F.col("corrupt_record").isNull()).select(
        "line_id", "asin", "title", "price", "sales_rank", "brand",
        primary_path("categories").alias("categories"))
    bad = records.where(F.col("corrupt_record").isNotNull()).select(
        "line_id", "source_file", F.col("corrupt_record").alias("line"))
    return typed, bad


def ingest_catalog_lines(catalog_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed catalog rows, unreadable lines) of a staged metadata dump."""
    return split_records(literal_records(catalog_lines.select("line_id", "source_file", "line")))


def catalog_json_lines(catalog: DataFrame) -> DataFrame:
    """Normalised catalog rows as strict JSON lines, nulls omitted.

    Keys: asin, title, price, salesRank (object of category to rank), brand,
    categories (one path). Column: value.
    """
    body = F.struct(F.col("asin"), F.col("title"), F.col("price"),
                    F.col("sales_rank").alias("salesRank"), F.col("brand"),
                    F.col("categories"))
    return catalog.select(F.to_json(body).alias("value"))


def ingest_catalog(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Turn the literal metadata dump into the typed catalog table.

    Reads a (line_id, source_file, line) Parquet table and writes below
    ``out_dir``: ``catalog_json`` (strict JSON lines), ``catalog`` (Parquet)
    and ``quarantine`` (unreadable lines). Returns the written catalog.
    """
    out_dir = out_dir.rstrip("/")
    lines = spark.read.parquet(lines_path).select("line_id", "source_file", "line")
    # The literal parse runs in Python: do it once and keep the result in the
    # session's reliable checkpoint folder for both outputs.
    checkpoint_root(spark)
    records = literal_records(lines).checkpoint(eager=True)
    typed, bad = split_records(records)
    typed.write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    written = spark.read.parquet(f"{out_dir}/catalog")
    catalog_json_lines(written).write.mode("errorifexists").text(f"{out_dir}/catalog_json")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return written


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Normalised catalog JSON lines against the six-field catalog schema.

    Columns: asin, title, price (float), sales_rank, brand, categories.
    """
    raw = spark.read.schema(PRODUCT_JSON_SCHEMA).option("allowSingleQuotes", "false").json(path)
    return raw.select("asin", "title", "price", F.col("salesRank").alias("sales_rank"),
                      "brand", "categories")
