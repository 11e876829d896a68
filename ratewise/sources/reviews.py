"""Review dumps: JSON lines in, typed review tables out.

Each line's fields are parsed once. A line counts when, ignoring
surrounding white space, it is one JSON object; each field is read by key and
kept only when its JSON type fits (a quoted rating or a numeric name gives null
for that field alone). Extra keys are ignored and strings are kept exactly as
decoded.

Dump files are often gzipped, which Spark cannot split; ``read_review_dump``
can spread the lines over more partitions before the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import checkpoint_root

# Dump keys and the columns they fill, in dump order.
REVIEW_FIELDS = (
    ("reviewerID", "reviewer_id", "string"),
    ("asin", "asin", "string"),
    ("reviewerName", "reviewer_name", "string"),
    ("helpful", "helpful", "array<int>"),
    ("reviewText", "review_text", "string"),
    ("overall", "overall", "float"),
    ("summary", "summary", "string"),
    ("unixReviewTime", "unix_review_time", "bigint"),
    ("reviewTime", "review_time", "string"),
)
REVIEW_COLUMNS = [c for _, c, _ in REVIEW_FIELDS]
SPLIT_COLUMNS = ["reviewer_id", "asin", "reviewer_name", "helpful_yes", "helpful_total",
                 "review_text", "overall", "summary", "unix_review_time", "review_time"]

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTIONAL = ("FLOAT", "DOUBLE")


def parsed_lines(lines: DataFrame, line: str = "line", keys: list[str] | None = None) -> DataFrame:
    """Add ``_v``, the line's object as a struct of variants, null unless it is one JSON object.

    Only ``keys`` (by default those of all review fields) are parsed. The line
    stands inside another object, before a field with the line's own hash. That field comes
    back, with nothing but the two, only if the line is one whole object. Lines
    leave a generator, so that later steps can't repeat the parse.
    """
    fields = ", ".join(f"{key}: variant" for key in keys or [key for key, _, _ in REVIEW_FIELDS])
    mark = F.xxhash64(line)
    whole = F.concat(F.lit('{"doc":'), F.trim(F.col(line)), F.lit(',"mark":'), mark, F.lit("}"))
    parsed = F.struct(
        F.from_json(whole, f"doc struct<{fields}>, mark long", {"allowSingleQuotes": "false"}).alias("whole"),
        F.json_object_keys(whole).alias("keys"))
    complete = (F.col("_p.whole.mark") == mark) & (F.col("_p.keys") == F.array(F.lit("doc"), F.lit("mark")))
    return (lines.select("*", F.explode(F.array(parsed)).alias("_p"))
            .withColumn("_v", F.when(complete, F.col("_p.whole.doc"))).drop("_p"))


def json_field(x: Column, type_: str) -> Column:
    """The variant ``x`` as ``type_``, null when absent or of another JSON type."""
    kind = F.schema_of_variant(x)
    if type_ == "string":
        fits = kind == "STRING"
    elif type_ in ("float", "double"):
        fits = kind.isin(*_INTEGRAL, *_FRACTIONAL) | kind.startswith("DECIMAL")
    elif type_ in ("bigint", "int"):
        fits = kind.isin(*_INTEGRAL)
    elif type_ == "array<int>":
        fits = kind.isin("ARRAY<VOID>", *(f"ARRAY<{name}>" for name in _INTEGRAL))
    else:
        raise ValueError(f"unsupported field type {type_}")
    return F.when(fits, F.try_variant_get(x, "$", type_))


def parse_review_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the nine review columns and ``readable`` to a frame of text lines."""
    staged = parsed_lines(lines, line)
    fields = {col: json_field(F.col("_v")[key], type_) for key, col, type_ in REVIEW_FIELDS}
    return staged.withColumns({**fields, "readable": F.col("_v").isNotNull()}).drop("_v")


def read_reviews(review_lines: DataFrame) -> DataFrame:
    """One typed row per readable line of the review dump.

    Columns: line_id, reviewer_id, asin, reviewer_name, helpful (kept whole),
    review_text, overall, summary, unix_review_time, review_time.
    """
    parsed = parse_review_lines(review_lines)
    return parsed.where("readable").select("line_id", *REVIEW_COLUMNS)


def read_review_dump(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Review JSON-lines files (gzip included) as typed rows, unreadable lines dropped.

    Columns: the nine review columns.
    """
    text = spark.read.text(path)
    if partitions:
        text = text.repartition(partitions)
    return parse_review_lines(text, "value").where("readable").select(*REVIEW_COLUMNS)


def split_helpful_votes(reviews: DataFrame) -> DataFrame:
    """Replace the vote pair by helpful_yes and helpful_total.

    Either is null when the pair is null or too short; further elements are
    ignored. Other columns pass through.
    """
    cols = []
    for c in reviews.columns:
        if c == "helpful":
            cols += [F.get(F.col("helpful"), 0).cast("int").alias("helpful_yes"),
                     F.get(F.col("helpful"), 1).cast("int").alias("helpful_total")]
        else:
            cols.append(F.col(c))
    return reviews.select(*cols)


def ingest_review_lines(review_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, unreadable lines) of a review dump staged as (line_id, source_file, line).

    Typed columns: line_id, then the review columns with the vote pair split.
    Unreadable columns: line_id, source_file, line.
    """
    return split_parsed(parse_review_lines(review_lines))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, unreadable lines) of ``parse_review_lines`` output."""
    typed = split_helpful_votes(parsed.where("readable").select("line_id", *REVIEW_COLUMNS))
    bad = parsed.where(~F.col("readable")).select("line_id", "source_file", "line")
    return typed, bad


def ingest_reviews(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Load review dump lines into the typed review table every later job reads.

    Reads a (line_id, source_file, line) Parquet table, writes ``reviews``
    (Parquet) and ``quarantine`` (the lines giving no row) below ``out_dir``
    and returns the written reviews.
    """
    out_dir = out_dir.rstrip("/")
    lines = spark.read.parquet(lines_path).select("line_id", "source_file", "line")
    # Parse once: both outputs read the parsed lines from the session's
    # reliable checkpoint folder instead of decompressing and parsing twice.
    checkpoint_root(spark)
    parsed = parse_review_lines(lines).checkpoint(eager=True)
    typed, bad = split_parsed(parsed)
    typed.write.mode("errorifexists").parquet(f"{out_dir}/reviews")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/reviews")


def rating_counts_from_dump(spark: SparkSession, path: str,
                            partitions: int | None = None) -> DataFrame:
    """Reviews per rating straight from review JSON-lines files (gzip included)."""
    text = spark.read.text(path)
    if partitions:
        text = text.repartition(partitions)
    return rating_counts_from_json(text.withColumnRenamed("value", "line"))


def convert_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Ingest review JSON-lines files into a Parquet review table at ``dst``.

    Unreadable lines are dropped; returns the written table.
    """
    read_review_dump(spark, src).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def rating_counts_from_json(review_lines: DataFrame) -> DataFrame:
    """Reviews per rating straight from dump lines, without a typed table.

    Every JSON-object line counts once; its rating is overall when a JSON
    number, otherwise the null group. 5 and 5.0 are one group.
    Columns: overall (double), n.

    Only that field of a line is parsed.
    """
    lines = parsed_lines(review_lines.select("line"), keys=["overall"])
    return (lines.where("_v IS NOT NULL")
            .select(json_field(F.col("_v")["overall"], "double").alias("overall"))
            .groupBy("overall").agg(F.count(F.lit(1)).alias("n")))


def slice_reviews(review_lines: DataFrame, n: int = 10000) -> DataFrame:
    """The ``n`` readable lines with the smallest line_id, as strict JSON.

    Columns: line_id, json.
    """
    readable = parsed_lines(review_lines.select("line_id", "line"), keys=["asin"]).where("_v IS NOT NULL")
    first = readable.select("line_id", F.trim("line").alias("line")).orderBy("line_id").limit(n)
    # A variant can't hold a key twice; such a line stays as it is.
    return first.select("line_id", F.coalesce(F.to_json(F.try_parse_json("line")), "line").alias("json"))


def write_slice(slice_: DataFrame, path: str) -> None:
    """Write a slice as one JSON-lines file in line order (a bounded result)."""
    slice_.orderBy("line_id").select(F.col("json").alias("value")).coalesce(1) \
        .write.mode("errorifexists").text(path)


def segment_reviews(reviews: DataFrame, path: str, rows_per_file: int = 100000) -> None:
    """Write every review as dump JSON lines, at most ``rows_per_file`` per file.

    Keys are the dump's (reviewerID, asin, ...); null fields are omitted.
    """
    renamed = reviews.select(*[F.col(col).alias(key) for key, col, _ in REVIEW_FIELDS])
    renamed.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).json(path)
