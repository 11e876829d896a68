"""Structured Streaming versions of review ingest and the running aggregates.

Sources are folders of Parquet files that grow as dump files arrive; every
query keeps a checkpoint, so a stopped query resumes without losing or
repeating an input row. No watermark is set: late reviews (dated before rows
already seen) count fully, and state keeps every key.

* ``stream_ingest_reviews``: file sinks (exactly once through their commit
  logs) for typed rows and for quarantined lines.
* ``stream_rating_counts``, ``stream_product_averages``,
  ``stream_reviewer_scores``: streaming aggregations in update mode, each
  batch upserting changed keys into a keyed table.
* ``stream_product_scores``: a reviewer's new review changes the weight of
  every product that reviewer rated, which no single streaming aggregation
  expresses. Each batch appends its (reviewer, product, star) counts to a
  pair log, rescores the touched reviewers from their stored histograms and
  adds exact integer deltas to every product those reviewers rated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions import ratings as R
from ratewise.functions import trust as T
from ratewise.operators.scoring import ratings_from_histograms
from ratewise.session import checkpoint_root
from ratewise.sources.reviews import ingest_review_lines
from ratewise.streaming import keyed_table

RAW_REVIEW_SCHEMA = ("reviewer_id string, asin string, reviewer_name string, helpful array<int>, "
                     "review_text string, overall float, summary string, unix_review_time bigint, "
                     "review_time string")
REVIEW_LINE_SCHEMA = "line_id bigint, source_file string, line string"


def read_stream(spark: SparkSession, source: str, schema: str, file_pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in folder ``source``.

    ``file_pattern`` picks files in it, or names a table that is a folder itself.
    """
    if file_pattern:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{file_pattern}")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path) and files.getFileStatus(path).isDirectory():
            source, file_pattern = path.toString(), None
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_reviews(lines: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Ingest streamed dump lines into ``<out_dir>/reviews`` and ``<out_dir>/quarantine``.

    Both sinks are Parquet file sinks with their own checkpoints; the typed
    rows follow the batch ingest rules exactly.
    """
    typed, bad = ingest_review_lines(lines)
    queries = []
    for name, df in (("reviews", typed), ("quarantine", bad)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir.rstrip('/')}/{name}")
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
        queries.append(_run(writer, available_now))
    return queries


def _upserting(table: str, shape: Callable[[DataFrame], DataFrame]):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(shape(batch), table, batch_id)
    return each_batch


def stream_rating_counts(reviews: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running reviews per rating value, upserted after each batch (key: overall)."""
    counts = reviews.groupBy("overall").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upserting(table, lambda b: b)))
    return _run(writer, available_now)


def stream_product_averages(reviews: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Running mean rating and row count per product (key: asin)."""
    sums = reviews.groupBy("asin").agg(
        F.sum(F.col("overall").cast("double")).alias("_sum"),
        F.count("overall").alias("_rated"),
        F.count(F.lit(1)).alias("n_reviews"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("asin", F.try_divide(F.col("_sum"), F.col("_rated")).alias("avg_rating"),
                            "n_reviews")

    writer = (sums.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upserting(table, shape)))
    return _run(writer, available_now)


def _scored(hist: DataFrame) -> DataFrame:
    score = T.trust_score("normal", "c", "n_reviews")
    return hist.select("reviewer_id", score.alias("score"), T.weight_units(score).alias("units"),
                       "c1", "c2", "c3", "c4", "c5", "n_reviews")


def stream_reviewer_scores(reviews: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running star histogram and trust score per reviewer (key: reviewer_id).

    The streaming state holds each reviewer's whole histogram, so a score is
    always computed from the full history.
    """
    hist = (reviews.select("reviewer_id", R.star("overall").alias("star"))
            .where(F.col("star").isNotNull())
            .groupBy("reviewer_id").agg(*R.star_counts("star", "c"))
            .withColumn("n_reviews", R.total_of("c")))
    writer = (hist.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upserting(table, _scored)))
    return _run(writer, available_now)


PAIR_SCHEMA = ("reviewer_id string, asin string, star int, n bigint, batch_id int, attempt bigint, "
               "bucket int")
# The pair log and the reviewer and product tables are laid out by a hash of
# their key, so that a micro-batch reads only the buckets of the keys it touched.
PAIR_BUCKETS = 64


def _bucket(reviewer_id):
    return F.pmod(F.xxhash64(reviewer_id), F.lit(PAIR_BUCKETS)).cast("int")


REVIEWER_SCHEMA = ("reviewer_id string, score double, units bigint, c1 bigint, c2 bigint, "
                   "c3 bigint, c4 bigint, c5 bigint, n_reviews bigint")
PRODUCT_SCHEMA = ("asin string, avg_rating double, weighted_rating double, c1 bigint, c2 bigint, "
                  "c3 bigint, c4 bigint, c5 bigint, w1 bigint, w2 bigint, w3 bigint, w4 bigint, "
                  "w5 bigint, n_reviews bigint, total_weight bigint")


def _per_star(value, prefix: str) -> list:
    return [F.coalesce(F.sum(F.when(F.col("star") == s, value)), F.lit(0)).cast("bigint")
            .alias(f"{prefix}{s}") for s in R.STARS]


def _product_batch(store: str):
    """Batch function keeping product scores exact with integer deltas.

    For the batch's new (reviewer, product, star) counts and the touched
    reviewers' units before (u) and after (u'): a new count n adds n to c_s
    and n * u' to w_s of its product; every earlier count n of a touched
    reviewer adds n * (u' - u) to w_s. Only the touched reviewers' pairs are
    used, and only the pair-log buckets holding them are read, so a heavily
    reviewed product is not rescanned on every batch. All state is read as it
    was before the batch, so a replay computes the same.
    """
    store = store.rstrip("/")
    pairs_dir, reviewers_dir, products_dir = (f"{store}/pairs", f"{store}/reviewer_scores",
                                              f"{store}/product_scores")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        new_pairs = (batch.select("reviewer_id", "asin", R.star("overall").alias("star"))
                     .where(F.col("star").isNotNull())
                     .groupBy("reviewer_id", "asin", "star").agg(F.count(F.lit(1)).alias("n")))
        # The pair log is additive: every batch folder holds that batch's counts.
        keyed_table.upsert(new_pairs.withColumn("bucket", _bucket(F.col("reviewer_id"))),
                           pairs_dir, batch_id, partition_by="bucket")
        new_pairs = keyed_table.read_log(spark, pairs_dir, PAIR_SCHEMA, batch=batch_id).select(
            "reviewer_id", "asin", "star", "n")
        touched = new_pairs.select("reviewer_id").distinct()
        # At most PAIR_BUCKETS values come back: the reviewer buckets to read.
        buckets = [r[0] for r in keyed_table.read_log(spark, pairs_dir, PAIR_SCHEMA, batch=batch_id)
                   .select("bucket").distinct().collect()]
        in_buckets = F.col("bucket").isin(buckets)

        old = keyed_table.read_current(spark, reviewers_dir, ["reviewer_id"], REVIEWER_SCHEMA,
                                       before=batch_id, only=touched, where=in_buckets)
        added = new_pairs.groupBy("reviewer_id").agg(*_per_star(F.col("n"), "d"))
        hist = added.join(old, added["reviewer_id"].eqNullSafe(old["reviewer_id"]), "left").select(
            added["reviewer_id"],
            *[(F.col(f"d{s}") + F.coalesce(old[f"c{s}"], F.lit(0))).alias(f"c{s}") for s in R.STARS],
            F.coalesce(old["units"], F.lit(0)).alias("_old_units"))
        hist = hist.withColumn("n_reviews", R.total_of("c"))
        scored = _scored(hist).join(hist.select(F.col("reviewer_id").alias("_r"), "_old_units"),
                                    F.col("reviewer_id").eqNullSafe(F.col("_r")))
        keyed_table.upsert(scored.drop("_r", "_old_units")
                           .withColumn("bucket", _bucket(F.col("reviewer_id"))),
                           reviewers_dir, batch_id, partition_by="bucket")
        units = scored.select(F.col("reviewer_id").alias("_rid"), F.col("units").alias("_new"),
                              "_old_units")

        earlier = keyed_table.read_log(spark, pairs_dir, PAIR_SCHEMA, before=batch_id,
                                       where=in_buckets)
        earlier = earlier.join(units, earlier["reviewer_id"].eqNullSafe(units["_rid"]), "inner")
        fresh = new_pairs.join(units, new_pairs["reviewer_id"].eqNullSafe(units["_rid"]), "inner")
        deltas = (earlier.select("asin", "star", F.lit(0).cast("bigint").alias("dc"),
                                 (F.col("n") * (F.col("_new") - F.col("_old_units"))).alias("dw"))
                  .unionByName(fresh.select("asin", "star", F.col("n").alias("dc"),
                                            (F.col("n") * F.col("_new")).alias("dw"))))
        delta = (deltas.groupBy("asin").agg(*_per_star(F.col("dc"), "dc"), *_per_star(F.col("dw"), "dw"))
                 .withColumn("bucket", _bucket(F.col("asin"))).checkpoint(eager=True))
        # At most PAIR_BUCKETS values come back: the product buckets to read.
        product_buckets = [r[0] for r in delta.select("bucket").distinct().collect()]
        prev = keyed_table.read_current(spark, products_dir, ["asin"], PRODUCT_SCHEMA,
                                        before=batch_id, only=delta.select("asin"),
                                        where=F.col("bucket").isin(product_buckets))
        merged = delta.join(prev, delta["asin"].eqNullSafe(prev["asin"]), "left").select(
            delta["asin"],
            *[(F.col(f"dc{s}") + F.coalesce(prev[f"c{s}"], F.lit(0))).alias(f"c{s}") for s in R.STARS],
            *[(F.col(f"dw{s}") + F.coalesce(prev[f"w{s}"], F.lit(0))).alias(f"w{s}") for s in R.STARS])
        merged = merged.withColumns({"n_reviews": R.total_of("c"), "total_weight": R.total_of("w")})
        keyed_table.upsert(ratings_from_histograms(merged).withColumn("bucket", _bucket(F.col("asin"))),
                           products_dir, batch_id, partition_by="bucket")

    return each_batch


def stream_product_scores(reviews: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running trust-weighted product ratings in ``<store>/product_scores``.

    Also maintains ``<store>/reviewer_scores`` (key: reviewer_id) and the
    pair log ``<store>/pairs``. Product key: asin.
    """
    writer = (reviews.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_product_batch(store)))
    return _run(writer, available_now)
