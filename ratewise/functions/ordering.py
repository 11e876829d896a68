"""Global numbering of rows without funnelling them through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition. Instead the rows are range-partitioned on the order, sorted inside
each partition, and numbered locally; a table with one row per partition
(bounded by the partition count) turns local numbers into global ones.

Both the partition sizes and the numbering must see the very same
partitions, so the sorted partitions are written once to the session's
reliable checkpoint folder and read back by both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole DataFrame.

    Rows tied on every order column are numbered in an arbitrary but distinct
    way. Runs one job at call time (the checkpoint of the sorted rows).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .checkpoint(eager=True)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    out = ranged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return out.drop("_pid", "_mid", "_local", "_offset")
