"""Mixing sources to target weights, with whole documents and exact word budgets.

Each source has a target number of words. It takes every document as often as
fits wholly, and spends the rest of its budget on some documents once more.
Which ones follows from a histogram of document sizes: every size takes part in
proportion, then a bounded knapsack over the sizes left fills what is missing,
to the word where the sizes allow it. Only the histogram is gathered, one source
in a task. Documents of one size are interchangeable, so a seeded order of their
ids picks them; reruns agree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The knapsack fills at most this many words of a source; larger rests are first
# brought down with the largest documents that fit.
KNAPSACK_WORDS = 20_000

# Documents of one source and size that one task puts in order.
ORDERED_ROWS = 10_000


def count_words(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """``id``, ``source`` and ``size`` (words; 0 for a null text) of every row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(2)):
                sizes = pa.array([0] * texts.n if not len(texts.data) else
                                 _sizes(texts), type=pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts.n), batch.column(1).slice(row, texts.n),
                     sizes], names=["id", "source", "size"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                         F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(count, f"id {kind}, source string, size long")


def _sizes(texts: words.Texts):
    start, _, owner = texts.words()
    return pd.Series(owner).value_counts().reindex(range(texts.n), fill_value=0).to_numpy()


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the words of each source.

    Sources in order of their code points, null last, take the weights in turn.
    Targets sum to ``share`` of all words and stop at ``most`` times the source;
    what is cut off goes to the others by weight. All sources end at one level
    of words per weight, or at their stop below it: with the sources in order of
    stop per weight, the level follows from sums over those before.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop_level", "place")
    after = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    everyone = by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*map(F.lit, weights))
    rest = share * F.sum("source_size").over(everyone) - F.coalesce(
        F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(named) - 1)
            .withColumn("weight", F.get(cycle, F.col("place") % len(weights)).cast("double"))
            .withColumn("stop_level", most * F.col("source_size") / F.col("weight"))
            .withColumn("level", rest / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop_level"), F.col("level")))
                        .over(everyone))
            .select("source", "source_size", F.least(
                most * F.col("source_size"),
                F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size"))
            ).alias("target")))


def fill(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take, at most ``counts``, to fill ``budget``.

    The total is the largest that the knapsack reaches without exceeding it.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    if total <= budget:
        return list(counts)
    taken = [c * budget // total for c in counts]
    rest = budget - sum(s * t for s, t in zip(sizes, taken))
    large_first = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for i in large_first:
        if rest > KNAPSACK_WORDS and sizes[i]:
            more = min(counts[i] - taken[i], (rest - KNAPSACK_WORDS) // sizes[i] + 1,
                       rest // sizes[i])
            taken[i] += more
            rest -= more * sizes[i]

    # Bit n of ``reached`` is set if some choice of the items so far has n words.
    reached, steps, limit = 1, [], (1 << (rest + 1)) - 1
    for i in large_first:
        left, pack = counts[i] - taken[i], 1
        left = min(left, rest // sizes[i]) if sizes[i] else 0
        while left and not reached >> rest & 1:
            pack = min(pack, left)
            steps.append((i, pack, reached))
            reached |= reached << (pack * sizes[i]) & limit
            left, pack = left - pack, pack * 2
    at = reached.bit_length() - 1
    for i, pack, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += pack
            at -= pack * sizes[i]
    return taken


def _fill_source(histogram: pd.DataFrame) -> pd.DataFrame:
    """Full copies and further documents by size, for one source."""
    histogram = histogram.sort_values("size")
    sizes, counts = histogram["size"].tolist(), histogram["n"].tolist()
    size, target = sum(s * n for s, n in zip(sizes, counts)), histogram["target"].iloc[0]
    copies = int(target // size) if size else 0
    budget = round(target - copies * size)
    return histogram[["source", "size", "n"]].assign(copies=copies, chosen=fill(sizes, counts, budget))


def mix_sources(docs: DataFrame, work_dir: str, weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each row of ``docs`` the mix takes, repeats counted.

    Returns id, ``size``, ``source_size``, ``target`` and ``taken``, a multiple of
    ``size``. Texts without words take part with size 0. Word counts are written
    once to ``work_dir``, so texts are read once.
    """
    count_words(docs, id_col, source_col, text_col).write.parquet(work_dir)
    sizes = docs.sparkSession.read.parquet(work_dir)
    targets = source_targets(sizes, weights, share, most)
    histogram = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    plan = (histogram.join(targets, F.equal_null(histogram["source"], targets["source"]))
            .select(histogram["source"], "size", "n", "source_size", "target"))
    filled = plan.groupBy("source").applyInPandas(
        _fill_source, "source string, size long, n long, copies long, chosen long")

    # A seeded order deals equal documents into parts small enough to sort; the
    # parts before say how many of a part's documents are still to be chosen.
    key = F.xxhash64(F.lit(seed), "id")
    parts = F.ceil(F.col("n") / ORDERED_ROWS)
    dealt = (sizes.alias("d").join(filled.alias("f"), F.equal_null("d.source", "f.source")
                                   & (F.col("d.size") == F.col("f.size")))
             .select("id", "d.source", "d.size", "n", "copies", "chosen", key.alias("key"))
             .withColumn("part", F.pmod(F.shiftrightunsigned("key", 20), parts)))
    part_sizes = dealt.where("chosen > 0 AND chosen < n").groupBy("source", "size", "part").agg(
        F.count("*").alias("members"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    part_sizes = part_sizes.withColumn("before", F.coalesce(F.sum("members").over(earlier), F.lit(0)))
    split = (dealt.where("chosen > 0 AND chosen < n").alias("d").join(
        part_sizes.alias("p"), F.equal_null("d.source", "p.source")
        & (F.col("d.size") == F.col("p.size")) & (F.col("d.part") == F.col("p.part")))
        .select("d.*", "before"))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("key", "id"))
    some = split.withColumn("again", (place + F.col("before") <= F.col("chosen")).cast("long"))
    rest = dealt.where("NOT (chosen > 0 AND chosen < n)").withColumn(
        "again", (F.col("chosen") > 0).cast("long"))
    columns = ["id", "source", "size", "copies", "again"]
    taken = some.select(columns).unionByName(rest.select(columns))
    return taken.join(targets.alias("t"), F.equal_null(taken["source"], F.col("t.source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        ((F.col("copies") + F.col("again")) * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix over all documents: weights 5, 2, 1, and half as many words again."""
    return mix_sources(read_table(spark, root, "documents"), scratch_dir(spark, "source-mix"))
