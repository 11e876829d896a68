"""A text corpus from raw documents to a training mix, in five stages.

Each stage takes (spark, docs, root), where ``docs`` has the columns of the
``documents`` table (doc_id, text, lang, source, n_chars) and ``root`` is the
folder of the tables. Every result is written as Parquet and read again for the
next stage, so a lost executor or a stopped run costs one stage at most.

Further columns stay as they are, whatever their names. Rows that share a doc_id count as one
document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.benchmark_leaks import drop_leaks
from ratewise.llm.compression_bands import keep_good
from ratewise.llm.grouping import stored
from ratewise.llm.jaccard_join import similar_groups
from ratewise.llm.line_dedup import dedup_lines
from ratewise.llm.source_mix import mix_sources
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with enough words, few repeats and an ordinary compression ratio."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that stay elsewhere.

    A document that loses lines and then has no word left goes; all others stay, those with
    a null or empty text or without a doc_id too.
    """
    left = dedup_lines(docs, scratch_dir(spark, "line-dedup"), count_col="_lines removed here")
    lost = F.col("_lines removed here") > 0
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (left.where(~lost | worded)
            .withColumn("n_chars", F.when(~lost, F.col("n_chars"))
                        .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.

    Documents without a word or without a doc_id have no copies and stay.
    """
    work = scratch_dir(spark, "near-copies")
    groups = similar_groups(docs, work)
    copies = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), f"{work}/copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, with ``copies``, how often each one is taken.

    A column that had this name is replaced. Documents without a word are never taken.
    """
    taken = mix_sources(docs, scratch_dir(spark, "source-mix")).where("taken > 0").groupBy(
        F.col("doc_id").alias("_id")).agg(F.max(F.expr("CAST(taken DIV size AS INT)")).alias("_copies"))
    own = [docs[c] for c in docs.columns if c != "copies"]
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).select(
        *own, taken["_copies"].alias("copies"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    work = scratch_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
