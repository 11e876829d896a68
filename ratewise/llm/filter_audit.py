"""How corpus filters interact: what each one removes, alone and after others.

Each filter is a letter, and a document's failures are a string of letters. The filters:

    A  fewer than 100 words
    B  fewer than 80 distinct words in 100
    C  more than 10 letters A-Z in 100 characters
    D  any of # $ % & * |
    E  a text that a document with a smaller id has too

Repeated texts are found with radix tries. A task first enters its own texts in a trie,
where the end of each text holds the least id; only that copy moves on, so a text
that a third of all documents share is sent once per task. Spark then deals texts out by ranges of
their first characters. Where many bytes begin alike, a longer prefix decides, until
every group is small or one single text. One trie for each group settles which
documents are repeats.

What filters remove in every order follows from the number of documents with each
combination of failures, 32 for five filters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTERS = "ABCDE"
# A task's first trie is sent on when its texts have so many bytes.
TRIE_BYTES = 16 << 20
# First prefix that groups texts, in characters, and how much longer each next one is.
PREFIX, LONGER = 16, 4

_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_SYMBOL = np.array([chr(b) in "#$%&*|" for b in range(256)])
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])
_ROWS = "doc_id {kind}, lang string, fails string, copies long, text string"
_NAMES = ["doc_id", "lang", "fails", "copies", "text"]


class Trie:
    """A compressed trie of whole texts. The end of each holds the copies with the least id."""

    def __init__(self) -> None:
        # A node is the bytes that lead to it, its children by first byte, and what it holds.
        self.root: list = [b"", {}, None]

    def end(self, text: bytes) -> list:
        """The node where ``text`` ends, made if need be."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                return child
            if not text.startswith(child[0], at):
                shared = _shared(child[0], text, at)
                lower = [child[0][shared:], child[1], child[2]]
                child[:] = [child[0][:shared], {lower[0][0]: lower}, None]
            at += len(child[0])
            node = child
        return node

    def texts(self) -> Iterator[tuple[bytes, list]]:
        """Every text with what its end holds."""
        open_ = [(b"", self.root)]
        while open_:
            before, (label, children, held) = open_.pop()
            text = before + label
            if held is not None:
                yield text, held
            open_ += [(text, child) for child in children.values()]


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on; not all of them do."""
    low, high = 0, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle
    return low


class Repeats:
    """Rows entered in a trie; those that turn out to be repeats gather in ``done``.

    The end of a text holds the least id, the failures and the rows of each language.
    """

    def __init__(self) -> None:
        self.trie, self.size, self.done = Trie(), 0, []

    def add(self, doc_id, lang, fails: str, copies: int, text: bytes) -> None:
        self.size += 100
        if doc_id is None:
            self.done.append((doc_id, lang, fails, copies, None))
            return
        node = self.trie.end(text)
        if node[2] is None:
            self.size += len(text)
        elif node[2][0] < doc_id:
            self.done.append((doc_id, lang, fails + "E", copies, None))
            return
        elif node[2][0] == doc_id:
            node[2][2][lang] = node[2][2].get(lang, 0) + copies
            return
        else:
            least, _, langs = node[2]
            self.done += [(least, own, fails + "E", n, None) for own, n in langs.items()]
        node[2] = (doc_id, fails, {lang: copies})

    def close(self, texts: bool) -> list[tuple]:
        """All rows; with ``texts``, those that may still be repeats keep theirs."""
        rows = self.done + [(doc_id, lang, fails, n, text.decode() if texts else None)
                            for text, (doc_id, fails, langs) in self.trie.texts()
                            for lang, n in langs.items()]
        self.trie, self.size, self.done = Trie(), 0, []
        return rows


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(rows), 2000):
        some = rows[first:first + 2000]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in some], field.type)
                                          for i, field in enumerate(schema)], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema(list(zip(_NAMES, [id_type, pa.string(), pa.string(), pa.int64(), pa.string()])))


def text_failures(texts: words.Texts) -> list[str]:
    """The letters of the filters A to D that each text fails."""
    start, end, owner = texts.words()
    hashes = texts.hashes(start, end)
    n = np.bincount(owner, minlength=texts.n)
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=texts.n)
    failed = [n < 100, 100 * distinct < 80 * n,
              100 * texts.per_text(_CAPITAL[texts.data]) > 10 * texts.per_text(_CHARACTER[texts.data]),
              texts.per_text(_SYMBOL[texts.data]) > 0]
    return ["".join(letter for letter, f in zip("ABCD", flags) if f) for flags in zip(*failed)]


def _local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, schema = Repeats(), None
    for batch in batches:
        schema = _schema(batch.schema.field(0).type)
        ids, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for row, texts in words.runs(batch.column(2)):
            data = texts.data.tobytes()
            for i, fails in enumerate(text_failures(texts)):
                held.add(ids[row + i], langs[row + i], fails, 1,
                         data[texts.offsets[i]:texts.offsets[i + 1]])
            if held.size > TRIE_BYTES:
                yield from _batches(held.close(texts=True), schema)
    if schema:
        yield from _batches(held.close(texts=True), schema)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, schema, group, rows = Repeats(), None, None, []
    for batch in batches:
        schema = _schema(batch.schema.field(0).type)
        for *row, text, prefix, branch in zip(*[c.to_pylist() for c in batch.columns]):
            if text is None:
                rows.append((*row, None))
                continue
            if (prefix, branch) != group:
                rows += held.close(texts=False)
                group = (prefix, branch)
            held.add(*row, text.encode())
        yield from _batches(rows, schema)
        rows = []
    if schema:
        yield from _batches(held.close(texts=False), schema)


def _branch(docs: DataFrame, parts: int) -> Column:
    """Hash of the shortest prefix of ``text`` whose texts fit a part, or are all the same."""
    size = F.octet_length("text")
    limit = (docs.agg(F.sum(size)).first()[0] or 0) // parts + 1
    length, levels = PREFIX, []
    while True:
        prefix = F.xxhash64(F.substring("text", 1, length))
        # Each holds over one part in ``parts`` of all bytes, so there are fewer than ``parts``.
        large = [r[0] for r in docs.groupBy(prefix.alias("prefix")).agg(
            F.sum(size).alias("size"), F.min(F.xxhash64("text")).alias("a"),
            F.max(F.xxhash64("text")).alias("b")).where((F.col("size") > limit) & (F.col("a") != F.col("b")))
            .select("prefix").collect()]
        levels.append((prefix, large))
        if not large:
            break
        docs, length = docs.where(prefix.isin(large)), length * LONGER
    branch = levels[-1][0]
    for prefix, large in reversed(levels[:-1]):
        branch = F.when(prefix.isin(large), branch).otherwise(prefix)
    return branch


def failed_filters(docs: DataFrame) -> DataFrame:
    """The filters that each document fails: ``doc_id``, ``lang``, ``fails``, ``copies``.

    Null texts read as empty. A row without doc_id has no smaller id and is none; rows that agree
    in text and doc_id are no repeats of each other, and ``copies`` counts those of one language.
    """
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = _ROWS.format(kind=docs.schema["doc_id"].dataType.simpleString())
    branch = _branch(docs, parts)
    # Rows that are settled have no text and are spread by their id.
    rows = docs.mapInArrow(_local, schema).withColumns({
        "prefix": F.coalesce(F.substring("text", 1, PREFIX), F.lit("")),
        "branch": F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(branch)})
    return (rows.repartitionByRange(parts, "prefix", "branch").sortWithinPartitions("prefix", "branch")
            .mapInArrow(_across, schema).drop("text"))


def _total(rows: Column, value: str) -> Column:
    return F.aggregate(rows, F.lit(0).cast("long"), lambda total, r: total + r[value])


def interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at its step, for every order of the filters and every part.

    ``failures`` has the columns part, fails (letters), copies (the documents that a row stands
    for), good and toxic (whether labelled so; null is no).
    Columns: part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley (removed by the filter, summed over all orders).
    """
    orders = ["".join(p) for p in permutations(filters)]
    counts = failures.groupBy("part", "fails").agg(
        F.sum("copies").alias("n"),
        *[F.sum(F.when(F.col(c), F.col("copies")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    # At most one element for each combination of filters.
    tables = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("all"))
    steps = (tables.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("own", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("substring(filter_order, 1, step - 1)")))

    def untouched(r: Column) -> Column:
        return F.call_function("translate", r["fails"], F.col("before"), F.lit("")) == r["fails"]

    steps = steps.withColumn("failing", F.filter("all", lambda r: F.contains(r["fails"], F.col("own"))))
    steps = steps.withColumn("taken", F.filter("failing", untouched))
    return steps.select(
        "part", "filter_order", "step",
        (_total(F.filter("all", untouched), "n") - _total(F.col("taken"), "n")).alias("kept"),
        _total(F.col("taken"), "n").alias("removed"),
        (_total(F.col("failing"), "n") - _total(F.col("taken"), "n")).alias("redundant"),
        _total(F.filter("failing", lambda r: r["fails"] == F.col("own")), "n").alias("unique_fails"),
        _total(F.col("taken"), "good").alias("good_lost"),
        _total(F.col("taken"), "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        F.aggregate("failing", F.lit(0).cast("long"), lambda total, r: total + (
            r["n"] * len(orders) / F.length(r["fails"])).cast("long")).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five filters for each language (null: empty string).

    A document is good or toxic if any of its rows in ``labels`` (doc_id, quality, toxic) says 1.
    """
    marked = labels.where("quality = 1 OR toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    failures = failed_filters(docs).join(marked, "doc_id", "left")
    return interactions(failures.withColumn("part", F.coalesce("lang", F.lit(""))))


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """The filters' interactions over all documents."""
    return audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
