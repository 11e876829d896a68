"""Benchmark decontamination: documents that contain items of a test set.

An item is far shorter than the documents that may contain it, so the similarity
of both sets of word runs (shingles) is small even for a full copy. What counts
is containment: the share of the item's shingles that the document has. Items
are partitioned by size. Each keeps its smallest shingle hashes (MinHash), in a
number fixed by the partition: one more than the shingles that may be missing.
A document with enough of the item therefore always has some of them, and the
count of those it has bounds the containment from above. Candidates are verified
on all shingles, so the result is exact up to collisions of 64-bit hashes.

Words are lower-cased and have no punctuation. The test set is read in blocks of
a fixed size, each of which passes over all documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Text of the test set that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20

# A partition's largest item has at most so many times the shingles of its smallest.
PARTITION_RATIO = 1.25


class Items:
    """A block of test items: their shingle sets, and an index of their smallest hashes."""

    def __init__(self, ids: list, texts: list[str], share: float = MIN_CONTAINMENT):
        self.ids, self.sets, self.lengths, self.share = [], [], [], share
        for row, run in words.runs(pa.array(texts, pa.string()), lower=True):
            _, _, owner = run.plain_words()
            counts = np.bincount(owner, minlength=run.n)
            for i, found in enumerate(words.shingle_sets(run, SHINGLE_WORDS, plain=True)):
                if len(found):
                    self.ids.append(ids[row + i])
                    self.sets.append(found)
                    self.lengths.append(min(int(counts[i]), SHINGLE_WORDS))
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        partition = np.floor(np.log(np.maximum(sizes, 1)) / np.log(PARTITION_RATIO) + 1e-9)
        largest = np.ceil(PARTITION_RATIO ** (partition + 1))
        kept = np.minimum(sizes, np.floor((1 - share) * largest + 1e-9).astype(np.int64) + 1)
        missing = sizes - np.ceil(share * sizes - 1e-9).astype(np.int64)
        self.least = np.maximum(kept - missing, 1)
        hashes = [s[:k] for s, k in zip(self.sets, kept)]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        order = np.argsort(flat := np.concatenate([np.zeros(0, np.uint64), *hashes]), kind="stable")
        self.hashes, self.owner = flat[order], owner[order]

    def matches(self, texts: words.Texts) -> Iterator[tuple[int, int, float]]:
        """Text number, item number and containment of every item that a text contains."""
        if not self.sets:
            return
        start, end, text_of = texts.plain_words()
        hashes = texts.hashes(start, end)
        for length in sorted(set(self.lengths)):
            found, first = words.shingles(hashes, text_of, length)
            owner = text_of[first]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            for text in np.unique(owner[self.hashes[at] == found]):
                own = np.unique(found[slice(*np.searchsorted(owner, (text, text + 1)))])
                left = np.searchsorted(self.hashes, own, side="left")
                right = np.searchsorted(self.hashes, own, side="right")
                hits = np.concatenate([self.owner[a:b] for a, b in zip(left, right) if a < b])
                items, counts = np.unique(hits, return_counts=True)
                for item in items[counts >= self.least[items]]:
                    if self.lengths[item] == length:
                        held = np.isin(self.sets[item], own, assume_unique=True).mean()
                        if held >= self.share - 1e-12:
                            yield int(text), int(item), float(held)


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text"
                ) -> Iterator[Items]:
    """The test set in blocks of about ``BLOCK_BYTES``; items without words are left out."""
    ids, texts, size = [], [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(id_col, text_col)
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Every pair of a document and a test item it contains, with the ``containment``.

    Null and empty texts contain nothing; an item of fewer than five words is
    found as a whole. Repeated rows of either table give repeated pairs.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    result_type = f"{id_col} {kind}, item_id {item_type}, containment double"

    def search(block: Items):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, texts in words.runs(batch.column(1), lower=True):
                    found = list(block.matches(texts))
                    ids = batch.column(0).take(pa.array([row + t for t, _, _ in found], pa.int64()))
                    items = pa.array([block.ids[i] for _, i, _ in found])
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [ids, items, pa.array([share for _, _, share in found])],
                            names=[id_col, "item_id", "containment"])
        return rows

    result = docs.sparkSession.createDataFrame([], result_type)
    for block in item_blocks(benchmark):
        result = result.unionByName(narrow.mapInArrow(search(block), result_type))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns."""
    at, schema = docs.columns.index(text_col), docs.schema

    def clean(block: Items):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, texts in words.runs(batch.column(at), lower=True):
                    keep = np.ones(texts.n, dtype=bool)
                    keep[[text for text, _, _ in block.matches(texts)]] = False
                    yield batch.slice(row, texts.n).filter(pa.array(keep))
        return rows

    for block in item_blocks(benchmark):
        docs = docs.mapInArrow(clean(block), schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, as pairs."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
