"""Hard negatives for training retrieval models, found with packed R-trees.

For an anchor and one of its positives, a hard negative is a vector of another
label whose inner product with the anchor comes close to the positive's, without
exceeding it.

Vectors are packed by sort-tile-recursive: Spark deals them out by ranges of one
coordinate, and tasks cut their share into slabs along one coordinate after the
other until a page is full. Each page is a row of the index, with its vectors. The
least and greatest values of its coordinates bound every inner product with an anchor from
both sides. A search takes the most promising box first, leaves out boxes outside
the wanted scores, and ends when the rest is strictly below the worst result held.

Anchors are searched in blocks of a fixed size, which tasks receive whole. A first search of
one page in sixteen finds a score that each anchor's results reach at least,
so the search of all pages returns few rows, however many tasks it has. All
results are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.grouping import lists, stored
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vectors of a page, boxes under a box, and pages that a search holds at a time.
PAGE, FANOUT, TREE = 256, 16, 256
# Anchors that tasks receive at a time.
BLOCK = 4096
# One page in so many is searched first.
SAMPLE = 16
# Beyond any score.
_WIDE = 1 << 62
# Whole-number components stay within this, so scores of 128 components fit 64 bits.
LARGEST = 1 << 27

_INDEX = "page long, ids array<long>, labels array<int>, points array<long>"
_FOUND = "anchor_id long, place long, positive_id long, positive_score long, id long, score long"
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
           "negative_score long")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down and kept within ``LARGEST``."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))))


def finite(vector: Column) -> Column:
    """Whether a vector is there, with no null, infinite or NaN component."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                         & (F.abs(x) != float("inf")))


def pages(points: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each page, by cutting the points into slabs along every coordinate."""
    axes = np.argsort(-np.ptp(points, axis=0), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        n = -(-len(rows) // PAGE)
        if n <= 1:
            yield rows
            return
        slabs = max(2, int(np.ceil(n ** (1 / max(1, len(axes) - depth)))))
        if len(axes):
            rows = rows[np.argsort(points[rows, axes[depth % len(axes)]], kind="stable")]
        size = -(-n // slabs) * PAGE
        for first in range(0, len(rows), size):
            yield from cut(rows[first:first + size], depth + 1)

    return cut(np.arange(len(points)), 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of one width; what a shorter one lacks is 0."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, values in zip(out, lists(column)):
        row[:len(values)] = values
    return out


def build_index(vectors: DataFrame, width: int, path: str) -> DataFrame:
    """Pages of ``id``, ``label``, ``vector``, written to ``path``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(2), width)
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for rows in pages(points) if len(points) else ():
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[rows[0]]], pa.int64()), pa.array([ids[rows]], pa.list_(pa.int64())),
                    pa.array([labels[rows]], pa.list_(pa.int32())),
                    pa.array([points[rows].ravel()], pa.list_(pa.int64()))],
                    names=["page", "ids", "labels", "points"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = vectors.select("id", "label", "vector").repartitionByRange(
        parts, F.get("vector", F.lit(0)), "id")
    return stored(dealt.mapInArrow(pack, _INDEX), path)


class Search(NamedTuple):
    """What to find: vectors by inner product with ``vector``, within ``low`` and ``high``.

    ``place`` is the positive's among those of the anchor, 0 when positives are to be found.
    """

    anchor: int
    label: int
    vector: np.ndarray
    low: int
    high: int
    place: int = 0
    positive: int | None = None
    score: int | None = None

    def wants(self, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Others of the same label, or for a given positive those of other labels."""
        if not self.place:
            return (labels == self.label) & (ids != self.anchor)
        return labels != self.label


class Tree:
    """Boxes over some pages. The boxes of a level are packed in the order of those below."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.leaves = leaves
        low = np.stack([points.min(axis=0) for _, _, points in leaves])
        high = np.stack([points.max(axis=0) for _, _, points in leaves])
        self.levels = [(low, high)]
        while len(low) > FANOUT:
            first = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            self.levels.append((low, high))

    def search(self, want: Search, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best``, (negated score, id) in order, with what this tree adds to its first ``k``."""
        vector = want.vector.astype(self.levels[0][0].dtype)
        queue: list[tuple[int, int, int]] = []

        def push(level: int, first: int, past: int) -> None:
            low, high = (side[first:past] * vector for side in self.levels[level])
            most, least = np.maximum(low, high).sum(axis=1), np.minimum(low, high).sum(axis=1)
            for i in np.flatnonzero((most >= want.low) & (least <= want.high)):
                heappush(queue, (-min(int(most[i]), want.high), level, first + int(i)))

        push(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            bound, level, node = heappop(queue)
            if len(best) == k and bound > best[-1][0]:
                break
            if level:
                push(level - 1, node * FANOUT, (node + 1) * FANOUT)
                continue
            ids, labels, points = self.leaves[node]
            scores = points @ vector
            least = max(want.low, -best[-1][0]) if len(best) == k else want.low
            fit = np.flatnonzero((scores >= least) & (scores <= want.high) & want.wants(ids, labels))
            if len(fit):
                first = fit[np.lexsort((ids[fit], -scores[fit]))[:k]]
                best = sorted(best + [(-int(scores[i]), int(ids[i])) for i in first])[:k]
        return best


def first_by_score(index: DataFrame, searches: list[Search], width: int, k: int) -> DataFrame:
    """The first ``k`` results of each search, with their ``rank``."""
    peak = max([int(np.abs(s.vector).max(initial=0)) for s in searches], default=0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in searches]
        for batch in batches:
            for first in range(0, len(batch), TREE):
                some = batch.slice(first, TREE)
                points = [p.reshape(-1, width) for p in lists(some.column(2))]
                # Doubles multiply faster and are exact below 2**53.
                top = max(int(np.abs(p).max(initial=0)) for p in points)
                kind = np.float64 if top * peak * max(1, width) < 1 << 53 else np.int64
                tree = Tree(list(zip(lists(some.column(0)), lists(some.column(1)),
                                     [p.astype(kind) for p in points])))
                best = [tree.search(s, held, k) for s, held in zip(searches, best)]
        rows = [(s.anchor, s.place, s.positive, s.score, i, -score)
                for s, held in zip(searches, best) for score, i in held]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in range(6)],
            names=["anchor_id", "place", "positive_id", "positive_score", "id", "score"])

    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "id")
    return (index.select("ids", "labels", "points").mapInArrow(find, _FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _raised(index: DataFrame, searches: list[Search], width: int, k: int) -> list[Search]:
    """The searches with the score that ``k`` vectors of a few pages reach as their least one."""
    some = index.where(F.pmod(F.xxhash64("page"), F.lit(SAMPLE)) == 0)
    reached = {(r["anchor_id"], r["place"]): r["score"]
               for r in first_by_score(some, searches, width, k).where(F.col("rank") == k).collect()}
    return [s._replace(low=max(s.low, reached.get((s.anchor, s.place), s.low))) for s in searches]


def mine_negatives(vectors: DataFrame, anchors: DataFrame, work: str, positives: int = 5,
                   negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives of each anchor's best positives.

    ``vectors`` and ``anchors`` have ``id``, ``label`` and ``vector``, whole numbers without
    nulls; further columns don't matter. Positives are the ``positives`` other rows of the anchor's label
    with the highest scores. Negatives have other labels and score from ``low`` to ``high`` percent
    of the positive. Equal scores go by smaller id. An anchor listed more than once
    counts once, with its least label and vector. Shorter vectors count as ending in zeros.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    index = build_index(vectors, width, f"{work}/index")
    anchors = stored(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
                     .select("id", "a.*"), f"{work}/anchors")
    blocks = max(1, -(-anchors.count() // BLOCK))
    for block in range(blocks):
        # About BLOCK anchors, and as many times ``positives`` searches.
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        searches = [Search(i, label, vector, -_WIDE, _WIDE) for i, label, vector in zip(
            own.column("id").to_pylist(), own.column("label").to_pylist(),
            _matrix(own.column("vector").combine_chunks(), width))]
        by_anchor = {s.anchor: s for s in searches}
        best = first_by_score(index, _raised(index, searches, width, positives), width, positives)
        pairs = [by_anchor[r["anchor_id"]]._replace(
            place=r["rank"], positive=r["id"], score=r["score"],
            low=-(-low * r["score"] // 100), high=high * r["score"] // 100) for r in best.collect()]
        pairs = [p for p in pairs if p.low <= p.high]
        first_by_score(index, _raised(index, pairs, width, negatives), width, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{work}/found/{block}")
    return spark.read.schema(_RESULT).parquet(*[f"{work}/found/{block}" for block in range(blocks)])


def labelled_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives among all labelled vectors, for every hundredth of them.

    Vectors count in steps of 1/256. Every seventh has the next label, which makes labels
    disagree with the vectors here and there, as labels given by people do.
    """
    rows = read_table(spark, root, "embeddings").where(
        F.col("label").isNotNull() & finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select(F.col("vec_id").alias("id"), label.cast("int").alias("label"),
                          whole_numbers(F.col("embedding")).alias("vector"))
    return mine_negatives(vectors, vectors.where("id % 100 = 0"), scratch_dir(spark, "negatives"))
