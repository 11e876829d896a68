"""Written intermediate tables, and groups of rows as Arrow slices.

Arrow slices serve many small groups with little cost each.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Spark's setting to remove the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` and read again.

    This cuts the lineage, and shows Spark the size of the table when it plans a join.
    Nothing reads the shuffle files after that, so Spark removes them at once, instead of keeping
    those of all steps until the driver next collects garbage.
    """
    conf = frame.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return frame.sparkSession.read.parquet(path)


def repeated_keys(rows: DataFrame, spread: str, once: bool = False) -> DataFrame:
    """The rows of which the first column's value occurs again, and a few others.

    The first two columns are whole numbers, never null. With ``once``, rows that
    agree in both count as one, and only these two are returned.

    Most keys of a large table occur once. One shuffle finds the others: ranges of
    the first two columns and ``spread`` split even a key that a third of all rows
    have, and neighbours in the sorted rows tell whether a key occurs again. The rows
    at both ends of a task always stay, as their key may go on in the next range.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_stays = None, True
        for batch in batches:
            if not len(batch):
                continue
            batch = pa.concat_batches([held, batch]) if held is not None else batch
            if once:
                key, second = (batch.column(i).to_numpy() for i in (0, 1))
                new = np.concatenate(([True], (key[1:] != key[:-1]) | (second[1:] != second[:-1])))
                batch = batch.filter(pa.array(new))
            key = batch.column(0).to_numpy()
            same = key[1:] == key[:-1]
            before, after = np.concatenate(([held_stays], same)), np.concatenate((same, [False]))
            yield batch.slice(0, len(batch) - 1).filter(pa.array((before | after)[:-1]))
            held, held_stays = batch.slice(len(batch) - 1), bool(before[-1])
        if held is not None:
            yield held

    names = rows.columns[:2]
    near = rows.repartitionByRange(*names, spread).sortWithinPartitions(*names)
    near = near.select(*names) if once else near
    return near.mapInArrow(keep, near.schema)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[pa.RecordBatch]]:
    """The pieces of each run of rows that agree in the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        table = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], axis=1)
        starts = np.flatnonzero(np.any(table[1:] != table[:-1], axis=1)) + 1
        edges = [0, *starts.tolist(), len(batch)]
        for low, high in zip(edges[:-1], edges[1:]):
            if held and (low or not np.array_equal(table[0], last)):
                yield held
                held = []
            held.append(batch.slice(low, high - low))
        last = table[-1]
    if held:
        yield held


def key_starts(batch: pa.RecordBatch, keys: int) -> np.ndarray:
    """Whether each row differs from the one before in the first ``keys`` columns."""
    new = np.ones(len(batch), dtype=bool)
    columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that never end within a run of the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = held[-1].slice(len(held[-1]) - 1) if held else batch.slice(0, 1)
        starts = np.flatnonzero(key_starts(pa.concat_batches([last, batch]), keys)[1:])
        starts = starts if held else starts[starts > 0]
        if len(starts):
            yield pa.concat_batches([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def links_by_group(rows: DataFrame, keys: list[str],
                   link: Callable[[pa.RecordBatch], list[tuple[int, int]]],
                   possible: Callable[[pa.RecordBatch], np.ndarray] | None = None) -> DataFrame:
    """All pairs ``a``, ``b`` that ``link`` finds in each group of rows.

    ``keys`` are whole numbers and come first in ``rows``. ``possible`` looks at many whole
    groups at once and tells which of their rows can have a link at all.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        if possible is not None:
            batches = (batch.filter(pa.array(possible(batch))) for batch in whole_groups(batches, len(keys)))
        for pieces in groups(batches, len(keys)):
            group = pieces[0] if len(pieces) == 1 else pa.concat_batches(pieces)
            found += link(group)
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(find, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(p[i]) for p in found], pa.int64())
                                       for i in (0, 1)], names=["a", "b"])


def lists(column: pa.Array) -> list[np.ndarray]:
    """A column of lists of whole numbers as numpy arrays."""
    values = column.flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().to_numpy())
    return [values[a:b] for a, b in zip(np.concatenate(([0], ends[:-1])), ends)]
