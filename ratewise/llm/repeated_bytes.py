"""Exact removal of long repeated strings, within and across documents.

A byte goes if some string of ``LENGTH`` bytes around it also starts elsewhere.
Hashing every such string would move many times the corpus. Instead each string
is represented by its anchor: the ``GRAM`` bytes inside it with the least hash.
Equal strings have equal anchors at the same place, and neighbouring strings
mostly share theirs, so there is one anchor for some eighty bytes.

An anchor's context is all bytes that a string with this anchor can cover. Where
anchor and context occur again, all of the context is repeated. Where only the
anchor does, as at the ends of a shared passage, the different contexts are
compared string by string: in one task while an anchor has few of them, otherwise
by counting the hashes of their strings. Matches don't cross documents.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.llm.grouping import repeated_keys
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 200
GRAM = 40
# Bytes of a string beside its anchor, all of which can be on either side.
SIDE = LENGTH - GRAM

# Different contexts of one anchor that one task compares; a few megabytes.
TASK_CONTEXTS = 10_000

# Texts hashed at once: their anchors take about a hundred times as much memory.
RUN_BYTES = 1 << 19

# Rows that one step returns to Spark at once.
PIECE = 5_000

_PLACE = np.uint64((1 << 24) - 1)


def anchors(texts: words.Texts) -> tuple[np.ndarray, ...]:
    """Text number, place, hash and context hash of every anchor of a run of texts."""
    n = len(texts.data) - GRAM + 1
    if len(texts.data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    place = np.arange(n)
    grams = texts.hashes(place, place + GRAM)
    # The least hash of each SIDE + 1 neighbours, the first of equal ones.
    least, width = (grams & ~_PLACE) | (place.astype(np.uint64) & _PLACE), 1
    while 2 * width <= SIDE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := SIDE + 1 - width:
        least = np.minimum(least[:-rest], least[rest:])
    start = np.arange(len(least))
    owner = np.repeat(np.arange(texts.n), np.diff(texts.offsets))[:len(least)]
    inside = start + LENGTH <= texts.offsets[owner + 1]
    start, least = start[inside], (least[inside] & _PLACE).astype(np.int64)
    at = np.unique(start + (least - start) % (int(_PLACE) + 1))
    owner = np.searchsorted(texts.offsets, at, side="right") - 1
    low = np.maximum(at - SIDE, texts.offsets[owner])
    high = np.minimum(at + LENGTH, texts.offsets[owner + 1])
    context = words.mix(texts.hashes(low, high) ^ words.mix((at - low).astype(np.uint64)))
    return owner, at - texts.offsets[owner], grams[at].view(np.int64), context.view(np.int64)


def string_hashes(anchor: np.ndarray, before: np.ndarray, contexts: list[bytes]
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place in the contexts, the rows with a string there and the hashes of these.

    ``before`` is the number of a context's bytes before its anchor, and places
    count from ``SIDE`` bytes before it. Strings of different anchors differ in hash.
    """
    n, columns = len(contexts), SIDE + LENGTH
    table = np.zeros((n, columns), dtype=np.uint8)
    for row, b, text in zip(table, before, contexts):
        row[SIDE - b:SIDE - b + len(text)] = np.frombuffer(text, dtype=np.uint8)
    end = SIDE - before + np.array([len(c) for c in contexts], dtype=np.int64)
    values, base = words._VALUES, words._BASE
    inverse, top = np.uint64(pow(base, -1, 1 << 64)), np.uint64(pow(base, LENGTH - 1, 1 << 64))
    rolling, power = np.zeros(n, dtype=np.uint64), 1
    for i in range(LENGTH):
        rolling += values[table[:, i]] * np.uint64(power)
        power = power * base % (1 << 64)
    salt = words.mix(anchor.view(np.uint64))
    for start in range(SIDE + 1):
        rows = np.flatnonzero((start >= SIDE - before) & (start + LENGTH <= end))
        yield start, rows, words.mix(rolling[rows]) ^ salt[rows]
        if start < SIDE:
            rolling = ((rolling - values[table[:, start]]) * inverse
                       + values[table[:, start + LENGTH]] * top)


def shared_strings(anchor: np.ndarray, before: np.ndarray, contexts: list[bytes]
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Where repeated strings begin and end in each context, relative to its anchor.

    ``before`` is the number of a context's bytes before its anchor. Only contexts
    of one anchor are compared. Without a repeated string both values are 0.
    """
    first, last = np.full(len(contexts), SIDE + LENGTH), np.full(len(contexts), -1)
    for start, rows, hashes in string_hashes(anchor, before, contexts):
        _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = rows[times[which] > 1]
        first[again] = np.minimum(first[again], start)
        last[again] = start
    found = last >= 0
    return np.where(found, first - SIDE, 0), np.where(found, last + LENGTH - SIDE, 0)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in words.runs(batch.column(1), size=RUN_BYTES):
            owner, at, anchor, context = anchors(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(context), batch.column(0).take(pa.array(owner + row)),
                 pa.array(at)], names=["anchor", "context", "id", "at"])


def _read_contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["anchor", "context", "before", "bytes"]
    for frame in frames:
        rows = []
        for text, wanted in zip(frame["text"], frame["wanted"]):
            data = text.encode()
            for w in wanted:
                low = max(0, w["at"] - SIDE)
                rows.append((w["anchor"], w["context"], w["at"] - low, data[low:w["at"] + LENGTH]))
                if len(rows) == PIECE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the contexts of each anchor; those of one anchor follow one another."""
    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        low, high = shared_strings(rows["anchor"].to_numpy(), rows["before"].to_numpy(),
                                   rows["bytes"].to_pylist())
        return pa.RecordBatch.from_arrays([rows["anchor"], rows["context"], pa.array(low), pa.array(high)],
                                          names=["anchor", "context", "low", "high"])

    held = None
    for batch in batches:
        if len(batch):
            held = pa.concat_batches([held, batch]) if held is not None else batch
            # The last anchor may go on in the next batch.
            anchor = held["anchor"].to_numpy()
            whole = len(held) - int(np.argmax(anchor[::-1] != anchor[-1])) if anchor[0] != anchor[-1] else 0
            if whole:
                yield compared(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None:
        yield compared(held)


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of every string of each context."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = batch.slice(at, 1000)
            for start, own, hashes in string_hashes(rows["anchor"].to_numpy(), rows["before"].to_numpy(),
                                                    rows["bytes"].to_pylist()):
                own = pa.array(own)
                yield pa.RecordBatch.from_arrays(
                    [rows["anchor"].take(own), rows["context"].take(own),
                     pa.array(np.full(len(own), start)), pa.array(hashes.view(np.int64))],
                    names=["anchor", "context", "start", "string"])


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, spans in zip(frame["text"], frame["spans"]):
            data, kept, at, removed, count = (text or "").encode(), hashlib.sha256(), 0, 0, 0
            pieces, past = [], -1
            for span in sorted((s["low"], s["high"]) for s in (spans if spans is not None else ())):
                low, high = max(span[0], at), min(span[1], len(data))
                if high > low:
                    count += span[0] > past
                    pieces.append(data[at:low])
                    removed += high - low
                    at = past = high
            pieces.append(data[at:])
            rest = b"".join(pieces)
            kept.update(rest)
            rows.append((len(data), removed, count, kept.hexdigest(), rest.decode(errors="replace")))
        yield pd.concat([frame[["id"]].reset_index(drop=True), pd.DataFrame(
            rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])], axis=1)


def remove_repeats(docs: DataFrame, work_dir: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text`` of every row.

    A null text counts as empty. Ids must be distinct and not null for a text to
    lose bytes; rows without an id are returned whole. ``kept_text`` shows a
    replacement character where a removed string began or ended inside one; the
    hash is that of the remaining bytes themselves.
    """
    spark = docs.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    found = narrow.where("id IS NOT NULL").mapInArrow(
        _places, f"anchor long, context long, id {kind}, at long")
    repeated = kept(repeated_keys(found, "id"), "repeated")

    contexts = repeated.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "at")).alias("place"))
    several = contexts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    different = kept(contexts.join(several, "anchor").select("anchor", "context", "place", "kinds"), "different")

    def read(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy(F.col("place.id").alias("id")).agg(F.collect_list(
            F.struct(F.col("place.at").alias("at"), "anchor", "context")).alias("wanted"))
        return narrow.join(wanted, "id").select("text", "wanted").mapInPandas(
            _read_contexts, "anchor long, context long, before long, bytes binary")

    few = read(different.where(F.col("kinds") <= TASK_CONTEXTS)).repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_compare, "anchor long, context long, low long, high long")
    parts = kept(few, "extents")
    many = different.where(F.col("kinds") > TASK_CONTEXTS)
    if not many.isEmpty():
        strings = kept(read(many).mapInArrow(
            _hash_strings, "anchor long, context long, start long, string long"), "strings")
        place = ["anchor", "start", "string"]
        again = strings.groupBy(place).agg(F.count("*").alias("n")).where("n > 1").select(place)
        parts = parts.unionByName(kept(strings.join(again, place).groupBy("anchor", "context").agg(
            (F.min("start") - SIDE).alias("low"), (F.max("start") + LENGTH - SIDE).alias("high")), "counted"))

    # A context that occurs again is repeated as a whole; others as far as compared.
    whole = contexts.where("n > 1").select("anchor", "context", F.lit(-SIDE).cast("long").alias("low"),
                                           F.lit(LENGTH).cast("long").alias("high"))
    single = contexts.where("n = 1").select("anchor", "context")
    extents = whole.unionByName(parts.where("high > low").join(single, ["anchor", "context"]))
    spans = (repeated.join(extents, ["anchor", "context"]).groupBy("id").agg(F.collect_list(F.struct(
        F.greatest(F.col("at") + F.col("low"), F.lit(0)).alias("low"),
        (F.col("at") + F.col("high")).alias("high"))).alias("spans")))
    return narrow.join(spans, "id", "left").mapInPandas(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "kept_text string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What exact removal of repeated strings leaves of every document."""
    return remove_repeats(read_table(spark, root, "documents"),
                          scratch_dir(spark, "repeated-bytes")).drop("kept_text")
