"""Quality rules: counts of words and repeats, and bands of compression ratios.

Text that a compressor shrinks far more than prose is repetitive; text that it
can hardly shrink is noise, such as encoded data. Ratios depend on length, as a
short text gives the compressor little to learn from, so every length has its
own limits. They apply to the whole text and to each fixed chunk of a long one,
which finds a repetitive or unreadable stretch between ordinary pages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8192
LEVEL = 3

# Least length in bytes, then the least and largest accepted ratio of compressed
# to plain size. Shorter texts have no limits: the frame alone outweighs them.
BANDS = ((200, 0.25, 0.92), (500, 0.22, 0.82), (1000, 0.20, 0.72), (4000, 0.15, 0.68))

# The base rules: fewest words, and the largest percentage of repeated words.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, ratio double, worst_low_chunk double, "
            "worst_high_chunk double, base_failed boolean, kept boolean")


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    """Whether a text of ``size`` bytes may have this compression ratio."""
    limits = [(low, high) for least, low, high in bands if size >= least]
    return not limits or limits[-1][0] <= ratio <= limits[-1][1]


def _repeated_words(texts: words.Texts, start, end, owner) -> np.ndarray:
    """Per text, the words inside 5-word windows that the text has twice or more."""
    window, first = words.shingles(texts.hashes(start, end), owner, 5)
    _, where, times = np.unique(window ^ words.mix(owner[first].astype(np.uint64)),
                                return_inverse=True, return_counts=True)
    again = first[times[where] > 1]
    edges = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + 5, -1)
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=texts.n)


def _measure(texts: words.Texts, bands) -> dict[str, np.ndarray]:
    """All measures of a run of texts."""
    start, end, owner = texts.words()
    n_words = np.bincount(owner, minlength=texts.n)
    line_start, line_end, line_owner = texts.lines()
    lines = texts.hashes(line_start, line_end) ^ words.mix(line_owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    repeated = _repeated_words(texts, start, end, owner)
    characters = (texts.data & 0xC0) != 0x80
    spaces = np.isin(texts.data, np.frombuffer(b"\t\n\v\f\r ", dtype=np.uint8))

    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    ratio, low, high, fits = (np.ones(texts.n) for _ in range(4))
    for i in range(texts.n):
        text = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
        if not len(text):
            continue
        ratio[i] = low[i] = high[i] = len(pack(text)) / len(text)
        fits[i] = in_band(len(text), ratio[i], bands)
        if len(text) > CHUNK_BYTES:
            chunks = [text[at:at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
            rated = [(len(c), len(pack(c)) / len(c)) for c in chunks]
            fits[i] = fits[i] and all(in_band(size, r, bands) for size, r in rated)
            low[i], high[i] = min(r for _, r in rated), max(r for _, r in rated)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(characters & ~spaces),
        "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": (np.bincount(line_owner, minlength=texts.n)
                        - np.bincount(line_owner[first], minlength=texts.n)),
        "n_repeat_words": repeated,
        "ratio": ratio, "worst_low_chunk": low, "worst_high_chunk": high,
        "base_failed": failed, "kept": ~failed & (fits > 0),
    }


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    bands=BANDS) -> DataFrame:
    """One row of measures and the verdict ``kept`` per row of ``docs``.

    A null or empty text has no words, so it fails the base rules. Repeated
    rows give repeated results; other columns are ignored.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(1)):
                found = _measure(texts, bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts.n), *map(pa.array, found.values())],
                    names=["id", *found])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(rate, f"id {kind}, {MEASURES}").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text", bands=BANDS) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one scan."""
    at = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(at)):
                yield batch.slice(row, texts.n).filter(pa.array(_measure(texts, bands)["kept"]))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    return measure_quality(read_table(spark, root, "documents"))
