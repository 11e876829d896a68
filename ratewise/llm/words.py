"""Words, lines and shingles of whole texts, hashed for a run of rows at once.

Texts arrive as Arrow string columns. Their bytes are hashed with numpy in
runs of a few megabytes, so no Python object is made per word and the memory
of a task does not depend on the size of its partition. A word is a run of
bytes other than space, tab, newline, vertical tab, form feed and carriage
return, which in UTF-8 is the same as a run of such characters.

Hashes have 64 bits and depend on the bytes alone, so they agree between tasks,
executors and runs. Tasks receive this module by value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as a process needed them.

    They take many megabytes and are quickly made, so they stay out of what tasks receive.
    """

    up = down = np.zeros(0, dtype=np.uint64)

    def __getstate__(self) -> dict:
        return {}

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers 0..n at least, of both."""
        if len(self.up) <= n:
            steps = np.full((2, max(n + 1, RUN_BYTES + 1)), _BASE, dtype=np.uint64)
            steps[1] = pow(_BASE, -1, 1 << 64)
            steps[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up, self.down


_POWERS = _Powers()


def _table(holds) -> np.ndarray:
    return np.array([holds(b) for b in range(256)])


_SPACE = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
_PUNCTUATION = _table(lambda b: b < 128 and not chr(b).isalnum())
_LOWER = _table(lambda b: b + 32 if 65 <= b <= 90 else b).astype(np.uint8)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Texts:
    """A run of texts: their UTF-8 bytes in one array, with offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.n = len(offsets) - 1
        self._sums: np.ndarray | None = None

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of bytes without a break.

        ``breaks`` marks single bytes; the ends of texts always break.
        """
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~breaks
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each span."""
        up, down = _POWERS.reach(len(self.data))
        if self._sums is None:
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_VALUES[self.data] * up[:len(self.data)], out=sums[1:])
            self._sums = sums
        return mix((self._sums[end] - self._sums[start]) * down[start]
                   + (end - start).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        return self.spans(_SPACE[self.data])

    def plain_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for words of letters and digits, without ASCII punctuation."""
        return self.spans(_PUNCTUATION[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line that has a word."""
        start, end, owner = self.spans(self.data == 10)
        inked = np.concatenate(([0], np.cumsum(~_SPACE[self.data])))
        full = inked[end] > inked[start]
        return start[full], end[full], owner[full]


def shingles(hashes: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every run of ``k`` words of one text."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total = (total + hashes[i:i + n]) * np.uint64(_BASE)
    first = np.flatnonzero(owner[:n] == owner[k - 1:])
    return mix(total[first]), first


def shingle_sets(texts: Texts, k: int, plain: bool = False) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``k`` words.

    ``plain`` words have no punctuation. A text of fewer than ``k`` words has its
    whole sequence as the only element; a text without words has an empty set.
    """
    start, end, owner = texts.plain_words() if plain else texts.words()
    words = texts.hashes(start, end)
    found, first = shingles(words, owner, k)
    bounds = np.searchsorted(owner[first], np.arange(texts.n + 1))
    word_bounds = np.searchsorted(owner, np.arange(texts.n + 1))
    for i in range(texts.n):
        if bounds[i] < bounds[i + 1]:
            yield np.unique(found[bounds[i]:bounds[i + 1]])
        else:
            own = words[word_bounds[i]:word_bounds[i + 1]]
            yield shingles(own, np.zeros(len(own)), len(own))[0] if len(own) else own


def runs(column: pa.Array, lower: bool = False, size: int = RUN_BYTES) -> Iterator[tuple[int, Texts]]:
    """Split a string column into runs of about ``size`` bytes; null reads as empty.

    Yields the row at which each run starts, and its texts. Every run has at
    least one whole text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        past = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        past = min(max(past, row + 1), len(column))
        yield row, Texts(data[offsets[row]:offsets[past]],
                         offsets[row:past + 1] - offsets[row], lower)
        row = past
