"""Line dedup: one occurrence of each line and its near copies stays in the corpus.

Lines are compared by their words, lower-cased and without punctuation. Equal
ones are grouped first. Two others are near if they differ by at most one edit
(a word inserted, dropped or replaced) for every five words of the longer one.
An edit changes two pairs of neighbouring words at most, so near lines have most pairs in common.
Put the pairs of every line in one order that is the same for all lines: then two near lines share one
already among the first few. Each line is sent only with those, and no near line is missed. The
order begins with pairs of rare words, as a sample of the texts has them, so few other lines
meet; it decides about the work, not about the result. Of every line, 128 bits tell whether an even or odd
number of its words falls into each of 128 slots. An edit changes two bits at most, which rules out most
lines that meet by chance. The others are verified by edit distance. Connected groups then keep the occurrence with the least document id and line number. Lines
without any word always stay.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.llm.components import connected_components
from ratewise.llm.grouping import groups, key_starts, links_by_group, lists, stored, whole_groups
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Near lines have at most one edit for so many words of the longer one: a similarity of 0.8.
WORDS_PER_EDIT = 5
# Lines of one tile that one task compares with as many others.
BLOCK_LINES = 2000
# Slots in which the words of lines are counted, to rule out most pairs quickly.
SLOTS = 256


# What tasks exchange about a pair of words: its hash, and its line with the line's bits and number of words.
PAIR = np.dtype([("hash", "<u4"), ("line", "<i8"), ("bits", "<u8", 2), ("count", "u1")])
# About so many texts tell how frequent words and pairs are, if they occur so many times.
SAMPLE_TEXTS, FREQUENT = 5000, 3
# The pairs of lines take more space than the texts, so they are dealt in so many turns, each with its own pairs.
TURNS = 2


def pairs_sent(count: np.ndarray) -> np.ndarray:
    """How many of its first pairs a line of ``count`` words needs to meet every near one.

    A line of n words has up to n // 5 edits to a shorter one or one as long, and each changes two of its pairs.
    A longer one has one more edit at most, if n is one short of the next five; adding a word breaks
    up one pair. Lines of fewer than four words have no near ones.
    """
    edits = count // WORDS_PER_EDIT
    return np.where(count < WORDS_PER_EDIT - 1, 0,
                    2 * edits + (count % WORDS_PER_EDIT == WORDS_PER_EDIT - 1) + 1)


def _ranks(found: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The rank of each hash, 0 for one that isn't frequent."""
    if not len(frequent):
        return np.zeros(len(found), dtype=np.int64)
    place = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
    return np.where(frequent[place] == found, rank[place], 0)


def first_pairs(count: np.ndarray, hashes: np.ndarray, frequent: np.ndarray, rank: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of the pairs of words that each line is sent with.

    ``frequent`` (ascending) are hashes of words and pairs; those with a high ``rank`` come last.
    """
    owner = np.repeat(np.arange(len(count)), count)
    pair, at = words.shingles(hashes, owner, 2)
    owner, single = owner[at], _ranks(hashes, frequent, rank)
    # By its words or, for a phrase that is common for itself, as a pair.
    both = np.maximum(single[at] + single[np.minimum(at + 1, len(single) - 1)], _ranks(pair, frequent, rank))
    key = (np.minimum(both, 255).astype(np.uint64) << np.uint64(56)) | (pair >> np.uint64(8))
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    # A pair that occurs again in its line counts as another one.
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    index = np.arange(len(key))
    again = index - np.maximum.accumulate(np.where(new, index, 0))
    place = index - np.searchsorted(owner, owner)
    chosen = place < pairs_sent(count)[owner]
    return owner[chosen], words.mix(key[chosen] + words.mix(again[chosen].astype(np.uint64)))


def _worded_lines(texts: words.Texts) -> tuple[np.ndarray, ...]:
    """Text number, line number, word count, first word and hash of lines with a word.

    Also returns the hashes of the words of all of them, in order.
    """
    start, end, owner = texts.lines()
    word_start, word_end, _ = texts.plain_words()
    line_of = np.searchsorted(start, word_start, side="right") - 1
    count = np.bincount(line_of, minlength=len(start))
    full = count > 0
    hashes = texts.hashes(word_start, word_end)
    count = count[full]
    first = np.concatenate(([0], np.cumsum(count)))[:-1].astype(np.int64)
    newlines = np.concatenate(([0], np.cumsum(texts.data == 10)))
    owner = owner[full]
    number = newlines[start[full]] - newlines[texts.offsets[owner]]
    place = np.arange(len(hashes)) - np.repeat(first, count)
    mixed = words.mix(hashes + words.mix(place.astype(np.uint64) + np.uint64(7)))
    line = words.mix(np.add.reduceat(mixed, first)) if len(first) else np.zeros(0, np.uint64)
    return owner, number, count, first, line, hashes


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in words.runs(batch.column(1), lower=True):
            owner, number, _, _, line, _ = _worded_lines(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + row)), pa.array(number),
                 pa.array(line.view(np.int64))], names=["id", "number", "line"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in words.runs(batch.column(0), lower=True):
            _, _, count, _, _, hashes = _worded_lines(texts)
            pair, _ = words.shingles(hashes, np.repeat(np.arange(len(count)), count), 2)
            for found, single in ((pair, False), (hashes, True)):
                found, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(n), single)), pa.array(n)],
                    names=["hash", "single", "n"])


def frequent_pairs(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, of words and pairs that a sample of the texts has often, and their ranks.

    A rank is six times the logarithm of the number; a pair's is what its words would have if
    it were as frequent by chance.
    """
    one_in = max(1, docs.count() // SAMPLE_TEXTS)
    counts = (docs.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("text")
              .mapInArrow(_count_pairs, "hash long, single boolean, n long")
              .groupBy("hash", "single").agg(F.sum("n").alias("n")))
    # At most two thirds of the words of SAMPLE_TEXTS texts, and in practice far fewer.
    found = counts.where(F.col("n") >= FREQUENT).toArrow()
    hashes = found.column("hash").to_numpy().view(np.uint64)
    single, n = found.column("single").to_numpy(), found.column("n").to_numpy()
    rank = 6 * (np.log2(n) + np.where(single, 0, np.log2(max(1, n[single].sum()))))
    order = np.argsort(hashes)
    return hashes[order], rank[order].astype(np.int64)


def _deal_pairs(docs: DataFrame, parts: int, turn: int, frequent: np.ndarray, rank: np.ndarray) -> DataFrame:
    """The first pairs of all lines that have their turn, packed into one value for each part.

    ``frequent`` and ``rank`` are those of ``frequent_pairs``.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in words.runs(batch.column(0), lower=True):
                _, _, count, _, line, hashes = _worded_lines(texts)
                # Only one copy of each line of the run.
                kept = np.zeros(len(line), dtype=bool)
                kept[np.unique(line, return_index=True)[1]] = True
                owner, pair = first_pairs(count[kept], hashes[np.repeat(kept, count)], frequent, rank)
                part = ((pair >> np.uint64(32)) % np.uint64(parts * TURNS)).astype(np.int64)
                now = part % TURNS == turn
                owner, pair, part = owner[now], pair[now], part[now]
                rows = np.empty(len(pair), dtype=PAIR)
                rows["hash"] = pair & np.uint64(0xFFFFFFFF)
                rows["line"] = line[kept][owner].view(np.int64)
                rows["bits"] = word_parity(count, hashes)[kept][owner]
                rows["count"] = np.minimum(count[kept], 255)[owner]
                order = np.argsort(part, kind="stable")
                part, rows = part[order], rows[order]
                number, start = np.unique(part, return_index=True)
                ends = np.append(start[1:], len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array([rows[a:b].tobytes() for a, b in zip(start, ends)], pa.binary())],
                    names=["part", "pairs"])

    return docs.select("text").mapInArrow(deal, "part long, pairs binary")


def word_parity(count: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each line, which of 128 slots hold an odd number of its words, in two numbers."""
    return _parities(count, hashes, 2)


def alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether lines may be near by number of words and bits. 255 stands for all larger numbers."""
    high = np.maximum(one["count"], other["count"]).astype(np.int64)
    edits = high // WORDS_PER_EDIT
    return ((high - np.minimum(one["count"], other["count"]) <= edits)
            & ((high == 255) | (_odd_slots(one["bits"], other["bits"]) <= 2 * edits)))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The root above each of ``at``, which then becomes its parent."""
    found = parent[at]
    while len(higher := np.flatnonzero(parent[found] != found)):
        found[higher] = parent[found[higher]]
    parent[at] = found
    return found


def meeting_lines(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tile and line for all lines that share a pair and may be near another one there.

    ``rows`` are the ``PAIR`` s of a part. Of the lines that share a pair, those that may be near, directly
    or through others, form a tile. The same lines have the same tile wherever they meet.
    """
    def starts(*names: str) -> np.ndarray:
        new = np.ones(len(rows), dtype=bool)
        new[1:] = np.any([rows[n][1:] != rows[n][:-1] for n in names], axis=0)
        return new

    rows = rows[np.argsort(rows["hash"], kind="stable")]
    new = starts("hash")
    rows = rows[~(new & np.append(new[1:], True))]
    rows = rows[np.lexsort((rows["line"], rows["hash"]))]
    rows = rows[starts("hash", "line")]
    group = np.cumsum(starts("hash")) - 1
    size = np.bincount(group)[group] if len(group) else group
    # Larger groups stay whole and meet in blocks, where their bits are compared.
    parent = np.where(size > BLOCK_LINES, np.flatnonzero(starts("hash"))[group], np.arange(len(rows)))
    open_ = np.flatnonzero(size <= BLOCK_LINES)
    for step in range(1, BLOCK_LINES):
        open_ = open_[open_ + step < len(rows)]
        open_ = open_[group[open_] == group[open_ + step]]
        if not len(open_):
            break
        near = open_[_roots(parent, open_) != _roots(parent, open_ + step)]
        near = near[alike(rows[near], rows[near + step])]
        while len(near):
            one, other = _roots(parent, near), _roots(parent, near + step)
            apart = one != other
            near, one, other = near[apart], one[apart], other[apart]
            parent[np.maximum(one, other)] = np.minimum(one, other)
    root = _roots(parent, np.arange(len(rows)))
    order = np.argsort(root, kind="stable")
    order = order[np.bincount(root, minlength=1)[root[order]] > 1]
    root, line = root[order], rows["line"][order]
    if not len(line):
        return line, line
    first = np.flatnonzero(np.append(True, root[1:] != root[:-1]))
    tile = np.add.reduceat(words.mix(line.view(np.uint64)), first)
    return np.repeat(tile, np.diff(np.append(first, len(line)))).view(np.int64), line


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pieces in groups(batches, 1):
        data = b"".join(value for piece in pieces for value in piece.column("pairs").to_pylist())
        tile, line = meeting_lines(np.frombuffer(data, dtype=PAIR))
        yield pa.RecordBatch.from_arrays([pa.array(tile), pa.array(line)], names=["tile", "line"])


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted lines of each text, with their number and parities."""
    for batch in batches:
        for row, texts in words.runs(batch.column(0), lower=True):
            owner, _, count, first, line, hashes = _worded_lines(texts)
            line = line.view(np.int64)
            column = batch.column(1).slice(row, texts.n)
            wanted, found = column.to_pylist(), {}
            for i in np.flatnonzero(np.isin(line, column.flatten().to_numpy())).tolist():
                found.setdefault((int(owner[i]), int(line[i])), i)
            picked = np.array([found[text, h] for text, hs in enumerate(wanted) for h in hs], dtype=np.int64)
            ends = np.concatenate(([0], np.cumsum(count[picked])))
            own = hashes[np.arange(ends[-1]) + np.repeat(first[picked] - ends[:-1], count[picked])]
            parity = _parities(count[picked], own).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(line[picked]), pa.array(count[picked].astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, parity.size + 1, 8, dtype=np.int32)),
                                         pa.array(parity.ravel())),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own.view(np.int64)))],
                names=["line", "length", "parity", "words"])


def edit_distances(one: np.ndarray, others: np.ndarray, counts: np.ndarray | None = None,
                   most: np.ndarray | None = None) -> np.ndarray:
    """Word insertions, deletions and replacements from one line to each of ``others``.

    Of each row of ``others``, the first ``counts`` values are words (all by default).
    A distance above ``most`` may come back as any other number above it.
    A column of the usual table is kept as two whole numbers, whose bits tell where it
    rises and falls by one, so a word of the other line takes a few operations (Myers' algorithm).
    """
    counts = np.full(len(others), others.shape[1]) if counts is None else counts
    if not len(one):
        return np.array(counts)
    most = np.full(len(others), len(one) + others.shape[1]) if most is None else most
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(one)) - 1, len(one) - 1
    found = []
    for other, count, limit in zip(others, counts.tolist(), most.tolist()):
        # The distance if all words to come were equal.
        rises, falls, distance = full, 0, len(one) - count
        for word in other[:count].tolist():
            same = places.get(word, 0)
            level = ((same & rises) + rises ^ rises) | same
            up, down = falls | full & ~(level | rises), rises & level
            distance += 1 + (up >> last) - (down >> last)
            if distance > limit:
                break
            up, down = (up << 1 | 1) & full, down << 1 & full
            rises, falls = down | full & ~(same | falls | up), up & (same | falls)
        found.append(distance)
    return np.array(found, dtype=np.int64)


def _near(one: np.ndarray, others: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Whether each of ``others`` has a small edit distance to ``one``, for the longer of both."""
    if counts is None:
        counts = np.full(len(others), others.shape[1])
    most = np.maximum(counts, len(one)) // WORDS_PER_EDIT
    # Replacing every word that differs in its place is one way to edit, and often enough.
    both = min(len(one), others.shape[1])
    replaced = (others[:, :both] != one[:both]).sum(axis=1)
    near = replaced + np.maximum(counts - both, 0) + len(one) - both <= most
    if not near.all():
        # Other similar lines still have most words in common, in whatever place.
        rest = np.flatnonzero(~near)
        words_only = np.arange(others.shape[1]) < counts[rest, None]
        strange = np.isin(others[rest], one, invert=True) & words_only
        rest = rest[strange.sum(axis=1) <= most[rest]]
        if len(rest):
            near[rest] = edit_distances(one, others[rest], counts[rest], most[rest]) <= most[rest]
    return near


def _word_counts(lines: list[np.ndarray]) -> np.ndarray:
    """How many words of each line fall into each of ``SLOTS`` slots."""
    slots = np.concatenate(lines).view(np.uint64) % np.uint64(SLOTS)
    owner = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    return np.bincount(owner * SLOTS + slots.astype(np.int64), minlength=len(lines) * SLOTS).reshape(
        len(lines), SLOTS).astype(np.int32)


def _parities(count: np.ndarray, hashes: np.ndarray, numbers: int = 8) -> np.ndarray:
    """For each line, which slots hold an odd number of its words: 64 in each of two, four or eight numbers."""
    if not len(count):
        return np.zeros((0, numbers), dtype=np.uint64)
    first = np.concatenate(([0], np.cumsum(count)[:-1])).astype(np.int64)
    bit = np.uint64(1) << ((hashes >> np.uint64(32)) & np.uint64(63))
    number = (hashes >> np.uint64(38)) & np.uint64(numbers - 1)
    return np.stack([np.bitwise_xor.reduceat(np.where(number == i, bit, np.uint64(0)), first)
                     for i in range(numbers)], axis=1)


def _odd_slots(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many slots the parities of lines differ. An edit changes two at most."""
    return np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)


def _may_link(rows: pa.RecordBatch) -> np.ndarray:
    """Which lines may be near one of another component in their tile, by length and parities."""
    length = rows.column("length").to_numpy()
    parity = rows.column("parity").flatten().to_numpy().view(np.uint64).reshape(len(rows), 8)
    own, component = rows.column("own").to_numpy(), rows.column("component").to_numpy()
    across = rows.column("first").to_numpy() != rows.column("second").to_numpy()
    group = np.cumsum(key_starts(rows, 3))
    meets, one = np.zeros(len(rows), dtype=bool), np.arange(len(rows))
    for step in range(1, len(rows)):
        one = one[:np.searchsorted(one, len(rows) - step)]
        one = one[group[one] == group[one + step]]
        if not len(one):
            break
        a = one[(component[one] != component[one + step]) & ~(across[one] & (own[one] == own[one + step]))]
        most = np.maximum(length[a], length[a + step]) // WORDS_PER_EDIT
        fits = np.abs(length[a] - length[a + step]) <= most
        a, most = a[fits], most[fits]
        a = a[_odd_slots(parity[a], parity[a + step]) <= 2 * most]
        meets[a] = meets[a + step] = True
    return meets


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that may have a link in their tile, without what told so."""
    for batch in whole_groups(batches, 3):
        yield batch.filter(pa.array(_may_link(batch))).select(range(6))


def _link(group: pa.RecordBatch) -> list[tuple[int, int]]:
    """Similar lines within one tile, or across two blocks of it, as links that join components."""
    across = group.column("first")[0].as_py() != group.column("second")[0].as_py()
    lines = lists(group.column("words"))
    length = np.array([len(found) for found in lines])
    order = np.argsort(length, kind="stable")
    own, line, component = (group.column(c).to_numpy()[order] for c in ("own", "line", "component"))
    lines, length = [lines[i] for i in order], length[order]
    # A line can be near those from ``first`` up to ``last``, which are shorter or longer by few enough words.
    last = np.searchsorted(length, length + length // (WORDS_PER_EDIT - 1), side="right")
    first = np.searchsorted(last, np.arange(len(lines)), side="right")
    joined = np.unique(component, return_inverse=True)[1]
    parity, slots = _parities(length, np.concatenate(lines).view(np.uint64)), None
    left = np.ones(len(lines), dtype=bool)
    links = []
    # A pair of two components has an end outside the largest one.
    for i in np.flatnonzero(joined != np.bincount(joined).argmax()):
        left[i] = False
        rest = np.arange(first[i], last[i])
        rest = rest[left[rest] & (joined[rest] != joined[i])]
        if across:
            rest = rest[own[rest] != own[i]]
        # An edit takes a word from one slot at most and adds one to another.
        most = 2 * (np.maximum(length[rest], length[i]) // WORDS_PER_EDIT)
        rest = rest[_odd_slots(parity[rest], parity[i]) <= most]
        if not len(rest):
            continue
        slots = _word_counts(lines) if slots is None else slots
        most = 2 * (np.maximum(length[rest], length[i]) // WORDS_PER_EDIT)
        rest = rest[np.abs(slots[rest] - slots[i]).sum(axis=1) <= most]
        if len(rest):
            others = np.zeros((len(rest), length[rest].max()), dtype=np.int64)
            for row, j in zip(others, rest):
                row[:length[j]] = lines[j]
            for j in rest[_near(lines[i], others, length[rest])]:
                if joined[j] != joined[i]:
                    links.append((line[i], line[j]))
                    joined[joined == joined[j]] = joined[i]
    return links


def _verified(shared: DataFrame, read: DataFrame, path: str) -> DataFrame:
    """Links ``a``-``b`` between near lines of different components in each tile.

    ``read`` has the words of the lines. Most lines meet by chance, in many tiles each, so
    lengths and parities are compared first, and only lines that pass, which are written to ``path``,
    are sent with their words.
    """
    # A tile with many lines is cut into blocks, and every two blocks meet in one task.
    blocks = F.ceil(F.col("members") / BLOCK_LINES).cast("int")
    sizes = shared.groupBy("tile").agg(F.count("*").alias("members")).where("members > 1")
    rows = (shared.join(sizes, "tile")
            .withColumn("own", F.pmod(F.xxhash64("line"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("tile", "line", "component", "own", F.least("own", "other").alias("first"),
                    F.greatest("own", "other").alias("second")))
    keys = ["tile", "first", "second"]
    places = rows.select(*keys, "own", "line", "component")
    # Documents that share an id may have a line read twice.
    possible = stored(places.join(read.select("line", "length", "parity").dropDuplicates(["line"]), "line")
                      .select(*places.columns, "length", "parity")
                      .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_possible, places.schema), path)
    read = read.select("line", "words").dropDuplicates(["line"])
    return links_by_group(possible.join(read, "line").select(*places.columns, "words"), keys, _link)


def repeated_lines(docs: DataFrame, work_dir: str) -> DataFrame:
    """``id`` and ``number`` (from 0) of every line to remove from ``id``-``text`` rows."""
    kind = docs.schema["id"].dataType.simpleString()
    docs = docs.where("id IS NOT NULL")
    lines = stored(docs.mapInArrow(_hash_lines, f"id {kind}, number long, line long"), f"{work_dir}/lines")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent, rank = frequent_pairs(docs)
    met = [stored(_deal_pairs(docs, 4 * parts, turn, frequent, rank).repartition("part").sortWithinPartitions("part")
                  .mapInArrow(_meet, "tile long, line long"), f"{work_dir}/met/{turn}") for turn in range(TURNS)]
    shared = stored(reduce(DataFrame.union, met).distinct(), f"{work_dir}/shared")

    occurrences = lines.groupBy("line").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "number")).alias("place"))
    wanted = stored(occurrences.join(shared.select("line").distinct(), "line", "left_semi")
                    .groupBy(F.col("place.id").alias("id")).agg(F.collect_list("line").alias("wanted")),
                    f"{work_dir}/wanted")
    read = stored(docs.join(wanted, "id").select("text", "wanted").mapInArrow(
        _read_lines, "line long, length long, parity array<long>, words array<long>"),
                  f"{work_dir}/words")

    # Near copies of a line meet in many tiles. The largest tile of each line links most of them.
    # After that, only tiles with lines of several groups can hold a link that matters.
    sizes = shared.groupBy("tile").agg(F.count("*").alias("members"))
    largest = shared.join(sizes, "tile").groupBy("line").agg(
        F.max(F.struct("members", "tile")).alias("t")).select("t.tile", "line", F.col("line").alias("component"))
    found = stored(_verified(largest, read, f"{work_dir}/possible-in-largest"), f"{work_dir}/links-of-largest")
    known = stored(connected_components(found, f"{work_dir}/first-groups"), f"{work_dir}/first")
    placed = stored(shared.join(known.withColumnRenamed("node", "line"), "line", "left").select(
        "tile", "line", F.coalesce("component", "line").alias("component")), f"{work_dir}/placed")
    mixed = placed.groupBy("tile").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    rest = placed.join(mixed.where("a != b").select("tile"), "tile")
    links = _verified(rest, read, f"{work_dir}/possible").unionByName(
        known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    groups = connected_components(links, f"{work_dir}/groups")

    grouped = occurrences.join(groups.withColumnRenamed("node", "line"), "line", "left").where(
        "n > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "line"))
    stays = grouped.groupBy("component").agg(F.min("place").alias("stays"))
    decided = grouped.select("line", "component").join(stays, "component").select("line", "stays")
    return lines.select("id", "number", "line").join(decided, "line").where(
        F.struct("id", "number") != F.col("stays")).select("id", "number")


def dedup_lines(docs: DataFrame, work_dir: str, id_col: str = "doc_id", text_col: str = "text",
                count_col: str = "n_removed_lines") -> DataFrame:
    """``docs`` with repeated lines taken out of its texts, and their number in ``count_col``.

    All rows and columns stay; null texts stay null, and a text can end up empty.
    Rows should have distinct ids; one without an id keeps all its lines.
    """
    found = repeated_lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), work_dir)
    gone = stored(found.groupBy(F.col("id").alias("_line_id")).agg(
        F.collect_set("number").alias("_line_numbers")),
                  f"{work_dir}/removed")
    joined = docs.join(gone, docs[id_col] == gone["_line_id"], "left")
    numbers = gone["_line_numbers"]
    rest = F.array_join(F.filter(F.split(docs[text_col], "\n"), lambda line, i: ~F.array_contains(
        numbers, i.cast("long"))), "\n")
    return joined.select(*(
        F.when(numbers.isNull(), docs[c]).otherwise(rest).alias(c) if c == text_col else docs[c]
        for c in docs.columns), F.coalesce(F.size(numbers), F.lit(0)).alias(count_col))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that occur elsewhere, exactly or nearly."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return dedup_lines(docs, scratch_dir(spark, "line-dedup"))
