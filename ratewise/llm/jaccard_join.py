"""N-gram Jaccard join: documents whose sets of word runs (shingles) nearly agree.

Equal sets form one class, which takes part once. Classes are banded by set size,
as similar sets have similar sizes. A band bounds how many elements a similar
pair can differ in, so each set is cut into a few more parts, by hash: some parts
must agree wholly. A band, the number of a part and its hash name a tile, and only
sets that share a tile are compared. Within a tile, sets are first compared with
the tile's least one; if that leaves a tile in several connected groups, sets of
different groups are compared too. A bitmap of hashed elements bounds the overlap
of two sets from above by counting bits, before their sorted arrays are
intersected. All similar pairs share a tile, so no group of documents falls apart.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.llm.components import connected_components
from ratewise.llm.grouping import links_by_group, lists, repeated_keys, stored
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A band's largest set has about so many times the elements of its smallest.
BAND_RATIO = 1.5
# Least number of parts beyond those that must agree. Their number also allows for
# parts that are empty by chance: up to so many are no tiles, as all sets share them.
SPARE_PARTS = 2
# Bits that tell tasks which texts to read again. With more ids than that, some texts are read in vain.
MOST_SLOTS = 1 << 27


def tiles(elements: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the tiles of one set, given its sorted element hashes.

    Two different sets of which the intersection has ``percent`` per cent of the
    union or more share at least one tile.
    """
    n, found, past = len(elements), [], 1
    while past <= n:
        past = int(past * BAND_RATIO) + 1
    # The set's own band, and the next one if a similar larger set can be there.
    for past in (past, int(past * BAND_RATIO) + 1)[:1 + (100 * n >= percent * past)]:
        most = 2 * (past - 1) * (100 - percent) // (100 + percent)
        if not n or not most:
            continue
        fullness = (past - 1) / BAND_RATIO / (most + 1)
        spare = SPARE_PARTS + int(2 * np.exp(-fullness) * (most + 1))
        parts = most + 1 + spare
        edges = np.searchsorted(elements, (np.arange(1, parts, dtype=np.uint64)
                                           * np.uint64((1 << 64) // parts)))
        edges = np.concatenate(([0], edges, [n]))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(words.mix(elements))))
        full = edges[1:] > edges[:-1]
        if parts - full.sum() > spare:
            full[:] = True
        name = np.arange(parts, dtype=np.uint64) + np.uint64(past << 32)
        found.append(words.mix((sums[edges[1:]] - sums[edges[:-1]]) ^ words.mix(name))[full])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def bitmap(elements: np.ndarray, room: int = 8) -> bytes:
    """A bit for each hashed element, in at least ``room`` times as many bits."""
    bits = room << max(6, (len(elements) - 1).bit_length())
    held = np.zeros(bits, dtype=bool)
    held[(elements >> np.uint64(13)) & np.uint64(bits - 1)] = True
    return np.packbits(held).tobytes()


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Bitmaps (one in each row) brought down to ``size`` bytes."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, size), axis=1)


def may_be_similar(n_one: np.ndarray, one: np.ndarray, n_two: np.ndarray, two: np.ndarray,
                   percent: int) -> np.ndarray:
    """Whether sets of these sizes and bitmaps can be similar enough, row by row.

    Every bit that only one of both has stands for an element that the other
    lacks, which bounds the overlap from above.
    """
    size = min(one.shape[1], two.shape[1])
    one, two = _fold(one, size), _fold(two, size)
    most = np.minimum(n_one - np.bitwise_count(one & ~two).sum(axis=1, dtype=np.int64),
                      n_two - np.bitwise_count(two & ~one).sum(axis=1, dtype=np.int64))
    return 100 * most >= percent * (n_one + n_two - most)


def _node(elements: np.ndarray) -> int:
    """The hash of a whole set."""
    return int(words.mix(elements).sum().view(np.int64))


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``id``, ``n``, the hash ``node`` of the whole set (null if empty) and its ``tiles``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(1), lower=True):
                sets = list(words.shingle_sets(texts, size))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, texts.n),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([tiles(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], names=["id", "n", "node", "tiles"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n long, node long, tiles array<long>")


def marked_slots(keys: DataFrame) -> tuple[int, np.ndarray]:
    """How many slots there are for the hashes of ``id``, and a bit for each one that ``keys`` have.

    There are 64 slots or more for each id, as long as they fit into ``MOST_SLOTS``.
    """
    slots = min(MOST_SLOTS, 1 << max(15, (64 * keys.count()).bit_length()))
    slot = slot_of("id", slots) + 1
    found = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    marked = np.zeros((slots >> 15, 1 << 12), dtype=np.uint8)
    for bucket, bits in found:
        marked[bucket - 1] = np.frombuffer(bits, np.uint8)
    return slots, marked.ravel()


def slot_of(column: str, slots: int) -> Column:
    """The slot of a value's hash, from 0."""
    return F.pmod(F.xxhash64(column), F.lit(slots))


def _elements(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node``, ``n``, ``bits`` and sorted ``elements`` of the sets of all texts whose ``id`` is ``wanted``.

    A few other sets come with them. Texts are many times larger than what is wanted of them, so they are
    picked where they are read, instead of being sent to a join.
    """
    slots, marked = marked_slots(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((marked[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for _, texts in words.runs(batch.column(1), lower=True):
                sets = [s for s in words.shingle_sets(texts, size) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([bitmap(s, room=2) for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], names=["node", "n", "bits", "elements"])

    found = docs.where("id IS NOT NULL").select(slot_of("id", slots).alias("slot"), "text").mapInArrow(
        read, "node long, n long, bits binary, elements array<long>")
    return found.dropDuplicates(["node"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int, work_dir: str) -> DataFrame:
    """The similar ones among distinct ``pairs`` of nodes: bit counts first, then elements."""
    def possible(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = [bool(may_be_similar(np.array([n]), np.frombuffer(x, np.uint8)[None],
                                        np.array([m]), np.frombuffer(y, np.uint8)[None], percent)[0])
                    for n, x, m, y in zip(frame["n_a"], frame["bits_a"], frame["n_b"], frame["bits_b"])]
            yield frame.loc[keep, ["a", "b"]]

    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for one, two in zip(frame["elements_a"], frame["elements_b"]):
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield frame.loc[keep, ["a", "b"]]

    def with_sets(pairs: DataFrame, *columns: str) -> DataFrame:
        found = pairs
        for end in ("a", "b"):
            needed = sets.join(pairs.select(F.col(end).alias("node")), "node", "left_semi")
            found = found.join(needed.select(F.col("node").alias(end), *(
                F.col(c).alias(f"{c}_{end}") for c in columns)), end)
        return found

    possible_pairs = stored(with_sets(stored(pairs, f"{work_dir}/all"), "n", "bits").mapInPandas(
        possible, "a long, b long"), f"{work_dir}/possible")
    return with_sets(possible_pairs, "elements").mapInPandas(similar, "a long, b long")


# Elements of a tile's sets that one task compares with as many others.
BLOCK_ELEMENTS = 1_000_000

# Up to so many sets, a tile's pairs are listed, and each pair is compared once for
# all tiles. Larger tiles are compared within tasks, which returns joining links only.
LISTED_SETS = 16


def _partners(n: np.ndarray, bits: np.ndarray, component: np.ndarray, own: np.ndarray | None,
              percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with those of other components that may be similar to it, each pair once.

    ``component`` may change meanwhile. With ``own``, only sets of different blocks
    meet. A pair always has an end outside the largest component, so only such
    sets are gone through.
    """
    _, group, members = np.unique(component, return_inverse=True, return_counts=True)
    left = np.ones(len(n), dtype=bool)
    for i in np.flatnonzero(group != members.argmax()):
        left[i] = False
        rest = left & (component != component[i]) & (
            100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
        if own is not None:
            rest &= own != own[i]
        rest = np.flatnonzero(rest)
        if len(rest):
            yield i, rest[may_be_similar(n[i], bits[i:i + 1], n[rest], bits[rest], percent)]


def _bit_table(maps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of one table, brought down to the size of the smallest."""
    size = min(map(len, maps))
    return np.concatenate([_fold(np.frombuffer(m, np.uint8)[None], size) for m in maps])


def _join_groups(component: np.ndarray, node: np.ndarray, elements: list[np.ndarray],
                 own: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Similar pairs that join different components, each joined once."""
    n = np.array([len(e) for e in elements])
    component, found = component.copy(), []
    for i, rest in _partners(n, _bit_table([bitmap(e) for e in elements]), component, own, percent):
        for j in rest:
            if component[j] != component[i]:
                both = len(np.intersect1d(elements[i], elements[j], assume_unique=True))
                if 100 * both >= percent * (n[i] + n[j] - both):
                    found.append((int(node[i]), int(node[j])))
                    component[component == component[j]] = component[i]
    return found


def _in_blocks(members: DataFrame) -> DataFrame:
    """Rows of ``tile``, ``node``, ``component`` and ``n``, dealt to the tasks of their tile.

    A large tile is cut into blocks, and every two blocks meet in one task.
    """
    sizes = members.groupBy("tile").agg(F.sum("n").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_ELEMENTS).cast("int")
    return (members.join(sizes, "tile")
            .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("tile", F.least("own", "other").alias("first"),
                    F.greatest("own", "other").alias("second"), "own", "component", "node"))


def _across_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int,
                   work_dir: str) -> DataFrame:
    """Links between different connected groups that have sets in one tile."""
    placed = stored(shared.join(groups, "node", "left").select(
        "tile", "node", F.coalesce("component", "node").alias("component")).join(
        sets.select("node", "n"), "node"), f"{work_dir}/placed")
    mixed = placed.groupBy("tile").agg(
        F.count("*").alias("members"), F.sum("n").alias("size"),
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("who")
    ).where("members > 2 AND low < high")
    # Long texts share many tiles; tiles of the same sets need only one comparison.
    mixed = mixed.groupBy("who", "members", "size").agg(F.min("tile").alias("tile"))
    few = placed.join(mixed.where(F.col("members") <= LISTED_SETS).select("tile"), "tile")
    one, two = few.alias("one"), few.alias("two")
    close = 100 * F.least("one.n", "two.n") >= percent * F.greatest("one.n", "two.n")
    pairs = one.join(two, (F.col("one.tile") == F.col("two.tile"))
                     & (F.col("one.node") < F.col("two.node")) & close
                     & (F.col("one.component") != F.col("two.component"))).select(
        F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
    mixed = mixed.where(F.col("members") > LISTED_SETS)

    def columns(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        across = group.column("first")[0].as_py() != group.column("second")[0].as_py()
        component, node, own = (group.column(c).to_numpy() for c in ("component", "node", "own"))
        return component, node, own if across else None

    def possible(group: pa.RecordBatch) -> list[tuple[int, int]]:
        component, node, own = columns(group)
        bits, met = _bit_table(group.column("bits").to_pylist()), np.zeros(len(node), dtype=bool)
        for i, rest in _partners(group.column("n").to_numpy(), bits, component, own, percent):
            met[rest] = True
            met[i] |= len(rest) > 0
        tile = group.column("tile")[0].as_py()
        return [(tile, one) for one in node[met]]

    def link(group: pa.RecordBatch) -> list[tuple[int, int]]:
        component, node, own = columns(group)
        elements = [e.view(np.uint64) for e in lists(group.column("elements"))]
        return _join_groups(component, node, elements, own, percent)

    # Bitmaps go to each large tile; elements only follow for sets that have a possible partner.
    keys = ["tile", "first", "second"]
    large = placed.join(mixed.select("tile"), "tile")
    met = stored(links_by_group(_in_blocks(large).join(sets.select("node", "n", "bits"), "node").select(
        *keys, "own", "component", "node", "n", "bits"), keys, possible).select(
        F.col("a").alias("tile"), F.col("b").alias("node")).distinct(), f"{work_dir}/possible")
    needed = sets.join(met.select("node"), "node", "left_semi").select("node", "elements")
    rows = _in_blocks(placed.join(met, ["tile", "node"])).join(needed, "node")
    within = links_by_group(rows.select(*keys, "own", "component", "node", "elements"), keys, link)
    return within.unionByName(_links(pairs, sets, percent, f"{work_dir}/pairs"))


def _shared_tiles(signed: DataFrame, work_dir: str) -> DataFrame:
    """``tile``, its ``least`` node and each ``node`` in it, for tiles of several sets."""
    in_tiles = signed.select(F.explode("tiles").alias("tile"), "node",
                             F.pmod(F.hash("id"), F.lit(256)).alias("spread"))
    # Nearly all tiles have one set, so little is left to group and join.
    members = stored(repeated_keys(in_tiles, "spread", once=True), work_dir).distinct()
    least = members.groupBy("tile").agg(F.min("node").alias("least"), F.max("node").alias("most")
                                        ).where("least < most").select("tile", "least")
    return members.join(least, "tile")


def _merged(groups: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """Which components of ``groups`` further ``links`` join: ``component`` and ``merged``."""
    for end in ("a", "b"):
        named = groups.select(F.col("node").alias(end), "component")
        links = links.join(named, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return connected_components(links, work_dir).select(
        F.col("node").alias("component"), F.col("component").alias("merged"))


def similar_groups(docs: DataFrame, work_dir: str, shingle_words: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of lower-cased word shingles have an
    intersection of ``percent`` per cent of the union or more; the component is
    the smallest id that links reach. A text of fewer words is one shingle. Null
    texts and those without words are linked with nothing. Rows should have
    distinct ids; those that share one are one document to the links. A row
    without an id has no component if it has no similar text.

    Intermediate tables go to ``work_dir``, below the shared checkpoint folder.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(narrow, shingle_words, percent), f"{work_dir}/signatures")
    shared = stored(_shared_tiles(signed, f"{work_dir}/tiles"), f"{work_dir}/shared")
    # One text for each set that shares a tile.
    wanted = stored(signed.join(shared.select("node").distinct(), "node", "left_semi")
                    .groupBy("node").agg(F.min("id").alias("id")).where("id IS NOT NULL").select("id"),
                    f"{work_dir}/wanted")
    sets = stored(_elements(narrow, wanted, shingle_words), f"{work_dir}/sets")

    stars = shared.where("node != least").select(F.col("least").alias("a"), F.col("node").alias("b"))
    links = stored(_links(stars.distinct(), sets, percent, f"{work_dir}/stars"), f"{work_dir}/links")
    groups = connected_components(links, f"{work_dir}/groups")
    more = stored(_across_groups(shared, groups, sets, percent, f"{work_dir}/across"),
                  f"{work_dir}/more-links")
    merged = _merged(groups, more, f"{work_dir}/merged")

    placed = signed.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).join(merged, "component", "left").select(
        "id", "n", F.coalesce("merged", "component").alias("component"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return placed.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similar_groups(read_table(spark, root, "documents"), scratch_dir(spark, "jaccard-join"),
                          shingle_words=3, percent=90)
