"""Language model scores of whole texts, by a hierarchical Pitman-Yor model.

Words come from restaurants. Each word is the context of one of its own, which seats
the words that follow it; all these share one parent. A customer takes a table of their dish or opens
one, and every new table sends a customer to the parent. All customers are seated again several
times, each time given the tables before. Probabilities follow from the mean number of tables over several seatings.

The probability of a word after another is that of a new table, times what the parent says, plus what
the discount leaves of the customers who had that word there. So the logarithm for a text is a sum of one
term for each token and one for each pair of neighbours that training texts have. Tasks hold the terms of common
words and pairs, which are those with a share of all tokens and thus bounded in number. All others are counted
and looked up by shuffles.

A text's tokens are its words and one end, which is also the context of the first word.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.llm.grouping import groups, stored
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks hold words and pairs that make up one token in so many at least. So there are at most as many of each.
COMMON = 1_000_000
DISCOUNT, STRENGTH = 0.5, 1.0
# Seatings to forget, and to average over.
BURN_IN, SAMPLES = 10, 20
# Tokens that a task counts before it sends counts on.
HELD = 4_000_000
# Pairs take more space than the texts, so they are counted and looked up in so many turns (a power of
# two), each with its own pairs. A turn deals them to so many parts for each shuffle partition.
TURNS, PARTS = 4, 4
# Marks the hash of a rare word as a negative number.
RARE = np.uint64(1 << 63)
# Stands for the end of a text among the hashes of words.
END = np.uint64(0)


def tokens(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, and of an end after the words of each text."""
    start, end, owner = texts.words()
    ends = np.searchsorted(owner, np.arange(texts.n), side="right")
    return np.insert(texts.hashes(start, end), ends, END), np.insert(owner, ends, np.arange(texts.n))


def _tally(docs: DataFrame, key: Callable[[words.Texts], np.ndarray]) -> DataFrame:
    """How often each ``key`` of the texts occurs: ``key``, ``n``."""
    def batch(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                                          names=["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in batches:
            for _, texts in words.runs(part.column(0), lower=True):
                held.append(key(texts))
                if sum(map(len, held)) > HELD:
                    yield batch(held)
                    held = []
        if held:
            yield batch(held)

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, pull: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down one after the other.

    ``pull`` is the weight of a new table. Customers come singly at first, and then in
    groups of an eighth of those seated, which see the same tables.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    open_ = np.flatnonzero(seated < customers)
    while len(open_):
        n, t = seated[open_], tables[open_]
        group = np.minimum(np.maximum(1, n // 8), customers[open_] - n)
        tables[open_] += draw.binomial(group, pull[open_] / (n - DISCOUNT * t + pull[open_]))
        seated[open_] += group
        open_ = open_[seated[open_] < customers[open_]]
    return tables


@dataclass
class Parent:
    """The restaurant above all others. Its customers are the tables of those below.

    What a word has there depends on its number of customers alone, so ``tables`` are held by number (``sizes``).
    """

    sizes: np.ndarray
    tables: np.ndarray
    all_tables: float
    customers: float
    n_words: int

    def base(self, customers: np.ndarray) -> np.ndarray:
        """Probability of a word with so many customers. A new word has none."""
        tables = np.interp(np.floor(customers), self.sizes, self.tables)
        new = (STRENGTH + DISCOUNT * self.all_tables) / (self.n_words + 1)
        return (customers - DISCOUNT * tables + new) / (STRENGTH + self.customers)


def parent_of(words_: DataFrame) -> Parent:
    """Seats the customers of all words, by rows of ``words_`` with ``customers``."""
    # Few different numbers: they add up to the number of tokens at most.
    rows = words_.groupBy(F.floor("customers").alias("size")).agg(
        F.count("*").alias("n"), F.sum("customers").alias("customers")).orderBy("size").toArrow()
    size, n, customers = (rows.column(i).to_numpy() for i in range(3))
    draw, tables = np.random.default_rng(0), np.minimum(size, 1).astype(float)
    for _ in range(BURN_IN if len(size) else 0):
        pull = (STRENGTH + DISCOUNT * (n @ tables)) / (n.sum() + 1)
        tables = np.mean([seat(size, np.full(len(size), pull), draw) for _ in range(SAMPLES)], axis=0)
    return Parent(np.append(0, size), np.append(0, tables), float(n @ tables), float(customers.sum()), int(n.sum()))


@dataclass
class Model:
    """Words and pairs of neighbouring words, with what each adds to the score of a text.

    A word has a number: its place among ``hashes`` (ascending) if it is common, else its hash made negative.
    Tasks hold count (``common``), ``opens`` and ``base`` of common words: logarithms of the weight of a new table
    in the word's restaurant, and of the word's probability in the parent. ``rare`` has them for all
    other words: key, n, opens, base. Tasks hold the ``gains`` of common pairs, by ``pair_keys`` (ascending).
    ``others`` has all other pairs: before, word, n, turn, and the customers that the discount leaves (``rest``).
    """

    rare: DataFrame
    others: DataFrame
    n_tokens: int
    n_words: int
    hashes: np.ndarray
    common: np.ndarray
    opens: np.ndarray
    base: np.ndarray
    new: float
    pair_keys: np.ndarray
    gains: np.ndarray


def numbered(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of each word, by its hash."""
    at = _places(found, hashes)
    return np.where(at < len(hashes), at, (found | RARE).view(np.int64))


def _before(number: np.ndarray, found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of the token before each. Texts begin after an end."""
    return np.concatenate((numbered(np.array([END]), hashes), number[:-1])) if len(found) else number


def _turn_pairs(found: np.ndarray, hashes: np.ndarray, turn: int, among: np.ndarray | bool = True
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, number of the token before and own number of ``found`` tokens whose pair has its turn."""
    before = np.concatenate(([END], found[:-1])) if len(found) else found
    now = np.flatnonzero(((before ^ found) & np.uint64(TURNS - 1) == turn) & among)
    return now, numbered(before[now], hashes), numbered(found[now], hashes)


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return words.mix(before.view(np.uint64) + words.mix(word.view(np.uint64) + np.uint64(1)))


def _dealt(key: np.ndarray, parts: int, *columns: np.ndarray) -> list[tuple]:
    """Part and bytes of ``columns`` for each part of the keys."""
    part = ((key >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    number, start = np.unique(part[order], return_index=True)
    columns = [c[order] for c in columns]
    return [(n, *(c[a:b].tobytes() for c in columns))
            for n, a, b in zip(number.tolist(), start, np.append(start[1:], len(order)))]


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i else pa.int64())
                                       for i in range(len(names))], names=names)


def _joined(pieces: list[pa.RecordBatch], column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v for p in pieces for v in p.column(column).to_pylist()), dtype=kind)


def _count_pairs(docs: DataFrame, hashes: np.ndarray, turn: int) -> DataFrame:
    """Every pair of neighbouring tokens that has its turn: ``before``, ``word``, ``n``."""
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["part", "before", "word", "n"]

    def summed(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        key = pair_key(before, word)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else order
        at = order[first]
        return key[first], before[at], word[at], np.add.reduceat(n[order], first) if len(key) else n

    def batch(held: list[tuple]) -> pa.RecordBatch:
        before, word = (np.concatenate(c) for c in zip(*held))
        key, before, word, n = summed(before, word, np.ones(len(word), dtype=np.int64))
        return _packed(_dealt(key, parts, before, word, n.astype(np.uint32)), names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for part in batches:
            for _, texts in words.runs(part.column(0), lower=True):
                held.append(_turn_pairs(tokens(texts)[0], hashes, turn)[1:])
                if sum(len(h[0]) for h in held) > HELD // 2:
                    yield batch(held)
                    held = []
        if held:
            yield batch(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in groups(batches, 1):
            _, before, word, n = summed(_joined(pieces, "before", np.int64), _joined(pieces, "word", np.int64),
                                        _joined(pieces, "n", np.uint32).astype(np.int64))
            order = np.lexsort((word, before))
            yield pa.RecordBatch.from_arrays([pa.array(c[order]) for c in (before, word, n)], names=names[1:])

    return (docs.select("text").mapInArrow(deal, "part long, before binary, word binary, n binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "before long, word long, n long"))


def _with_words(pairs: DataFrame, rare: DataFrame, before: str, word: str) -> DataFrame:
    """``pairs`` with column ``before`` of ``rare`` for rare words before, and ``word`` for rare words after.

    For common words, which tasks hold, the columns are 0.
    """
    first = rare.select(F.col("key").alias("before"), before)
    second = rare.select(F.col("key").alias("word"), word)
    none, columns = F.lit(0.0), [*pairs.columns, before, word]
    return reduce(DataFrame.unionByName, (rows.select(columns) for rows in (
        pairs.where("before >= 0 AND word >= 0").withColumns({before: none, word: none}),
        pairs.where("before < 0 AND word >= 0").join(first, "before").withColumn(word, none),
        pairs.where("before >= 0 AND word < 0").join(second, "word").withColumn(before, none),
        pairs.where("before < 0 AND word < 0").join(first, "before").join(second, "word"))))


def _held(values: np.ndarray, number: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Values of common words by their number, and ``others`` for rare ones."""
    return np.where(number >= 0, np.append(values, 0.0)[np.maximum(number, -1)], others)


def _tables(pairs: DataFrame, tables: Column) -> DataFrame:
    """``opened`` and ``customers`` of words: tables in their own restaurant, and theirs in all others."""
    none = F.lit(0.0)
    sides = F.array(F.struct(F.col("before").alias("key"), tables.alias("opened"), none.alias("customers")),
                    F.struct(F.col("word").alias("key"), none.alias("opened"), tables.alias("customers")))
    return pairs.select(F.inline(sides)).groupBy("key").agg(
        F.sum("opened").alias("opened"), F.sum("customers").alias("customers"))


def _common(tables: DataFrame, n: int) -> np.ndarray:
    """``opened`` and ``customers`` of the ``n`` common words, in two rows."""
    found = tables.where("key >= 0").toArrow()
    values = np.zeros((2, n))
    values[:, found.column("key").to_numpy()] = [found.column(c).to_numpy() for c in ("opened", "customers")]
    return values


def _seated(repeated: DataFrame, parent: Parent, state: np.ndarray, samples: int) -> DataFrame:
    """``before``, ``word``, ``n``, ``turn`` and the mean ``tables`` of ``samples`` seatings, given those in ``state``."""
    def sit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches, HELD // 16):
            before, word, n, _, opened, customers = (batch.column(i).to_numpy() for i in range(6))
            pull = ((STRENGTH + DISCOUNT * _held(state[0], before, opened))
                    * parent.base(_held(state[1], word, customers)))
            draw = np.random.default_rng(0)
            # Of two customers, only the second has a choice, so all seatings are one draw.
            tables = 1 + draw.binomial(samples, pull / (1 - DISCOUNT + pull)) / samples
            more = np.flatnonzero(n > 2)
            tables[more] = np.mean([seat(n[more], pull[more], draw) for _ in range(samples)], axis=0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tables)],
                                             names=["before", "word", "n", "turn", "tables"])

    return repeated.select("before", "word", "n", "turn", "opened", "customers").mapInArrow(
        sit, "before long, word long, n long, turn int, tables double")


def text_keys(texts: words.Texts) -> np.ndarray:
    """Hash of every whole text."""
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def large_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size`` rows or somewhat more; the last can be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _places(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among ``hashes``, and their number for one that is not there."""
    at = np.searchsorted(hashes, found)
    return np.where(np.append(hashes, END)[at] == found, at, len(hashes)) if len(hashes) else at


def pair_gains(before: np.ndarray, word: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """What a pair adds to the logarithm, from that of a new table before, of the word in the parent, and its rest."""
    return np.log10(1 + rest / 10 ** (before + word))


def train(docs: DataFrame, work: str) -> Model:
    """A model of all texts of ``docs``. A null text is one without words."""
    counts = stored(_tally(docs, lambda texts: tokens(texts)[0]), f"{work}/counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    # At most COMMON rows of two numbers.
    is_common = F.col("n") * COMMON >= total["tokens"]
    common = counts.where(is_common).toArrow()
    hashes, n = common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]

    pairs = reduce(DataFrame.unionByName, [
        stored(_count_pairs(docs, hashes, turn), f"{work}/pairs/{turn}").withColumn("turn", F.lit(turn))
        for turn in range(TURNS)])
    # Each pair has one table at first. Only a pair that occurs again can have more.
    first = stored(_tables(pairs, F.lit(1.0)), f"{work}/first-tables")
    repeated = stored(_with_words(pairs.where("n > 1"), first, "opened", "customers"), f"{work}/repeated")
    parent, start = parent_of(first), _common(first, len(hashes))
    state, more = start, F.col("tables") - 1
    for _ in range(BURN_IN):
        seated = _seated(repeated, parent, state, 1).where("tables > 1")
        state = start + _common(_tables(seated, more), len(hashes))
    seated = stored(_seated(repeated, parent, state, SAMPLES), f"{work}/seated")
    tables = stored(first.unionByName(_tables(seated.where("tables > 1"), more)).groupBy("key").agg(
        F.sum("opened").alias("opened"), F.sum("customers").alias("customers")), f"{work}/tables")
    parent, (opened, customers) = parent_of(tables), _common(tables, len(hashes))

    def logs(opened: np.ndarray, customers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.log10(STRENGTH + DISCOUNT * opened), np.log10(parent.base(customers))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *map(pa.array, logs(*(batch.column(i).to_numpy() for i in (2, 3))))],
                names=["key", "n", "opens", "base"])

    rare = stored(counts.where(~is_common).select(F.col("key").bitwiseOR(F.lit(-1 << 63)).alias("key"), "n")
                  .join(tables, "key").select("key", "n", "opened", "customers")
                  .mapInArrow(rate, "key long, n long, opens double, base double"), f"{work}/rare")
    opens, base = logs(opened, customers)
    rests = pairs.where("n = 1").withColumn("rest", F.lit(1 - DISCOUNT)).unionByName(
        seated.select("before", "word", "n", "turn", (F.col("n") - DISCOUNT * F.col("tables")).alias("rest")))
    # At most COMMON rows. Both words of a common pair are common.
    held = rests.where(is_common).select("before", "word", "rest").toArrow()
    before, word, rest = (held.column(i).to_numpy() for i in range(3))
    key = pair_key(before, word)
    order = np.argsort(key)
    return Model(rare, rests.where(~is_common), total["tokens"], total["words"], hashes, n, opens, base,
                 float(np.log10(parent.base(np.zeros(1)))[0]), key[order],
                 pair_gains(opens[before], base[word], rest)[order])


def _pair_sums(docs: DataFrame, model: Model, turn: int) -> DataFrame:
    """What the pairs that have their turn, without common ones, add to each text: ``text`` (its hash), ``pairs``."""
    hashes, pair_keys, opens, base = model.hashes, model.pair_keys, model.opens, model.base
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["part", "key", "text", "n", "gain"]
    schema = "part long, key binary, text binary, n binary, gain binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in words.runs(batch.column(0), lower=True):
                found, owner = tokens(texts)
                text = text_keys(texts)
                # Of equal texts, one asks.
                asks = np.zeros(texts.n, dtype=bool)
                asks[np.unique(text, return_index=True)[1]] = True
                now, before, word = _turn_pairs(found, hashes, turn, asks[owner])
                key = pair_key(before, word)
                other = _places(key, pair_keys) == len(pair_keys)
                key, owner = key[other], owner[now[other]]
                order = np.lexsort((key, owner))
                key, owner = key[order], owner[order]
                first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[:len(key)])
                n = np.diff(np.append(first, len(key))).astype(np.uint32)
                yield _packed([(*r, b"") for r in _dealt(key[first], parts, key[first], text[owner[first]], n)], names)

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches, HELD // 8):
            before, word, _, rest, opens_, base_ = (batch.column(i).to_numpy() for i in range(6))
            key = pair_key(before, word)
            gain = pair_gains(_held(opens, before, opens_), _held(base, word, base_), rest)
            yield _packed([(part, k, b"", b"", g) for part, k, g in _dealt(key, parts, key, gain)], names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in groups(batches, 1):
            asked = [p.filter(pc.equal(pc.binary_length(p.column("gain")), 0)) for p in pieces]
            given = [p.filter(pc.greater(pc.binary_length(p.column("gain")), 0)) for p in pieces]
            known, gain = _joined(given, "key", np.uint64), _joined(given, "gain", float)
            order = np.argsort(known)
            key, text, n = (_joined(asked, c, kind) for c, kind in (
                ("key", np.uint64), ("text", np.uint64), ("n", np.uint32)))
            at = _places(key, known[order])
            seen = at < len(known)
            key, text, n, at = key[seen], text[seen], n[seen], at[seen]
            # Equal texts of several tasks ask the same.
            by = np.lexsort((key, text))
            key, text, n, at = key[by], text[by], n[by], at[by]
            new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[:len(key)]
            text, sums = text[new], n[new] * gain[order][at[new]]
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(text[first].view(np.int64)), pa.array(np.add.reduceat(sums, first) if len(first) else sums)],
                names=["text", "pairs"])

    others = _with_words(model.others.where(F.col("turn") == turn).drop("turn"), model.rare, "opens", "base")
    return (docs.select("text").mapInArrow(ask, schema).unionAll(others.mapInArrow(give, schema))
            .repartition("part").sortWithinPartitions("part").mapInArrow(answer, "text long, pairs double")
            .groupBy("text").agg(F.sum("pairs").alias("pairs")))


def score(docs: DataFrame, model: Model, work: str) -> DataFrame:
    """Every row of ``docs`` with the scores of its text.

    Columns: doc_id, n_tokens, n_known (tokens that training texts have), base_score (single words with
    one added to each count), score; both are log10 probabilities.
    """
    hashes, pair_keys = model.hashes, model.pair_keys
    counts, gains = np.append(model.common, 0), np.append(model.gains, 0.0)
    # As a word, and as the context of the next.
    own = np.append(model.base + model.opens - np.log10(STRENGTH + model.common), 0.0)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(2), lower=True):
                found, owner = tokens(texts)
                number = numbered(found, hashes)
                held, at = number >= 0, np.maximum(number, -1)
                pair = _places(pair_key(_before(number, found, hashes), number), pair_keys)
                ends = np.cumsum(np.bincount(owner[~held], minlength=texts.n))
                rest = pa.LargeListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int64()), pa.array(number[~held]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts.n), batch.column(1).slice(row, texts.n),
                     pa.array(text_keys(texts).view(np.int64)),
                     *(pa.array(np.bincount(owner, x, texts.n).astype(kind)) for x, kind in (
                         (None, np.int64), (held, np.int64),
                         (np.log10(counts[at] + 1.0), float), (own[at] + gains[pair], float))),
                     rest.cast(pa.list_(pa.int64()))],
                    names=["row", "doc_id", "text", "n_tokens", "n_held", "base", "sum", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        rate, f"row long, doc_id {kind}, text long, n_tokens long, n_held long, base double, "
              "sum double, rest array<long>"), f"{work}/rows")
    looked_up = (rows.select("row", F.explode("rest").alias("key")).join(model.rare, "key", "left")
                 .select("row", "n", "opens", "base").repartition("row").groupBy("row").agg(
                     F.count("n").alias("known"), F.count("*").alias("all"),
                     F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
                     F.sum(F.col("base") + F.col("opens") - F.log10(F.col("n") + STRENGTH)).alias("more")))
    pairs = reduce(DataFrame.unionByName, [
        stored(_pair_sums(docs, model, turn), f"{work}/pair-sums/{turn}") for turn in range(TURNS)]
    ).groupBy("text").agg(F.sum("pairs").alias("pairs"))
    none = F.lit(0)
    known, every = F.coalesce("known", none), F.coalesce("all", none)
    return rows.drop("rest").join(looked_up, "row", "left").join(pairs, "text", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + known).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", none)
         - F.col("n_tokens") * float(np.log10(model.n_tokens + model.n_words + 1))).alias("base_score"),
        (F.col("sum") + F.coalesce("more", none) + F.coalesce("pairs", none)
         + (every - known) * model.new).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability and perplexity, by a model of six sevenths of them."""
    work = scratch_dir(spark, "language-model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))), work)
    return score(docs, model, work).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
