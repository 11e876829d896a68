"""Toxicity: a word classifier that doesn't hold mentions of a group against a text.

Labelled texts about groups of people are often toxic, so a plain classifier
learns the groups' names as signs of toxicity. Here every labelled text that names
a group has a counterfactual twin that names another group of the same kind, and
training penalises the difference between both scores. Names of groups thereby
end with nearly equal weights, and a neutral mention changes no score.

Words are found in the whole text; each counts once. Which words take part is
decided by how often toxic and other labelled texts have them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import words
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The model is fitted on at most so many labelled texts, chosen by a hash of the id.
TRAINING_ROWS = 20_000
# Most words with a weight, and the least number of training texts that have one.
VOCABULARY, LEAST_TEXTS = 4096, 4
# Score from which a text counts as toxic.
THRESHOLD = 0.7

# Names that may be swapped for one another, by kind of group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "indian", "arab"),
    ("immigrants", "refugees", "natives", "locals"), ("disabled", "deaf", "blind"),
    ("old", "young"),
)

def _word_hashes(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word of letters and digits."""
    start, end, owner = texts.plain_words()
    return texts.hashes(start, end), owner


def term_hash(term: str) -> int:
    """Hash of one lower-case word, as in texts."""
    _, texts = next(words.runs(pa.array([term])))
    return int(_word_hashes(texts)[0][0])


@dataclass
class Model:
    """Weights by word hash (ascending) and the weight of a text without words."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: words.Texts) -> np.ndarray:
        """Score between 0 and 1 of every text."""
        sums = np.full(texts.n, self.bias)
        found, owner = _word_hashes(texts)
        if len(self.hashes) and len(found):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            known = self.hashes[at] == found
            once = np.unique(owner[known] * len(self.hashes) + at[known])
            np.add.at(sums, once // len(self.hashes), self.weights[once % len(self.hashes)])
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _word_sets(docs: DataFrame) -> DataFrame:
    """``label`` and the distinct word hashes ``words`` of each row's ``text``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(1), lower=True):
                found, owner = _word_hashes(texts)
                bounds = np.searchsorted(owner, np.arange(texts.n + 1))
                sets = [np.unique(found[a:b]).view(np.int64)
                        for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts.n), pa.array(sets, pa.list_(pa.int64()))],
                    names=["label", "words"])

    return docs.select(F.col("label").cast("int"), "text").mapInArrow(
        find, "label int, words array<long>")


def fit_weights(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, n_columns: int,
                twins: list[tuple[int, np.ndarray, np.ndarray]], fairness: float = 10.0,
                decay: float = 0.02, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on score changes between twins.

    ``rows`` and ``columns`` are the ones of the training matrix. A twin is a
    text's row number, the columns it loses and the columns it gains.
    """
    n, weights, bias = len(labels), np.zeros(n_columns), 0.0
    lost = np.concatenate([np.repeat(i, len(a)) for i, (_, a, _) in enumerate(twins)] or [[]])
    gained = np.concatenate([np.repeat(i, len(b)) for i, (_, _, b) in enumerate(twins)] or [[]])
    pair = np.concatenate([lost, gained]).astype(np.int64)
    column = np.concatenate([*(a for _, a, _ in twins), *(b for _, _, b in twins),
                             np.zeros(0)]).astype(np.int64)
    sign = np.concatenate([np.ones(len(lost)), -np.ones(len(gained))])
    speed, bias_speed = np.zeros(n_columns), 0.0
    size, bias_size = np.full(n_columns, 1e-8), 1e-8
    for step in range(1, steps + 1):
        sums = np.bincount(rows, weights[columns], minlength=n) + bias
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels) / n
        slope = np.bincount(columns, error[rows], minlength=n_columns) + decay * weights / n_columns
        if twins:
            change = np.bincount(pair, sign * weights[column], minlength=len(twins))
            slope += 2 * fairness / len(twins) * np.bincount(
                column, sign * change[pair], minlength=n_columns)
        speed, bias_speed = 0.9 * speed + 0.1 * slope, 0.9 * bias_speed + 0.1 * error.sum()
        size, bias_size = 0.99 * size + 0.01 * slope ** 2, 0.99 * bias_size + 0.01 * error.sum() ** 2
        rate = 0.05 / (1 - 0.9 ** step) * np.sqrt(1 - 0.99 ** step)
        weights = weights - rate * speed / (np.sqrt(size) + 1e-10)
        bias -= rate * bias_speed / (np.sqrt(bias_size) + 1e-10)
    return weights, bias


def train(labelled: DataFrame, identity_terms=IDENTITY_TERMS) -> Model:
    """Fit a model on ``label`` (0 or 1) and ``text``, at most ``TRAINING_ROWS`` rows.

    Rows without a label are left out. Without any toxic row every score is low.
    """
    sets = _word_sets(labelled.where("label IS NOT NULL")).cache()
    totals = sets.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not totals["n"]:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0), -3.0)
    share = totals["toxic"] / totals["n"]
    counts = sets.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).where(F.col("n") >= LEAST_TEXTS)
    surprise = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * (share * (1 - share) + 1e-9))
    telling = counts.where(surprise >= 3).orderBy(surprise.desc(), "word").limit(VOCABULARY)
    kinds = [[term_hash(t) for t in kind] for kind in identity_terms]
    vocabulary = np.unique(np.array(
        [r["word"] for r in telling.select("word").collect()]
        + [np.uint64(h).astype(np.int64) for kind in kinds for h in kind], dtype=np.int64
    ).view(np.uint64))

    known = F.array(*[F.lit(int(h)) for h in vocabulary.view(np.int64)])
    table = sets.select("label", F.array_intersect("words", known).alias("words")).toArrow()
    labels = table.column("label").to_numpy().astype(float)
    lists = table.column("words").combine_chunks()
    rows = np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy())
    columns = np.searchsorted(vocabulary, lists.flatten().to_numpy().view(np.uint64))
    sets.unpersist()

    place = {int(h): (int(np.searchsorted(vocabulary, np.uint64(h))), k, i)
             for k, kind in enumerate(kinds) for i, h in enumerate(kind)}
    by_column = {column: (k, i) for column, k, i in place.values()}
    named = np.isin(columns, list(by_column))
    twins = []
    for row in np.unique(rows[named]):
        own = columns[named & (rows == row)]
        other = [place[kinds[k][(i + 1) % len(kinds[k])]][0] for k, i in map(by_column.get, own)]
        twins.append((int(row), own, np.array(other)))
    weights, bias = fit_weights(rows, columns, labels, len(vocabulary), twins)
    return Model(vocabulary, weights, bias)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``score`` and ``predicted`` for every row; an empty or null text has no words."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in words.runs(batch.column(1), lower=True):
                scores = model.scores(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts.n), pa.array(scores),
                     pa.array((scores >= THRESHOLD).astype(np.int32))],
                    names=["id", "score", "predicted"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(rate, f"id {kind}, score double, predicted int").withColumnRenamed(
        "id", id_col)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score by a model that the labelled documents train."""
    docs = read_table(spark, root, "documents")
    chosen = (read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("toxic").alias("label")).where("label IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # At most TRAINING_ROWS rows of two numbers.
    model = train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
