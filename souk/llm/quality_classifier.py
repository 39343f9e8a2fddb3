"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed sparse index vector. A word's own vector is the sum of
the index vectors of the words around it, over all documents, so words that
stand in like company get like vectors. A document is the mean of its words'
vectors. A two-layer network learns from labelled documents, and a temperature
fitted on labelled documents that it has not seen turns its outputs into
probabilities.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.remembered import REMEMBERED_WORDS
from souk.llm.staging import read_corpus

# Words share this many vectors by their checksum, which bounds the model whatever the size of the corpus.
VECTORS = 1 << 15
DIMENSIONS = 32
# Entries of an index vector that are 1 or -1, and how far a word's company reaches.
MARKS = 2
COMPANY = (1, 2)

# Labelled documents to learn from at most; every fourth of them calibrates.
TRAINING_ROWS = 20_000
HIDDEN = 32
STEPS, BATCH, RATE, DECAY = 3_000, 128, 0.003, 1e-4

GOOD_FROM = 0.7

# Characters of text that are taken apart at once.
_SLICE = 1 << 21
_MARKS = string.punctuation


def slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % VECTORS


class Slots(dict):
    """Vector numbers of each spaced word, worked out once: that of the word and, behind it, one more than that of the marks it ends in."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word.rstrip(_MARKS) or word
        marks = word[len(letters) :]
        slots = slot(letters) << 16 | (slot(marks) + 1 if marks else 0)
        if len(word) <= 64:
            self[word] = slots
        return slots


def slotted(texts: Iterable[str | None], slots: Slots) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vector numbers of the words and marks of some texts in a row, and how many each text has."""

    def joined(own: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        words = np.concatenate(own)
        both = np.stack([words >> 16, (words & 0xFFFF) - 1], 1)
        before = np.r_[0, np.cumsum((both >= 0).sum(1))]
        ends = np.cumsum([0, *map(len, own)])
        return both[both >= 0], np.diff(before[ends])

    own, held = [], 0
    for text in texts:
        words = (text or "").split()
        own.append(np.fromiter(map(slots.__getitem__, words), np.int64, len(words)))
        held += len(text or "")
        if held >= _SLICE:
            yield joined(own)
            own, held = [], 0
    if own:
        yield joined(own)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the marks of each index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (VECTORS, MARKS)), rng.choice([-1.0, 1.0], (VECTORS, MARKS))


def company(slots: np.ndarray, sizes: np.ndarray, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each vector number, the summed index vectors of the words near its own; texts don't touch."""
    text, sums = np.repeat(np.arange(len(sizes)), sizes), np.zeros(VECTORS * DIMENSIONS)
    for far in COMPANY:
        near = np.flatnonzero(text[far:] == text[:-far]) if len(slots) > far else np.zeros(0, np.int64)
        for word, other in ((slots[near], slots[near + far]), (slots[near + far], slots[near])):
            for mark in range(MARKS):
                sums += np.bincount(word * DIMENSIONS + places[other, mark], signs[other, mark], len(sums))
    return sums.reshape(VECTORS, DIMENSIONS).astype(np.int64)


def learn_words(docs: DataFrame) -> np.ndarray:
    """A unit vector for each vector number, from the company of every word of ``docs(text)``; zero where there is none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, (places, signs) = Slots(), index_vectors()
        sums = np.zeros((VECTORS, DIMENSIONS), np.int64)
        for numbers, sizes in slotted((t for batch in batches for t in batch["text"]), slots):
            sums += company(numbers, sizes, places, signs)
        some = np.flatnonzero(sums.any(1))
        yield pd.DataFrame({"slot": some, "sums": pd.Series(list(sums[some]), dtype=object)})

    counted = docs.select("text").mapInPandas(count, "slot int, sums array<bigint>").groupBy("slot")
    # At most VECTORS rows.
    rows = counted.agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)]).alias("sums")).toPandas()
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    if len(rows):
        sums = np.stack(rows["sums"]).astype(float)
        vectors[rows["slot"]] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1.0)
    return vectors


def pooled(numbers: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each text the mean vector of its words, and its length."""
    means, filled = np.zeros((len(sizes), DIMENSIONS)), sizes > 0
    if filled.any():
        means[filled] = np.add.reduceat(words[numbers], (np.cumsum(sizes) - sizes)[filled]) / sizes[filled, None]
    return np.c_[means, np.log1p(sizes)]


class Network(NamedTuple):
    """Scores of pooled vectors; without labels of both kinds every text has the score ``constant``."""

    words: np.ndarray
    centre: np.ndarray | None
    spread: np.ndarray | None
    layers: list[np.ndarray]
    temperature: float
    constant: float

    def margins(self, values: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((values - self.centre) / self.spread @ first + bias) @ second + last[0]

    def scores(self, values: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(values), self.constant)
        return 1 / (1 + np.exp(-np.clip(self.margins(values) / self.temperature, -50, 50)))


def descend(values: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Weights of the two layers, by Adam on the logistic loss."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, values.shape[1] ** -0.5, (values.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        some = rng.integers(0, len(values), BATCH)
        x, hidden = values[some], np.tanh(values[some] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -50, 50))) - labels[some]) / BATCH
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back + DECAY * layers[0], back.sum(0), hidden.T @ error + DECAY * layers[2], error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            layers[k] = layers[k] - RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def best_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, from 1/4 to 8, at which unseen labels are likeliest."""
    choices = np.geomspace(0.25, 8, 61)
    loss = [np.logaddexp(0, np.where(labels > 0, -margins, margins) / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit(values: np.ndarray, labels: np.ndarray, spare: np.ndarray, words: np.ndarray) -> Network:
    """A network from pooled vectors and their labels; ``spare`` rows only set the temperature."""
    if len(set(labels.tolist())) < 2:
        return Network(words, None, None, [], 1.0, float(labels.mean()) if len(labels) else 0.5)
    if len(set(labels[~spare].tolist())) < 2 or not spare.any():
        spare = np.zeros(len(labels), bool)
    grow, check = ~spare, spare if spare.any() else ~spare
    centre, spread = values[grow].mean(0), values[grow].std(0) + 1e-6
    network = Network(words, centre, spread, descend((values[grow] - centre) / spread, labels[grow]), 1.0, 0.0)
    return network._replace(temperature=best_temperature(network.margins(values[check]), labels[check]))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _pooling(words: np.ndarray) -> Callable[[pd.Series, Slots], np.ndarray]:
    """A function for tasks that gives each text of some batches its pooled vector."""

    def pool(texts: pd.Series, slots: Slots) -> np.ndarray:
        parts = [pooled(numbers, sizes, words) for numbers, sizes in slotted(texts, slots)]
        return np.concatenate(parts) if parts else np.zeros((0, DIMENSIONS + 1))

    return pool


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn words from all of ``docs(doc_id, text)`` and the network from ``labels(doc_id, quality)``.

    At most TRAINING_ROWS labels are used, the same ones in every run. Documents
    whose CRC-32 leaves 2 when divided by 4 are held out.
    """
    words = learn_words(docs)
    usable = labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    # The sample's bound makes it small enough to send to every task.
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    pool = _pooling(words)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = Slots()
        for batch in batches:
            values = pd.Series(list(pool(batch["text"], slots).astype(float)), dtype=object)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "values": values})

    # Repeated documents may exceed the number of labels, so one of each is taken.
    rows = labelled.mapInPandas(measure, "doc_id bigint, label int, values array<double>").groupBy("doc_id").agg(F.min("label").alias("label"), F.min("values").alias("values"))
    rows = rows.toPandas().sort_values("doc_id")
    values = np.stack(rows["values"]) if len(rows) else np.zeros((0, DIMENSIONS + 1))
    spare = np.array([zlib.crc32(f"spare {d}".encode()) % 4 == 0 for d in rows["doc_id"]], bool)
    return fit(values, rows["label"].to_numpy(int), spare, words)


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``row`` (the columns of ``docs``) and ``score``, from 0 to 1, for every row; NULL counts as empty text."""
    pool = _pooling(network.words)

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = Slots()
        for texts in batches:
            yield pd.Series(network.scores(pool(texts, slots)).astype(float))

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.pandas_udf(measure, "double")("text").alias("score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and whether it was held out from training."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read_corpus(spark, root, "labels")))
    doc_id = F.col("row.doc_id")
    return scored.select(
        doc_id, F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
