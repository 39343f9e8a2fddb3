"""Toxicity scores: boosted trees over dense features, calibrated by isotonic regression.

A lexicon of words and word beginnings is learned from labelled documents.
Features are the densities of its entries, how near they stand to
second-person words, and the rates of capitals, punctuation and obfuscated
words. While training, a document's own label is taken out of the lexicon's
counts, so the trees see hits as they are in unseen text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.remembered import REMEMBERED_WORDS
from souk.llm.staging import read_corpus, stage

# Labelled documents to learn from; more change the scores very little.
TRAINING_ROWS = 6_000

# A lexicon entry stands in this many toxic documents, and is this many times as frequent there as elsewhere.
LEAST_TOXIC, LEAST_LIFT = 3, 8.0
LEXICON_ENTRIES = 4_000
BEGINNINGS = range(4, 9)

TOXIC_FROM = 0.7

# Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti tus usted ustedes".split())
NEAR = 5

_WORD = re.compile(r"\w+")
_OBFUSCATED = re.compile(r"[A-Za-z]+(?:[*@$#!]+|[0-9]+)[A-Za-z]+")
_FEATURES = "array<double>"


class Lexicon(NamedTuple):
    """Documents with each entry, by label, and the number of documents."""

    entries: dict[str, tuple[int, int]]
    toxic: int
    clean: int

    def weight(self, entry: str, label: int | None = None) -> float:
        """Logarithm of the entry's lift; ``label`` is that of a document to leave out."""
        toxic, clean = self.entries.get(entry, (0, 0))
        toxic, clean = toxic - (label == 1), clean - (label == 0)
        if toxic < LEAST_TOXIC - (label == 1):
            return 0.0
        lift = (toxic / max(1, self.toxic)) / ((clean + 0.5) / max(1, self.clean))
        return float(np.log(lift)) if lift >= LEAST_LIFT else 0.0


def stems(word: str) -> list[str]:
    """The word and its beginnings; beginnings end in ``*``."""
    return [word, *[f"{word[:n]}*" for n in BEGINNINGS if n <= len(word)]]


class WordWeights(dict):
    """Weight of each word's heaviest entry, looked up in the lexicon once; ``label`` is that of a document to leave out."""

    def __init__(self, lexicon: Lexicon, label: int | None = None) -> None:
        self._lexicon, self._label = lexicon, label

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = max(self._lexicon.weight(s, self._label) for s in stems(word))
        return weight


def features(text: str | None, weights: WordWeights) -> list[float]:
    """Dense features of a text; all zero without words."""
    text = text or ""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * 9
    hits = [k for k, w in enumerate(words) if weights[w] > 0]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, k - NEAR) : k + NEAR + 1]) for k in hits)
    found = {words[k] for k in hits}
    return [
        float(sum(weights[w] for w in found)),
        max((weights[w] for w in found), default=0.0),
        float(len(found)),
        100.0 * len(hits) / len(words),
        100.0 * near / len(words),
        sum(map(str.isupper, text)) / len(text),
        sum(map(text.count, "!?")) / len(words),
        len(_OBFUSCATED.findall(text)) / len(words),
        float(np.log(len(words))),
    ]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Entries of ``labelled(text, label)`` that mark toxic documents, the most frequent first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[int(label)].update({s for w in set(_WORD.findall((text or "").lower())) for s in stems(w)})
        rows = [(s, n, seen[0][s]) for s, n in seen[1].items()] + [(s, 0, n) for s, n in seen[0].items() if s not in seen[1]]
        yield pd.DataFrame(rows, columns=["entry", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = labelled.select("text", "label").mapInPandas(count, "entry string, toxic bigint, clean bigint")
    summed = counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = F.col("toxic") / max(1, toxic) / ((F.col("clean") + 0.5) / max(1, clean))
    marked = summed.filter((F.col("toxic") >= LEAST_TOXIC) & (lift >= LEAST_LIFT))
    rows = marked.orderBy(F.desc("toxic"), "clean", "entry").limit(LEXICON_ENTRIES).collect()
    return Lexicon({r["entry"]: (r["toxic"], r["clean"]) for r in rows}, toxic, clean)


class Model(NamedTuple):
    """A trained scorer; without trees it gives every text the same score."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most TRAINING_ROWS labelled documents as (doc_id, text, label), the same ones in every run.

    Documents whose CRC-32 leaves 1 when divided by 3 are held out.
    """
    usable = labels.filter("toxic in (0, 1) and doc_id is not null").filter(~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    # The sample's bound makes it small enough to send to every task.
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels(doc_id, toxic)``; three quarters of the rows grow the trees, the rest calibrate them."""
    labelled = stage(training_rows(docs, labels).repartition(6, "doc_id"), "toxicity")
    lexicon = learn_lexicon(labelled)
    if not lexicon.toxic or not lexicon.clean:
        return Model(lexicon, None, None, float(lexicon.toxic > 0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = WordWeights(lexicon, 0), WordWeights(lexicon, 1)
        for batch in batches:
            values = [features(t, weights[int(y)]) for t, y in zip(batch["text"], batch["label"], strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"].astype(float), "values": values})

    measured = stage(labelled.mapInPandas(measure, f"doc_id bigint, label double, values {_FEATURES}").coalesce(1), "toxicity")
    rows = measured.select("label", array_to_vector("values").alias("features"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("spare"))
    grow, spare = rows.filter("not spare"), rows.filter("spare")
    if grow.select("label").distinct().count() < 2 or spare.isEmpty():
        grow = spare = rows
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(grow)
    margins = trees.transform(spare).select("label", _margin().alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins)
    return Model(lexicon, trees, calibration, 0.0)


def _margin() -> Column:
    return vector_to_array("rawPrediction")[1]


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (the columns of ``docs``) and ``score``, from 0 to 1, for every row; NULL counts as empty text."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    if model.trees is None:
        return docs.select(row, F.lit(model.constant).alias("score"))
    lexicon = model.lexicon

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = WordWeights(lexicon)
        for texts in batches:
            yield pd.Series([features(t, weights) for t in texts], dtype=object)

    measured = docs.select(row, array_to_vector(F.pandas_udf(measure, _FEATURES)("text")).alias("features"))
    scored = model.trees.transform(measured).select("row", _margin().alias("margin"))
    calibrated = model.calibration.transform(scored)
    return calibrated.select("row", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and whether it was held out from training."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read_corpus(spark, root, "labels")))
    doc_id = F.col("row.doc_id")
    return scored.select(
        doc_id, F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below TOXIC_FROM, with the columns they came with."""
    return score(docs, train(docs, labels)).filter(F.col("score") < TOXIC_FROM).select("row.*")
