import random
import zlib

import numpy as np

from souk.llm import quality_classifier as qc

DOCS = "doc_id bigint, text string, score string"


def made_up(rng: random.Random, good: bool) -> str:
    """Invented prose, or the same words with made-up junk marks behind them."""
    words = [rng.choice(["river", "stone", "and", "the", "walks", "over", "green", "hill"]) for _ in range(rng.randint(5, 60))]
    return " ".join(words if good else [w + rng.choice(["###", "", "&&&"]) for w in words])


def test_scores_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(k, made_up(rng, k % 3 != 0), "x") for k in range(900)]
    odd = [(None, None, "x"), (5000, "", None), (5001, "word " * 200_000, "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(900)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = qc.score(docs, qc.train(docs, labels)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    assert set(found[0]["row"].asDict()) == {"doc_id", "text", "score"}
    held_out = [r for r in found if (r["row"]["doc_id"] or 5000) < 900 and zlib.crc32(str(r["row"]["doc_id"]).encode()) % 4 == 2]
    right = [(r["score"] >= qc.GOOD_FROM) == (r["row"]["doc_id"] % 3 != 0) for r in held_out]
    assert len(held_out) > 150 and np.mean(right) > 0.95


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text", "x")], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert [r["score"] for r in qc.score(docs, qc.train(docs, labels.limit(0))).collect()] == [0.5]
    assert [r["score"] for r in qc.score(docs, qc.train(docs, labels)).collect()] == [1.0]
    assert qc.score(docs.limit(0), qc.train(docs.limit(0), labels)).count() == 0


def test_company_stays_within_a_text():
    places, signs = qc.index_vectors()
    together = qc.company(np.array([1, 2, 3, 4]), np.array([2, 0, 2]), places, signs)
    expected = np.zeros_like(together)
    for word, other in ((1, 2), (2, 1), (3, 4), (4, 3)):
        np.add.at(expected[word], places[other], signs[other].astype(int))
    assert (together == expected).all()


def test_temperature_softens_sure_mistakes():
    margins, labels = np.array([8.0, 8.0, 8.0, -8.0]), np.array([1, 1, 0, 0])
    assert qc.best_temperature(margins, labels) > 4
