import hashlib
import math
import random

import numpy as np
import pytest

from souk.llm import centroids

SCHEMA = "vec_id bigint, embedding array<double>, steps string, cluster string"


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    """Every vector compared with every centroid."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centres = [vectors[i] for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = {i: near(v)[1] for i, v in vectors.items()}
        groups = [[v for i, v in vectors.items() if own[i] == n] for n in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    return {i: near(v)[::-1] for i, v in vectors.items()}


@pytest.mark.parametrize("spread", [0.02, 1.0, 300_000.0])
def test_equals_comparing_all_centroids(spark, tmp_path, spread):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, spread) for _ in range(64)]) for i in range(300)]
    # Ties and a third of equal vectors.
    rows += [(i, rows[0][1]) for i in range(300, 450)] + [(i, [float(i % 2)] * 64) for i in range(450, 470)]
    odd = [(900, None), (901, [1.0] * 63), (902, [math.nan] * 64), (903, [math.inf] * 64), (904, [None] + [1.0] * 63), (905, [])]
    spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroids.vector_clusters(spark, str(tmp_path)).collect()
    expected = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in rows}, 16, 3)
    assert len(found) == len(rows) and {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for _, d in expected.values())}
    assert all(r["cluster_inertia"] == sum(d for n, d in expected.values() if n == r["cluster"]) for r in found)


def test_bounds_hold_and_filter():
    rng = np.random.default_rng(1)
    vectors, centres = rng.integers(-60, 60, (200, 64)), rng.integers(-60, 60, (16, 64))
    simplex = centroids.simplex_over(centres)
    a, b = simplex.apexes(vectors), simplex.apexes(centres)
    exact = np.sqrt(((vectors[:, None] - centres) ** 2).sum(2))
    flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(2)
    assert len(simplex.pivots) == centroids.PIVOTS
    assert (np.sqrt(flat + (a[:, -1:] - b[:, -1]) ** 2) <= exact + 1e-6).all()
    assert (np.sqrt(flat + (a[:, -1:] + b[:, -1]) ** 2) >= exact - 1e-6).all()


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert centroids.cluster(none) is None
    same = spark.createDataFrame([(7, [1.0] * 64, "", "")] * 3, SCHEMA)
    assert [tuple(r) for r in centroids.cluster(same).members.collect()] == [(7, 0, 0)] * 3
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(spark.createDataFrame([(7, [1e9] * 64, "", "")], SCHEMA))
