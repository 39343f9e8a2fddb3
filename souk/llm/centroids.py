"""Clusters of vectors around centroids, exact in integers.

Distances from a vector to a few pivots place it as the apex of a simplex over
them (n-simplex projection). The apex coordinates are computed once for each
vector and kept for all rounds. Between two apexes lies a lower bound of the
true distance, and between one and the other's mirror image an upper bound.
Only centroids whose lower bound does not exceed the least upper bound are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.staging import read_corpus, stage

COMPONENTS = 64
CENTROIDS = 16
ROUNDS = 3

# Vectors become integers after this many steps for each unit; with components below MOST steps, squared distances fit into 64 bits.
STEPS = 64
MOST = 1 << 27

PIVOTS = 8
# A pivot stands at least this share of the widest distance off the plane of those before it.
LEAST_HEIGHT = 0.05
# Bounds may be off by this share of the distances they come from; rounding errors are far smaller.
SLACK = 1e-5

# Rows compared at once.
SLICE = 2048

_VECTORS = "vec_id bigint, steps binary, apex binary"


class Simplex(NamedTuple):
    """Pivots, and their coordinates in the space that they span; the first is its origin."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector from its distances to the pivots; the last is its height above their plane."""
        squared = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1).astype(float)
        if len(self.pivots) == 1:
            return np.sqrt(squared)
        right = (squared[:, :1] - squared[:, 1:] + (self.corners[1:] ** 2).sum(1)) / 2
        flat = np.linalg.solve(self.corners[1:], right.T).T
        return np.c_[flat, np.sqrt(np.maximum(squared[:, 0] - (flat**2).sum(1), 0.0))]


def simplex_over(points: np.ndarray) -> Simplex:
    """A simplex of at most PIVOTS of the points; one that lies close to the plane of earlier ones is passed over."""
    offsets = (points - points[0]).astype(float)
    widest, axes, chosen = np.sqrt((offsets**2).sum(1).max()), np.zeros((0, points.shape[1])), [0]
    for k in range(1, len(points)):
        height = offsets[k] - axes.T @ (axes @ offsets[k])
        if len(chosen) < PIVOTS and np.linalg.norm(height) > LEAST_HEIGHT * widest:
            axes = np.vstack([axes, height / np.linalg.norm(height)])
            chosen.append(k)
    return Simplex(points[chosen], offsets[chosen] @ axes.T)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid, the smaller number if two are as near."""
    flat = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(2)
    height, other = apexes[:, -1:], centroid_apexes[:, -1]
    lower, upper = np.sqrt(flat + (height - other) ** 2), np.sqrt(flat + (height + other) ** 2)
    spare = SLACK * (np.linalg.norm(apexes, axis=1)[:, None] + np.linalg.norm(centroid_apexes, axis=1).max())
    row, number = np.nonzero(lower <= upper.min(1, keepdims=True) + spare)
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(1)
    found = exact.argmin(1)
    return found, exact[np.arange(len(found)), found]


class Clusters(NamedTuple):
    """``vec_id``, ``cluster`` and squared ``distance`` in steps of each vector, and the centroids."""

    members: DataFrame
    centroids: np.ndarray


def _unpacked(batch: pd.DataFrame) -> Iterator[tuple[pd.Series, np.ndarray, np.ndarray]]:
    for k in range(0, len(batch), SLICE):
        rows = batch.iloc[k : k + SLICE]
        steps = np.frombuffer(b"".join(rows["steps"]), np.int32).reshape(len(rows), -1)
        yield rows["vec_id"], steps.astype(np.int64), np.frombuffer(b"".join(rows["apex"]), float).reshape(len(rows), -1)


def in_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps``, the components as packed 32-bit integers, of every whole vector.

    Whole vectors have COMPONENTS components, all of them finite numbers. A
    component of MOST steps or more raises ValueError.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["embedding"]).astype(float)
                whole = np.isfinite(values).all(1)
                steps = np.floor(values[whole] * STEPS)
                if (np.abs(steps) >= MOST).any():
                    raise ValueError(f"a vector has a component beyond {MOST // STEPS}")
                yield pd.DataFrame({"vec_id": batch["vec_id"][whole], "steps": [row.tobytes() for row in steps.astype(np.int32)]})

    whole = vectors.filter(F.size("embedding") == COMPONENTS).select("vec_id", "embedding")
    return whole.mapInPandas(pack, "vec_id bigint, steps binary")


def cluster(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> Clusters | None:
    """Cluster the whole vectors of ``vectors(vec_id, embedding)`` around ``k`` centroids; None if there are none.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``;
    with fewer vectors there are fewer centroids. Each round moves a centroid to
    the mean of its vectors, rounded down; one without vectors stays. Repeated
    rows count each time.
    """
    packed = in_steps(vectors)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    # As many rows as there are centroids.
    first = packed.withColumn("lot", lot).orderBy(F.asc_nulls_last("lot"), "steps").limit(k).collect()
    if not first:
        return None
    centroids = np.stack([np.frombuffer(r["steps"], np.int32) for r in first]).astype(np.int64)
    simplex = simplex_over(centroids)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for j in range(0, len(batch), SLICE):
                rows = batch.iloc[j : j + SLICE]
                steps = np.frombuffer(b"".join(rows["steps"]), np.int32).reshape(len(rows), -1).astype(np.int64)
                yield rows.assign(apex=[a.tobytes() for a in simplex.apexes(steps)])

    placed = stage(packed.mapInPandas(place, _VECTORS), "clusters")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex.apexes(centroids))
    apexes = simplex.apexes(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vec_id, steps, own in _unpacked(batch):
                number, distance = nearest(steps, own, centroids, apexes)
                yield pd.DataFrame({"vec_id": vec_id, "cluster": number, "distance": distance})

    return Clusters(placed.mapInPandas(assign, "vec_id bigint, cluster int, distance bigint"), centroids)


def _moved(placed: DataFrame, centroids: np.ndarray, apexes: np.ndarray) -> np.ndarray:
    """Centroids after one round; every task sends one sum for each of them."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, steps, own in _unpacked(batch):
                number, _ = nearest(steps, own, centroids, apexes)
                np.add.at(sums, number, steps)
                counts += np.bincount(number, minlength=len(counts))
        yield pd.DataFrame({"cluster": np.arange(len(counts)), "n": counts, "sums": list(sums)})

    added = placed.mapInPandas(add_up, "cluster int, n bigint, sums array<bigint>").groupBy("cluster")
    # One row for each centroid. Sums of all vectors may need more than 64 bits.
    rows = added.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]).alias("sums")).collect()
    centroids = centroids.copy()
    for r in rows:
        if r["n"]:
            centroids[r["cluster"]] = [int(s) // r["n"] for s in r["sums"]]
    return centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every whole vector's cluster and distance, the summed distances of its cluster and of all, and its centroid's digest."""
    found = cluster(read_corpus(spark, root, "embeddings"))
    columns = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if found is None:
        return spark.createDataFrame([], columns)
    members = stage(found.members, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    rows = [(k, own, sum(inertia.values()), digests[k]) for k, own in inertia.items()]
    sums = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row for each centroid.
    return members.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
