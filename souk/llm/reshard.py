"""Resharding that moves the fewest bytes.

The files of a table are its old shards. A minimum-cost flow from their sizes
to equal capacities decides how many bytes each old shard sends where; keeping
bytes in place is free. The flows are cut into runs of consecutive rows, so a
run is copied without a shuffle, and shards that keep exactly their rows aren't
rewritten.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.staging import stage
from souk.plans.storage import run_dir

SHARDS = 40

# Bytes that a row takes besides its text.
ROW_BYTES = 16

# Rows of more than this part of a capacity are placed one by one: there are at most SHARDS * FINENESS.
FINENESS = 64

# Row runs whose sizes the plan looks at; a longer table has longer runs.
RUNS = 100_000


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Bytes from each old to each new shard, at the least total cost.

    Sends along cheapest paths of the residual graph until all supply is
    placed; the capacities must hold it.
    """
    left, room, flow = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy(), np.zeros(cost.shape, np.int64)
    while left.any():
        to_old = np.where(left > 0, 0.0, np.inf)
        from_new, from_old = np.full(len(left), -1), np.full(len(room), -1)
        to_new = np.full(len(room), np.inf)
        while True:
            reach = to_old[:, None] + cost
            best = reach.argmin(0)
            better = reach[best, np.arange(len(room))] < to_new
            if not better.any():
                break
            to_new[better], from_old[better] = reach[best, np.arange(len(room))][better], best[better]
            back = np.where(flow > 0, to_new - cost, np.inf)
            best = back.argmin(1)
            better = back[np.arange(len(left)), best] < to_old
            to_old[better], from_new[better] = back[np.arange(len(left)), best][better], best[better]
        new = int(np.where(room > 0, to_new, np.inf).argmin())
        path, old, at = [], from_old[new], new
        while True:
            path.append((old, at, 1))
            if from_new[old] < 0:
                break
            at = from_new[old]
            path.append((old, at, -1))
            old = from_old[at]
        amount = min(left[old], room[new], *[flow[i, j] for i, j, sign in path if sign < 0])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[old] -= amount
        room[new] -= amount
    return flow


def equal_room(taken: np.ndarray, rest: int) -> np.ndarray:
    """Capacities for ``rest`` bytes that level shards which already hold ``taken``."""
    order = np.sort(taken)
    levels = (rest + np.cumsum(order)) / np.arange(1, len(order) + 1)
    used = np.flatnonzero(levels > order)
    level = levels[used[-1]] if len(used) else 0
    return np.ceil(np.maximum(0, level - taken)).astype(np.int64)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with each row's file, place in it and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    return spark.read.parquet(path).select(
        "doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"), size.alias("size")
    )


def _cuts(rows: DataFrame, runs: dict, flow: np.ndarray, files: list[str], run_rows: int) -> list[tuple[str, int, int]]:
    """(file, first row, shard) of every stretch that the flows cut from the files."""
    starts, wanted = [], []
    for i, file in enumerate(files):
        targets = sorted(np.flatnonzero(flow[i]), key=lambda j: (j != i, j))
        numbers = sorted(runs[file])
        ends = np.cumsum([runs[file][n] for n in numbers])
        before = 0
        for j in targets:
            if before == 0:
                starts.append((file, 0, int(j)))
            elif len(numbers) and before < ends[-1]:
                k = int(np.searchsorted(ends, before, side="right"))
                wanted.append((file, int(numbers[k]), int(before - (ends[k - 1] if k else 0)), int(j)))
            before += int(flow[i, j])
    if not wanted:
        return starts
    cuts = rows.sparkSession.createDataFrame(wanted, "file string, run bigint, offset bigint, shard int")
    inside = rows.withColumn("run", F.floor(F.col("place") / run_rows)).join(F.broadcast(cuts.select("file", "run").distinct()), ["file", "run"])
    so_far = F.sum("size").over(Window.partitionBy("file", "run").orderBy("place"))
    ordered = inside.select("file", "run", "place", (so_far - F.col("size")).alias("before"))
    found = ordered.join(F.broadcast(cuts), ["file", "run"]).filter("before >= offset").groupBy("file", "run", "offset", "shard")
    places = {(r["file"], r["run"], r["offset"], r["shard"]): r["place"] for r in found.agg(F.min("place").alias("place")).collect()}
    return starts + [(f, places.get((f, r, o, j), (r + 1) * run_rows), j) for f, r, o, j in wanted]


def plan_shards(rows: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, list[int]]:
    """Which shard takes which stretch of rows, and the shards whose rows change.

    ``rows`` has ``file``, ``place`` and ``size``. The stretches (``file``,
    ``first``, ``last``, ``shard``, ``slot``) number at most the old and new
    shards and twice the rows placed one by one.
    """
    spark = rows.sparkSession
    rows = stage(rows.select("file", "place", "size"), "row-sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    large = F.col("size") > max(ROW_BYTES, total // (shards * FINENESS))
    run_rows = 1 + count // RUNS
    summed = rows.filter(~large).groupBy("file", F.floor(F.col("place") / run_rows).alias("run")).agg(F.sum("size").alias("size"))
    counts = {r["file"]: r["n"] for r in rows.groupBy("file").agg((F.max("place") + 1).alias("n")).collect()}
    files = sorted(counts)
    runs: dict = {f: {} for f in files}
    for r in summed.collect():
        runs[r["file"]][r["run"]] = r["size"]

    taken, single = np.zeros(shards, np.int64), []
    for r in sorted(rows.filter(large).collect(), key=lambda r: (-r["size"], r["file"], r["place"])):
        home = files.index(r["file"])
        least = int(taken.argmin())
        # A row stays if its old shard has room for it, else the emptiest shard takes it.
        shard = home if home < shards and taken[home] + r["size"] <= total / shards else least
        taken[shard] += r["size"]
        single.append((r["file"], r["place"], shard))

    supply = np.array([sum(runs[f].values()) for f in files], np.int64)
    cost = 1.0 - np.eye(len(files), shards)
    flow = cheapest_flow(supply, equal_room(taken, int(supply.sum())), cost)
    cuts = _cuts(rows.filter(~large), runs, flow, files, run_rows)

    stretches = []
    for i, file in enumerate(files):
        firsts = sorted((p, s) for f, p, s in cuts if f == file) or [(0, min(i, shards - 1))]
        alone = dict((p, s) for f, p, s in single if f == file)
        edges = sorted({p for p, _ in firsts} | set(alone) | {p + 1 for p in alone} | {0})
        owners = np.array([p for p, _ in firsts])
        for first, end in zip(edges, [*edges[1:], counts[file]], strict=True):
            shard = alone.get(first, firsts[max(0, int(np.searchsorted(owners, first, side="right")) - 1)][1])
            if first < min(end, counts[file]):
                stretches.append((file, int(first), int(min(end, counts[file])) - 1, int(shard)))
    slots, plan = [0] * shards, []
    for file, first, last, shard in stretches:
        plan.append((file, first, last, shard, slots[shard]))
        slots[shard] += last - first + 1
    changed = {s for f, _, _, s in stretches if files.index(f) != s}
    changed |= {files.index(f) for f, _, _, s in stretches if files.index(f) != s and files.index(f) < shards}
    return spark.createDataFrame(plan, "file string, first bigint, last bigint, shard int, slot bigint"), sorted(changed)


def rewrite_shards(rows: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Write the shards that change below ``path`` and return all rows with ``shard`` and ``slot``.

    Sizes of shards differ by little more than a ``FINENESS``-th part, or by
    one row where rows are larger. ``slot`` numbers a shard's rows from 0. NULL
    texts have only ROW_BYTES; repeated rows are rows of their own; an empty
    table yields no rows.
    """
    plan, changed = plan_shards(rows, shards)
    here = (F.col("rows.file") == F.col("plan.file")) & F.col("place").between(F.col("first"), F.col("last"))
    placed = rows.alias("rows").join(F.broadcast(plan.alias("plan")), here)
    slot = F.col("slot") + F.col("place") - F.col("first")
    placed = placed.select("doc_id", "text", "size", slot.alias("slot"), "shard")
    placed.filter(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    written = rows.sparkSession.read.schema(placed.schema).parquet(path)
    return written.unionByName(placed.filter(~F.col("shard").isin(changed)))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot after resharding, read from the shards' files."""
    rows = rewrite_shards(read_rows(spark, f"{root.rstrip('/')}/documents.parquet"), run_dir(spark, "shards"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", none)
