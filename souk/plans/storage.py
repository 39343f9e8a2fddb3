"""Reporting store: versioned Parquet tables, upsert and append loads, and a manifest.

Parquet has no MERGE, so a load never rewrites the table it reads. Each load
writes a new version folder of a table; a run becomes visible when one write
appends the manifest rows of all its tables, so readers see either all marts
of a run or none of them. Older versions stay on disk for readers that
started earlier.

A load may also write only the rows it changes. Such a part names the key
columns by which its rows replace earlier ones, and readers lay the parts over
the last whole version in the order of their commits.

Layout under the store root::

    {root}/{table}/{run}-{attempt}/   one Parquet folder per loaded version or part
    {root}/_manifest/                 (table, path, run_id, seq, keys, committed_at) rows
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh local folder is made
    and registered as the checkpoint folder, so later calls agree on it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="souk-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's intermediate tables, below the shared folder."""
    return f"{shared_dir(spark)}/souk/{purpose}-{uuid.uuid4().hex[:12]}"


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def upsert(old: DataFrame | None, new: DataFrame, keys: list[str], as_of: datetime | str) -> DataFrame:
    """Insert new keys, overwrite matched ones, keep the rest; never delete.

    ``updated_at`` keeps the time a key was first inserted. A matched row takes
    every new value, NULLs included.
    """
    values = [c for c in new.columns if c not in keys]
    if old is None:
        return new.withColumn("updated_at", ntz(as_of))
    fresh = new.withColumn("_in_new", F.lit(True))
    kept = old.select(
        *keys,
        *[F.col(c).alias(f"_old_{c}") for c in values],
        F.col("updated_at").alias("_old_updated_at"),
        F.lit(True).alias("_in_old"),
    )
    merged = fresh.join(kept, keys, "full_outer")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    return merged.select(
        *keys,
        *[F.when(in_new, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in values],
        F.when(F.col("_in_old"), F.col("_old_updated_at")).otherwise(ntz(as_of)).alias("updated_at"),
    )


# Parts laid over one whole version before the table is written whole again.
MOST_PARTS = 8

_MANIFEST = "table string, path string, run_id string, seq bigint, keys string"


class Store:
    """A folder of versioned reporting tables with a run manifest.

    Each run stages its tables under ``{root}/{table}/{run_id}``; a staged
    folder from a failed run is never committed and never read. The
    manifest's commit sequence decides which folder is current.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self.run_id = run_id or uuid.uuid4().hex[:16]
        self._cache: list[tuple[str, str, str, int, str | None]] | None = None
        self._part_keys: dict[str, str] = {}

    def _entries(self) -> list[tuple[str, str, str, int, str | None]]:
        """Committed (table, path, run_id, seq, keys) entries, read once per Store.

        The manifest holds a few rows per run, so it is read to the driver.
        """
        if self._cache is None:
            try:
                rows = self.spark.read.schema(_MANIFEST).parquet(self.manifest_path).collect()
            except AnalysisException:
                rows = []
            self._cache = [(r["table"], r["path"], r["run_id"], int(r["seq"]), r["keys"]) for r in rows]
        return self._cache

    def refresh(self) -> None:
        """Re-read the manifest (before sharing the store between threads)."""
        self._cache = None
        self._entries()

    def _versions(self, table: str) -> list[tuple[int, str, str | None]]:
        """(seq, path, keys) of the last whole version of a table and of the parts committed after it."""
        found = sorted((seq, path, keys) for t, path, _, seq, keys in self._entries() if t == table)
        whole = max((i for i, (_, _, keys) in enumerate(found) if keys is None), default=0)
        return found[whole:]

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        return versions[-1][1] if versions else None

    def last_commit(self, table: str) -> int | None:
        """Number of the commit that last wrote a table."""
        versions = self._versions(table)
        return versions[-1][0] if versions else None

    def read(self, table: str) -> DataFrame | None:
        versions = self._versions(table)
        if not versions:
            return None
        rows = self.spark.read.parquet(versions[0][1])
        for _, path, keys in versions[1:]:
            part = self.spark.read.parquet(path).drop("previous")
            replaced = part.select(*keys.split(","))
            rows = rows.join(replaced, replaced.columns, "left_anti").unionByName(part)
        return rows

    def read_parts(self, table: str, schema: str) -> DataFrame:
        """Union of every committed part of an append-only table (empty with ``schema``)."""
        paths = sorted({path for t, path, *_ in self._entries() if t == table})
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def committed(self, run_id: str) -> bool:
        """Whether a run with this id has been committed."""
        return any(r == run_id for _, _, r, *_ in self._entries())

    def stage(self, table: str, df: DataFrame) -> str:
        """Write this run's version of a table into a new folder; it stays invisible until committed.

        Every attempt writes a folder of its own, so a retried run never
        replaces files; an attempt that is not committed is never read.
        """
        path = f"{self.root}/{table}/{self.run_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, staged: dict[str, str], at: datetime | str) -> None:
        """Make the staged versions of all tables visible with one append."""
        self._cache = None
        seq = max((e[3] for e in self._entries()), default=0) + 1
        rows = [(t, p, self.run_id, seq, self._part_keys.get(p)) for t, p in staged.items()]
        entries = self.spark.createDataFrame(rows, _MANIFEST)
        entries.withColumn("committed_at", ntz(at)).coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._cache = self._cache + rows

    def upsert(self, table: str, new: DataFrame, keys: list[str], as_of: datetime | str) -> str:
        return self.stage(table, upsert(self.read(table), new, keys, as_of))

    def merge(self, table: str, new: DataFrame, keys: list[str], as_of: datetime | str) -> str:
        """Like ``upsert``, but stages only rows that are new or hold other values than the stored ones.

        Each staged row carries the row it replaces as ``previous`` (NULL for a
        new key), so a run's changes can be read without the older versions.
        """
        old = self.read(table)
        if old is None:
            return self.stage(table, new.withColumn("updated_at", ntz(as_of)))
        stored = old.select(*keys, F.struct(*old.columns).alias("previous"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"previous.{c}")) for c in new.columns if c not in keys])
        changed = new.join(stored, keys, "left").filter(F.col("previous").isNull() | ~same)
        since = F.coalesce("previous.updated_at", ntz(as_of)).alias("updated_at")
        path = self.stage(table, changed.select(*new.columns, since, "previous"))
        self._part_keys[path] = ",".join(keys)
        return path

    def compact(self, tables: list[str], at: datetime | str) -> None:
        """Write tables whole again that have gathered many parts; their rows stay the same."""
        long = [t for t in tables if len(self._versions(t)) > MOST_PARTS]
        if long:
            self.commit({t: self.stage(t, self.read(t)) for t in long}, at)

    def append(self, table: str, rows: DataFrame, as_of: datetime | str | None = None) -> str:
        """Append a run's rows with ids continuing after the greatest stored id (1 on an empty table).

        Meant for per-run logs (one snapshot or audit row per run), so the
        numbering window sees only that handful of rows. With ``as_of`` the
        rows also get ``updated_at``.
        """
        old = self.read(table)
        base = F.lit(0) if old is None else F.coalesce(old.agg(F.max("id")).scalar(), F.lit(0))
        added = rows.select(
            (base + F.row_number().over(Window.orderBy(rows.columns[0]))).cast("bigint").alias("id"), *rows.columns
        )
        if as_of is not None:
            added = added.withColumn("updated_at", ntz(as_of))
        out = added if old is None else old.unionByName(added)
        return self.stage(table, out)
