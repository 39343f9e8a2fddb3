"""The ETL input: six resources taken from the operational tables.

The snapshot holds active users, all chats, live messages, all listings, the
categories and the seller profiles with their linked category ids; each has
one row per id. Staging writes them once as Parquet so that the thirteen mart
plans share one deduplicated scan instead of re-reading the raw tables, and so
that a lost executor only re-runs the mart stage, not the extract.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.nested import seller_category_ids
from souk.sources.tables import Tables

RESOURCES = ["users", "chats", "messages", "marketplace_items", "categories", "sellers"]


@dataclass
class Snapshot:
    users: DataFrame
    chats: DataFrame
    messages: DataFrame
    marketplace_items: DataFrame
    categories: DataFrame
    sellers: DataFrame

    def resources(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


# Columns the thirteen marts read from each resource.
MART_COLUMNS = {
    "users": ["id", "username", "is_active", "created_at"],
    "chats": ["id", "name", "chat_type", "created_at"],
    "messages": ["id", "sender_id", "chat_id", "sent_at", "message_type"],
    "marketplace_items": ["id", "seller_id", "chat_id", "category_id", "price", "status", "created_at", "sold_at"],
    "categories": ["id", "name"],
    "sellers": ["id"],
}


def _narrow(df: DataFrame, columns: list[str] | None, key: str) -> DataFrame:
    """One row per key: a projection's distinct rows, or whole records by key.

    Copies of a record are identical, so the distinct rows of a projection that
    includes the key are one per key; grouping on all projected columns keeps
    the aggregation hash-based even for text columns.
    """
    if columns is None:
        return df.dropDuplicates([key])
    return df.select(*columns).distinct()


def take_snapshot(tables: Tables, columns: dict[str, list[str]] | None = None) -> Snapshot:
    """Lazy snapshot over raw tables: filters and per-id deduplication only.

    With ``columns`` (e.g. ``MART_COLUMNS``) each resource keeps only those
    columns, which is all the marts need and far less to shuffle and stage.
    """
    cols = columns or {}
    users = tables.raw("users").filter(F.col("is_active") == F.lit(True))
    messages = tables.raw("messages").filter(F.col("is_deleted") == F.lit(False))
    profiles = _narrow(tables.raw("seller_profiles"), cols.get("sellers"), "id")
    links = tables.raw("seller_categories").select("seller_profile_id", "category_id").distinct()
    return Snapshot(
        users=_narrow(users, cols.get("users"), "id"),
        chats=_narrow(tables.raw("chats"), cols.get("chats"), "id"),
        messages=_narrow(messages, cols.get("messages"), "id"),
        marketplace_items=_narrow(tables.raw("marketplace_items"), cols.get("marketplace_items"), "id"),
        categories=_narrow(tables.raw("marketplace_categories"), cols.get("categories"), "id"),
        sellers=seller_category_ids(profiles, links),
    )


def stage_snapshot(snapshot: Snapshot, path: str, parallel: int = 1) -> Snapshot:
    """Write every resource under ``path`` and return scans of the written tables.

    With ``parallel`` above 1 the six independent writes are submitted together.
    """

    def write(item):
        name, df = item
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(target)
        return name, df.sparkSession.read.parquet(target)

    items = list(snapshot.resources().items())
    with ThreadPoolExecutor(max_workers=max(parallel, 1)) as pool:
        staged = dict(pool.map(write, items))
    return Snapshot(**staged)


def snapshot_counts(snapshot: Snapshot) -> DataFrame:
    """One row per resource with its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("resource"), "row_count")
        for name, df in snapshot.resources().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Scans of a snapshot staged earlier by ``stage_snapshot``."""
    return Snapshot(**{name: spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in RESOURCES})



# DuckDB statements stating the snapshot's per-resource rows, over the raw tables.
SNAPSHOT_RECORDS_SQL = """
SELECT 'users' AS resource, id AS record_id FROM (SELECT DISTINCT id FROM users WHERE is_active = true)
UNION ALL SELECT 'chats', id FROM (SELECT DISTINCT id FROM chats)
UNION ALL SELECT 'messages', id FROM (SELECT DISTINCT id FROM messages WHERE is_deleted = false)
UNION ALL SELECT 'marketplace_items', id FROM (SELECT DISTINCT id FROM marketplace_items)
UNION ALL SELECT 'categories', id FROM (SELECT DISTINCT id FROM marketplace_categories)
UNION ALL SELECT 'sellers', id FROM (SELECT DISTINCT id FROM seller_profiles)
"""

EXTRACT_SNAPSHOT_SQL = f"""
SELECT resource, CAST(count(*) AS BIGINT) AS row_count FROM ({SNAPSHOT_RECORDS_SQL}) GROUP BY resource
"""
