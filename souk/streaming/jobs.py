"""Entry points of the running marts: one call processes every log file that
has landed so far and returns the mart as it stands.

Calling again with the same ``work`` folder resumes from the checkpoint and
only reads files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.plans.storage import run_dir
from souk.sources.tables import Tables
from souk.streaming.marts import SPECS, mart_result, run_mart_stream

# Dimension tables each running mart joins, read from the operational tables.
DIMENSIONS = {
    "user_statistics": ["users"],
    "chat_statistics": ["chats"],
    "daily_message_stats": ["chats"],
    "message_type_summary": [],
    "seller_statistics": ["users"],
    "marketplace_statistics": [],
    "daily_marketplace_stats": [],
}


def dimensions(spark: SparkSession, tables_root: str, name: str) -> dict[str, DataFrame]:
    """The dimension tables a running mart joins (active users, chats), one row per id."""
    t = Tables(spark, tables_root)
    dims = {}
    for d in DIMENSIONS[name]:
        dims[d] = t.active_users if d == "users" else t.records(d)
    return dims


def running_mart(
    spark: SparkSession,
    name: str,
    log_folder: str,
    tables_root: str,
    work: str | None = None,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bring the running mart ``name`` up to date with the files in ``log_folder``."""
    if name not in SPECS:
        raise KeyError(f"no running mart named {name}")
    dims = dimensions(spark, tables_root, name)
    work = work or run_dir(spark, f"stream-{name}")
    run_mart_stream(spark, name, log_folder, f"{work}/store", f"{work}/checkpoint", dims, fmt, files_per_batch)
    return mart_result(spark, name, f"{work}/store", dims)
