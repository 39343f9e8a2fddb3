"""Platform-wide control counts.

Each count is its own aggregate, combined into one row as scalar subqueries
(no join between the tables is needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(df: DataFrame, **conditions) -> dict:
    """Several filtered counts of one table from a single pass, as scalar columns."""
    packed = df.agg(
        F.struct(*[(F.count(F.lit(1)) if c is None else F.count_if(c)).alias(n) for n, c in conditions.items()])
    ).scalar()
    return {n: packed.getField(n).cast("bigint") for n in conditions}


def _one_row(spark, columns: dict) -> DataFrame:
    return spark.range(1).select(*[c.alias(name) for name, c in columns.items()])


def _active():
    return F.col("is_active") == F.lit(True)


def _live():
    return F.col("is_deleted") == F.lit(False)


def platform_stats(users: DataFrame, chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Users, active users, chats and live messages (inputs are one row per id)."""
    u = _counts(users, total_users=None, active_users=_active())
    c = _counts(chats, total_chats=None)
    m = _counts(messages.filter(_live()), total_messages=None)
    return _one_row(users.sparkSession, {**u, **c, **m})


def table_totals(users: DataFrame, chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Unfiltered record counts of users, chats and messages."""
    cols = {**_counts(users, users=None), **_counts(chats, chats=None), **_counts(messages, messages=None)}
    return _one_row(users.sparkSession, cols)


def dataset_census(users: DataFrame, chats: DataFrame, messages: DataFrame, items: DataFrame) -> DataFrame:
    """Nine control counts for checking a data load."""
    cols = {
        **_counts(users, users=None, active_users=_active()),
        **_counts(
            chats,
            private_chats=F.col("chat_type") == F.lit("private"),
            group_chats=F.col("chat_type") == F.lit("group"),
        ),
        **_counts(messages, messages=None, live_messages=_live()),
        **_counts(
            items,
            items=None,
            active_items=F.col("status") == F.lit("active"),
            sold_items=F.col("status") == F.lit("sold"),
        ),
    }
    return _one_row(users.sparkSession, cols)


# DuckDB statements stating what the control counts return, over the raw tables.
PLATFORM_STATS_SQL = """
SELECT (SELECT count(DISTINCT id) FROM users) AS total_users,
       (SELECT count(DISTINCT id) FROM users WHERE is_active = true) AS active_users,
       (SELECT count(DISTINCT id) FROM chats) AS total_chats,
       (SELECT count(DISTINCT id) FROM messages WHERE is_deleted = false) AS total_messages
"""

TABLE_TOTALS_SQL = """
SELECT (SELECT count(DISTINCT id) FROM users) AS users, (SELECT count(DISTINCT id) FROM chats) AS chats,
       (SELECT count(DISTINCT id) FROM messages) AS messages
"""

DATASET_CENSUS_SQL = """
SELECT (SELECT count(DISTINCT id) FROM users) AS users,
       (SELECT count(DISTINCT id) FROM users WHERE is_active = true) AS active_users,
       (SELECT count(DISTINCT id) FROM chats WHERE chat_type = 'private') AS private_chats,
       (SELECT count(DISTINCT id) FROM chats WHERE chat_type = 'group') AS group_chats,
       (SELECT count(DISTINCT id) FROM messages) AS messages,
       (SELECT count(DISTINCT id) FROM messages WHERE is_deleted = false) AS live_messages,
       (SELECT count(DISTINCT id) FROM marketplace_items) AS items,
       (SELECT count(DISTINCT id) FROM marketplace_items WHERE status = 'active') AS active_items,
       (SELECT count(DISTINCT id) FROM marketplace_items WHERE status = 'sold') AS sold_items
"""
