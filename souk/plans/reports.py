"""Dashboard reports: ordered slices of the marts.

Each preset names a mart, the column it is ranked by (descending), the key
that breaks ties (ascending) and how many rows it shows (``None`` for all).
A report over a mart is a bounded top-k, so only k rows per partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dashboard presets: mart, ranking column, tie-break key, rows shown.
REPORT_PRESETS = {
    "top_users": ("user_statistics", "total_messages_sent", "user_id", 10),
    "busy_chats": ("chat_statistics", "total_messages", "chat_id", 10),
    "recent_daily_activity": ("daily_message_stats", "date", "date", 30),
    "top_sellers": ("top_sellers", "items_sold", "seller_id", None),
    "top_categories": ("category_statistics", "sold_items", "category_id", 20),
    "top_sellers_by_sold": ("seller_statistics", "sold_items", "seller_id", 20),
    "top_listing_chats": ("chat_marketplace_stats", "total_items", "chat_id", 20),
    "recent_marketplace_days": ("daily_marketplace_stats", "date", "date", 30),
    "seller_category_ranking": ("seller_category_stats", "sellers_count", "category_id", None),
}


def mart_report(mart: DataFrame, preset: str, k: int | None = None) -> DataFrame:
    """The rows of ``mart`` that the preset shows, best first."""
    _, column, key, default_k = REPORT_PRESETS[preset]
    ordered = mart.orderBy(F.col(column).desc(), F.col(key).asc())
    rows = default_k if k is None else k
    return ordered if rows is None else ordered.limit(rows)


# DuckDB statements stating what the dashboard reports return, over the raw tables.
def _report_sql(mart_sql: str, column: str, key: str, k: int | None) -> str:
    limit = "" if k is None else f" LIMIT {k}"
    return f"SELECT * FROM ({mart_sql}) ORDER BY {column} DESC, {key}{limit}"


def _sql():
    from souk.operators import market_marts as mm
    from souk.operators import message_marts as msg

    return {
        "report_top_users": _report_sql(msg.USER_STATISTICS_SQL, "total_messages_sent", "user_id", 10),
        "report_busy_chats": _report_sql(msg.CHAT_STATISTICS_SQL, "total_messages", "chat_id", 10),
        "report_recent_daily_activity": _report_sql(msg.DAILY_MESSAGE_STATS_SQL, "date", "date", 30),
        "report_top_categories": _report_sql(mm.CATEGORY_STATISTICS_SQL, "sold_items", "category_id", 20),
        "report_top_sellers_by_sold": _report_sql(mm.SELLER_STATISTICS_SQL, "sold_items", "seller_id", 20),
        "report_top_listing_chats": _report_sql(mm.CHAT_MARKETPLACE_STATS_SQL, "total_items", "chat_id", 20),
        "report_recent_marketplace_days": _report_sql(mm.DAILY_MARKETPLACE_STATS_SQL, "date", "date", 30),
        "report_seller_category_ranking": _report_sql(mm.SELLER_CATEGORY_STATS_SQL, "sellers_count", "category_id", None),
        "busy_chats": f"SELECT chat_name, total_messages, unique_senders FROM ({_report_sql(msg.CHAT_STATISTICS_SQL, 'total_messages', 'chat_id', 20)})",
        "top_users": f"SELECT username, total_messages_sent FROM ({_report_sql(msg.USER_STATISTICS_SQL, 'total_messages_sent', 'user_id', 20)})",
    }


REPORT_SQL = _sql()
