"""Insight tables published from the stored marts of the reporting store.

Two are rankings (the users and chats with the most live messages); three
are copies of marts for dashboards. Each publish overwrites the insight
tables with one new version, committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.storage import Store
from souk.sources.marts import read_store_mart


def top_users(user_statistics: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most live messages (ties by user id)."""
    return (
        user_statistics.orderBy(F.desc("total_messages_sent"), F.asc("user_id"))
        .limit(k)
        .select("username", "total_messages_sent")
    )


def busy_chats(chat_statistics: DataFrame, k: int = 20) -> DataFrame:
    """The k chats with the most live messages (ties by chat id)."""
    return (
        chat_statistics.orderBy(F.desc("total_messages"), F.asc("chat_id"))
        .limit(k)
        .select("chat_name", "total_messages", "unique_senders")
    )


def insight_tables(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    def mart(name: str) -> DataFrame:
        return read_store_mart(spark, store_root, name)

    return {
        "spark_top_users": top_users(mart("user_statistics")),
        "spark_busy_chats": busy_chats(mart("chat_statistics")),
        "spark_message_type_mix": mart("message_type_summary"),
        "spark_hourly_distribution": mart("hourly_message_stats"),
        "spark_daily_activity": mart("daily_message_stats"),
    }


def publish_insights(spark: SparkSession, store_root: str, at: str) -> dict[str, str]:
    """Write every insight table as a new version and commit them together."""
    store = Store(spark, store_root)
    staged = {name: store.stage(name, df) for name, df in insight_tables(spark, store_root).items()}
    store.commit(staged, at)
    return staged
