"""Typed scans of the operational tables.

Tables live under a root folder as ``{root}/{name}.parquet`` (a file or a
folder of part files). Reads use the declared schema, so nothing is inferred
and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schemas import ENTITY_DDL, ENTITY_KEYS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw scan of one operational table, repeated rows included."""
    return spark.read.schema(ENTITY_DDL[name]).parquet(table_path(root, name))


def distinct_records(df: DataFrame, name: str) -> DataFrame:
    """One row per record: rows that agree on the table's key are copies.

    Deduplicating on the key shuffles on a high-cardinality column, so no
    single task receives a hot group. Project the needed columns first;
    Catalyst prunes the rest out of the aggregation.
    """
    return df.dropDuplicates(ENTITY_KEYS[name])


def read_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan of one table with repeated rows removed."""
    return distinct_records(read_table(spark, root, name), name)


def live_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``is_deleted`` false; NULL counts as neither state.

    The filter sits below the deduplication so that it reaches the scan.
    """
    return distinct_records(messages.filter(F.col("is_deleted") == F.lit(False)), "messages")


def active_users(users: DataFrame) -> DataFrame:
    """Users with ``is_active`` true, one row per id."""
    return distinct_records(users.filter(F.col("is_active") == F.lit(True)), "users")


@dataclass
class Tables:
    """Lazy raw scans of all operational tables under one root."""

    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def records(self, name: str) -> DataFrame:
        return read_records(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        return self.records("users")

    @property
    def chats(self) -> DataFrame:
        return self.records("chats")

    @property
    def chat_members(self) -> DataFrame:
        return self.records("chat_members")

    @property
    def messages(self) -> DataFrame:
        return self.records("messages")

    @property
    def categories(self) -> DataFrame:
        return self.records("marketplace_categories")

    @property
    def seller_profiles(self) -> DataFrame:
        return self.records("seller_profiles")

    @property
    def seller_categories(self) -> DataFrame:
        return self.records("seller_categories")

    @property
    def items(self) -> DataFrame:
        return self.records("marketplace_items")

    @property
    def live_messages(self) -> DataFrame:
        return live_messages(self.raw("messages"))

    @property
    def active_users(self) -> DataFrame:
        return active_users(self.raw("users"))

    @property
    def envelopes(self) -> DataFrame:
        return self.raw("envelopes")

    @property
    def requests(self) -> DataFrame:
        return self.raw("api_requests")
