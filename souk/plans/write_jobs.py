"""Jobs that apply the service's write requests to the operational tables.

Each job validates one kind of request from the request log, applies the
accepted ones in arrival order and writes, below a run folder, the appended
rows (``with_appended`` reads them with the rest of the table) or the whole
updated tables, and the rejected requests with their reason. It returns the per-request outcome, or the changed records for
partial updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import requests as rq
from souk.operators import writes as wr
from souk.plans.storage import run_dir
from souk.sources.tables import Tables, distinct_records


def persist(spark: SparkSession, result: wr.WriteResult, purpose: str, out: str | None = None) -> str:
    """Write a result's tables and rejected requests; return the folder."""
    folder = out or run_dir(spark, purpose)
    result.outcome.write.mode("errorifexists").parquet(f"{folder}/outcome")
    for name, df in result.tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/tables/{name}")
    rejected = spark.read.parquet(f"{folder}/outcome").filter("NOT accepted").select("request_id", "reason")
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
    return folder


def _outcome(spark: SparkSession, result: wr.WriteResult, purpose: str, out: str | None) -> DataFrame:
    folder = persist(spark, result, purpose, out)
    return spark.read.parquet(f"{folder}/outcome")


def with_appended(spark: SparkSession, root: str, folder: str, name: str) -> DataFrame:
    """A table's records together with those that the job behind ``folder`` appended.

    Appends leave the stored rows where they are, so their cost follows the
    batch, not the table.
    """
    return Tables(spark, root).records(name).unionByName(spark.read.parquet(f"{folder}/tables/{name}"))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its validity and the first failing rule."""
    return rq.validate(Tables(spark, root).requests)


def ingest_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply sign-ups: usernames and emails must be free in the table and among earlier accepted requests."""
    t = Tables(spark, root)
    return _outcome(spark, wr.apply_user_signups(t.users, t.requests), "ingest-users", out)


def ingest_chats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply chat creations: members must exist and not repeat; writes chats and membership rows."""
    t = Tables(spark, root)
    return _outcome(spark, wr.apply_chat_creations(t.chats, t.users, t.requests), "ingest-chats", out)


def ingest_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply message posts: the chat must exist, then the sender; assigns ids and times."""
    t = Tables(spark, root)
    # Of the stored messages only the greatest id matters, so copies may stay.
    return _outcome(spark, wr.apply_message_posts(t.raw("messages"), t.chats, t.users, t.requests), "ingest-messages", out)


def convert_to_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply conversions of group-chat messages into listings, once per message."""
    t = Tables(spark, root)
    wanted = rq.of_kind(t.requests, "marketplace_items", "convert").select(rq.field("message_id").alias("_wanted"))
    messages = t.raw("messages")
    messages = distinct_records(messages.join(wanted, messages.id == wanted._wanted, "left_semi"), "messages")
    result = wr.apply_listing_conversions(t.items, messages, t.chats, t.requests)
    return _outcome(spark, result, "convert-listings", out)


def patch_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply partial listing updates in order; returns every changed listing's final state."""
    t = Tables(spark, root)
    result = wr.apply_listing_patches(t.items, t.requests)
    folder = persist(spark, result, "patch-listings", out)
    return wr.changed_listings(spark.read.parquet(f"{folder}/tables/marketplace_items"), spark.read.parquet(f"{folder}/outcome"))


def ingest_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply category creations: names must be new, compared exactly."""
    t = Tables(spark, root)
    return _outcome(spark, wr.apply_category_creations(t.categories, t.requests), "ingest-categories", out)


def patch_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply partial category updates in order, keeping names unique; returns every category."""
    t = Tables(spark, root)
    result = wr.apply_category_patches(t.categories, t.requests)
    folder = persist(spark, result, "patch-categories", out)
    return wr.category_states(spark.read.parquet(f"{folder}/tables/marketplace_categories"), spark.read.parquet(f"{folder}/outcome"))


def delete_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply category deletions: unknown or used categories are refused; links of the rest go."""
    t = Tables(spark, root)
    result = wr.apply_category_deletions(t.categories, t.items, t.seller_categories, t.requests)
    return _outcome(spark, result, "delete-categories", out)


def ingest_seller_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply seller sign-ups: one profile per existing user, linked to the known categories."""
    t = Tables(spark, root)
    result = wr.apply_seller_signups(t.seller_profiles, t.seller_categories, t.users, t.categories, t.requests)
    return _outcome(spark, result, "ingest-sellers", out)


def patch_seller_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply partial profile updates, including replacing category links; returns every changed profile."""
    t = Tables(spark, root)
    result = wr.apply_seller_patches(t.seller_profiles, t.seller_categories, t.categories, t.requests)
    folder = persist(spark, result, "patch-sellers", out)
    profiles, links = (spark.read.parquet(f"{folder}/tables/{name}") for name in ("seller_profiles", "seller_categories"))
    return wr.changed_profiles(profiles, links, spark.read.parquet(f"{folder}/outcome"))
