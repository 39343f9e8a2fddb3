"""Records with their related records nested: chats with members, messages with
senders, listings with sellers, seller profiles with categories, and point
lookups of many ids at once.

Nested lists are built with ``collect_list`` after the bridge rows have been
reduced to distinct pairs; ``sort_array`` makes their order fixed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.jsontext import decode_url_list


def _empty_if_null(col, element_ddl: str):
    return F.coalesce(col, F.array().cast(f"array<{element_ddl}>"))


def seller_category_ids(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Seller profiles with ``category_ids``: their linked category ids, ascending, ``[]`` if none."""
    ids = links.groupBy("seller_profile_id").agg(F.sort_array(F.collect_set("category_id")).alias("_ids"))
    return (
        profiles.join(ids, profiles.id == ids.seller_profile_id, "left")
        .withColumn("category_ids", _empty_if_null(F.col("_ids"), "bigint"))
        .drop("_ids", "seller_profile_id")
    )


def chats_with_members(chats: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    """Each chat with its known member users (any ``is_active``), sorted by id; ``[]`` if none."""
    people = users.select(F.col("id").alias("uid"), "username", "is_active")
    known = members.join(people, members.user_id == people.uid, "inner")
    lists = known.groupBy(F.col("chat_id").alias("mchat")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("uid").alias("id"), "username", "is_active"))).alias("_m")
    )
    base = chats.select("id", "name", "chat_type", "created_at", "created_by")
    return base.join(lists, base.id == lists.mchat, "left").select(
        "id",
        "name",
        "chat_type",
        "created_at",
        "created_by",
        _empty_if_null(F.col("_m"), "struct<id:bigint,username:string,is_active:boolean>").alias("members"),
    )


def messages_with_sender(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Each message of a known sender with that user nested (deleted messages included)."""
    people = users.select(
        F.struct(F.col("id"), "username", "full_name", "is_active").alias("sender"), F.col("id").alias("uid")
    )
    return messages.join(people, messages.sender_id == people.uid, "inner").select(
        "id", "chat_id", "content", "sent_at", "is_deleted", "message_type", "sender"
    )


def listings_with_seller(items: DataFrame, users: DataFrame) -> DataFrame:
    """Each listing with decoded image URLs and its seller nested (NULL when unknown)."""
    people = users.select(F.struct(F.col("id"), "username", "is_active").alias("seller"), F.col("id").alias("uid"))
    return items.join(people, items.seller_id == people.uid, "left").select(
        "id", "title", "price", "status", decode_url_list(F.col("image_urls")).alias("image_urls"), "seller"
    )


def sellers_with_categories(profiles: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Each profile with its distinct linked category ids and the known categories nested."""
    pairs = links.select("seller_profile_id", "category_id").distinct()
    named = pairs.join(
        categories.select(F.col("id").alias("cat_id"), "name"), pairs.category_id == F.col("cat_id"), "left"
    )
    lists = named.groupBy(F.col("seller_profile_id").alias("pid")).agg(
        F.sort_array(F.collect_list("category_id")).alias("_ids"),
        F.sort_array(
            F.collect_list(F.when(F.col("cat_id").isNotNull(), F.struct(F.col("cat_id").alias("id"), "name")))
        ).alias("_cats"),
    )
    base = profiles.select("id", "user_id", "display_name", "created_at")
    return base.join(lists, base.id == lists.pid, "left").select(
        "id",
        "user_id",
        "display_name",
        "created_at",
        _empty_if_null(F.col("_ids"), "bigint").alias("category_ids"),
        _empty_if_null(F.col("_cats"), "struct<id:bigint,name:string>").alias("categories"),
    )


def id_frame(spark: SparkSession, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Distinct requested ids as a one-column DataFrame ``requested_id``."""
    if isinstance(ids, DataFrame):
        frame = ids.select(F.col(ids.columns[0]).cast("bigint").alias("requested_id"))
    else:
        frame = spark.createDataFrame([(int(i),) for i in ids], "requested_id bigint")
    return frame.filter(F.col("requested_id").isNotNull()).distinct()


def lookup_users(users: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested id: whether a user has it, and that user's fields."""
    found = users.select("id", "username", "email", "full_name", "is_active", "created_at")
    return ids.join(found, ids.requested_id == found.id, "left").select(
        "requested_id",
        F.col("id").isNotNull().alias("found"),
        "username",
        "email",
        "full_name",
        "is_active",
        "created_at",
    )


def lookup_sellers(profiles: DataFrame, links: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested id: whether a profile has it, its user, name and category ids."""
    wanted = profiles.join(ids, profiles.id == ids.requested_id, "left_semi")
    own_links = links.join(ids, links.seller_profile_id == ids.requested_id, "left_semi")
    with_ids = seller_category_ids(wanted.select("id", "user_id", "display_name"), own_links)
    return ids.join(with_ids, ids.requested_id == with_ids.id, "left").select(
        "requested_id",
        F.col("id").isNotNull().alias("found"),
        "user_id",
        "display_name",
        F.when(F.col("id").isNotNull(), F.col("category_ids")).alias("category_ids"),
    )


# DuckDB statements stating what the nested reads return, over the raw tables.
CHATS_WITH_MEMBERS_SQL = """
WITH m AS (
  SELECT cm.chat_id, list({'id': u.id, 'username': u.username, 'is_active': u.is_active} ORDER BY u.id) AS members
  FROM (SELECT DISTINCT user_id, chat_id FROM chat_members) cm JOIN (SELECT DISTINCT * FROM users) u ON u.id = cm.user_id
  GROUP BY cm.chat_id)
SELECT c.id, c.name, c.chat_type, c.created_at, c.created_by, coalesce(m.members, []) AS members
FROM (SELECT DISTINCT * FROM chats) c LEFT JOIN m ON m.chat_id = c.id
"""

MESSAGES_WITH_SENDER_SQL = """
SELECT m.id, m.chat_id, m.content, m.sent_at, m.is_deleted, m.message_type,
       {'id': u.id, 'username': u.username, 'full_name': u.full_name, 'is_active': u.is_active} AS sender
FROM (SELECT DISTINCT * FROM messages) m JOIN (SELECT DISTINCT * FROM users) u ON u.id = m.sender_id
"""

SELLERS_WITH_CATEGORIES_SQL = """
WITH l AS (SELECT DISTINCT seller_profile_id, category_id FROM seller_categories),
ids AS (SELECT seller_profile_id, list(category_id ORDER BY category_id) AS category_ids FROM l GROUP BY 1),
cats AS (SELECT l.seller_profile_id, list({'id': c.id, 'name': c.name} ORDER BY c.id) AS categories
         FROM l JOIN marketplace_categories c ON c.id = l.category_id GROUP BY 1)
SELECT p.id, p.user_id, p.display_name, p.created_at,
       coalesce(ids.category_ids, []) AS category_ids, coalesce(cats.categories, []) AS categories
FROM seller_profiles p LEFT JOIN ids ON ids.seller_profile_id = p.id LEFT JOIN cats ON cats.seller_profile_id = p.id
"""

LOOKUP_USERS_SQL = """
WITH wanted AS (SELECT unnest([1, 2, 3, 5, 17, 42, 999999999]) AS requested_id)
SELECT w.requested_id, u.id IS NOT NULL AS found, u.username, u.email, u.full_name, u.is_active, u.created_at
FROM wanted w LEFT JOIN (SELECT DISTINCT id, username, email, full_name, is_active, created_at FROM users) u
  ON u.id = w.requested_id
"""

LOOKUP_SELLERS_SQL = """
WITH wanted AS (SELECT unnest([1, 2, 3, 5, 17, 42, 999999999]) AS requested_id),
ids AS (SELECT seller_profile_id, list(DISTINCT category_id ORDER BY category_id) AS category_ids
        FROM seller_categories GROUP BY 1)
SELECT w.requested_id, p.id IS NOT NULL AS found, p.user_id, p.display_name,
       CASE WHEN p.id IS NOT NULL THEN coalesce(ids.category_ids, []) END AS category_ids
FROM wanted w LEFT JOIN seller_profiles p ON p.id = w.requested_id LEFT JOIN ids ON ids.seller_profile_id = p.id
"""

def _listings_with_seller_sql() -> str:
    from souk.functions.jsontext import url_list_sql

    return f"""
SELECT i.id, i.title, i.price, i.status, {url_list_sql('i.image_urls')} AS image_urls,
       CASE WHEN u.id IS NOT NULL THEN {{'id': u.id, 'username': u.username, 'is_active': u.is_active}} END AS seller
FROM (SELECT DISTINCT * FROM marketplace_items) i LEFT JOIN (SELECT DISTINCT id, username, is_active FROM users) u
  ON u.id = i.seller_id
"""


def _normalize_listings_sql() -> str:
    from souk.functions.jsontext import url_list_sql

    decoded = url_list_sql("image_urls")
    return f"""
SELECT id, {decoded} AS image_urls,
       CASE WHEN len({decoded}) > 0 THEN CAST(to_json({decoded}) AS VARCHAR) END AS image_urls_json
FROM (SELECT DISTINCT id, image_urls FROM marketplace_items)
"""


LISTINGS_WITH_SELLER_SQL = _listings_with_seller_sql()
NORMALIZE_LISTINGS_SQL = _normalize_listings_sql()
