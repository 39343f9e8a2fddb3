"""Schemas of the operational tables and of the reporting marts.

The operational tables are the eight relations of the chat service. Every
table has a declared key; the marts have a key used for upserts (``None``
for the one-row snapshot table, which is appended instead).
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)


def _schema(spec: str) -> T.StructType:
    # Parsing DDL needs an active session; callers always have one.
    return T.StructType.fromDDL(spec)


ENTITY_DDL = {
    "users": (
        "id bigint, username string, email string, full_name string, phone_number string, "
        "bio string, avatar_url string, is_active boolean, created_at timestamp_ntz, "
        "last_seen timestamp_ntz"
    ),
    "chats": (
        "id bigint, name string, chat_type string, description string, avatar_url string, "
        "created_at timestamp_ntz, created_by bigint"
    ),
    "chat_members": "user_id bigint, chat_id bigint, joined_at timestamp_ntz",
    "messages": (
        "id bigint, content string, sender_id bigint, chat_id bigint, sent_at timestamp_ntz, "
        "edited_at timestamp_ntz, is_deleted boolean, message_type string"
    ),
    "marketplace_categories": "id bigint, name string, description string, created_at timestamp_ntz",
    "seller_profiles": (
        "id bigint, user_id bigint, display_name string, bio string, location string, "
        "contact_info string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "seller_categories": "seller_profile_id bigint, category_id bigint, linked_at timestamp_ntz",
    "marketplace_items": (
        "id bigint, message_id bigint, seller_id bigint, chat_id bigint, category_id bigint, "
        "title string, description string, price decimal(10,2), currency string, "
        "image_urls string, status string, is_negotiable boolean, current_price decimal(10,2), "
        "created_at timestamp_ntz, sold_at timestamp_ntz"
    ),
    "envelopes": "envelope_id bigint, file_name string, line_no bigint, line string",
    "api_requests": (
        "request_id bigint, received_at timestamp_ntz, resource string, action string, "
        "target_id bigint, body string, client_ip string"
    ),
}

# Columns that identify a row; rows that agree on them are copies of one record.
ENTITY_KEYS = {
    "users": ["id"],
    "chats": ["id"],
    "chat_members": ["user_id", "chat_id"],
    "messages": ["id"],
    "marketplace_categories": ["id"],
    "seller_profiles": ["id"],
    "seller_categories": ["seller_profile_id", "category_id"],
    "marketplace_items": ["id"],
    "envelopes": ["envelope_id"],
    "api_requests": ["request_id"],
}

MART_DDL = {
    "user_statistics": (
        "user_id bigint, username string, total_messages_sent bigint, chats_participated bigint, "
        "last_message_date timestamp_ntz, is_active boolean, created_at timestamp_ntz"
    ),
    "chat_statistics": (
        "chat_id bigint, chat_name string, chat_type string, total_messages bigint, "
        "unique_senders bigint, first_message_date timestamp_ntz, last_message_date timestamp_ntz, "
        "created_at timestamp_ntz"
    ),
    "daily_message_stats": (
        "date date, total_messages bigint, unique_users bigint, unique_chats bigint, "
        "private_messages bigint, group_messages bigint"
    ),
    "message_type_summary": "message_type string, total_count bigint",
    "hourly_message_stats": "hour int, total_messages bigint",
    "weekday_message_stats": (
        "weekday int, weekday_name string, total_messages bigint, unique_users bigint, unique_chats bigint"
    ),
    "marketplace_statistics": (
        "total_items bigint, active_items bigint, sold_items bigint, cancelled_items bigint, "
        "total_revenue decimal(20,2), average_price decimal(10,2)"
    ),
    "top_sellers": "seller_id bigint, username string, items_sold bigint, total_revenue decimal(20,2)",
    "category_statistics": (
        "category_id bigint, category_name string, total_items bigint, active_items bigint, "
        "sold_items bigint, cancelled_items bigint, avg_price decimal(10,2)"
    ),
    "seller_statistics": (
        "seller_id bigint, username string, total_items_listed bigint, active_items bigint, "
        "sold_items bigint, avg_listing_price decimal(10,2), total_listed_value decimal(20,2), "
        "total_sold_value decimal(20,2)"
    ),
    "chat_marketplace_stats": (
        "chat_id bigint, chat_name string, total_items bigint, active_items bigint, sold_items bigint"
    ),
    "daily_marketplace_stats": (
        "date date, items_listed bigint, items_sold bigint, avg_listing_price decimal(10,2)"
    ),
    "seller_category_stats": "category_id bigint, category_name string, sellers_count bigint",
}

# Upsert key of each mart; marketplace_statistics is an append-only snapshot log.
MART_KEYS = {
    "user_statistics": ["user_id"],
    "chat_statistics": ["chat_id"],
    "daily_message_stats": ["date"],
    "message_type_summary": ["message_type"],
    "hourly_message_stats": ["hour"],
    "weekday_message_stats": ["weekday"],
    "marketplace_statistics": None,
    "top_sellers": ["seller_id"],
    "category_statistics": ["category_id"],
    "seller_statistics": ["seller_id"],
    "chat_marketplace_stats": ["chat_id"],
    "daily_marketplace_stats": ["date"],
    "seller_category_stats": ["category_id"],
}

MART_ORDER = list(MART_DDL)


def entity_schema(name: str) -> T.StructType:
    return _schema(ENTITY_DDL[name])


def mart_schema(name: str) -> T.StructType:
    return _schema(MART_DDL[name])
