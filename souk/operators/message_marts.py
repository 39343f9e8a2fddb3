"""Message marts: activity per user, per chat, per day, per hour, per weekday and per type.

Every function takes the ETL snapshot: one row per record, users already
restricted to active ones and messages to live ones (see
``souk.plans.snapshot``). Aggregation always happens before a dimension is
joined, so a hot chat or a hot sender is collapsed by the map-side partial
aggregate and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.timeparts import WEEKDAY_NAMES, weekday_name

# Label for a chat without a name (private chats usually have none).
PRIVATE_CHAT_LABEL = "Chat Privado"


def chat_label(name, label: str = PRIVATE_CHAT_LABEL):
    """Chat name, or the label when the name is NULL or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(label))


def user_statistics(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per active user: live messages sent, chats written in, last message time."""
    per_sender = messages.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("total_messages_sent"),
        F.count_distinct("chat_id").alias("chats_participated"),
        F.max("sent_at").alias("last_message_date"),
    )
    base = users.select(F.col("id").alias("user_id"), "username", "is_active", "created_at")
    return base.join(per_sender, base.user_id == per_sender.sender_id, "left").select(
        "user_id",
        "username",
        F.coalesce("total_messages_sent", F.lit(0)).cast("bigint").alias("total_messages_sent"),
        F.coalesce("chats_participated", F.lit(0)).cast("bigint").alias("chats_participated"),
        "last_message_date",
        "is_active",
        "created_at",
    )


def per_chat_activity(messages: DataFrame) -> DataFrame:
    """Message count, distinct senders and first/last message time per chat id."""
    return messages.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_distinct("sender_id").alias("unique_senders"),
        F.min("sent_at").alias("first_message_date"),
        F.max("sent_at").alias("last_message_date"),
    )


def chat_statistics(chats: DataFrame, messages: DataFrame, label: str = PRIVATE_CHAT_LABEL) -> DataFrame:
    """Per chat, empty ones included: live messages, distinct senders, first and last times."""
    activity = per_chat_activity(messages)
    base = chats.select(F.col("id").alias("cid"), "name", "chat_type", "created_at")
    return base.join(activity, base.cid == activity.chat_id, "left").select(
        F.col("cid").alias("chat_id"),
        chat_label(F.col("name"), label).alias("chat_name"),
        "chat_type",
        F.coalesce("total_messages", F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce("unique_senders", F.lit(0)).cast("bigint").alias("unique_senders"),
        "first_message_date",
        "last_message_date",
        "created_at",
    )


def daily_message_stats(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Per UTC date: live messages, distinct senders and chats, private and group traffic.

    Messages are first reduced to (date, chat, sender) counts, so the join
    with ``chats`` sees one row per triple instead of one per message. A chat
    that is unknown or typed exactly ``private`` counts as private.
    """
    triples = (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy(F.to_date("sent_at").alias("date"), "chat_id", "sender_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    types = chats.select(F.col("id").alias("typed_chat_id"), "chat_type")
    typed = triples.join(types, triples.chat_id == types.typed_chat_id, "left")
    is_private = F.col("typed_chat_id").isNull() | (F.col("chat_type") == F.lit("private"))
    return typed.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("total_messages"),
        F.count_distinct("sender_id").alias("unique_users"),
        F.count_distinct("chat_id").alias("unique_chats"),
        F.sum(F.when(is_private, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("private_messages"),
        F.sum(F.when(is_private, F.lit(0)).otherwise(F.col("n"))).cast("bigint").alias("group_messages"),
    )


def message_type_summary(messages: DataFrame) -> DataFrame:
    """Live messages per message type; a NULL type counts as ``text``."""
    return messages.groupBy(F.coalesce("message_type", F.lit("text")).alias("message_type")).agg(
        F.count(F.lit(1)).alias("total_count")
    )


def hourly_message_stats(messages: DataFrame) -> DataFrame:
    """Live messages per UTC hour of day; only hours that occur."""
    return (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy(F.hour("sent_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_messages"))
    )


def weekday_message_stats(messages: DataFrame) -> DataFrame:
    """Seven rows, Monday (0) to Sunday (6): messages, distinct senders and chats."""
    per_day = (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy(F.weekday("sent_at").alias("wd"))
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            F.count_distinct("sender_id").alias("unique_users"),
            F.count_distinct("chat_id").alias("unique_chats"),
        )
    )
    week = messages.sparkSession.range(len(WEEKDAY_NAMES)).select(F.col("id").cast("int").alias("weekday"))
    return week.join(F.broadcast(per_day), week.weekday == per_day.wd, "left").select(
        "weekday",
        weekday_name(F.col("weekday")).alias("weekday_name"),
        F.coalesce("total_messages", F.lit(0)).cast("bigint").alias("total_messages"),
        F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce("unique_chats", F.lit(0)).cast("bigint").alias("unique_chats"),
    )


def most_active_users(users: DataFrame, messages: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most messages on the raw tables (deleted and inactive included)."""
    per_sender = messages.groupBy("sender_id").agg(F.count(F.lit(1)).alias("total_messages"))
    named = per_sender.join(users.select("id", "username"), per_sender.sender_id == users.id, "inner")
    return named.orderBy(F.desc("total_messages"), F.asc("id")).limit(k).select("username", "total_messages")


# Size of the HyperLogLog sketches as log2 of their buckets: 2^14 buckets give
# a relative standard error of about 0.8%, so a 5% bound holds at about six
# standard errors; small counts are kept exactly.
SKETCH_LG_K = 14


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K):
    """Aggregate: estimated distinct count of a column from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_daily_active_users(messages: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC date: exact live message count and sketched distinct senders and chats.

    The sketches merge map-side, so a hot day or chat never needs its
    distinct values gathered in one place.
    """
    return (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy(F.to_date("sent_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            approx_distinct("sender_id", lg_k).alias("approx_unique_users"),
            approx_distinct("chat_id", lg_k).alias("approx_unique_chats"),
        )
    )


def approx_chat_unique_senders(messages: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per chat id among live messages: exact message count and sketched distinct senders."""
    return messages.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("total_messages"),
        approx_distinct("sender_id", lg_k).alias("approx_unique_senders"),
    )


def user_retention(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Per sign-up month and months since: the month's users and how many of them wrote live messages then.

    ``users`` has one row per id; repeated messages change nothing. Users
    without a sign-up time and activity before the sign-up month are left out.
    """
    month = lambda time: F.trunc(F.col(time).cast("date"), "month")
    cohorts = users.filter("created_at is not null").select("id", month("created_at").alias("cohort_month"))
    live = messages.filter("is_deleted = false and sent_at is not null")
    # One row per sender and month leaves little to join, whatever a busy sender writes.
    months = live.select("sender_id", month("sent_at").alias("active_month")).distinct()
    since = F.months_between("active_month", "cohort_month").cast("int").alias("months_since")
    active = months.join(cohorts, months.sender_id == cohorts.id).filter("active_month >= cohort_month")
    counted = active.groupBy("cohort_month", since).agg(F.count("*").alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    return counted.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_users", "active_users")


# DuckDB statements stating what the message marts return, over the raw tables.
LIVE_MESSAGES_SQL = "(SELECT DISTINCT * FROM messages WHERE is_deleted = false)"
ACTIVE_USERS_SQL = "(SELECT DISTINCT * FROM users WHERE is_active = true)"

USER_STATISTICS_SQL = f"""
SELECT u.id AS user_id, u.username,
       CAST(count(m.id) AS BIGINT) AS total_messages_sent,
       CAST(count(DISTINCT m.chat_id) AS BIGINT) AS chats_participated,
       max(m.sent_at) AS last_message_date, u.is_active, u.created_at
FROM {ACTIVE_USERS_SQL} u LEFT JOIN {LIVE_MESSAGES_SQL} m ON m.sender_id = u.id
GROUP BY u.id, u.username, u.is_active, u.created_at
"""

CHAT_STATISTICS_SQL = f"""
SELECT c.id AS chat_id, coalesce(nullif(c.name, ''), 'Chat Privado') AS chat_name, c.chat_type,
       CAST(count(m.id) AS BIGINT) AS total_messages,
       CAST(count(DISTINCT m.sender_id) AS BIGINT) AS unique_senders,
       min(m.sent_at) AS first_message_date, max(m.sent_at) AS last_message_date, c.created_at
FROM (SELECT DISTINCT * FROM chats) c LEFT JOIN {LIVE_MESSAGES_SQL} m ON m.chat_id = c.id
GROUP BY c.id, c.name, c.chat_type, c.created_at
"""

DAILY_MESSAGE_STATS_SQL = f"""
SELECT CAST(m.sent_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_messages,
       CAST(count(DISTINCT m.sender_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT m.chat_id) AS BIGINT) AS unique_chats,
       CAST(count(*) FILTER (WHERE c.id IS NULL OR c.chat_type = 'private') AS BIGINT) AS private_messages,
       CAST(count(*) FILTER (WHERE c.id IS NOT NULL AND c.chat_type <> 'private') AS BIGINT) AS group_messages
FROM {LIVE_MESSAGES_SQL} m LEFT JOIN (SELECT DISTINCT * FROM chats) c ON c.id = m.chat_id
WHERE m.sent_at IS NOT NULL
GROUP BY 1
"""

MESSAGE_TYPE_SUMMARY_SQL = f"""
SELECT coalesce(message_type, 'text') AS message_type, CAST(count(*) AS BIGINT) AS total_count
FROM {LIVE_MESSAGES_SQL} GROUP BY 1
"""

HOURLY_MESSAGE_STATS_SQL = f"""
SELECT CAST(hour(sent_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total_messages
FROM {LIVE_MESSAGES_SQL} WHERE sent_at IS NOT NULL GROUP BY 1
"""

WEEKDAY_MESSAGE_STATS_SQL = f"""
WITH d AS (
  SELECT CAST(isodow(sent_at) - 1 AS INTEGER) AS weekday, count(*) AS t,
         count(DISTINCT sender_id) AS uu, count(DISTINCT chat_id) AS uc
  FROM {LIVE_MESSAGES_SQL} WHERE sent_at IS NOT NULL GROUP BY 1)
SELECT w.weekday, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][w.weekday + 1] AS weekday_name,
       CAST(coalesce(d.t, 0) AS BIGINT) AS total_messages,
       CAST(coalesce(d.uu, 0) AS BIGINT) AS unique_users,
       CAST(coalesce(d.uc, 0) AS BIGINT) AS unique_chats
FROM (SELECT CAST(range AS INTEGER) AS weekday FROM range(7)) w LEFT JOIN d ON d.weekday = w.weekday
"""

MOST_ACTIVE_USERS_SQL = """
SELECT u.username, CAST(count(*) AS BIGINT) AS total_messages
FROM (SELECT DISTINCT * FROM messages) m JOIN (SELECT DISTINCT * FROM users) u ON u.id = m.sender_id
GROUP BY u.id, u.username ORDER BY total_messages DESC, u.id LIMIT 10
"""

MART_RELOAD_TWO_RUNS_SQL = f"""
WITH early AS (
  SELECT u.id AS user_id FROM {ACTIVE_USERS_SQL} u WHERE u.created_at < TIMESTAMP '2024-07-01 00:00:00'),
early_stats AS (
  SELECT u.id AS user_id, u.username, CAST(count(m.id) AS BIGINT) AS total_messages_sent,
         CAST(count(DISTINCT m.chat_id) AS BIGINT) AS chats_participated, max(m.sent_at) AS last_message_date,
         u.is_active, u.created_at
  FROM {ACTIVE_USERS_SQL} u
  LEFT JOIN (SELECT * FROM {LIVE_MESSAGES_SQL} WHERE sent_at < TIMESTAMP '2024-07-01 00:00:00') m ON m.sender_id = u.id
  WHERE u.created_at < TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY u.id, u.username, u.is_active, u.created_at),
late_stats AS ({USER_STATISTICS_SQL})
SELECT l.*, CAST(CASE WHEN e.user_id IS NOT NULL THEN 1 ELSE 2 END AS INTEGER) AS first_loaded
FROM late_stats l LEFT JOIN early e ON e.user_id = l.user_id
UNION ALL
SELECT s.*, CAST(1 AS INTEGER) FROM early_stats s WHERE s.user_id NOT IN (SELECT user_id FROM late_stats)
"""

USER_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM users WHERE created_at IS NOT NULL),
a AS (SELECT DISTINCT sender_id, CAST(date_trunc('month', sent_at) AS DATE) AS active_month
      FROM messages WHERE is_deleted = false AND sent_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS n FROM u GROUP BY cohort_month)
SELECT u.cohort_month, CAST(date_diff('month', u.cohort_month, a.active_month) AS INTEGER) AS months_since,
       CAST(any_value(s.n) AS BIGINT) AS cohort_users, CAST(count(*) AS BIGINT) AS active_users
FROM u JOIN a ON a.sender_id = u.id JOIN sizes s ON s.cohort_month = u.cohort_month
WHERE a.active_month >= u.cohort_month GROUP BY 1, 2
"""
