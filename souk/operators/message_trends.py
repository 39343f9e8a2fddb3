"""Who is active, which conversations a chat holds and what it is about.

Every function takes live messages without repeated rows. Messages are reduced
to one row per day, time slot or word before anything is ordered, so a chat or
sender with a large share of all messages never lands whole in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# People who wrote within this many days, per column.
ACTIVE_WITHIN = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def rolling_active_users(messages: DataFrame) -> DataFrame:
    """Per UTC date: distinct senders of the last 1, 7 and 30 days, the date included.

    A sender's day counts for the days after it until the span ends or the
    sender's next active day takes over. Each such stretch adds one at its start
    and takes one away after its end, so the running sums are exact distinct
    counts, and no sender is copied into every day of a span. Dates without a
    sender in the longest span have no row; neither have dates after the last message.
    """
    days = messages.filter("sent_at is not null").select("sender_id", F.to_date("sent_at").alias("date")).distinct()
    following = days.withColumn("next", F.lead("date").over(Window.partitionBy("sender_id").orderBy("date")))
    none = {name: F.lit(0).alias(name) for name in ACTIVE_WITHIN}
    starts = F.struct("date", *[F.lit(1).alias(name) for name in ACTIVE_WITHIN])
    ends = [
        F.struct(F.least(F.date_add("date", span), "next").alias("date"), *[F.lit(-1).alias(n) if n == name else none[n] for n in none])
        for name, span in ACTIVE_WITHIN.items()
    ]
    steps = following.select(F.inline(F.array(starts, *ends))).groupBy("date").agg(*[F.sum(n).alias(n) for n in ACTIVE_WITHIN])
    calendar = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).filter("first is not null")
    dates = calendar.select(F.explode(F.sequence("first", "last")).alias("date"))
    # One row per calendar date is left to order.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(F.coalesce(n, F.lit(0))).over(so_far).alias(n) for n in ACTIVE_WITHIN]
    return dates.join(steps, "date", "left").select("date", *sums).filter("monthly_users > 0")


def _micros(time: str):
    """Microseconds of a ``timestamp_ntz`` since 1970, whatever the session's time zone."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def chat_conversations(messages: DataFrame, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Each chat's messages as conversations, split where nobody wrote for longer than ``gap``.

    Messages in one time slot as long as the gap always belong together, so
    slots are aggregated first and only their first and last times are compared.
    A chat then has at most one row per slot to order, however busy it is.
    Messages without a time are left out; equal times are ordered by id.
    """
    length = gap // timedelta(microseconds=1)
    if length < 1:
        raise ValueError("gap must be positive")
    timed = messages.filter("sent_at is not null").withColumn("_at", _micros("sent_at"))
    # Integer division rounds towards zero; times before 1970 need the floor.
    slot = F.expr(f"_at div {length}") - F.when((F.col("_at") < 0) & (F.col("_at") % length != 0), 1).otherwise(0)
    people = timed.groupBy("chat_id", slot.alias("slot"), "sender_id").agg(
        F.min(F.struct("sent_at", "id", "sender_id")).alias("first"),
        F.max("sent_at").alias("last_at"),
        F.max("_at").alias("last"),
        F.min("_at").alias("start"),
        F.count("*").alias("n"),
    )
    slots = people.groupBy("chat_id", "slot").agg(F.min("first").alias("opening"), F.min("start").alias("start"), F.max("last").alias("end"))
    in_chat = Window.partitionBy("chat_id").orderBy("slot")
    previous = F.lag("end").over(in_chat)
    opened = F.when(previous.isNull() | (F.col("start") - previous > length), F.col("opening"))
    opening = F.last("opened", ignorenulls=True).over(in_chat.rowsBetween(Window.unboundedPreceding, 0))
    openings = slots.withColumn("opened", opened).select("chat_id", "slot", opening.alias("opening"))
    # One row per conversation and person.
    spoke = people.join(openings, ["chat_id", "slot"]).groupBy("chat_id", "opening", "sender_id").agg(
        F.min("first.sent_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")
    )
    answered = F.when(~F.col("sender_id").eqNullSafe(F.col("opening.sender_id")), F.col("first_at"))
    return spoke.groupBy("chat_id", "opening").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("n").alias("total_messages"),
        F.count("sender_id").alias("participants"),
        F.min(answered).alias("first_reply_at"),
    ).select(
        "chat_id",
        F.col("opening.sent_at").alias("started_at"),
        "ended_at",
        "total_messages",
        "participants",
        F.col("opening.sender_id").alias("started_by"),
        "first_reply_at",
    )


# Runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def chat_keywords(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each chat: frequent there, and found in few other chats.

    Only text messages count (no type means text). The score is the word's
    occurrences times ln(chats / chats with the word), rounded to 6 decimals;
    ties go by the word.
    """
    texts = messages.filter("coalesce(message_type, 'text') = 'text'")
    words = texts.select("chat_id", F.explode(F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("chat_id", "word").agg(F.count("*").alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count("*").alias("chats"))
    total = words.agg(F.count_distinct("chat_id").alias("all_chats"))
    score = F.round(F.col("occurrences") * F.ln(F.col("all_chats") / F.col("chats")), 6)
    scored = counts.join(spread, "word").join(F.broadcast(total)).withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("chat_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("chat_id", "rank", "word", "occurrences", "score")


# DuckDB statements stating the same results over the raw tables.
_LIVE = "(SELECT DISTINCT * FROM messages WHERE is_deleted = false)"

ROLLING_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT sender_id, CAST(sent_at AS DATE) AS day FROM {_LIVE} WHERE sent_at IS NOT NULL),
dates AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT date, count(DISTINCT sender_id) FILTER (WHERE day = date) AS daily_users,
       count(DISTINCT sender_id) FILTER (WHERE day > date - 7) AS weekly_users,
       count(DISTINCT sender_id) AS monthly_users
FROM dates JOIN d ON day <= date AND day > date - 30 GROUP BY date
"""

CHAT_CONVERSATIONS_SQL = f"""
WITH m AS (SELECT *, lag(sent_at) OVER w AS before FROM {_LIVE} WHERE sent_at IS NOT NULL WINDOW w AS (PARTITION BY chat_id ORDER BY sent_at, id)),
c AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR sent_at - before > INTERVAL 24 HOUR)
                OVER (PARTITION BY chat_id ORDER BY sent_at, id ROWS UNBOUNDED PRECEDING) AS conversation FROM m),
f AS (SELECT *, first_value(sender_id) OVER (PARTITION BY chat_id, conversation ORDER BY sent_at, id) AS started_by FROM c)
SELECT chat_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS total_messages,
       count(DISTINCT sender_id) AS participants, started_by, min(sent_at) FILTER (WHERE sender_id <> started_by) AS first_reply_at
FROM f GROUP BY chat_id, conversation, started_by
"""

CHAT_KEYWORDS_SQL = f"""
WITH w AS (SELECT chat_id, unnest(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word
           FROM {_LIVE} WHERE coalesce(message_type, 'text') = 'text'),
n AS (SELECT chat_id, word, count(*) AS occurrences FROM w GROUP BY ALL),
s AS (SELECT *, round(occurrences * ln((SELECT count(DISTINCT chat_id) FROM w) / count(*) OVER (PARTITION BY word)), 6) AS score FROM n)
SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, occurrences, score
FROM s QUALIFY rank <= 10
"""
