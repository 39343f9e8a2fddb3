"""The tagged NDJSON record log.

Each line should be ``{"resource": TAG, "data": {...}}``. A line is accepted
when it is a JSON object with a known tag and an object as ``data``; users,
chats and categories records also need an integer ``data.id``. Rejected lines
keep their ``envelope_id`` and a reason so they can be quarantined.

Typed records take the first arrival of each id (smallest ``envelope_id``).
Times stay ISO-8601 text in the log and are converted to UTC here; prices are
JSON numbers read as exact decimals and rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.jsontext import STRICT, decode_url_list, is_json_object
from souk.functions.timeparts import iso_to_utc

# Record tags the log may carry.
TAGS = ["users", "chats", "messages", "chat_messages", "marketplace_items", "categories", "sellers"]
# Tags whose records are useless without an id.
ID_REQUIRED = ["users", "chats", "categories"]

# Field layout of each tag's ``data`` object; times and prices are read as text.
RECORD_DDL = {
    "users": (
        "id bigint, username string, email string, full_name string, phone_number string, bio string, "
        "avatar_url string, is_active boolean, created_at string, last_seen string"
    ),
    "chats": (
        "id bigint, name string, chat_type string, description string, avatar_url string, "
        "created_at string, created_by bigint"
    ),
    "messages": (
        "id bigint, content string, sender_id bigint, chat_id bigint, sent_at string, edited_at string, "
        "is_deleted boolean, message_type string"
    ),
    "marketplace_items": (
        "id bigint, message_id bigint, seller_id bigint, chat_id bigint, category_id bigint, title string, "
        "description string, price string, currency string, image_urls string, status string, "
        "is_negotiable boolean, current_price string, created_at string, sold_at string"
    ),
    "categories": "id bigint, name string, description string, created_at string",
    "sellers": (
        "id bigint, user_id bigint, display_name string, bio string, location string, contact_info string, "
        "created_at string, updated_at string, category_ids array<bigint>"
    ),
}
RECORD_DDL["chat_messages"] = RECORD_DDL["messages"]

TIME_FIELDS = {"created_at", "last_seen", "sent_at", "edited_at", "sold_at", "updated_at"}
MONEY_FIELDS = {"price", "current_price"}


def parse_envelopes(log: DataFrame) -> DataFrame:
    """Every line with ``resource``, ``data`` (JSON text), ``record_id`` and a rejection ``reason``.

    ``log`` has ``envelope_id`` and ``line``; ``reason`` is NULL for accepted lines.
    """
    head = F.from_json(F.col("line"), "resource string, data string")
    parsed = log.select("envelope_id", "line", head.alias("_h"))
    data = F.col("_h.data")
    record_id = F.from_json(data, "id bigint").getField("id")
    is_object = is_json_object(F.col("line"))
    # Read as a map, an object has entries, and text that looks like one is NULL.
    data_is_object = F.from_json("line", "data map<string,string>", STRICT).getField("data").isNotNull()
    resource = F.col("_h.resource")
    reason = (
        F.when(F.col("line").isNull() | (F.trim(F.col("line")) == ""), F.lit("empty line"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(resource.isNull() | ~resource.isin(TAGS), F.lit("unknown resource"))
        .when(~data_is_object, F.lit("data is not an object"))
        .when(resource.isin(ID_REQUIRED) & record_id.isNull(), F.lit("record without id"))
    )
    return parsed.select(
        "envelope_id",
        resource.alias("resource"),
        data.alias("data"),
        record_id.alias("record_id"),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("envelope_id", "reason")


def typed_field(name: str, raw: Column) -> Column:
    if name in TIME_FIELDS:
        return iso_to_utc(raw).alias(name)
    if name in MONEY_FIELDS:
        return F.round(raw.try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").alias(name)
    if name == "image_urls":
        return decode_url_list(raw).alias(name)
    return raw.alias(name)


def decode_records(parsed: DataFrame, tag: str, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of one tag, one row per accepted line.

    Fields named in ``keep_text`` are also kept as given, suffixed ``_text``.
    """
    ddl = RECORD_DDL[tag]
    rows = accepted(parsed).filter(F.col("resource") == F.lit(tag))
    decoded = rows.select("envelope_id", F.from_json("data", ddl).alias("r"))
    names = [f.split()[0] for f in ddl.split(", ")]
    return decoded.select(
        "envelope_id",
        *[typed_field(n, F.col(f"r.{n}")) for n in names],
        *[F.col(f"r.{n}").alias(f"{n}_text") for n in keep_text],
    )


def first_arrival(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the smallest ``envelope_id``.

    Only a repeated id marks a copy, so every record without an id stays.
    ``min_by`` is a partial aggregate, so a repeated id is reduced map-side.
    """
    keep = [c for c in rows.columns if c not in ("envelope_id", "id")]
    first = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min_by(F.struct(*keep), F.col("envelope_id")).alias("_first"))
    return first.select("id", "_first.*").unionByName(rows.filter(F.col("id").isNull()).select("id", *keep))


def records(parsed: DataFrame, tag: str, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of one tag from accepted lines, first arrival of each id."""
    return first_arrival(decode_records(parsed, tag, keep_text))


def utc_text(ts: Column) -> Column:
    """A UTC ``timestamp_ntz`` as ISO-8601 text with a ``Z`` suffix."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def envelope_lines(resources: dict[str, DataFrame]) -> DataFrame:
    """One ``{"resource": TAG, "data": RECORD}`` line per record of every resource.

    Times become ISO-8601 UTC text, decimals stay JSON numbers and
    ``image_urls`` is written as an array.
    """
    parts = []
    for tag, df in resources.items():
        cols = []
        for field in df.schema.fields:
            c = F.col(field.name)
            type_name = field.dataType.simpleString()
            if type_name.startswith("timestamp"):
                c = utc_text(c)
            elif field.name == "image_urls" and type_name == "string":
                c = decode_url_list(c)
            cols.append(c.alias(field.name))
        record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
        # Tags are plain ASCII names, so they need no JSON escaping.
        line = F.concat(F.lit(f'{{"resource": "{tag}", "data": '), record, F.lit("}"))
        parts.append(df.select(line.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements stating what the log reader returns, over the raw log table.
_ACCEPTED_SQL = """
json_valid(line) AND json_type(line) = 'OBJECT'
AND json_extract_string(line, '$.resource') IN
    ('users', 'chats', 'messages', 'chat_messages', 'marketplace_items', 'categories', 'sellers')
AND json_type(line, '$.data') = 'OBJECT'
AND (json_extract_string(line, '$.resource') NOT IN ('users', 'chats', 'categories')
     OR json_type(line, '$.data.id') IN ('UBIGINT', 'BIGINT'))
"""

READ_ENVELOPES_SQL = f"""
SELECT envelope_id, json_extract_string(line, '$.resource') AS resource,
       CASE WHEN json_type(line, '$.data.id') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(line, '$.data.id') AS BIGINT) END AS record_id
FROM envelopes WHERE {_ACCEPTED_SQL}
"""

MESSAGE_TIME_PARTS_SQL = f"""
WITH m AS (
  SELECT envelope_id, CAST(json_extract(line, '$.data.id') AS BIGINT) AS message_id,
         json_extract_string(line, '$.data.sent_at') AS sent_at_text
  FROM envelopes
  WHERE {_ACCEPTED_SQL} AND json_extract_string(line, '$.resource') = 'messages'
    AND json_type(line, '$.data.id') IN ('UBIGINT', 'BIGINT')),
firsts AS (SELECT message_id, first(sent_at_text ORDER BY envelope_id) AS sent_at_text FROM m GROUP BY message_id),
t AS (SELECT message_id, sent_at_text, CAST(try_cast(sent_at_text AS TIMESTAMPTZ) AS TIMESTAMP) AS sent_at FROM firsts)
SELECT message_id, sent_at_text, sent_at, CAST(sent_at AS DATE) AS date, CAST(hour(sent_at) AS INTEGER) AS hour,
       CAST(isodow(sent_at) - 1 AS INTEGER) AS weekday,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][isodow(sent_at)] AS weekday_name
FROM t
"""


def _field_sql(name: str, kind: str) -> str:
    """DuckDB expression of one ``data`` field typed the way ``decode_records`` types it."""
    path = f"'$.data.{name}'"
    if kind == "bigint":
        return f"CASE WHEN json_type(line, {path}) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(line, {path}) AS BIGINT) END"
    if kind == "boolean":
        return f"CASE WHEN json_type(line, {path}) = 'BOOLEAN' THEN CAST(json_extract(line, {path}) AS BOOLEAN) END"
    if name in TIME_FIELDS:
        return f"CAST(try_cast(json_extract_string(line, {path}) AS TIMESTAMPTZ) AS TIMESTAMP)"
    if name in MONEY_FIELDS:
        return f"try_cast(round(try_cast(json_extract_string(line, {path}) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"
    return f"json_extract_string(line, {path})"


def records_sql(tag: str, names: list[str]) -> str:
    """DuckDB statement of ``records``: typed fields of a tag, first arrival of each id."""
    kinds = dict(f.split(" ", 1) for f in RECORD_DDL[tag].split(", "))
    fields = ", ".join(f"{_field_sql(n, kinds[n])} AS {n}" for n in names)
    firsts = ", ".join(f"first({n} ORDER BY envelope_id) AS {n}" for n in names if n != "id")
    return f"""
SELECT id, {firsts} FROM (
  SELECT envelope_id, {fields} FROM envelopes
  WHERE {_ACCEPTED_SQL} AND json_extract_string(line, '$.resource') = '{tag}')
WHERE id IS NOT NULL GROUP BY id
"""


ENVELOPE_USER_STATISTICS_SQL = f"""
WITH u AS ({records_sql("users", ["id", "username", "is_active", "created_at"])}),
m AS ({records_sql("messages", ["id", "sender_id", "chat_id", "sent_at", "is_deleted"])})
SELECT u.id AS user_id, u.username, CAST(count(m.id) AS BIGINT) AS total_messages_sent,
       CAST(count(DISTINCT m.chat_id) AS BIGINT) AS chats_participated, max(m.sent_at) AS last_message_date,
       u.is_active, u.created_at
FROM u LEFT JOIN (SELECT * FROM m WHERE is_deleted = false) m ON m.sender_id = u.id
WHERE u.is_active = true
GROUP BY u.id, u.username, u.is_active, u.created_at
"""

ENVELOPE_MARKETPLACE_STATISTICS_SQL = f"""
WITH i AS ({records_sql("marketplace_items", ["id", "price", "status"])})
SELECT CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_items,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold_items,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_items,
       CAST(coalesce(sum(price) FILTER (WHERE status = 'sold'), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(CAST(CASE WHEN count(price) = 0 THEN 0 ELSE
            ((2 * sum(CAST(price * 100 AS HUGEINT)) + count(price)) // (2 * count(price))) END AS DECIMAL(18,0)) / 100
            AS DECIMAL(10,2)) AS average_price
FROM i
"""
