"""Comparison of the record log with an operational table, record by record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from souk.functions.jsontext import decode_url_list
from souk.functions.timeparts import iso_to_utc

# Tags of the log whose records belong to each table.
TABLE_TAGS = {
    "users": ["users"],
    "chats": ["chats"],
    "messages": ["messages", "chat_messages"],
    "marketplace_categories": ["categories"],
    "seller_profiles": ["sellers"],
    "marketplace_items": ["marketplace_items"],
}


def _second(time: Column) -> Column:
    # The text of a time without zone begins with its whole seconds.
    return F.substring(time.cast("string"), 1, 19)


def _agrees(given: Column, name: str, stored: Column, kind: DataType) -> Column:
    """Whether a field's text in the log has the value of its column; what can't be read never agrees."""
    if name == "image_urls":
        return decode_url_list(given).eqNullSafe(decode_url_list(stored))
    if isinstance(kind, NumericType):
        same = given.try_cast("decimal(38,10)") == stored
    elif kind.typeName() == "timestamp_ntz":
        same = _second(iso_to_utc(given)) == _second(stored)
    else:
        same = given == stored.cast("string")
    return F.when(given.isNull(), stored.isNull()).otherwise(F.coalesce(same, F.lit(False)))


def reconcile(lines: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """One row per id of the log or the table: ``table_name``, ``id``, ``outcome`` and differing ``fields``.

    ``lines`` are accepted log lines, of which the last of each id counts;
    ``rows`` has one row per id. An outcome is ``matching``, ``differing``,
    ``unknown`` (only in the log) or ``missing`` (only in the table). Fields
    that the record lacks or the table doesn't have are not compared.
    """
    own = lines.filter(F.col("resource").isin(TABLE_TAGS[table]) & F.col("record_id").isNotNull())
    last = own.groupBy("record_id").agg(F.max_by("data", "envelope_id").alias("_data"))
    given = last.select("record_id", F.from_json("_data", "map<string,string>").alias("_given"))
    both = given.join(rows, F.col("record_id") == F.col("id"), "full_outer")
    differing = [
        F.when(
            F.map_contains_key("_given", f.name) & ~_agrees(F.col("_given")[f.name], f.name, F.col(f.name), f.dataType),
            F.lit(f.name),
        )
        for f in rows.schema.fields
    ]
    in_both = F.col("record_id").isNotNull() & F.col("id").isNotNull()
    compared = both.select(
        F.lit(table).alias("table_name"),
        F.coalesce("id", "record_id").alias("id"),
        F.col("id").isNull().alias("_unknown"),
        F.col("record_id").isNull().alias("_missing"),
        F.when(in_both, F.array_compact(F.array(*differing))).alias("fields"),
    )
    outcome = F.when(F.col("_unknown"), "unknown").when(F.col("_missing"), "missing")
    return compared.select("table_name", "id", outcome.when(F.size("fields") > 0, "differing").otherwise("matching").alias("outcome"), "fields")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """One row per table, tables without any record included."""
    tables = outcomes.sparkSession.createDataFrame([(t,) for t in TABLE_TAGS], "table_name string")
    # Counted before the join, which would gather all records of a table in one task.
    counted = outcomes.groupBy("table_name", "outcome").agg(F.count("*").alias("n"))
    count = lambda *names: F.coalesce(F.sum(F.when(F.col("outcome").isin(*names), F.col("n"))), F.lit(0))
    return tables.join(counted, "table_name", "left").groupBy("table_name").agg(
        count("matching", "differing", "unknown").alias("log_records"),
        *[count(name).alias(name) for name in ("matching", "differing", "unknown", "missing")],
    )
