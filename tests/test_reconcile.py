"""The record log against the tables: hand-made differences, and a plain comparison of every record."""

import json
import tempfile
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from souk.operators.reconcile import TABLE_TAGS, outcome_counts, reconcile
from souk.schemas import ENTITY_DDL
from tests import fixture


def test_fields_are_compared_by_value(spark):
    # Records made up for the test.
    records = [
        (1, "chat_messages", 1, '{"id": 1, "content": "old"}'),
        (2, "messages", 1, '{"id": 1, "content": "hola", "sent_at": "2024-01-01T10:00:00.7+01:00", "reactions": 5, "edited_at": null}'),
        (3, "messages", 2, '{"id": 2, "content": "Bike", "sender_id": 1.0, "message_type": null, "sent_at": "soon"}'),
        (4, "messages", 50, '{"id": 50}'),
        (5, "users", 3, '{"id": 3}'),
        (6, "messages", None, "{}"),
    ]
    lines = spark.createDataFrame(records, "envelope_id bigint, resource string, record_id bigint, data string")
    rows = fixture.tables(spark)["messages"].dropDuplicates(["id"])
    out = {r.id: (r.outcome, r.fields) for r in reconcile(lines, rows, "messages").collect()}
    assert out == {
        1: ("matching", []),
        2: ("differing", ["content", "sent_at", "message_type"]),
        50: ("unknown", None),
        **{n: ("missing", None) for n in (3, 4, 5, 6)},
    }


def test_records_are_counted_before_they_meet_their_table(spark):
    outcomes = spark.createDataFrame([("users", "missing"), ("users", "missing"), ("users", "unknown")], "table_name string, outcome string")
    counts = outcome_counts(outcomes)
    assert {tuple(r) for r in counts.collect()} == {("users", 1, 0, 0, 1, 2), *((t, 0, 0, 0, 0, 0) for t in TABLE_TAGS if t != "users")}
    # Joined by table name, all records of a table would lie in one task.
    _, joined = counts._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    assert "Aggregate" in joined


def second(value):
    if isinstance(value, datetime):
        return value.replace(microsecond=0)
    try:
        time = datetime.fromisoformat(value)
    except ValueError:
        return "unparsable"
    return (time if time.tzinfo is None else time.astimezone(timezone.utc)).replace(tzinfo=None, microsecond=0)


def url_list(value):
    try:
        value = json.loads(value) if isinstance(value, str) else value
    except ValueError:
        return None
    return [str(v) for v in value] if isinstance(value, list) else None


def same(name, kind, given, stored):
    if name == "image_urls":
        return url_list(given) == url_list(stored)
    if given is None or stored is None:
        return given is stored
    return second(given) == second(stored) if kind == "timestamp_ntz" else given == stored


def plain_counts(root):
    con, last, out = duckdb.connect(), {}, {}
    for (line,) in con.execute(f"SELECT line FROM '{root}/envelopes.parquet' ORDER BY envelope_id").fetchall():
        try:
            record = json.loads(line or "", parse_float=Decimal)
        except ValueError:
            continue
        data = record.get("data") if isinstance(record, dict) else None
        if isinstance(data, dict) and isinstance(data.get("id"), int):
            # The newest record goes last, also among the tags of one table.
            last.pop((record.get("resource"), data["id"]), None)
            last[record.get("resource"), data["id"]] = data
    for table, tags in TABLE_TAGS.items():
        kinds = dict(field.split(" ", 1) for field in ENTITY_DDL[table].split(", "))
        found = con.execute(f"SELECT {', '.join(kinds)} FROM '{root}/{table}.parquet'").fetchall()
        stored = {row[0]: dict(zip(kinds, row, strict=True)) for row in found}
        records = {i: data for (tag, i), data in last.items() if tag in tags}
        counts = Counter(
            "unknown" if i not in stored else "matching" if all(same(f, kinds[f], v, stored[i][f]) for f, v in data.items() if f in kinds) else "differing"
            for i, data in records.items()
        )
        out[table] = (len(records), counts["matching"], counts["differing"], counts["unknown"], len(stored.keys() - records.keys()))
    return out
