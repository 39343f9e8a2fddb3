"""Parsing the tagged record log, time conversion and the export round trip."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from souk.functions.timeparts import iso_to_utc
from souk.sources import envelopes as env
from tests import fixture

# Made-up log lines, including broken ones.
LINES = [
    '{"resource": "users", "data": {"id": 1, "username": "ana", "is_active": true, "created_at": "2024-01-01T00:30:00+01:00"}}',
    '{"resource": "users", "data": {"username": "noid"}}',
    '{"resource": "messages", "data": {"id": 7, "sender_id": 1, "chat_id": 2, "sent_at": "2024-01-01T23:30:00-05:00", "is_deleted": false}}',
    '{"resource": "messages", "data": {"id": 7, "sender_id": 1, "chat_id": 2, "sent_at": "2024-01-01T23:30:00-05:00", "is_deleted": false}}',
    '{"resource": "messages", "data": {"sender_id": 1, "chat_id": 2}}',
    '{"resource": "reactions", "data": {"id": 3}}',
    '{"resource": "chats", "data": {"id": 4, "name": "x"',
    "",
    "   ",
    '["not", "an", "object"]',
    '{"resource": "marketplace_items", "data": {"id": 9, "price": 10.005, "image_urls": [1, 2]}}',
    '{"resource": "sellers", "data": []}',
]


def _log(spark):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(LINES)], "envelope_id bigint, line string")


def test_accepts_and_rejects(spark):
    parsed = {r.envelope_id: (r.resource, r.record_id, r.reason) for r in env.parse_envelopes(_log(spark)).collect()}
    accepted = {k for k, v in parsed.items() if v[2] is None}
    assert accepted == {1, 3, 4, 5, 11}
    assert parsed[5][1] is None
    assert parsed[2][2] == "record without id"
    assert parsed[6][2] == "unknown resource"
    assert parsed[12][2] == "data is not an object"


def test_first_arrival_and_typed_fields(spark):
    parsed = env.parse_envelopes(_log(spark))
    msgs = env.records(parsed, "messages").filter("id IS NOT NULL").collect()
    assert len(msgs) == 1 and msgs[0].sent_at == datetime(2024, 1, 2, 4, 30)
    (item,) = env.records(parsed, "marketplace_items").collect()
    assert str(item.price) == "10.01" and item.image_urls == ["1", "2"]


def test_iso_times_are_zone_independent(spark):
    cases = {
        "2024-01-01T00:30:00+01:00": datetime(2023, 12, 31, 23, 30),
        "2024-01-01T10:00:00Z": datetime(2024, 1, 1, 10),
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.250000-03:00": datetime(2024, 1, 1, 13, 0, 0, 250000),
        "not a time": None,
        "2024-02-30T10:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", iso_to_utc(F.col("t")).alias("u"))
    assert {r.t: r.u for r in df.collect()} == cases
