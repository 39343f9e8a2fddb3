"""Running marts: several arrivals and restarts give the batch result."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest

from souk.operators import market_marts as mm
from souk.operators import message_marts as msg
from souk.sources import envelopes as env
from souk.streaming.jobs import running_mart
from tests import fixture
from tests.compare import canon


def _lines(start_id: int, n: int, day: int):
    """Made-up message and listing records, with repeats and a late record."""
    out = []
    base = datetime(2024, 3, day, 8)
    for i in range(n):
        mid = start_id + i
        sent = (base + timedelta(minutes=37 * i)).isoformat() + ("Z" if i % 2 else "+02:00")
        rec = {"id": mid, "content": "hi", "sender_id": 1 + i % 3, "chat_id": [10, 20, 99][i % 3],
               "sent_at": sent, "is_deleted": i % 7 == 0, "message_type": None if i % 5 == 0 else "text"}
        out.append(json.dumps({"resource": "messages", "data": rec}))
        item = {"id": mid, "message_id": mid, "seller_id": 1 + i % 2, "chat_id": 20, "price": 1.5 + i,
                "status": ["active", "sold", "pending"][i % 3], "created_at": sent,
                "sold_at": sent if i % 3 == 1 else None}
        out.append(json.dumps({"resource": "marketplace_items", "data": item}))
    out.append(out[0])
    out.append("{broken")
    return out


def _land(spark, folder, wave, lines, first_id):
    rows = [(first_id + i, f"day-{wave}.ndjson", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "envelope_id bigint, file_name string, line_no bigint, line string")
    df.coalesce(1).write.mode("append").parquet(folder)


def _batch(spark, name, all_lines, root):
    log = spark.createDataFrame([(i, l) for i, l in enumerate(all_lines)], "envelope_id bigint, line string")
    parsed = env.parse_envelopes(log)
    t = fixture.tables(spark)
    users = t["users"].filter("is_active").dropDuplicates(["id"])
    chats = t["chats"].dropDuplicates(["id"])
    live = env.records(parsed, "messages").filter("is_deleted = false")
    items = env.records(parsed, "marketplace_items")
    return {
        "user_statistics": lambda: msg.user_statistics(users, live),
        "chat_statistics": lambda: msg.chat_statistics(chats, live),
        "daily_message_stats": lambda: msg.daily_message_stats(live, chats),
        "message_type_summary": lambda: msg.message_type_summary(live),
        "seller_statistics": lambda: mm.seller_statistics(items, users),
        "marketplace_statistics": lambda: mm.marketplace_statistics(items),
        "daily_marketplace_stats": lambda: mm.daily_marketplace_stats(items),
    }[name]()


def _rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def _same(a, b):
    assert _rows(a) == _rows(b)


@pytest.mark.parametrize(
    "name",
    ["user_statistics", "chat_statistics", "daily_message_stats", "message_type_summary",
     "seller_statistics", "marketplace_statistics", "daily_marketplace_stats"],
)
def test_waves_and_restart_equal_batch(spark, name):
    root = fixture.write(spark, tempfile.mkdtemp(prefix="souk-fixture-"))
    work = tempfile.mkdtemp(prefix="souk-stream-")
    landing = os.path.join(work, "landing")
    wave1, wave2 = _lines(100, 12, 3), _lines(106, 12, 1)
    _land(spark, landing, 1, wave1, 0)
    running_mart(spark, name, landing, root, work=os.path.join(work, "mart"))
    _land(spark, landing, 2, wave2, 1000)
    result = running_mart(spark, name, landing, root, work=os.path.join(work, "mart"))
    again = running_mart(spark, name, landing, root, work=os.path.join(work, "mart"))
    expected = _batch(spark, name, wave1 + wave2, root)
    _same(result, expected)
    _same(again, expected)


def test_raw_ndjson_files(spark):
    """The running marts also read raw NDJSON files as they land."""
    root = fixture.write(spark, tempfile.mkdtemp(prefix="souk-fixture-"))
    work = tempfile.mkdtemp(prefix="souk-stream-")
    landing = os.path.join(work, "landing")
    wave1, wave2 = _lines(300, 10, 4), _lines(305, 10, 2)
    spark.createDataFrame([(line,) for line in wave1], "value string").coalesce(1).write.text(os.path.join(landing, "a"))
    running_mart(spark, "message_type_summary", os.path.join(landing, "*"), root, work=os.path.join(work, "mart"), fmt="text")
    spark.createDataFrame([(line,) for line in wave2], "value string").coalesce(1).write.text(os.path.join(landing, "b"))
    result = running_mart(spark, "message_type_summary", os.path.join(landing, "*"), root, work=os.path.join(work, "mart"), fmt="text")
    _same(result, _batch(spark, "message_type_summary", wave1 + wave2, root))
