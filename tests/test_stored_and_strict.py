"""Marts as stored over two runs, and strict reading of times, bodies, names and pages."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from souk.functions.jsontext import is_json_object
from souk.functions.timeparts import iso_to_utc
from souk.operators.cleaning import dedupe_handles
from souk.operators.integrity import row_digest
from souk.operators.market_marts import top_sellers
from souk.operators.requests import EMAIL_PATTERN
from souk.plans import jobs
from souk.plans.snapshot import take_snapshot
from souk.plans.storage import Store, ntz, run_dir
from souk.sources import envelopes
from souk.sources.tables import Tables
from tests.conftest import data_dir


def one(spark, text, rule):
    return spark.createDataFrame([(text,)], "x string").select(rule(F.col("x"))).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-03-15", datetime(2024, 3, 15)),
        ("2024-03-01T10:00:00+01:00", datetime(2024, 3, 1, 9)),
        ("2024-03-01 10:00-0530", datetime(2024, 3, 1, 15, 30)),
        ("2024-03-01T10:00:00.5Z", datetime(2024, 3, 1, 10, 0, 0, 500000)),
        ("2024-03-01T10:00:00+25:00", None),
        ("2024-03-01Z", None),
    ],
)
def test_offsets_belong_to_times(spark, text, expected):
    assert one(spark, text, iso_to_utc) == expected


@pytest.mark.parametrize(
    ("text", "expected"), [('{"a": 1}', True), (' {"a": {}} ', True), ("{}", True), ('{"a": 1} more', False), ('{"a": 1}]', False), ("[1]", False), (None, False)]
)
def test_only_whole_objects_are_bodies(spark, text, expected):
    assert one(spark, text, is_json_object) is expected


def test_email_ends_with_its_domain(spark):
    assert one(spark, "a@b.co", lambda x: x.rlike(EMAIL_PATTERN))
    assert not one(spark, "a@b.co\n", lambda x: x.rlike(EMAIL_PATTERN))


def test_rows_that_differ_by_the_place_of_a_null_differ(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, None, "x")], "id int, a string, b string")
    assert rows.select(row_digest(rows)).distinct().count() == 2


def test_long_names_with_cut_tails_stay_distinct(spark):
    long = "a" * 35 + "_123456789012x"
    names = [long, long, "a" * 35 + "_123456789012_1"]
    out = dedupe_handles(spark.createDataFrame(list(enumerate(names)), "request_id bigint, username string"))
    assert len({r["username"] for r in out.collect()}) == 3


def test_records_without_id_all_count(spark):
    line = lambda **data: json.dumps({"resource": "messages", "data": data})
    lines = [line(id=1, content="a"), line(id=1, content="b"), line(content="c"), line(content="c")]
    log = spark.createDataFrame(list(enumerate(lines)), "envelope_id bigint, line string")
    read = envelopes.records(envelopes.parse_envelopes(log), "messages")
    assert sorted(r["content"] for r in read.collect()) == ["a", "c", "c"]


def test_a_second_load_keeps_old_keys_and_first_times(spark):
    store, root = run_dir(spark, "test-store"), data_dir("sf0.001")
    first = jobs.message_type_summary(spark, root, store)
    before = {r["message_type"]: r["updated_at"] for r in Store(spark, store).read("message_type_summary").collect()}
    assert first.count() == len(before) > 0
    jobs.message_type_summary(spark, root, store)
    assert {r["message_type"]: r["updated_at"] for r in Store(spark, store).read("message_type_summary").collect()} == before
    jobs.marketplace_statistics(spark, root, store)
    assert jobs.marketplace_statistics(spark, root, store).count() == 1
    assert Store(spark, store).read("marketplace_statistics").count() == 2
    assert jobs.busy_chats(spark, root, 3, store).count() == Store(spark, store).read("spark_busy_chats").count() == 3


def test_top_sellers_of_both_loads_stay_stored(spark):
    root, cutoff = data_dir("sf0.01"), datetime(2024, 7, 1)
    snapshot, expected = take_snapshot(Tables(spark, root)), {}
    early = F.coalesce(F.col("created_at") < ntz(cutoff), F.lit(False))
    for part in (early, ~early):
        expected |= {r["seller_id"]: r for r in top_sellers(snapshot.marketplace_items.filter(part), snapshot.users).collect()}
    rows = jobs.report_top_sellers(spark, root).collect()
    assert len(rows) > 10 and rows == sorted(expected.values(), key=lambda r: (-r["items_sold"], r["seller_id"]))


def test_stored_counts_keep_keys_of_both_runs(spark, tmp_path):
    root = data_dir("sf0.001")
    stored = dict(jobs.stored_mart_row_counts(spark, root, store=f"{tmp_path}/store").collect())
    fresh = dict(jobs.mart_row_counts(spark, root).collect())
    assert stored["marketplace_statistics"] == 2 and stored["top_sellers"] >= fresh["top_sellers"]
    whole = ["user_statistics", "chat_statistics", "daily_message_stats", "seller_statistics", "daily_marketplace_stats", "weekday_message_stats"]
    assert {m: stored[m] for m in whole} == {m: fresh[m] for m in whole}
