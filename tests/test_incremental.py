"""The refresh of stored marts after changes to every kind of record, against whole loads."""

import tempfile

from pyspark.sql import functions as F

from souk.plans.etl import load_snapshot
from souk.plans.incremental import refresh_marts
from souk.plans.snapshot import Snapshot, take_snapshot
from souk.plans.storage import MOST_PARTS, Store
from souk.schemas import MART_ORDER
from souk.sources.tables import Tables
from tests import fixture
from tests.compare import spark_rows


def altered(s: Snapshot) -> Snapshot:
    """A chat changes its type, a user leaves, a category is renamed, a link and a listing move, a message goes."""
    return Snapshot(
        users=s.users.filter("id <> 3"),
        chats=s.chats.withColumn("chat_type", F.when(F.col("id") == 20, "private").otherwise(F.col("chat_type"))),
        messages=s.messages.filter("id <> 1"),
        marketplace_items=s.marketplace_items.withColumn("category_id", F.when(F.col("id") == 1, 2).otherwise(F.col("category_id"))),
        categories=s.categories.withColumn("name", F.when(F.col("id") == 2, "Libros").otherwise(F.col("name"))),
        sellers=s.sellers.withColumn("category_ids", F.when(F.col("id") == 2, F.array(F.lit(2))).otherwise(F.col("category_ids"))),
    )


def test_refresh_follows_changes_of_every_resource(spark):
    first = take_snapshot(Tables(spark, fixture.write(spark, tempfile.mkdtemp(prefix="souk-fixture-"))))
    refreshed, whole = tempfile.mkdtemp(prefix="souk-store-"), tempfile.mkdtemp(prefix="souk-store-")
    initial = refresh_marts(first, refreshed, "2025-01-01 00:00:00")
    assert initial.filter("old_value is not null").count() == 0
    changes = refresh_marts(altered(first), refreshed, "2025-01-02 00:00:00").collect()
    load_snapshot(first, whole, "2025-01-01 00:00:00")
    load_snapshot(altered(first), whole, "2025-01-02 00:00:00")
    for name in MART_ORDER:
        expected = Store(spark, whole).read(name)
        got = Store(spark, refreshed).read(name).select(*expected.columns)
        assert sorted(spark_rows(got)[1], key=repr) == sorted(spark_rows(expected)[1], key=repr), name
    links = {(r.row_key, r.old_value, r.new_value) for r in changes if r.table_name == "seller_category_stats"}
    assert links == {("1", 2, 1), ("2", 1, 2)}
    # The day's group messages are private now, and one private message went.
    day = {r.measure: (r.old_value, r.new_value) for r in changes if (r.table_name, r.row_key) == ("daily_message_stats", "2024-01-01")}
    assert day == {"total_messages": (3, 2), "private_messages": (1, 2), "group_messages": (2, 0), "unique_chats": (2, 1)}


def test_parts_replace_rows_until_the_table_is_written_whole(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="souk-store-"))
    for n in range(MOST_PARTS + 1):
        new = spark.createDataFrame([(1, n), (2, 0), (n + 10, n)], "k bigint, v bigint")
        store.commit({"t": store.merge("t", new, ["k"], f"2025-01-{n + 1:02d} 00:00:00")}, "2025-02-01 00:00:00")
    part = spark.read.parquet(store.current_path("t"))
    assert {r.k: r.previous and r.previous.v for r in part.collect()} == {1: MOST_PARTS - 1, MOST_PARTS + 10: None}
    rows = sorted(store.read("t").collect())
    store.compact(["t"], "2025-02-02 00:00:00")
    again = Store(spark, store.root)
    assert "previous" not in spark.read.parquet(again.current_path("t")).columns
    assert sorted(again.read("t").collect()) == rows
    assert {r.k: (r.v, str(r.updated_at)[:10]) for r in rows}[1] == (MOST_PARTS, "2025-01-01")
