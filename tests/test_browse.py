"""Paging: top-k pages equal the distributed ranking; metadata; search patterns."""

import pytest
from pyspark.sql import functions as F

from souk.operators import browse
from souk.sources.tables import Tables
from tests.compare import duck_rows
from tests.conftest import data_dir


def test_deep_ranking_equals_sorted_order(spark):
    msgs = Tables(spark, data_dir("sf0.01")).live_messages.select("id", "sent_at")
    order = browse.newest_first("sent_at")
    ranked = {r.id: r.position for r in browse.rank_rows(msgs, order, partitions=5).collect()}
    expected = [r.id for r in msgs.orderBy(*order).collect()]
    assert [i for i, _ in sorted(ranked.items(), key=lambda kv: kv[1])] == expected
    assert sorted(ranked.values()) == list(range(1, len(expected) + 1))


def test_pages_partition_the_ordering(spark):
    users = Tables(spark, data_dir("sf0.01")).users
    seen = []
    for page in range(1, 4):
        seen += [r.id for r in browse.list_users(users, page, 7).orderBy("position").collect()]
    first21 = [r.id for r in browse.list_users(users, 1, 21).orderBy("position").collect()]
    assert seen == first21 and len(set(seen)) == 21


def test_deep_page_uses_distributed_path(spark, monkeypatch):
    items = Tables(spark, data_dir("sf0.01")).items
    shallow = [r.id for r in browse.search_listings(items, page=3, page_size=20).orderBy("position").collect()]
    monkeypatch.setattr(browse, "TOP_K_LIMIT", 0)
    deep = [r.id for r in browse.search_listings(items, page=3, page_size=20).orderBy("position").collect()]
    assert shallow == deep and len(deep) == 20


def test_page_info(spark):
    items = Tables(spark, data_dir("sf0.01")).items
    total = items.count()
    (info,) = browse.listing_search_page_info(items, page=1, page_size=50, include_total=True).collect()
    assert info.total == total and info.total_pages == -(-total // 50) and info.has_next and info.prev_page is None
    last = -(-total // 50)
    (end,) = browse.listing_search_page_info(items, page=last, page_size=50).collect()
    assert not end.has_next and end.next_page is None and end.prev_page == last - 1 and end.total is None


def test_like_pattern_escapes():
    assert browse.like_pattern("a%b") == "%a%b%"
    assert browse.like_pattern(r"50\%") == r"%50\%%"
    assert browse.like_pattern(r"\q") == "%q%"
    assert browse.like_pattern("end\\") == "%end\\\\%"


@pytest.mark.parametrize("search", ["a_", "PALLA", "ci%ci", r"\_", "zz"])
def test_search_matches_duckdb(spark, search):
    root = data_dir("sf0.01")
    items = Tables(spark, root).items
    got = sorted(r.id for r in browse.filter_listings(items, status="active", min_price="10", max_price=100, search=search).collect())
    pattern = browse.like_pattern(search).replace("'", "''")
    sql = f"""SELECT DISTINCT id FROM marketplace_items WHERE status = 'active' AND price BETWEEN 10 AND 100
              AND (title ILIKE '{pattern}' ESCAPE '\\' OR description ILIKE '{pattern}' ESCAPE '\\')"""
    _, expected = duck_rows(root, sql)
    assert got == sorted(int(r[0][1].split(".")[0]) for r in expected)


def test_zero_is_a_real_filter(spark):
    items = Tables(spark, data_dir("sf0.01")).items
    assert browse.filter_listings(items, chat_id=0).count() == 0
    assert browse.filter_listings(items, chat_id="").count() == items.count()


def test_ranking_after_a_shuffle_is_exact(spark):
    """Positions stay 1..n when the ranked rows come out of earlier shuffles."""
    from souk.plans.snapshot import take_snapshot
    from souk.sources.envelopes import envelope_lines

    snap = take_snapshot(Tables(spark, data_dir("odd")))
    ids = envelope_lines({"messages": snap.messages}).select(
        F.get_json_object("value", "$.data.id").cast("bigint").alias("id")
    )
    ranked = browse.rank_rows(ids, [F.col("id").asc()])
    stats = ranked.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m")).first()
    assert stats.n == stats.d == stats.m
    assert ranked.filter(F.col("position") == 1).first().id == ids.agg(F.min("id")).first()[0]
