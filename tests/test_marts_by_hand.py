"""The thirteen marts and their variants on the hand-made fixture."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from souk.plans import jobs
from tests import fixture


@pytest.fixture(scope="module")
def root(spark):
    return fixture.write(spark, tempfile.mkdtemp(prefix="souk-fixture-"))


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_user_statistics(spark, root):
    got = rows(jobs.user_statistics(spark, root), "user_id")
    assert set(got) == {1, 3}
    assert (got[1]["total_messages_sent"], got[1]["chats_participated"]) == (4, 3)
    assert got[1]["last_message_date"] == datetime(2024, 1, 7, 12)
    assert (got[3]["total_messages_sent"], got[3]["chats_participated"], got[3]["last_message_date"]) == (0, 0, None)


def test_chat_statistics(spark, root):
    got = rows(jobs.chat_statistics(spark, root), "chat_id")
    assert (got[10]["chat_name"], got[10]["total_messages"], got[10]["unique_senders"]) == ("Chat Privado", 1, 1)
    assert (got[20]["total_messages"], got[20]["unique_senders"]) == (3, 2)
    assert (got[30]["total_messages"], got[30]["unique_senders"], got[30]["first_message_date"]) == (0, 0, None)


def test_daily_message_stats(spark, root):
    got = {r["date"]: tuple(r)[1:] for r in jobs.daily_message_stats(spark, root).collect()}
    assert got == {date(2024, 1, 1): (3, 2, 2, 1, 2), date(2024, 1, 2): (1, 1, 1, 0, 1), date(2024, 1, 7): (1, 1, 1, 1, 0)}


def test_type_hour_weekday(spark, root):
    assert {r[0]: r[1] for r in jobs.message_type_summary(spark, root).collect()} == {"text": 4, "image": 1}
    assert {r[0]: r[1] for r in jobs.hourly_message_stats(spark, root).collect()} == {0: 1, 9: 2, 12: 1, 23: 1}
    week = {r["weekday_name"]: r["total_messages"] for r in jobs.weekday_message_stats(spark, root).collect()}
    assert week == {"Mon": 3, "Tue": 1, "Wed": 0, "Thu": 0, "Fri": 0, "Sat": 0, "Sun": 1}


def test_marketplace_statistics(spark, root):
    (r,) = jobs.marketplace_statistics(spark, root).collect()
    assert tuple(r) == (3, 1, 1, 0, Decimal("20.01"), Decimal("20.00"))


def test_category_and_seller_statistics(spark, root):
    (cat,) = jobs.category_statistics(spark, root).collect()
    assert (cat["category_name"], cat["total_items"], cat["active_items"], cat["sold_items"]) == ("Sport", 2, 1, 1)
    assert cat["avg_price"] == Decimal("15.01")
    sellers = rows(jobs.seller_statistics(spark, root), "seller_id")
    assert tuple(sellers[1].values())[1:] == ("ana", 2, 1, 0, Decimal("20.00"), Decimal("40.00"), Decimal("0.00"))
    assert tuple(sellers[2].values())[1:] == ("User 2", 1, 0, 1, Decimal("20.01"), Decimal("20.01"), Decimal("20.01"))


def test_chat_market_and_daily_market(spark, root):
    (c,) = jobs.chat_marketplace_stats(spark, root).collect()
    assert tuple(c) == (20, "Bikes", 3, 1, 1)
    got = {r["date"]: tuple(r)[1:] for r in jobs.daily_marketplace_stats(spark, root).collect()}
    assert got == {
        date(2024, 1, 1): (2, 0, Decimal("15.01")),
        date(2024, 1, 2): (1, 0, Decimal("30.00")),
        date(2024, 1, 5): (0, 1, Decimal("0.00")),
    }


def test_seller_category_stats(spark, root):
    got = {r["category_name"]: r["sellers_count"] for r in jobs.seller_category_stats(spark, root).collect()}
    assert got == {"Sport": 2, "Books": 1}


def test_top_seller_variants(spark, root):
    assert [(r.username, r.items_sold) for r in jobs.top_sellers(spark, root).orderBy("items_sold", ascending=False).collect()] == [
        ("User 2", 1),
        ("ana", 0),
    ]
    by_listings = jobs.top_sellers_by_listings(spark, root).orderBy("items_sold", ascending=False).collect()
    assert [(r.username, r.items_sold) for r in by_listings] == [("ana", 2), ("User 2", 1)]
    assert [(r.username, r.items_sold) for r in jobs.top_sellers_live(spark, root).collect()] == [("bob", 1)]


def test_platform_counts(spark, root):
    (p,) = jobs.platform_stats(spark, root).collect()
    assert tuple(p) == (3, 2, 3, 5)
    top = [(r.username, r.total_messages) for r in jobs.most_active_users(spark, root).collect()]
    assert top == [("ana", 5), ("bob", 1)]


def test_chats_with_members_skip_unknown_users(spark, root):
    got = rows(jobs.chats_with_members(spark, root), "id")
    assert [m["id"] for m in got[20]["members"]] == [1, 2]
    assert got[30]["members"] == []


def test_seller_overview(spark, root):
    got = rows(jobs.seller_overview(spark, root), "id")
    assert (got[1]["category_count"], got[1]["total_items_listed"], got[1]["sold_items"]) == (2, 2, 0)
    assert got[2]["total_sold_value"] == Decimal("20.01")
    assert (got[3]["category_count"], got[3]["total_items_listed"]) == (0, 0)


def test_empty_inputs_keep_fixed_rows(spark, root):
    from souk.operators import market_marts as mm
    from souk.operators import message_marts as msg

    t = fixture.tables(spark)
    none_msgs = t["messages"].limit(0)
    assert msg.weekday_message_stats(none_msgs).count() == 7
    (r,) = mm.marketplace_statistics(t["marketplace_items"].limit(0)).collect()
    assert tuple(r) == (0, 0, 0, 0, Decimal("0.00"), Decimal("0.00"))
