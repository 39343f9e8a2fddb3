"""Approximate distinct counts stay within their bound; the candidate sample is
repeatable, seed-dependent and drawn only from eligible messages."""

from pyspark.sql import functions as F

from souk.operators import browse
from souk.operators import message_marts as msg
from souk.plans.jobs import _snap
from souk.sources.tables import Tables
from tests.conftest import data_dir


def _within(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approx_daily_within_bound(spark):
    s = _snap(spark, data_dir("sf0.1"))
    approx = {r.date: r for r in msg.approx_daily_active_users(s.messages).collect()}
    exact = {r.date: r for r in msg.daily_message_stats(s.messages, s.chats).collect()}
    assert set(approx) == set(exact)
    for d, e in exact.items():
        a = approx[d]
        assert a.total_messages == e.total_messages
        assert _within(a.approx_unique_users, e.unique_users) and _within(a.approx_unique_chats, e.unique_chats)


def test_approx_chat_senders_within_bound(spark):
    s = _snap(spark, data_dir("sf0.1"))
    approx = {r.chat_id: r for r in msg.approx_chat_unique_senders(s.messages).collect()}
    exact = {r.chat_id: r for r in msg.per_chat_activity(s.messages).collect()}
    assert set(approx) == set(exact)
    for c, e in exact.items():
        assert approx[c].total_messages == e.total_messages
        assert _within(approx[c].approx_unique_senders, e.unique_senders)


def test_candidates_are_eligible_repeatable_and_seeded(spark):
    t = Tables(spark, data_dir("sf0.01"))
    groups = t.chats.filter("chat_type = 'group'").select(F.col("id").alias("gid"))
    eligible = {
        r.id
        for r in t.messages.filter("is_deleted = false AND message_type = 'text'")
        .join(groups, F.col("chat_id") == F.col("gid"), "left_semi")
        .select("id")
        .collect()
    }
    first = [r.message_id for r in browse.listing_candidates(t.messages, t.chats, 200, 7).collect()]
    again = [r.message_id for r in browse.listing_candidates(t.messages, t.chats, 200, 7).collect()]
    other = [r.message_id for r in browse.listing_candidates(t.messages, t.chats, 200, 8).collect()]
    assert len(first) == 200 == len(set(first))
    assert set(first) <= eligible
    assert set(first) == set(again)
    assert set(first) != set(other)
    everything = browse.listing_candidates(t.messages, t.chats, 10**9, 7).count()
    assert everything == len(eligible)
