"""Jobs over a folder of operational tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``{root}/{table}.parquet``), plus its own parameters with defaults, and
returns a lazy DataFrame. They are the entry points a scheduler or a notebook
calls; the operators they compose live in ``souk.operators``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import browse, nested, totals
from souk.operators import market_marts as mm
from souk.operators import message_marts as msg
from souk.operators import message_trends as trends
from souk.plans.etl import conform, load_snapshot
from souk.plans.reports import mart_report
from souk.plans.snapshot import MART_COLUMNS, take_snapshot
from souk.plans.storage import Store, ntz, run_dir
from souk.schemas import MART_KEYS
from souk.sources.tables import Tables, distinct_records


def _snap(spark: SparkSession, root: str):
    return take_snapshot(Tables(spark, root), MART_COLUMNS)


def _load(spark: SparkSession, name: str, mart: DataFrame, store: str | None, overwrite: bool = False) -> DataFrame:
    """Load a mart into the reporting store at ``store`` and return the stored rows.

    Keys of earlier loads stay, unless ``overwrite`` is set. A new store is made
    where none is given.
    """
    target, as_of = Store(spark, store or run_dir(spark, "store")), datetime.now(timezone.utc).replace(tzinfo=None)
    if overwrite:
        path = target.stage(name, mart)
    else:
        path = target.upsert(name, conform(name, mart), MART_KEYS[name], as_of)
    target.commit({name: path}, as_of)
    return target.read(name).select(mart.columns)


# Message marts ---------------------------------------------------------------


def user_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per active user: live messages sent, chats written in, last message time."""
    s = _snap(spark, root)
    return _load(spark, "user_statistics", msg.user_statistics(s.users, s.messages), store)


def chat_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per chat: live messages, distinct senders, first and last message time."""
    s = _snap(spark, root)
    return _load(spark, "chat_statistics", msg.chat_statistics(s.chats, s.messages), store)


def daily_message_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per UTC date: live messages, distinct senders and chats, private and group traffic."""
    s = _snap(spark, root)
    return _load(spark, "daily_message_stats", msg.daily_message_stats(s.messages, s.chats), store)


def message_type_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Live messages per message type."""
    return _load(spark, "message_type_summary", msg.message_type_summary(_snap(spark, root).messages), store)


def hourly_message_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Live messages per UTC hour of day."""
    return _load(spark, "hourly_message_stats", msg.hourly_message_stats(_snap(spark, root).messages), store)


def weekday_message_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Live messages, senders and chats per weekday; always seven rows."""
    return _load(spark, "weekday_message_stats", msg.weekday_message_stats(_snap(spark, root).messages), store)


def busy_chats(spark: SparkSession, root: str, k: int = 20, store: str | None = None) -> DataFrame:
    """The k chats with the most live messages, written over the insight table ``spark_busy_chats``."""
    store = store or run_dir(spark, "store")
    busiest = chat_statistics(spark, root, store).orderBy(F.desc("total_messages"), F.asc("chat_id")).limit(k)
    return _load(spark, "spark_busy_chats", busiest.select("chat_name", "total_messages", "unique_senders"), store, overwrite=True)


def most_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k users with the most messages on the raw tables."""
    t = Tables(spark, root)
    return msg.most_active_users(t.users, t.messages, k)


def report_recent_daily_activity(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The latest ``days`` dates of daily message statistics, newest first."""
    return mart_report(daily_message_stats(spark, root), "recent_daily_activity", days)


def report_top_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k users with the most live messages, with their full statistics."""
    return mart_report(user_statistics(spark, root), "top_users", k)


def report_busy_chats(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k chats with the most live messages, with their full statistics."""
    return mart_report(chat_statistics(spark, root), "busy_chats", k)


# Marketplace marts -----------------------------------------------------------


def marketplace_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One summary row over all listings, appended to the store's log of such rows."""
    target, as_of = Store(spark, store or run_dir(spark, "store")), datetime.now(timezone.utc).replace(tzinfo=None)
    row = mm.marketplace_statistics(_snap(spark, root).marketplace_items)
    path = target.append("marketplace_statistics", conform("marketplace_statistics", row), as_of)
    target.commit({"marketplace_statistics": path}, as_of)
    return target.read("marketplace_statistics").orderBy(F.desc("id")).limit(1).select(row.columns)


def category_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per category used by listings: counts by status and mean price (unknown ids keep a NULL name)."""
    s = _snap(spark, root)
    return _load(spark, "category_statistics", mm.category_statistics(s.marketplace_items, s.categories), store)


def seller_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per seller: listings by status, mean price, listed and sold value; inactive or unknown sellers are named ``User <id>``."""
    s = _snap(spark, root)
    return _load(spark, "seller_statistics", mm.seller_statistics(s.marketplace_items, s.users), store)


def chat_marketplace_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per chat with listings: listing counts in total, active and sold."""
    s = _snap(spark, root)
    return _load(spark, "chat_marketplace_stats", mm.chat_marketplace_stats(s.marketplace_items, s.chats), store)


def daily_marketplace_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per UTC date: listings created, listings sold and the mean price of that day's new listings."""
    return _load(spark, "daily_marketplace_stats", mm.daily_marketplace_stats(_snap(spark, root).marketplace_items), store)


def seller_category_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per category: how many seller profiles are linked to it."""
    s = _snap(spark, root)
    return _load(spark, "seller_category_stats", mm.seller_category_stats(s.sellers, s.categories), store)


def top_sellers(spark: SparkSession, root: str, k: int = 10, store: str | None = None) -> DataFrame:
    """The k sellers with the most sold listings and their revenue (the stored top_sellers mart)."""
    s = _snap(spark, root)
    return _load(spark, "top_sellers", mm.top_sellers(s.marketplace_items, s.users, k), store)


def top_sellers_by_listings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k sellers with the most listings of any status, reported as ``items_sold``."""
    s = _snap(spark, root)
    return mm.top_sellers_by_listings(s.marketplace_items, s.users, k)


def top_sellers_live(spark: SparkSession, root: str, chat_id: int | None = None, k: int = 10) -> DataFrame:
    """The k known users with the most sold listings, optionally within one chat."""
    t = Tables(spark, root)
    # Filters go below the removal of copies, so they reach the scan.
    sold = mm.listings_of(t.raw("marketplace_items"), chat_id).filter("status = 'sold'")
    return mm.top_sellers_live(distinct_records(sold, "marketplace_items"), t.users, chat_id, k)


def report_top_categories(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k categories with the most sold listings."""
    return mart_report(category_statistics(spark, root), "top_categories", k)


def report_top_listing_chats(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k chats with the most listings."""
    return mart_report(chat_marketplace_stats(spark, root), "top_listing_chats", k)


def report_recent_marketplace_days(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The latest ``days`` dates of daily marketplace statistics."""
    return mart_report(daily_marketplace_stats(spark, root), "recent_marketplace_days", days)


def report_top_sellers_by_sold(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k sellers with the most sold listings, with their full statistics."""
    return mart_report(seller_statistics(spark, root), "top_sellers_by_sold", k)


def report_top_sellers(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00", store: str | None = None) -> DataFrame:
    """The whole stored ``top_sellers`` mart, most sold listings first, after two loads.

    The first load ranks the listings made before ``cutoff``, the second all
    others. Sellers that only the first one ranks stay stored.
    """
    s, store = _snap(spark, root), store or run_dir(spark, "store")
    early = F.coalesce(F.col("created_at") < ntz(cutoff), F.lit(False))
    _load(spark, "top_sellers", mm.top_sellers(s.marketplace_items.filter(early), s.users), store)
    stored = _load(spark, "top_sellers", mm.top_sellers(s.marketplace_items.filter(~early), s.users), store)
    return mart_report(stored, "top_sellers")


def stored_mart_row_counts(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00", store: str | None = None) -> DataFrame:
    """Rows of each stored mart after two ETL runs into one store.

    The first run sees messages and listings before ``cutoff``, the second only
    the others, as after a purge; keys of the first run stay stored.
    """
    snapshot, store = _snap(spark, root), store or run_dir(spark, "store")
    sent, created = (F.coalesce(F.col(c) < ntz(cutoff), F.lit(False)) for c in ("sent_at", "created_at"))
    early = replace(snapshot, messages=snapshot.messages.filter(sent), marketplace_items=snapshot.marketplace_items.filter(created))
    late = replace(snapshot, messages=snapshot.messages.filter(~sent), marketplace_items=snapshot.marketplace_items.filter(~created))
    load_snapshot(early, store)
    return load_snapshot(late, store)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month: how many of its users still write messages in each later month."""
    t = Tables(spark, root)
    return msg.user_retention(t.users, t.raw("messages"))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day."""
    return trends.rolling_active_users(Tables(spark, root).live_messages)


def chat_conversations(spark: SparkSession, root: str, gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Every chat's conversations: who started each, who took part and when the first reply came."""
    return trends.chat_conversations(Tables(spark, root).live_messages, gap)


def chat_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words most typical of each chat compared with all other chats."""
    return trends.chat_keywords(Tables(spark, root).live_messages, k)


def report_seller_category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every category with linked sellers, most sellers first."""
    return mart_report(seller_category_stats(spark, root), "seller_category_ranking")


def seller_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per seller profile: linked category count beside the listing totals of its user."""
    t = Tables(spark, root)
    return mm.seller_overview(t.seller_profiles, t.seller_categories, t.items)


def chat_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per chat: message activity and listing activity side by side."""
    t = Tables(spark, root)
    return mm.chat_overview(t.chats, t.live_messages, t.items)


def marketplace_summary(
    spark: SparkSession, root: str, chat_id: int | None = None, seller_id: int | None = None
) -> DataFrame:
    """Listing counts (total, active, sold) under optional chat and seller filters; 0 is a real id."""
    matching = mm.listings_of(Tables(spark, root).raw("marketplace_items"), chat_id, seller_id)
    return mm.marketplace_summary(distinct_records(matching, "marketplace_items"))


# Control counts --------------------------------------------------------------


def platform_stats(spark: SparkSession, root: str) -> DataFrame:
    """Platform totals: users, active users, chats and live messages."""
    t = Tables(spark, root)
    return totals.platform_stats(t.users, t.chats, t.live_messages)


def dataset_census(spark: SparkSession, root: str) -> DataFrame:
    """Nine control counts over users, chats, messages and listings, for checking a load."""
    t = Tables(spark, root)
    return totals.dataset_census(t.users, t.chats, t.messages, t.items)


def table_totals(spark: SparkSession, root: str) -> DataFrame:
    """Unfiltered record counts of users, chats and messages."""
    t = Tables(spark, root)
    return totals.table_totals(t.users, t.chats, t.messages)


# Browse pages ----------------------------------------------------------------


def list_users(spark: SparkSession, root: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of active users, newest first."""
    return browse.list_users(Tables(spark, root).raw("users"), page, page_size)


def list_chats(
    spark: SparkSession, root: str, chat_type: str | None = None, page: int = 1, page_size: int = 50
) -> DataFrame:
    """One page of chats, optionally of one exact type, newest first."""
    return browse.list_chats(Tables(spark, root).raw("chats"), chat_type, page, page_size)


def list_messages(spark: SparkSession, root: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of live messages across all chats, newest first."""
    return browse.list_messages(Tables(spark, root).raw("messages"), page, page_size)


def list_chat_messages(
    spark: SparkSession, root: str, chat_id: int = 17, page: int = 1, page_size: int = 50
) -> DataFrame:
    """One page of the live messages of one existing chat, newest first."""
    t = Tables(spark, root)
    return browse.list_chat_messages(t.raw("messages"), t.raw("chats"), chat_id, page, page_size)


def search_listings(spark: SparkSession, root: str, page: int = 1, page_size: int = 50, **filters) -> DataFrame:
    """One page of listings matching the given filters (chat, seller, status, category, price range, text), newest first."""
    return browse.search_listings(Tables(spark, root).raw("marketplace_items"), page, page_size, **filters)


def listing_search_page_info(
    spark: SparkSession, root: str, page: int = 1, page_size: int = 50, include_total: bool = False, **filters
) -> DataFrame:
    """Paging metadata of a listing search: next and previous pages and, on request, totals."""
    items = Tables(spark, root).raw("marketplace_items")
    return browse.listing_search_page_info(items, page, page_size, include_total, **filters)


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every category by name (code-point order), with its position."""
    return browse.list_categories(Tables(spark, root).categories)


def list_sellers(
    spark: SparkSession, root: str, category_id: int | None = None, page: int = 1, page_size: int = 50
) -> DataFrame:
    """One page of seller profiles, optionally those linked to one category, newest first."""
    t = Tables(spark, root)
    return browse.list_sellers(t.raw("seller_profiles"), t.raw("seller_categories"), category_id, page, page_size)


def recent_chat_messages(spark: SparkSession, root: str, max_chats: int = 500) -> DataFrame:
    """Live messages of the ``max_chats`` most recently created chats."""
    t = Tables(spark, root)
    return browse.recent_chat_messages(t.raw("chats"), t.raw("messages"), max_chats)


def listing_candidates(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n live text messages in group chats."""
    t = Tables(spark, root)
    return browse.listing_candidates(t.raw("messages"), t.raw("chats"), n, seed)


# Nested reads and lookups ----------------------------------------------------


def chats_with_members(spark: SparkSession, root: str) -> DataFrame:
    """Each chat with its known member users nested."""
    t = Tables(spark, root)
    return nested.chats_with_members(t.chats, t.chat_members, t.users)


def messages_with_sender(spark: SparkSession, root: str) -> DataFrame:
    """Each message of a known sender with that user nested, deleted messages included."""
    t = Tables(spark, root)
    return nested.messages_with_sender(t.messages, t.users)


def listings_with_seller(spark: SparkSession, root: str) -> DataFrame:
    """Each listing with decoded image URLs and its seller nested."""
    t = Tables(spark, root)
    return nested.listings_with_seller(t.items, t.users)


def sellers_with_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each seller profile with its linked category ids and category records nested."""
    t = Tables(spark, root)
    return nested.sellers_with_categories(t.seller_profiles, t.seller_categories, t.categories)


# Ids looked up when no list is given: a few low ids, a hot user and an id that
# no table holds, so that both found and missing rows appear.
DEFAULT_LOOKUP_IDS = [1, 2, 3, 5, 17, 42, 999_999_999]


def lookup_users(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Many users looked up by id at once (inactive ones included), with a ``found`` flag."""
    t = Tables(spark, root)
    wanted = nested.id_frame(spark, DEFAULT_LOOKUP_IDS if ids is None else ids)
    users = t.raw("users")
    found = users.join(wanted, users.id == wanted.requested_id, "left_semi")
    return nested.lookup_users(distinct_records(found, "users"), wanted)


def lookup_sellers(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Many seller profiles looked up by id at once, with their category ids and a ``found`` flag."""
    t = Tables(spark, root)
    wanted = nested.id_frame(spark, DEFAULT_LOOKUP_IDS if ids is None else ids)
    return nested.lookup_sellers(t.seller_profiles, t.raw("seller_categories"), wanted)


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's image URLs decoded to a list and re-encoded as compact JSON."""
    from souk.functions.jsontext import decode_url_list, encode_url_list

    items = Tables(spark, root).items
    decoded = items.select("id", decode_url_list(F.col("image_urls")).alias("image_urls"))
    return decoded.withColumn("image_urls_json", encode_url_list(F.col("image_urls")))


# ETL -------------------------------------------------------------------------


def etl_run(
    spark: SparkSession, root: str, store: str | None = None, as_of: datetime | str | None = None
) -> DataFrame:
    """Full ETL into a reporting store; returns the stored row count of every mart."""
    from souk.plans.etl import run_etl

    return run_etl(spark, root, store, as_of)


def extract_snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stage the six ETL resources and return their row counts."""
    from souk.plans.snapshot import snapshot_counts, stage_snapshot
    from souk.plans.storage import run_dir

    staged = stage_snapshot(_snap(spark, root), path or run_dir(spark, "snapshot"), parallel=6)
    return snapshot_counts(staged)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per date: exact live messages, approximate distinct senders and chats."""
    return msg.approx_daily_active_users(_snap(spark, root).messages)


def approx_chat_unique_senders(spark: SparkSession, root: str) -> DataFrame:
    """Per chat: exact live messages and approximate distinct senders."""
    return msg.approx_chat_unique_senders(_snap(spark, root).messages)


# Data quality ----------------------------------------------------------------


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from souk.schemas import ENTITY_KEYS

    t = Tables(spark, root)
    return {name: t.raw(name) for name in ENTITY_KEYS if name not in ("envelopes", "api_requests")}


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every declared key, uniqueness, NOT NULL and reference constraint."""
    from souk.operators.integrity import check_integrity as check

    return check(_raw_tables(spark, root))


# Users removed when no list is given: the busiest seller and a few low ids.
DEFAULT_DELETED_USERS = [1, 2, 3, 5]


def cascade_delete_users(spark: SparkSession, root: str, ids=None, out: str | None = None) -> DataFrame:
    """Delete users with the declared cascade rules; write the tables after; return per-table counts."""
    from souk.operators.integrity import cascade_delete_users as cascade
    from souk.plans.storage import run_dir

    wanted = nested.id_frame(spark, DEFAULT_DELETED_USERS if ids is None else ids)
    counts, after = cascade(_raw_tables(spark, root), wanted)
    folder = out or run_dir(spark, "cascade")
    for name, df in after.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return counts


# Chats removed when no list is given: the large public group and a few low ids.
DEFAULT_DELETED_CHATS = [1, 2, 17]


def cascade_delete_chats(spark: SparkSession, root: str, ids=None, out: str | None = None) -> DataFrame:
    """Delete chats with the declared cascade rules (members, messages, listings);
    write the tables after; return per-table counts."""
    from souk.operators.integrity import cascade_delete
    from souk.plans.storage import run_dir

    wanted = nested.id_frame(spark, DEFAULT_DELETED_CHATS if ids is None else ids)
    counts, after = cascade_delete(
        _raw_tables(spark, root), "chats", wanted, ["chats", "chat_members", "messages", "marketplace_items"]
    )
    folder = out or run_dir(spark, "cascade")
    for name, df in after.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return counts


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up fields cleaned to the account table's limits."""
    from souk.operators.cleaning import clean_signups

    return clean_signups(Tables(spark, root).requests)


def dedupe_handles(spark: SparkSession, root: str) -> DataFrame:
    """Unique usernames (and derived emails) for a batch of cleaned sign-ups."""
    from souk.operators.cleaning import clean_signups, dedupe_handles as assign

    return assign(clean_signups(Tables(spark, root).requests))


def mart_reload_two_runs(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00", store: str | None = None) -> DataFrame:
    """Two upserts of user_statistics into one store: data before ``cutoff``, then all data.

    Keys of the first load that the second lacks stay (no delete);
    ``first_loaded`` tells which load inserted each key.
    """
    from souk.plans.storage import Store, ntz, run_dir

    t = Tables(spark, root)
    limit = ntz(cutoff)
    early_users = t.active_users.filter(F.col("created_at") < limit)
    early_messages = t.live_messages.filter(F.col("sent_at") < limit)
    target = Store(spark, store or run_dir(spark, "reload"))
    first_at, second_at = "1970-01-01 00:00:01", "1970-01-01 00:00:02"
    first = msg.user_statistics(early_users, early_messages)
    target.commit({"user_statistics": target.upsert("user_statistics", first, ["user_id"], first_at)}, first_at)
    second = msg.user_statistics(t.active_users, t.live_messages)
    reload = Store(spark, target.root)
    reload.commit({"user_statistics": reload.upsert("user_statistics", second, ["user_id"], second_at)}, second_at)
    stored = reload.read("user_statistics")
    return stored.select(
        *[c for c in stored.columns if c != "updated_at"],
        F.when(F.col("updated_at") == ntz(first_at), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("first_loaded"),
    )


# Insights --------------------------------------------------------------------


def top_users(spark: SparkSession, root: str, k: int = 20, store: str | None = None) -> DataFrame:
    """The k users with the most live messages, written over the insight table ``spark_top_users``."""
    from souk.plans.insights import top_users as rank

    store = store or run_dir(spark, "store")
    return _load(spark, "spark_top_users", rank(user_statistics(spark, root, store), k), store, overwrite=True)


def read_mart_database(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the marts with the ETL, publish the insight tables from the stored marts, and
    return the row count of every mart and insight table as read back from the store."""
    from souk.plans.etl import _now, run_etl
    from souk.plans.insights import publish_insights
    from souk.plans.storage import run_dir
    from souk.schemas import MART_ORDER
    from souk.sources.marts import read_store_mart

    store = store or run_dir(spark, "reporting")
    run_etl(spark, root, store)
    insights = publish_insights(spark, store, _now().isoformat(sep=" "))
    parts = [
        read_store_mart(spark, store, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in MART_ORDER + sorted(insights)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_insights(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the ETL into a store, overwrite the insight tables, and return the busy-chats insight."""
    from souk.plans.etl import _now, run_etl
    from souk.plans.insights import publish_insights as publish
    from souk.plans.storage import run_dir
    from souk.sources.marts import read_store_mart

    store = store or run_dir(spark, "reporting")
    run_etl(spark, root, store)
    publish(spark, store, _now().isoformat(sep=" "))
    return read_store_mart(spark, store, "spark_busy_chats")


def pipeline_gates(spark: SparkSession, root: str) -> DataFrame:
    """The ETL's gates evaluated on the current tables, one (gate, passed) row each."""
    from souk.plans.etl import build_marts, pipeline_gates as gates

    s = _snap(spark, root)
    return gates(s, build_marts(s))


def mart_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each of the thirteen marts has on the current tables."""
    from souk.plans.etl import build_marts, mart_row_counts as counts

    return counts(build_marts(_snap(spark, root)))
