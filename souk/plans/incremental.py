"""Refresh of the stored marts from what changed since the last run.

The store keeps the snapshot of each refresh beside the marts. The next one
compares it with the present snapshot, finds the keys of every mart that a
changed row touches, computes only their rows again and stores those that
differ. All marts, the snapshot and the run's record become visible in one
commit.

A whole load follows where there is nothing to compare with: in an empty
store, and after an ETL run that kept no snapshot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators import market_marts as mm
from souk.operators import message_marts as msg
from souk.plans.etl import PARALLEL_WRITES, GateFailed, _now, build_marts, conform, filled_sizes, run_record
from souk.plans.figures import changed_figures
from souk.plans.snapshot import RESOURCES, Snapshot, stage_snapshot
from souk.plans.storage import Store, run_dir
from souk.schemas import MART_KEYS, MART_ORDER


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two states holds, from either; each state has no repeated rows."""
    both = old.withColumn("_state", F.lit(1)).unionByName(new.withColumn("_state", F.lit(2)))
    return both.groupBy(*new.columns).agg(F.sum("_state").alias("_state")).filter("_state <> 3").drop("_state")


def _keys(*values: tuple[DataFrame, str | Column]) -> DataFrame:
    """The distinct values of some columns of different tables, NULL left out."""
    parts = [df.select((F.col(c) if isinstance(c, str) else c).alias("_key")) for df, c in values]
    return reduce(DataFrame.union, parts).filter("_key is not null").distinct()


def _of(df: DataFrame, column: str | Column, keys: DataFrame) -> DataFrame:
    """The rows whose column holds one of the keys."""
    value = F.col(column) if isinstance(column, str) else column
    return df.join(keys, value == F.col("_key"), "left_semi")


def touched_marts(now: Snapshot, changed: Snapshot) -> dict[str, DataFrame]:
    """All marts, restricted to the rows that a changed record can alter.

    Messages and listings are filtered by the touched keys before they are
    aggregated. The summary and the ranking depend on every listing; listing
    days and category links are aggregated whole, which leaves one row a day or
    category, and filtered then.
    """
    messages, items = now.messages, now.marketplace_items
    day, hour, weekday = F.to_date("sent_at"), F.hour("sent_at"), F.weekday("sent_at")
    kind = F.coalesce("message_type", F.lit("text"))
    users = _keys((changed.messages, "sender_id"), (changed.users, "id"))
    chats = _keys((changed.messages, "chat_id"), (changed.chats, "id"))
    # A chat that changes its type moves its messages between private and group traffic.
    days = _keys((changed.messages, day), (_of(messages, "chat_id", _keys((changed.chats, "id"))), day))
    weekdays = _keys((changed.messages, weekday))
    sellers = _keys((changed.marketplace_items, "seller_id"), (changed.users, "id"))
    categories = _keys((changed.marketplace_items, "category_id"), (changed.categories, "id"))
    market_chats = _keys((changed.marketplace_items, "chat_id"), (changed.chats, "id"))
    market_days = _keys((changed.marketplace_items, F.to_date("created_at")), (changed.marketplace_items, F.to_date("sold_at")))
    linked = _keys((changed.sellers, F.explode("category_ids")), (changed.categories, "id"))
    return {
        "user_statistics": msg.user_statistics(_of(now.users, "id", users), _of(messages, "sender_id", users)),
        "chat_statistics": msg.chat_statistics(_of(now.chats, "id", chats), _of(messages, "chat_id", chats)),
        "daily_message_stats": msg.daily_message_stats(_of(messages, day, days), now.chats),
        "message_type_summary": msg.message_type_summary(_of(messages, kind, _keys((changed.messages, kind)))),
        "hourly_message_stats": msg.hourly_message_stats(_of(messages, hour, _keys((changed.messages, hour)))),
        "weekday_message_stats": _of(msg.weekday_message_stats(_of(messages, weekday, weekdays)), "weekday", weekdays),
        "marketplace_statistics": mm.marketplace_statistics(items),
        "top_sellers": mm.top_sellers(items, now.users),
        "category_statistics": mm.category_statistics(_of(items, "category_id", categories), now.categories),
        "seller_statistics": mm.seller_statistics(_of(items, "seller_id", sellers), now.users),
        "chat_marketplace_stats": mm.chat_marketplace_stats(_of(items, "chat_id", market_chats), now.chats),
        "daily_marketplace_stats": _of(mm.daily_marketplace_stats(items), "date", market_days),
        "seller_category_stats": _of(mm.seller_category_stats(now.sellers, now.categories), "category_id", linked),
    }


def refresh_marts(snapshot: Snapshot, store_root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Bring the stored marts to a snapshot and return every figure that changed.

    The stored marts end as a whole upsert of the same snapshot would leave
    them: nothing is deleted, and ``updated_at`` keeps its first value. On an
    unchanged snapshot only the summary and the run's record gain a row. A
    snapshot without any row, or a first load without users, raises ``GateFailed``.
    """
    spark, started = snapshot.users.sparkSession, _now()
    as_of = as_of or started
    store = Store(spark, store_root)
    store.compact(MART_ORDER, as_of)
    now = stage_snapshot(snapshot, f"{store.root}/snapshot/{store.run_id}", PARALLEL_WRITES)
    sizes = filled_sizes(now)
    known = store.last_commit("snapshot_users")
    if known is not None and known == store.last_commit("etl_runs"):
        changed = Snapshot(**{r: changed_rows(store.read(f"snapshot_{r}"), df) for r, df in now.resources().items()})
        marts = touched_marts(now, stage_snapshot(changed, run_dir(spark, "changes"), PARALLEL_WRITES))
    else:
        marts = build_marts(now)

    def load(name: str) -> str:
        mart, keys = conform(name, marts[name]), MART_KEYS[name]
        return store.append(name, mart, as_of) if keys is None else store.merge(name, mart, keys, as_of)

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        staged = dict(zip(MART_ORDER, pool.map(load, MART_ORDER), strict=True))
    if store.read("user_statistics") is None and spark.read.parquet(staged["user_statistics"]).isEmpty():
        raise GateFailed("empty user_statistics")
    runs = store.append("etl_runs", run_record(spark, started, _now(), sizes))
    snapshots = {f"snapshot_{r}": f"{store.root}/snapshot/{store.run_id}/{r}" for r in RESOURCES}
    store.commit({**staged, **snapshots, "etl_runs": runs}, as_of)
    return reduce(DataFrame.unionByName, [changed_figures(name, _loaded(spark.read.parquet(path), name)) for name, path in staged.items()])


def _loaded(rows: DataFrame, name: str) -> DataFrame:
    """A run's staged rows of a mart with the rows they replaced as ``previous``."""
    if MART_KEYS[name] is None:
        row = F.struct(*rows.columns)
        last = rows.orderBy(F.desc("id")).limit(2).agg(F.max_by(row, "id").alias("_row"), F.min_by(row, "id").alias("previous"))
        only = F.col("_row.id") == F.col("previous.id")
        return last.select("_row.*", F.when(~only, F.col("previous")).alias("previous"))
    if "previous" in rows.columns:
        return rows
    return rows.withColumn("previous", F.lit(None).cast(rows.schema))
