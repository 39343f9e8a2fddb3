"""The ETL job: snapshot the operational tables, build all thirteen marts, load
them into the reporting store by upsert and log the run.

Stages and their boundaries:

1. Snapshot: filters and per-id deduplication, written once as Parquet.
2. Marts: thirteen lazy plans over the staged snapshot.
3. Gates: the run fails on an empty snapshot, an empty ``user_statistics``
   or a missing mart, before anything becomes visible.
4. Load: each mart is upserted (``marketplace_statistics`` appended) into a
   staged version; one manifest append publishes all of them together.
5. Audit: one ``etl_runs`` row.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import market_marts as mm
from souk.operators import message_marts as msg
from souk.plans.snapshot import MART_COLUMNS, Snapshot, stage_snapshot, take_snapshot
from souk.plans.storage import Store, ntz, run_dir
from souk.schemas import MART_DDL, MART_KEYS, MART_ORDER
from souk.sources.tables import Tables


# Mart and snapshot writes submitted to the scheduler at once.
PARALLEL_WRITES = 6


class GateFailed(RuntimeError):
    """A pipeline gate refused the run; nothing was published."""


def build_marts(s: Snapshot) -> dict[str, DataFrame]:
    """All thirteen marts as lazy plans over one snapshot."""
    return {
        "user_statistics": msg.user_statistics(s.users, s.messages),
        "chat_statistics": msg.chat_statistics(s.chats, s.messages),
        "daily_message_stats": msg.daily_message_stats(s.messages, s.chats),
        "message_type_summary": msg.message_type_summary(s.messages),
        "hourly_message_stats": msg.hourly_message_stats(s.messages),
        "weekday_message_stats": msg.weekday_message_stats(s.messages),
        "marketplace_statistics": mm.marketplace_statistics(s.marketplace_items),
        "top_sellers": mm.top_sellers(s.marketplace_items, s.users),
        "category_statistics": mm.category_statistics(s.marketplace_items, s.categories),
        "seller_statistics": mm.seller_statistics(s.marketplace_items, s.users),
        "chat_marketplace_stats": mm.chat_marketplace_stats(s.marketplace_items, s.chats),
        "daily_marketplace_stats": mm.daily_marketplace_stats(s.marketplace_items),
        "seller_category_stats": mm.seller_category_stats(s.sellers, s.categories),
    }


def conform(name: str, df: DataFrame) -> DataFrame:
    """The mart's declared columns and types, in declared order."""
    spec = df.sparkSession.createDataFrame([], MART_DDL[name]).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.fields])


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def load_marts(store: Store, marts: dict[str, DataFrame], as_of: datetime | str, mode: str = "upsert") -> dict[str, str]:
    """Stage every mart: upsert by key (or replace the stored rows), append for the snapshot log.

    ``upsert`` never deletes, so a ranking mart keeps keys from earlier runs;
    ``replace`` stores exactly this run's rows.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError("mode must be upsert or replace")
    missing = [m for m in MART_ORDER if m not in marts]
    if missing:
        raise GateFailed(f"missing marts: {missing}")

    def load(name: str) -> str:
        df = conform(name, marts[name])
        keys = MART_KEYS[name]
        if keys is None:
            return store.append(name, df, as_of)
        if mode == "replace":
            return store.stage(name, df.withColumn("updated_at", ntz(as_of)))
        return store.upsert(name, df, keys, as_of)

    store.refresh()
    # The thirteen writes are independent Spark jobs; submitting them together
    # lets the scheduler fill the cluster instead of running them one by one.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        paths = list(pool.map(load, MART_ORDER))
    return dict(zip(MART_ORDER, paths))


def stored_counts(store: Store, tables: list[str]) -> DataFrame:
    """Rows per stored table, as (table_name, row_count)."""
    store = Store(store.spark, store.root)
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_etl(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    as_of: datetime | str | None = None,
    mode: str = "upsert",
) -> DataFrame:
    """Run the whole ETL over the tables under ``root`` into the store at ``store_root``."""
    return load_snapshot(take_snapshot(Tables(spark, root), MART_COLUMNS), store_root or run_dir(spark, "store"), as_of, mode)


def filled_sizes(snapshot: Snapshot) -> dict[str, int]:
    """Rows of each staged resource; a snapshot without any row fails the run."""
    sizes = {name: df.count() for name, df in snapshot.resources().items()}
    if sum(sizes.values()) == 0:
        raise GateFailed("empty snapshot")
    return sizes


def run_record(spark: SparkSession, started: datetime, finished: datetime, sizes: dict[str, int]) -> DataFrame:
    """The ``etl_runs`` row of a successful run, without its id."""
    return spark.range(1).select(
        ntz(started).alias("started_at"),
        ntz(finished).alias("finished_at"),
        F.lit("success").alias("status"),
        F.lit(f"snapshot rows: {sizes}").alias("notes"),
    )


def load_snapshot(
    snapshot: Snapshot,
    store_root: str,
    as_of: datetime | str | None = None,
    mode: str = "upsert",
    hand_over: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = lambda marts: marts,
) -> DataFrame:
    """Build all marts from a snapshot, load them in one commit and return the stored row counts.

    ``hand_over`` takes the built marts and returns those to load, if they go through other files first.
    """
    spark, started = snapshot.users.sparkSession, _now()
    as_of = as_of or started
    store = Store(spark, store_root)
    snapshot = stage_snapshot(snapshot, f"{run_dir(spark, 'snapshot')}", PARALLEL_WRITES)
    sizes = filled_sizes(snapshot)
    marts = hand_over(build_marts(snapshot))
    staged = load_marts(store, marts, as_of, mode)
    if spark.read.parquet(staged["user_statistics"]).limit(1).count() == 0:
        raise GateFailed("empty user_statistics")
    store.commit(staged, as_of)
    finished = _now()
    store.commit({"etl_runs": store.append("etl_runs", run_record(spark, started, finished, sizes))}, finished)
    return stored_counts(store, MART_ORDER)


def pipeline_gates(snapshot: Snapshot, marts: dict[str, DataFrame]) -> DataFrame:
    """One (gate, passed) row per check that must hold before a load is published."""
    spark = snapshot.users.sparkSession
    sizes = [df.agg(F.count(F.lit(1))).scalar() for df in snapshot.resources().values()]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    user_rows = marts["user_statistics"].limit(1).agg(F.count(F.lit(1))).scalar()
    present = all(m in marts for m in MART_ORDER)
    return spark.range(1).select(
        F.inline(
            F.array(
                F.struct(F.lit("snapshot_not_empty").alias("gate"), (total > 0).alias("passed")),
                F.struct(F.lit("user_statistics_not_empty").alias("gate"), (user_rows > 0).alias("passed")),
                F.struct(F.lit("all_marts_present").alias("gate"), F.lit(present).alias("passed")),
            )
        )
    )


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per mart, as a union of counts."""
    parts = [
        marts[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in MART_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts_sql() -> str:
    from souk.operators import market_marts as mm
    from souk.operators import message_marts as msg

    marts = {
        "user_statistics": msg.USER_STATISTICS_SQL,
        "chat_statistics": msg.CHAT_STATISTICS_SQL,
        "daily_message_stats": msg.DAILY_MESSAGE_STATS_SQL,
        "message_type_summary": msg.MESSAGE_TYPE_SUMMARY_SQL,
        "hourly_message_stats": msg.HOURLY_MESSAGE_STATS_SQL,
        "weekday_message_stats": msg.WEEKDAY_MESSAGE_STATS_SQL,
        "marketplace_statistics": mm.MARKETPLACE_STATISTICS_SQL,
        "top_sellers": mm.TOP_SELLERS_SQL,
        "category_statistics": mm.CATEGORY_STATISTICS_SQL,
        "seller_statistics": mm.SELLER_STATISTICS_SQL,
        "chat_marketplace_stats": mm.CHAT_MARKETPLACE_STATS_SQL,
        "daily_marketplace_stats": mm.DAILY_MARKETPLACE_STATS_SQL,
        "seller_category_stats": mm.SELLER_CATEGORY_STATS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in marts.items()
    )


# DuckDB statement stating the row count of every mart over the raw tables; a
# first load into an empty store holds exactly these.
MART_ROW_COUNTS_SQL = _counts_sql()
