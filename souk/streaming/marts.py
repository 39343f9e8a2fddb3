"""Running marts over record-log files as they arrive.

The log lands as files in a folder (rows of the envelope table as Parquet,
or raw NDJSON lines). Every running mart is built from one to three
Structured Streaming queries over the same records:

1. Lines are parsed and typed without state; records are then deduplicated
   by id with ``dropDuplicates`` (the seen ids live in the state store,
   partitioned by id), so a record counts once however late or often it
   arrives.
2. Each query is a streaming aggregation in update mode. Counts, sums, least
   and greatest values are kept per key by Spark; an exact distinct count is
   a second ``dropDuplicates`` on (key, value) pairs followed by a count, so
   a key with many distinct values (a very large chat) keeps only a number
   in its state, never a set.
3. ``foreachBatch`` upserts the updated keys of each micro-batch into the
   query's part table of the reporting store. Replaying a micro-batch after
   a restart writes the same rows again, so it is idempotent.

The running mart is assembled from its part tables and the dimension tables
(users, chats). There is no watermark: late records count like any other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.money import mean_from_cents, sum_cents, total_from_cents
from souk.operators.message_marts import chat_label
from souk.operators.market_marts import seller_name
from souk.plans.etl import conform
from souk.plans.storage import Store, upsert
from souk.schemas import ENTITY_DDL
from souk.sources import envelopes as env


def _live(records: DataFrame) -> DataFrame:
    return records.filter(F.col("is_deleted") == F.lit(False))


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


@dataclass
class Part:
    """One streaming aggregation of a running mart and its stored table."""

    name: str
    keys: list[str]
    # Streaming records and dimension tables -> streaming aggregate.
    plan: Callable[[DataFrame, dict], DataFrame]


def _pairs(records: DataFrame, key: str, value: str, alias: str, key_expr: Column | None = None) -> DataFrame:
    """Exact distinct ``value`` count per key: deduplicate pairs, then count."""
    keyed = records.select((key_expr if key_expr is not None else F.col(key)).alias(key), F.col(value))
    return keyed.filter(F.col(value).isNotNull()).dropDuplicates([key, value]).groupBy(key).agg(
        F.count(F.lit(1)).alias(alias)
    )


def _user_parts() -> list[Part]:
    return [
        Part(
            "activity",
            ["user_id"],
            lambda r, d: _live(r)
            .groupBy(F.col("sender_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("total_messages_sent"), F.max("sent_at").alias("last_message_date")),
        ),
        Part("chats", ["user_id"], lambda r, d: _pairs(_live(r), "user_id", "chat_id", "chats_participated", F.col("sender_id"))),
    ]


def _chat_parts() -> list[Part]:
    return [
        Part(
            "activity",
            ["chat_id"],
            lambda r, d: _live(r)
            .groupBy("chat_id")
            .agg(
                F.count(F.lit(1)).alias("total_messages"),
                F.min("sent_at").alias("first_message_date"),
                F.max("sent_at").alias("last_message_date"),
            ),
        ),
        Part("senders", ["chat_id"], lambda r, d: _pairs(_live(r), "chat_id", "sender_id", "unique_senders")),
    ]


def _daily_typed(records: DataFrame, dims: dict) -> DataFrame:
    live = _live(records).filter(F.col("sent_at").isNotNull())
    types = dims["chats"].select(F.col("id").alias("_typed_chat"), F.col("chat_type").alias("_chat_type"))
    return live.join(types, live.chat_id == types._typed_chat, "left").withColumn("date", F.to_date("sent_at"))


def _private() -> Column:
    return F.col("_typed_chat").isNull() | (F.col("_chat_type") == F.lit("private"))


def _daily_parts() -> list[Part]:
    return [
        Part(
            "traffic",
            ["date"],
            lambda r, d: _daily_typed(r, d)
            .groupBy("date")
            .agg(
                F.count(F.lit(1)).alias("total_messages"),
                F.count_if(_private()).alias("private_messages"),
                F.count_if(~_private()).alias("group_messages"),
            ),
        ),
        Part("users", ["date"], lambda r, d: _pairs(_daily_typed(r, d), "date", "sender_id", "unique_users")),
        Part("chats", ["date"], lambda r, d: _pairs(_daily_typed(r, d), "date", "chat_id", "unique_chats")),
    ]


def _listing_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(_is("active")).alias("active_items"),
        F.count_if(_is("sold")).alias("sold_items"),
        F.count_if(_is("cancelled")).alias("cancelled_items"),
        sum_cents(F.col("price")).alias("price_cents"),
        F.count("price").alias("priced"),
        sum_cents(F.when(_is("sold"), F.col("price"))).alias("sold_cents"),
    )


def _listing_events(records: DataFrame) -> DataFrame:
    return records.select(
        F.inline(
            F.array(
                F.struct(F.to_date("created_at").alias("date"), F.lit(1).alias("listed"), F.lit(0).alias("sold"), F.col("price").alias("new_price")),
                F.struct(
                    F.to_date("sold_at").alias("date"),
                    F.lit(0).alias("listed"),
                    F.lit(1).alias("sold"),
                    F.lit(None).cast("decimal(10,2)").alias("new_price"),
                ),
            )
        )
    ).filter(F.col("date").isNotNull())


PARTS: dict[str, tuple[str, list[Part]]] = {
    "user_statistics": ("messages", _user_parts()),
    "chat_statistics": ("messages", _chat_parts()),
    "daily_message_stats": ("messages", _daily_parts()),
    "message_type_summary": (
        "messages",
        [
            Part(
                "types",
                ["message_type"],
                lambda r, d: _live(r)
                .groupBy(F.coalesce("message_type", F.lit("text")).alias("message_type"))
                .agg(F.count(F.lit(1)).alias("total_count")),
            )
        ],
    ),
    "marketplace_statistics": ("marketplace_items", [Part("totals", [], lambda r, d: _listing_totals(r))]),
    "seller_statistics": (
        "marketplace_items",
        [Part("sellers", ["seller_id"], lambda r, d: _listing_totals(r.filter(F.col("seller_id").isNotNull()).groupBy("seller_id")))],
    ),
    "daily_marketplace_stats": (
        "marketplace_items",
        [
            Part(
                "days",
                ["date"],
                lambda r, d: _listing_events(r)
                .groupBy("date")
                .agg(
                    F.sum("listed").cast("bigint").alias("items_listed"),
                    F.sum("sold").cast("bigint").alias("items_sold"),
                    sum_cents(F.col("new_price")).alias("price_cents"),
                    F.count("new_price").alias("priced"),
                ),
            )
        ],
    ),
}

SPECS = PARTS


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _finish_user_statistics(parts: dict, dims: dict) -> DataFrame:
    base = dims["users"].select(F.col("id").alias("user_id"), "username", "is_active", "created_at")
    joined = base.join(parts["activity"], "user_id", "left").join(parts["chats"], "user_id", "left")
    return joined.select(
        "user_id", "username", _zero("total_messages_sent"), _zero("chats_participated"), "last_message_date", "is_active", "created_at"
    )


def _finish_chat_statistics(parts: dict, dims: dict) -> DataFrame:
    base = dims["chats"].select(F.col("id").alias("chat_id"), "name", "chat_type", "created_at")
    joined = base.join(parts["activity"], "chat_id", "left").join(parts["senders"], "chat_id", "left")
    return joined.select(
        "chat_id",
        chat_label(F.col("name")).alias("chat_name"),
        "chat_type",
        _zero("total_messages"),
        _zero("unique_senders"),
        "first_message_date",
        "last_message_date",
        "created_at",
    )


def _finish_daily(parts: dict, dims: dict) -> DataFrame:
    joined = parts["traffic"].join(parts["users"], "date", "left").join(parts["chats"], "date", "left")
    return joined.select(
        "date", _zero("total_messages"), _zero("unique_users"), _zero("unique_chats"), _zero("private_messages"), _zero("group_messages")
    )


def _finish_totals(parts: dict, dims: dict) -> DataFrame:
    spark = dims["_spark"]
    one = spark.range(1).select(F.lit(1).alias("_one"))
    totals = parts["totals"].withColumn("_one", F.lit(1))
    row = one.join(totals, "_one", "left")
    return row.select(
        _zero("total_items"),
        _zero("active_items"),
        _zero("sold_items"),
        _zero("cancelled_items"),
        total_from_cents("sold_cents").alias("total_revenue"),
        mean_from_cents("price_cents", "priced").alias("average_price"),
    )


def _finish_sellers(parts: dict, dims: dict) -> DataFrame:
    names = dims["users"].select(F.col("id").alias("_uid"), F.col("username").alias("_uname"))
    sellers = parts["sellers"]
    joined = sellers.join(names, sellers.seller_id == names._uid, "left")
    return joined.select(
        "seller_id",
        seller_name(F.col("_uname"), F.col("seller_id")).alias("username"),
        F.col("total_items").alias("total_items_listed"),
        "active_items",
        "sold_items",
        mean_from_cents("price_cents", "priced").alias("avg_listing_price"),
        total_from_cents("price_cents").alias("total_listed_value"),
        total_from_cents("sold_cents").alias("total_sold_value"),
    )


def _finish_daily_market(parts: dict, dims: dict) -> DataFrame:
    return parts["days"].select(
        "date", "items_listed", "items_sold", mean_from_cents("price_cents", "priced").alias("avg_listing_price")
    )


FINISH = {
    "user_statistics": _finish_user_statistics,
    "chat_statistics": _finish_chat_statistics,
    "daily_message_stats": _finish_daily,
    "message_type_summary": lambda parts, dims: parts["types"],
    "marketplace_statistics": _finish_totals,
    "seller_statistics": _finish_sellers,
    "daily_marketplace_stats": _finish_daily_market,
}


def read_log_stream(spark: SparkSession, folder: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream of log lines (``envelope_id``, ``line``) from files landing in ``folder``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.schema(ENTITY_DDL["envelopes"]).parquet(folder).select("envelope_id", "line")
    lines = reader.text(folder)
    return lines.select(F.lit(None).cast("bigint").alias("envelope_id"), F.col("value").alias("line"))


def record_stream(spark: SparkSession, folder: str, tag: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Typed records of one tag, each id once across all micro-batches."""
    parsed = env.parse_envelopes(read_log_stream(spark, folder, fmt, files_per_batch))
    # Only a repeated id marks a copy; records without one are told apart by a key of their own.
    own = F.coalesce(F.concat(F.lit("line "), F.col("envelope_id").cast("string")), F.uuid())
    keyed = env.decode_records(parsed, tag).withColumn("_copy_of", F.coalesce(F.col("id").cast("string"), own))
    return keyed.dropDuplicates(["_copy_of"]).drop("_copy_of", "envelope_id")


def _now() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def part_root(store_root: str, name: str, part: Part) -> str:
    """Each part query has its own store (and manifest), so parts commit independently."""
    return f"{store_root.rstrip('/')}/{name}__{part.name}"


class PartWriter:
    """``foreachBatch`` of one part: upsert the updated keys into the part table."""

    def __init__(self, store_root: str, table: str, keys: list[str]):
        self.store_root = store_root
        self.table = table
        self.keys = keys

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        store = Store(spark, self.store_root, run_id=f"{self.table}-batch-{batch_id:012d}")
        if store.committed(store.run_id):
            # A replay of a batch whose result is already published.
            return
        if self.keys:
            rows = upsert(store.read(self.table), updated, self.keys, _now())
        else:
            rows = updated.withColumn("updated_at", F.lit(_now()).cast("timestamp_ntz"))
        store.commit({self.table: store.stage(self.table, rows)}, _now())


def run_mart_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    store_root: str,
    checkpoint: str,
    dims: dict[str, DataFrame],
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``folder`` (``availableNow``) and stop; progress stays in ``checkpoint``.

    The mart's part queries are independent and run side by side.
    """
    tag, parts = PARTS[name]

    def run(part: Part) -> None:
        records = record_stream(spark, folder, tag, fmt, files_per_batch)
        query = (
            part.plan(records, dims)
            .writeStream.outputMode("update")
            .foreachBatch(PartWriter(part_root(store_root, name, part), f"{name}__{part.name}", part.keys))
            .option("checkpointLocation", f"{checkpoint}/{part.name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        list(pool.map(run, parts))


def mart_result(spark: SparkSession, name: str, store_root: str, dims: dict[str, DataFrame]) -> DataFrame:
    """The running mart as it stands, assembled from its parts and the dimension tables."""
    tag, parts = PARTS[name]
    tables = {}
    for part in parts:
        stored = Store(spark, part_root(store_root, name, part)).read(f"{name}__{part.name}")
        if stored is None:
            records = spark.createDataFrame([], _record_schema(tag))
            stored = part.plan(records, dims)
        else:
            stored = stored.drop("updated_at")
        tables[part.name] = stored
    return conform(name, FINISH[name](tables, {**dims, "_spark": spark}))


def _record_schema(tag: str) -> str:
    ddl = env.RECORD_DDL[tag]
    out = []
    for field in ddl.split(", "):
        col, kind = field.split(" ", 1)
        if col in env.TIME_FIELDS:
            kind = "timestamp_ntz"
        elif col in env.MONEY_FIELDS:
            kind = "decimal(10,2)"
        elif col == "image_urls":
            kind = "array<string>"
        out.append(f"{col} {kind}")
    return ", ".join(out)
