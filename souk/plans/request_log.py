"""The whole log of write requests, applied to all tables in the order it came.

Requests of one kind depend on each other and on earlier kinds only: chats name
users; messages name chats; listings name messages; deletions of categories ask
for listings; seller profiles name users and categories. So each kind is
settled as a whole, and every row keeps the request that created it, by which a
later check tells what existed at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import requests as rq
from souk.operators import writes as wr
from souk.operators.category_log import apply_category_log
from souk.operators.writes import SINCE
from souk.plans.storage import run_dir
from souk.sources.tables import Tables, distinct_records, table_path


def grown(stored: DataFrame, result: wr.WriteResult, name: str, id_column: str) -> DataFrame:
    """A table with the rows that ``result`` appends, each with the request that created it."""
    born = result.outcome.filter("accepted").select(F.col(id_column).alias("id"), F.col("request_id").alias(SINCE))
    return stored.withColumn(SINCE, F.lit(None).cast("bigint")).unionByName(result.tables[name].join(born, "id"))


def apply_request_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every request of the log; returns ``request_id``, ``accepted`` and ``record_id``, the row it created, changed or deleted.

    Below the run folder, ``tables`` holds the eight tables as the log leaves
    them, in the layout that all jobs read, and ``rejected`` the refused requests
    with their reason. A request of an unknown kind is refused.
    """
    folder, t = out or run_dir(spark, "request-log"), Tables(spark, root)
    requests, outcomes = t.requests, []

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def settle(kind: str, result: wr.WriteResult, id_column: str) -> wr.WriteResult:
        """Write a kind's outcome and tables once; later kinds read them."""
        tables = {name: write(f"steps/{kind}/{name}", df) for name, df in result.tables.items()}
        settled = wr.WriteResult(write(f"steps/{kind}/outcome", result.outcome), tables)
        record = F.when(F.col("accepted"), F.col(id_column)).cast("bigint").alias("record_id")
        outcomes.append(settled.outcome.select("request_id", "accepted", record, "reason"))
        return settled

    final = {}
    signups = settle("users", wr.apply_user_signups(t.users, requests), "user_id")
    users = grown(t.users, signups, "users", "user_id")
    made_chats = settle("chats", wr.apply_chat_creations(t.chats, users, requests), "chat_id")
    chats = grown(t.chats, made_chats, "chats", "chat_id")
    posts = settle("messages", wr.apply_message_posts(t.raw("messages"), chats, users, requests), "message_id")

    wanted = rq.of_kind(requests, "marketplace_items", "convert").select(rq.field("message_id").alias("id"))
    asked_for = distinct_records(t.raw("messages").join(wanted, "id", "left_semi"), "messages")
    converted = settle("conversions", wr.apply_listing_conversions(t.items, grown(asked_for, posts, "messages", "message_id"), chats, requests), "item_id")
    items = grown(t.items, converted, "marketplace_items", "item_id")
    patched = settle("listings", wr.apply_listing_patches(items, requests), "target_id")

    uses = items.filter("category_id is not null").groupBy(F.col("category_id").alias("id"))
    # A use before the log has no request; it comes first.
    first_use = uses.agg(F.when(F.count(SINCE) == F.count("*"), F.min(SINCE)).alias(SINCE))
    history = apply_category_log(t.categories, write("steps/first-use", first_use), requests)
    outcomes.append(write("steps/categories", history.outcome))
    lifetimes = write("steps/lifetimes", history.lifetimes)

    sellers = wr.apply_seller_signups(t.seller_profiles, t.seller_categories, users, lifetimes, requests)
    sellers = settle("sellers", sellers, "profile_id")
    profiles = grown(t.seller_profiles, sellers, "seller_profiles", "profile_id")
    links = t.seller_categories.unionByName(sellers.tables["seller_categories"])
    edited = settle("profiles", wr.apply_seller_patches(profiles, links, lifetimes, requests), "target_id")

    final["users"] = users
    final["chats"] = chats
    final["chat_members"] = t.chat_members.unionByName(made_chats.tables["chat_members"])
    final["messages"] = t.messages.unionByName(posts.tables["messages"])
    final["marketplace_items"] = patched.tables["marketplace_items"]
    final["marketplace_categories"] = history.categories
    final["seller_profiles"] = edited.tables["seller_profiles"]
    gone = lifetimes.filter(F.col(wr.UNTIL).isNotNull()).select(F.col("id").alias("category_id"))
    final["seller_categories"] = edited.tables["seller_categories"].join(gone, "category_id", "left_anti")
    for name, df in final.items():
        df.select(t.raw(name).columns).write.mode("errorifexists").parquet(table_path(f"{folder}/tables", name))

    decided = outcomes[0]
    for more in outcomes[1:]:
        decided = decided.unionByName(more)
    unknown = requests.join(decided, "request_id", "left_anti").select(
        "request_id", F.lit(False).alias("accepted"), F.lit(None).cast("bigint").alias("record_id"), F.lit("unknown kind of request").alias("reason")
    )
    decided = write("outcome", decided.unionByName(unknown))
    write("rejected", decided.filter("not accepted").select("request_id", "reason"))
    return decided.select("request_id", "accepted", "record_id")
