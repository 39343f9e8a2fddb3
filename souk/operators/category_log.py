"""Creations, changes and deletions of categories, applied in the order they came.

Whether a request is accepted depends on all earlier ones: a deletion or a
renaming frees a name, and a creation takes the next id, which later requests
may name. All requests are therefore decided together, from a guess of which
ones are accepted, and again from the outcome, until nothing changes. A request
is decided rightly once those that it depends on are, so the rounds follow the
longest chain of requests that undo each other, not the length of the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.browse import rank_rows
from souk.operators.requests import field, of_kind, present
from souk.operators.writes import SINCE, UNTIL, _last_values, _patched

# Stands for the time before the first request.
BEFORE_ALL = -(1 << 62)


@dataclass
class CategoryHistory:
    """``outcome`` of each request, the final ``categories``, and the ``lifetimes`` of all ids that ever existed."""

    outcome: DataFrame
    categories: DataFrame
    lifetimes: DataFrame


def _category_requests(requests: DataFrame) -> DataFrame:
    """Category requests of all kinds with the name that they ask for."""
    rows = None
    for action in ("create", "update", "delete"):
        renames = {"create": F.lit(True), "update": present("name"), "delete": F.lit(False)}[action]
        own = of_kind(requests, "categories", action).select(
            "request_id", "received_at", "action", "reason", renames.alias("renames"), F.when(renames, field("name")).alias("name"),
            F.when(F.col("action") != "create", F.col("target_id")).alias("id"), field("description").alias("description"),
        )
        rows = own if rows is None else rows.unionByName(own)
    return rows


def _born(guess: DataFrame, categories: DataFrame) -> DataFrame:
    """Accepted creations with the ids that follow from their number."""
    greatest = F.coalesce(categories.agg(F.max("id")).scalar(), F.lit(0))
    ranked = rank_rows(guess.filter("accepted and action = 'create'").drop("id"), [F.col("request_id").asc()])
    return ranked.withColumn("id", (greatest + F.col("position")).cast("bigint")).drop("position")


def _decided(guess: DataFrame, born: DataFrame, categories: DataFrame, first_use: DataFrame) -> DataFrame:
    """Every request decided on the state that the guess leaves it."""
    columns = ["request_id", "action", "id", "name", "renames", "accepted"]
    stored = categories.select(F.lit(None).cast("bigint").alias("request_id"), F.lit("create").alias("action"), "id", "name", F.lit(True).alias("renames"), F.lit(True).alias("accepted"))
    refused = guess.filter("action = 'create' and not accepted")
    events = stored.unionByName(born.select(columns)).unionByName(guess.filter("action <> 'create'").select(columns))
    events = events.withColumn("at", F.coalesce("request_id", F.lit(BEFORE_ALL)))

    earlier = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    exists = F.last(F.when(F.col("accepted") & (F.col("action") != "update"), F.col("action") == "create"), ignorenulls=True).over(earlier)
    held = F.last(F.when(F.col("accepted") & F.col("renames"), F.col("name")), ignorenulls=True).over(earlier)
    events = events.select("*", F.coalesce(exists, F.lit(False)).alias("exists"), held.alias("held"))
    events = events.unionByName(refused.select(columns).withColumn("at", F.col("request_id")), allowMissingColumns=True)

    # Each accepted request takes its name and gives back the one that the category held.
    takes = F.col("accepted") & F.col("renames")
    gives = F.col("accepted") & (F.col("action") != "create") & (F.col("renames") | (F.col("action") == "delete"))
    request = F.struct("request_id", "action", "id", "name", "renames", "exists", "held")
    entry = lambda name, change, asks: F.struct(name.alias("name"), F.col("at"), F.lit(change).alias("change"), asks.alias("asks"))
    nobody = F.lit(None).cast(events.select(request).schema[0].dataType)
    changes = F.array(
        F.when(F.col("request_id").isNotNull(), entry(F.col("name"), 0, request)),
        F.when(takes, entry(F.col("name"), 1, nobody)),
        F.when(gives, entry(F.col("held"), -1, nobody)),
    )
    by_name = Window.partitionBy("name").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    asked = events.select(F.inline(F.array_compact(changes))).withColumn("holders", F.coalesce(F.sum("change").over(by_name), F.lit(0)))
    asked = asked.filter("asks is not null").select("asks.*", "holders")
    used = first_use.select(F.col("id").alias("_used"), F.coalesce(SINCE, F.lit(BEFORE_ALL)).alias("_used_at"))
    asked = asked.join(used, (F.col("action") == "delete") & (F.col("id") == F.col("_used")) & (F.col("_used_at") < F.col("request_id")), "left")

    own = F.when(F.coalesce(F.col("held") == F.col("name"), F.lit(False)), 1).otherwise(0)
    reason = (
        F.when((F.col("action") != "create") & ~F.col("exists"), F.lit("category not found"))
        .when((F.col("action") == "create") & (F.col("holders") > 0), F.lit("name already taken"))
        .when((F.col("action") == "update") & F.col("renames") & (F.col("holders") > own), F.lit("name already taken"))
        .when(F.col("_used").isNotNull(), F.lit("category has listings"))
    )
    verdicts = asked.select("request_id", reason.alias("reason"))
    return guess.drop("reason").withColumnRenamed("accepted", "guessed").join(verdicts, "request_id").withColumn("accepted", F.col("reason").isNull())


def apply_category_log(categories: DataFrame, first_use: DataFrame, requests: DataFrame) -> CategoryHistory:
    """Apply all category requests in ``request_id`` order.

    ``first_use(id, SINCE)`` holds the categories that listings use and the
    request since when, NULL for those used before the log.
    """
    from souk.plans.storage import shared_dir

    shared_dir(categories.sparkSession)
    rows = _category_requests(requests).checkpoint()
    guess = rows.filter("reason is null").withColumn("accepted", F.lit(True))
    creates = not guess.filter("action = 'create'").isEmpty()
    while True:
        born = _born(guess, categories) if creates else guess.filter("action = 'create'")
        decided = _decided(guess, born, categories, first_use).checkpoint()
        settled = decided.filter("accepted <> guessed").isEmpty()
        guess = decided.drop("guessed")
        if settled:
            break
    ids = born.select("request_id", F.col("id").alias("new_id"))
    outcome = guess.unionByName(rows.filter("reason is not null").withColumn("accepted", F.lit(False))).join(ids, "request_id", "left")
    outcome = outcome.select("request_id", "accepted", F.when(F.col("accepted"), F.coalesce("new_id", "id")).alias("record_id"), "reason")

    deleted = guess.filter("accepted and action = 'delete'").select("id", F.col("request_id").alias(UNTIL))
    known = categories.select("id", F.lit(None).cast("bigint").alias(SINCE)).unionByName(born.select("id", F.col("request_id").alias(SINCE)))
    everything = categories.unionByName(born.select("id", "name", "description", F.col("received_at").alias("created_at")))
    patches = of_kind(requests, "categories", "update").join(guess.filter("accepted").select("request_id"), "request_id", "left_semi")
    last = _last_values(patches, "target_id", {"name": field("name"), "description": field("description")})
    patched = _patched(everything, last, "id", "target_id", ["name", "description"])
    return CategoryHistory(outcome, patched.join(deleted, "id", "left_anti").select(categories.columns), known.join(deleted, "id", "left"))
