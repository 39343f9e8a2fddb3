"""Validated writes applied to whole batches of requests.

The service handles requests one at a time in arrival order; these operators
reproduce that order-dependent outcome over a DataFrame of requests:

* Checks against the stored tables are semi and anti joins.
* Uniqueness within the batch ("no earlier accepted request holds it") is
  decided by ``first_wins``: with one unique key the earliest request per key
  wins; with two keys, rounds accept the requests that are earliest among the
  undecided ones on both keys and reject those clashing with them, until none
  is left. A rejected request reserves nothing.
* New ids continue after the greatest stored id, in request order
  (``number_after``), numbered without funnelling rows through one task.
* Partial updates take, per field, the value of the last accepted patch that
  names the field (``max_by`` on ``request_id``), so absent and ``null`` differ.

Every ``apply_*`` returns a ``WriteResult``: one outcome row per request plus
the rows to append (new records) or the whole tables in their new state
(updates and deletions). ``changed_listings``, ``changed_profiles`` and
``category_states`` pick from an updated table what its patches touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.jsontext import decode_url_list, encode_url_list
from souk.operators.browse import rank_rows
from souk.operators.nested import seller_category_ids
from souk.operators.requests import cents, field, of_kind, present


@dataclass
class WriteResult:
    outcome: DataFrame
    tables: dict[str, DataFrame] = dc_field(default_factory=dict)

    def rejected(self) -> DataFrame:
        return self.outcome.filter(~F.col("accepted")).select("request_id", "reason")


# In a table whose rows come and go during the log, the requests that created and deleted a row; NULL if none did.
SINCE, UNTIL = "_since", "_until"


def with_found(df: DataFrame, column: str, table: DataFrame, found: str, *others: Column) -> DataFrame:
    """``df`` with ``found``: the id that ``column`` names, if ``table`` held that row when the request came.

    ``others`` are further columns of the row found. Tables without SINCE and
    UNTIL hold their rows all the time.
    """
    marks = [c for c in (SINCE, UNTIL) if c in table.columns]
    rows = table.select(F.col("id").alias(found), *[F.col(c).alias(found + c) for c in marks], *others).distinct()
    there = F.col(column) == F.col(found)
    if SINCE in marks:
        there &= F.coalesce(F.col(found + SINCE) < F.col("request_id"), F.lit(True))
    if UNTIL in marks:
        there &= F.coalesce(F.col(found + UNTIL) > F.col("request_id"), F.lit(True))
    return df.join(rows, there, "left").drop(*[found + c for c in marks])


def number_after(accepted: DataFrame, existing: DataFrame, id_col: str = "id", out: str = "new_id") -> DataFrame:
    """Give accepted requests ids after the greatest stored id, in ``request_id`` order."""
    base = F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0))
    ranked = rank_rows(accepted, [F.col("request_id").asc()])
    return ranked.withColumn(out, (base + F.col("position")).cast("bigint")).drop("position")


def first_wins(pending: DataFrame, keys: list[str], reasons: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Split requests into (accepted, rejected) so that no two accepted share a key value.

    Requests are taken in ``request_id`` order and a rejected request reserves
    nothing, exactly as if they were applied one at a time. Rows with a NULL
    key value are compared on the other keys only.
    """
    if len(keys) == 1:
        k = keys[0]
        first = pending.groupBy(k).agg(F.min("request_id").alias("_first"))
        marked = pending.join(first, k, "left").withColumn(
            "_win", F.col(k).isNull() | (F.col("request_id") == F.col("_first"))
        )
        won = marked.filter("_win").drop("_first", "_win")
        lost = marked.filter(~F.col("_win")).drop("_first", "_win").withColumn("reason", F.lit(reasons[k]))
        return won, lost
    spark = pending.sparkSession
    from souk.plans.storage import shared_dir

    shared_dir(spark)
    winners, losers = [], []
    todo = pending.checkpoint()
    while todo.limit(1).count() > 0:
        marked = todo
        for k in keys:
            first = todo.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min("request_id").alias(f"_first_{k}"))
            marked = marked.join(first, k, "left")
        win = F.lit(True)
        for k in keys:
            win = win & (F.col(k).isNull() | (F.col("request_id") == F.col(f"_first_{k}")))
        marked = marked.withColumn("_win", win).drop(*[f"_first_{k}" for k in keys]).checkpoint()
        won = marked.filter("_win").drop("_win")
        rest = marked.filter(~F.col("_win")).drop("_win")
        reason = None
        for k in keys:
            taken = won.select(F.col(k).alias(f"_taken_{k}")).filter(F.col(f"_taken_{k}").isNotNull()).distinct()
            rest = rest.join(taken, rest[k] == taken[f"_taken_{k}"], "left")
            hit = F.col(f"_taken_{k}").isNotNull()
            reason = F.when(hit, F.lit(reasons[k])) if reason is None else reason.when(hit, F.lit(reasons[k]))
        rest = rest.withColumn("reason", reason).drop(*[f"_taken_{k}" for k in keys])
        winners.append(won)
        losers.append(rest.filter(F.col("reason").isNotNull()))
        todo = rest.filter(F.col("reason").isNull()).drop("reason").checkpoint()
    won = winners[0] if winners else todo
    for w in winners[1:]:
        won = won.unionByName(w)
    lost = losers[0] if losers else pending.limit(0).withColumn("reason", F.lit(None).cast("string"))
    for x in losers[1:]:
        lost = lost.unionByName(x)
    return won, lost


def _not_held(df: DataFrame, col: str, table: DataFrame, table_col: str) -> DataFrame:
    held = table.select(F.col(table_col).alias("_held")).filter(F.col("_held").isNotNull()).distinct()
    return df.join(held, df[col] == held["_held"], "left").withColumn("_is_held", F.col("_held").isNotNull()).drop(
        "_held"
    )


def apply_user_signups(users: DataFrame, requests: DataFrame) -> WriteResult:
    """users/create: username and email must be free in the table and among earlier accepted requests."""
    rows = of_kind(requests, "users", "create").select(
        "request_id", "received_at", "reason", field("username").alias("username"), field("email").alias("email"),
        field("full_name").alias("full_name"), field("phone_number").alias("phone_number"),
        field("bio").alias("bio"), field("avatar_url").alias("avatar_url"),
    )
    invalid = rows.filter(F.col("reason").isNotNull())
    valid = rows.filter(F.col("reason").isNull()).drop("reason")
    checked = _not_held(valid, "username", users, "username").withColumnRenamed("_is_held", "_u_held")
    checked = _not_held(checked, "email", users, "email").withColumnRenamed("_is_held", "_e_held")
    existing_clash = checked.filter(F.col("_u_held") | F.col("_e_held")).withColumn(
        "reason", F.when(F.col("_u_held"), F.lit("username already taken")).otherwise(F.lit("email already taken"))
    )
    free = checked.filter(~(F.col("_u_held") | F.col("_e_held"))).drop("_u_held", "_e_held")
    won, lost = first_wins(
        free, ["username", "email"], {"username": "username already taken", "email": "email already taken"}
    )
    numbered = number_after(won, users, out="user_id")
    decided = (
        numbered.select("request_id", "user_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
        .unionByName(lost.select("request_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(False).alias("accepted"), "reason"))
        .unionByName(
            existing_clash.select("request_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(False).alias("accepted"), "reason")
        )
        .unionByName(invalid.select("request_id", F.lit(None).cast("bigint").alias("user_id"), F.lit(False).alias("accepted"), "reason"))
    )
    outcome = rows.select("request_id", "username", "email").join(decided, "request_id").select(
        "request_id",
        "accepted",
        "reason",
        "user_id",
        "username",
        "email",
        F.when(F.col("accepted"), F.lit(True)).alias("is_active"),
    )
    new_users = numbered.select(
        F.col("user_id").alias("id"), "username", "email", "full_name", "phone_number", "bio", "avatar_url",
        F.lit(True).alias("is_active"), F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_seen"),
    )
    return WriteResult(outcome, {"users": new_users})


def apply_chat_creations(chats: DataFrame, users: DataFrame, requests: DataFrame) -> WriteResult:
    """chats/create: every member must exist and none may repeat; emits chats and membership rows."""
    rows = of_kind(requests, "chats", "create").select(
        "request_id", "received_at", "reason", field("name").alias("name"), field("chat_type").alias("chat_type"),
        field("description").alias("description"), field("member_ids").alias("member_ids"),
    )
    valid = rows.filter(F.col("reason").isNull())
    members = valid.select("request_id", F.explode("member_ids").alias("member_id"))
    flagged = with_found(members, "member_id", users, "known_id")
    per_request = flagged.groupBy("request_id").agg(
        F.count_if(F.col("known_id").isNull()).alias("_unknown"),
        F.count_distinct("member_id").alias("_distinct"),
        F.count(F.lit(1)).alias("_n"),
    )
    checked = valid.drop("reason").join(per_request, "request_id", "left").withColumn(
        "reason",
        F.when(F.col("_unknown") > 0, F.lit("unknown member")).when(
            F.col("_distinct") < F.col("_n"), F.lit("repeated member")
        ),
    )
    won = checked.filter(F.col("reason").isNull())
    numbered = number_after(won, chats, out="chat_id")
    decided = numbered.select(
        "request_id",
        F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"),
        "chat_id",
        F.element_at("member_ids", 1).alias("created_by"),
        F.size("member_ids").cast("bigint").alias("member_count"),
    ).unionByName(
        checked.filter(F.col("reason").isNotNull())
        .unionByName(rows.filter(F.col("reason").isNotNull()), allowMissingColumns=True)
        .select(
            "request_id",
            F.lit(False).alias("accepted"),
            "reason",
            F.lit(None).cast("bigint").alias("chat_id"),
            F.lit(None).cast("bigint").alias("created_by"),
            F.lit(None).cast("bigint").alias("member_count"),
        )
    )
    new_chats = numbered.select(
        F.col("chat_id").alias("id"), "name", "chat_type", "description", F.lit(None).cast("string").alias("avatar_url"),
        F.col("received_at").alias("created_at"), F.element_at("member_ids", 1).alias("created_by"),
    )
    new_members = numbered.select(
        F.explode("member_ids").alias("user_id"), "chat_id", F.col("received_at").alias("joined_at")
    )
    return WriteResult(decided, {"chats": new_chats, "chat_members": new_members})


def apply_message_posts(messages: DataFrame, chats: DataFrame, users: DataFrame, requests: DataFrame) -> WriteResult:
    """messages/create: the chat must exist, then the sender; membership is not checked."""
    rows = of_kind(requests, "messages", "create").select(
        "request_id", "received_at", "reason", field("chat_id").alias("chat_id"), field("sender_id").alias("sender_id"),
        field("content").alias("content"), field("message_type").alias("message_type"),
    )
    checked = with_found(with_found(rows, "chat_id", chats, "_chat"), "sender_id", users, "_user").withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_chat").isNull(), F.lit("chat not found"))
        .when(F.col("_user").isNull(), F.lit("sender not found")),
    )
    won = checked.filter(F.col("reason").isNull())
    numbered = number_after(won, messages, out="message_id")
    accepted_rows = numbered.select(
        "request_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"), "message_id",
        "chat_id", "sender_id", F.coalesce("message_type", F.lit("text")).alias("message_type"),
        F.col("received_at").alias("sent_at"),
    )
    rejected_rows = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("bigint").alias("message_id"),
        "chat_id", "sender_id", F.lit(None).cast("string").alias("message_type"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"),
    )
    new_messages = numbered.select(
        F.col("message_id").alias("id"), "content", "sender_id", "chat_id", F.col("received_at").alias("sent_at"),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"), F.lit(False).alias("is_deleted"),
        F.coalesce("message_type", F.lit("text")).alias("message_type"),
    )
    return WriteResult(accepted_rows.unionByName(rejected_rows), {"messages": new_messages})


def apply_listing_conversions(
    items: DataFrame, messages: DataFrame, chats: DataFrame, requests: DataFrame
) -> WriteResult:
    """marketplace_items/convert: turn a group-chat message into a listing, once per message."""
    rows = of_kind(requests, "marketplace_items", "convert").select(
        "request_id", "received_at", "reason", field("message_id").alias("message_id"),
        field("chat_id").alias("chat_id"), field("title").alias("title"), field("description").alias("description"),
        cents("price").alias("price"), field("currency").alias("currency"), field("category_id").alias("category_id"),
        field("image_urls").alias("image_urls_text"), field("is_negotiable").alias("is_negotiable"),
    )
    listed = items.select(F.col("message_id").alias("_listed")).filter(F.col("_listed").isNotNull()).distinct()
    rows = with_found(rows, "message_id", messages, "_msg", F.col("chat_id").alias("_msg_chat"), F.col("sender_id").alias("seller_id"))
    checked = (
        with_found(rows, "chat_id", chats, "_chat", F.col("chat_type").alias("_chat_type"))
        .join(listed, F.col("message_id") == F.col("_listed"), "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("_msg").isNull(), F.lit("message not found"))
            .when(~F.coalesce(F.col("_msg_chat") == F.col("chat_id"), F.lit(False)), F.lit("message is not in that chat"))
            .when(F.col("_chat").isNull(), F.lit("chat not found"))
            .when(~F.coalesce(F.col("_chat_type") == F.lit("group"), F.lit(False)), F.lit("chat is not a group"))
            .when(F.col("_listed").isNotNull(), F.lit("message already listed")),
        )
    )
    passing = checked.filter(F.col("reason").isNull())
    won, lost = first_wins(passing, ["message_id"], {"message_id": "message already listed"})
    numbered = number_after(won, items, out="item_id")
    accepted_rows = numbered.select(
        "request_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"), "item_id",
        "message_id", "seller_id", "chat_id", "price", F.coalesce("currency", F.lit("USD")).alias("currency"),
        F.lit("active").alias("status"),
    )
    rejected_rows = (
        checked.filter(F.col("reason").isNotNull())
        .unionByName(lost)
        .select(
            "request_id", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("bigint").alias("item_id"),
            "message_id", F.lit(None).cast("bigint").alias("seller_id"), "chat_id",
            F.lit(None).cast("decimal(10,2)").alias("price"), F.lit(None).cast("string").alias("currency"),
            F.lit(None).cast("string").alias("status"),
        )
    )
    new_items = numbered.select(
        F.col("item_id").alias("id"), "message_id", "seller_id", "chat_id", "category_id", "title", "description",
        "price", F.coalesce("currency", F.lit("USD")).alias("currency"),
        encode_url_list(decode_url_list(F.col("image_urls_text"))).alias("image_urls"),
        F.lit("active").alias("status"), F.coalesce("is_negotiable", F.lit(True)).alias("is_negotiable"),
        F.lit(None).cast("decimal(10,2)").alias("current_price"), F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("sold_at"),
    )
    return WriteResult(accepted_rows.unionByName(rejected_rows), {"marketplace_items": new_items})


def _last_values(patches: DataFrame, target: str, fields: dict[str, Column]) -> DataFrame:
    """Per target: for each field, whether an accepted patch named it and the last such value."""
    aggs = []
    for name, value in fields.items():
        named = present(name)
        aggs.append(F.max(named).alias(f"_set_{name}"))
        aggs.append(F.max_by(F.when(named, value), F.when(named, F.col("request_id"))).alias(f"_new_{name}"))
    return patches.groupBy(target).agg(*aggs)


def _patched(base: DataFrame, last: DataFrame, key: str, target: str, names: list[str]) -> DataFrame:
    """All rows of ``base``, with each patched field replaced.

    Extra columns of ``last`` (other than the per-field markers) are kept.
    """
    joined = base.join(last, base[key] == last[target], "left")
    extra = [c for c in last.columns if c != target and not c.startswith(("_set_", "_new_"))]
    replaced = {n: F.when(F.coalesce(F.col(f"_set_{n}"), F.lit(False)), F.col(f"_new_{n}")).otherwise(base[n]).alias(n) for n in names}
    return joined.select(*[replaced.get(c, base[c]) for c in base.columns], *extra)


def _touched(table: DataFrame, outcome: DataFrame) -> DataFrame:
    """Rows of an updated table that an accepted request targeted."""
    targets = outcome.filter("accepted").select(F.col("target_id").alias("_target"))
    return table.join(targets, table.id == targets._target, "left_semi")


LISTING_PATCH_FIELDS = ["title", "description", "price", "current_price", "is_negotiable", "status", "image_urls"]


def apply_listing_patches(items: DataFrame, requests: DataFrame) -> WriteResult:
    """marketplace_items/update: per field, the last accepted patch that names it wins."""
    rows = of_kind(requests, "marketplace_items", "update")
    checked = with_found(rows, "target_id", items, "_item").withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("_item").isNull(), F.lit("listing not found")),
    )
    good = checked.filter(F.col("reason").isNull())
    values = {
        "title": field("title"),
        "description": field("description"),
        "price": cents("price"),
        "current_price": cents("current_price"),
        "is_negotiable": field("is_negotiable"),
        "status": field("status"),
        "image_urls": encode_url_list(decode_url_list(field("image_urls"))),
    }
    last = _last_values(good, "target_id", values)
    outcome = checked.select("request_id", F.col("reason").isNull().alias("accepted"), "reason", "target_id")
    return WriteResult(outcome, {"marketplace_items": _patched(items, last, "id", "target_id", LISTING_PATCH_FIELDS)})


def changed_listings(items: DataFrame, outcome: DataFrame) -> DataFrame:
    """Final state of every listing with an accepted patch."""
    return _touched(items, outcome).select("id", *LISTING_PATCH_FIELDS, "sold_at")


def apply_category_creations(categories: DataFrame, requests: DataFrame) -> WriteResult:
    """categories/create: a name must be new, compared exactly."""
    rows = of_kind(requests, "categories", "create").select(
        "request_id", "received_at", "reason", field("name").alias("name"), field("description").alias("description")
    )
    checked = _not_held(rows, "name", categories, "name").withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("_is_held"), F.lit("name already taken")),
    ).drop("_is_held")
    won, lost = first_wins(checked.filter(F.col("reason").isNull()), ["name"], {"name": "name already taken"})
    numbered = number_after(won, categories, out="category_id")
    outcome = numbered.select(
        "request_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"), "category_id", "name"
    ).unionByName(
        checked.filter(F.col("reason").isNotNull())
        .unionByName(lost)
        .select("request_id", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("bigint").alias("category_id"), "name")
    )
    new_rows = numbered.select(
        F.col("category_id").alias("id"), "name", "description", F.col("received_at").alias("created_at")
    )
    return WriteResult(outcome, {"marketplace_categories": new_rows})


def apply_category_deletions(categories: DataFrame, items: DataFrame, links: DataFrame, requests: DataFrame) -> WriteResult:
    """categories/delete: refuse unknown or used categories; unlink sellers from the rest."""
    rows = of_kind(requests, "categories", "delete").select("request_id", "target_id", "reason")
    known = categories.select(F.col("id").alias("_cat")).distinct()
    used = items.select(F.col("category_id").alias("_used")).filter(F.col("_used").isNotNull()).distinct()
    checked = (
        rows.join(known, rows.target_id == known._cat, "left")
        .join(used, F.col("target_id") == F.col("_used"), "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("_cat").isNull(), F.lit("category not found"))
            .when(F.col("_used").isNotNull(), F.lit("category has listings")),
        )
    )
    won, lost = first_wins(checked.filter(F.col("reason").isNull()), ["target_id"], {"target_id": "category not found"})
    pairs = links.select("seller_profile_id", "category_id").distinct()
    per_cat = pairs.groupBy(F.col("category_id").alias("_lc")).agg(F.count(F.lit(1)).alias("_links"))
    accepted_rows = won.join(per_cat, won.target_id == per_cat._lc, "left").select(
        "request_id", F.col("target_id").alias("category_id"), F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"), F.coalesce("_links", F.lit(0)).cast("bigint").alias("links_removed"),
    )
    rejected_rows = checked.filter(F.col("reason").isNotNull()).unionByName(lost).select(
        "request_id", F.col("target_id").alias("category_id"), F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("bigint").alias("links_removed"),
    )
    gone = won.select(F.col("target_id").alias("_gone"))
    remaining = categories.join(gone, categories.id == gone._gone, "left_anti")
    remaining_links = links.join(gone, links.category_id == gone._gone, "left_anti")
    return WriteResult(
        accepted_rows.unionByName(rejected_rows),
        {"marketplace_categories": remaining, "seller_categories": remaining_links},
    )


def _known_category_ids(ids_of: DataFrame, key: str, categories: DataFrame) -> DataFrame:
    """Per ``key``: distinct requested category ids that existed when the request came, ascending."""
    exploded = ids_of.select(*{key, "request_id"}, F.explode("category_ids").alias("cid"))
    kept = with_found(exploded, "cid", categories, "_kc").filter("_kc is not null")
    return kept.groupBy(key).agg(F.sort_array(F.collect_set("cid")).alias("_kept_ids"))


def apply_seller_signups(
    profiles: DataFrame, links: DataFrame, users: DataFrame, categories: DataFrame, requests: DataFrame
) -> WriteResult:
    """sellers/create: one profile per existing user; unknown or repeated category ids are dropped."""
    rows = of_kind(requests, "sellers", "create").select(
        "request_id", "received_at", "reason", field("user_id").alias("user_id"),
        field("display_name").alias("display_name"), field("bio").alias("bio"), field("location").alias("location"),
        field("contact_info").alias("contact_info"), field("category_ids").alias("category_ids"),
    )
    has_profile = profiles.select(F.col("user_id").alias("_owner")).distinct()
    checked = (
        with_found(rows, "user_id", users, "_user")
        .join(has_profile, F.col("user_id") == F.col("_owner"), "left")
        .withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("user_id").isNull(), F.lit("user_id is required"))
            .when(F.col("_user").isNull(), F.lit("user not found"))
            .when(F.col("_owner").isNotNull(), F.lit("user already has a profile")),
        )
    )
    won, lost = first_wins(checked.filter(F.col("reason").isNull()), ["user_id"], {"user_id": "user already has a profile"})
    numbered = number_after(won, profiles, out="profile_id")
    kept = _known_category_ids(numbered, "request_id", categories)
    with_ids = numbered.join(kept, "request_id", "left").withColumn(
        "category_ids", F.coalesce("_kept_ids", F.array().cast("array<bigint>"))
    )
    outcome = with_ids.select(
        "request_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"), "profile_id",
        "user_id", "category_ids",
    ).unionByName(
        checked.filter(F.col("reason").isNotNull())
        .unionByName(lost)
        .select(
            "request_id", F.lit(False).alias("accepted"), "reason", F.lit(None).cast("bigint").alias("profile_id"),
            "user_id", F.lit(None).cast("array<bigint>").alias("category_ids"),
        )
    )
    new_profiles = with_ids.select(
        F.col("profile_id").alias("id"), "user_id", "display_name", "bio", "location", "contact_info",
        F.col("received_at").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    new_links = with_ids.select(
        F.col("profile_id").alias("seller_profile_id"), F.explode("category_ids").alias("category_id"),
        F.col("received_at").alias("linked_at"),
    )
    return WriteResult(outcome, {"seller_profiles": new_profiles, "seller_categories": new_links})


PROFILE_PATCH_FIELDS = ["display_name", "bio", "location", "contact_info"]


def apply_seller_patches(profiles: DataFrame, links: DataFrame, categories: DataFrame, requests: DataFrame) -> WriteResult:
    """sellers/update: partial profile changes and replacement of category links."""
    rows = of_kind(requests, "sellers", "update")
    checked = with_found(rows, "target_id", profiles, "_profile").withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("_profile").isNull(), F.lit("profile not found")),
    )
    good = checked.filter(F.col("reason").isNull())
    touches_profile = F.lit(False)
    for n in PROFILE_PATCH_FIELDS:
        touches_profile = touches_profile | present(n)
    sets_links = present("category_ids") & field("category_ids").isNotNull()
    last = _last_values(good, "target_id", {n: field(n) for n in PROFILE_PATCH_FIELDS}).join(
        good.groupBy("target_id").agg(
            F.max_by(F.when(touches_profile, F.col("received_at")), F.when(touches_profile, F.col("request_id"))).alias("_touched_at"),
            F.max_by(F.when(sets_links, field("category_ids")), F.when(sets_links, F.col("request_id"))).alias("_link_ids"),
            F.max(F.when(sets_links, F.struct("request_id", "received_at"))).alias("_linked"),
            F.max(sets_links).alias("_sets_links"),
        ),
        "target_id",
    )
    patched = _patched(profiles, last, "id", "target_id", PROFILE_PATCH_FIELDS)
    replaced = patched.filter("_sets_links").select(
        "id", F.col("_link_ids").alias("category_ids"), "_linked.request_id", F.col("_linked.received_at").alias("_linked_at")
    )
    new_ids = _known_category_ids(replaced, "id", categories)
    gone = replaced.select(F.col("id").alias("_replaced"))
    kept_links = links.join(gone, links.seller_profile_id == gone._replaced, "left_anti")
    added_links = new_ids.join(replaced.select("id", "_linked_at"), "id").select(
        F.col("id").alias("seller_profile_id"), F.explode("_kept_ids").alias("category_id"), F.col("_linked_at").alias("linked_at")
    )
    outcome = checked.select("request_id", F.col("reason").isNull().alias("accepted"), "reason", "target_id")
    updated = patched.withColumn("updated_at", F.coalesce("_touched_at", "updated_at")).select(profiles.columns)
    return WriteResult(outcome, {"seller_profiles": updated, "seller_categories": kept_links.unionByName(added_links)})


def changed_profiles(profiles: DataFrame, links: DataFrame, outcome: DataFrame) -> DataFrame:
    """Final state of every seller profile with an accepted patch, with its category ids."""
    touched = _touched(profiles, outcome)
    own_links = links.join(touched, links.seller_profile_id == touched.id, "left_semi")
    return seller_category_ids(touched, own_links).select("id", *PROFILE_PATCH_FIELDS, "category_ids", "updated_at")


def apply_category_patches(categories: DataFrame, requests: DataFrame) -> WriteResult:
    """categories/update: partial changes of name and description, keeping names unique.

    A rename is refused when another category holds the name at that moment,
    after the earlier accepted patches.
    """
    from souk.operators.category_log import apply_category_log

    patches = requests.filter("resource = 'categories' and action = 'update'")
    unused = categories.select("id", F.lit(None).cast("bigint").alias(SINCE)).limit(0)
    history = apply_category_log(categories, unused, patches)
    outcome = history.outcome.join(patches.select("request_id", "target_id"), "request_id")
    return WriteResult(outcome.select("request_id", "accepted", "reason", "target_id"), {"marketplace_categories": history.categories})


def category_states(categories: DataFrame, outcome: DataFrame) -> DataFrame:
    """Every category, and whether an accepted patch touched it."""
    targets = outcome.filter("accepted").select(F.col("target_id").alias("_target")).distinct()
    marked = categories.join(targets, categories.id == targets._target, "left")
    return marked.select("id", "name", "description", F.col("_target").isNotNull().alias("changed"))
