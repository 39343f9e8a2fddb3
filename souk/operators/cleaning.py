"""Cleaning raw sign-up fields to the account table's limits, and making
usernames unique within a batch.

Lengths are in Unicode characters. The cleaning rules are column
expressions; the handle assignment is order-dependent where names can collide
(see ``dedupe_handles``).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.browse import rank_rows
from souk.operators.requests import field, of_kind

# Functions of this module run inside Python workers; shipping them by value
# means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USERNAME_MAX = 50
EMAIL_MAX = 100
NAME_MAX = 100
PHONE_MAX = 20
AVATAR_MAX = 500
# Domain of the addresses derived from assigned usernames.
HANDLE_EMAIL_DOMAIN = "@example.com"


def _cut(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def clean_username(raw: Column) -> Column:
    """Spaces become ``_``; cut to 50 characters."""
    return _cut(F.replace(raw, F.lit(" "), F.lit("_")), USERNAME_MAX)


def clean_email(raw: Column) -> Column:
    """Split at the first ``@`` and cut the local part to ``max(1, 99 - len(domain))``; else cut to 100."""
    at = F.instr(raw, "@")
    local = F.substring(raw, F.lit(1), at - 1)
    domain = F.substring(raw, at + 1, F.lit(1 << 30))
    keep = F.greatest(F.lit(1), F.lit(EMAIL_MAX - 1) - F.char_length(domain))
    return F.when(at > 0, F.concat(F.substring(local, F.lit(1), keep), F.lit("@"), domain)).otherwise(
        _cut(raw, EMAIL_MAX)
    )


def clean_phone(raw: Column) -> Column:
    """Decimal digits only, with a leading ``+`` kept; cut to 20; empty gives NULL."""
    plus = F.when(F.regexp_replace(raw, r"^\s+", "").startswith("+"), F.lit("+")).otherwise(F.lit(""))
    cleaned = _cut(F.concat(plus, F.regexp_replace(raw, r"[^0-9]", "")), PHONE_MAX)
    return F.when(raw.isNotNull(), F.nullif(cleaned, F.lit("")))


def clean_signups(requests: DataFrame) -> DataFrame:
    """users/create requests with a JSON-object body, their fields cleaned."""
    rows = of_kind(requests, "users", "create").filter("is_object")
    return rows.select(
        "request_id",
        clean_username(field("username")).alias("username"),
        clean_email(field("email")).alias("email"),
        _cut(field("full_name"), NAME_MAX).alias("full_name"),
        clean_phone(field("phone_number")).alias("phone_number"),
        _cut(field("avatar_url"), AVATAR_MAX).alias("avatar_url"),
    )


# Names whose roots share this many leading characters are assigned together.
ROOT_PREFIX = 40

# Requests of one root that a single task replays; larger roots are settled in rounds.
REPLAYED = 100_000
# Rows that one task scans for a running maximum.
CHUNK = 100_000
# Runs of up to 2^(RUN_LEVELS - 1) requested names are passed in one step.
RUN_LEVELS = 24


def name_root(name: Column) -> Column:
    """Group key of names that can collide: the first 40 characters without ``_<digits>`` tails.

    A generated name keeps the first 40 characters of its base or adds a tail
    within them. Cutting before removing tails, and removing unfinished ones,
    gives both the same key.
    """
    return F.regexp_replace(_cut(F.coalesce(name, F.lit("")), ROOT_PREFIX), r"(_\d*)+\z", "")


def _assign(group: pd.DataFrame) -> pd.DataFrame:
    """Sequential assignment within one group of possibly colliding names."""
    group = group.sort_values("request_id")
    taken: set[str] = set()
    next_k: dict[str, int] = {}
    out = []
    for name in group["username"]:
        base = name if isinstance(name, str) else ""
        if base and base not in taken:
            chosen = base
        else:
            k = next_k.get(base, 1)
            while True:
                suffix = f"_{k}"
                candidate = base[: USERNAME_MAX - len(suffix)] + suffix
                if candidate not in taken:
                    break
                k += 1
            next_k[base] = k + 1
            chosen = candidate
        taken.add(chosen)
        out.append(chosen)
    return pd.DataFrame({"request_id": group["request_id"].to_numpy(), "username": out})


def _stem(base: Column, k: Column) -> Column:
    """What is left of a base before ``_k`` when the result has to fit."""
    return F.substring(base, F.lit(1), F.lit(USERNAME_MAX - 1) - F.char_length(k.cast("string")))


def _spread(rows: DataFrame) -> DataFrame:
    """Raise ``k`` until it grows with ``request_id`` among requests that try the same names.

    Those have one base, or bases that are cut to one stem from this length of
    ``k`` on. The running maximum is taken chunk by chunk, so a hot name isn't
    gathered in one task.
    """
    digits = F.char_length(F.col("k").cast("string"))
    is_cut = F.char_length("_base") >= USERNAME_MAX - 1 - digits
    line = F.struct(_stem(F.col("_base"), F.col("k")).alias("stem"), F.when(is_cut, digits).otherwise(0).alias("digits"))
    ranked = rank_rows(rows.withColumn("_line", line), [F.col("_line").asc(), F.col("request_id").asc()])
    ahead = F.struct("_line", (F.col("k") - F.col("position")).alias("by"))
    chunked = ranked.select("*", ahead.alias("_ahead"), F.floor(F.col("position") / CHUNK).alias("_chunk"))
    most = chunked.groupBy("_chunk").agg(F.max("_ahead").alias("_most"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    most = most.select("_chunk", F.max("_most").over(earlier).alias("_before"))
    so_far = F.max("_ahead").over(Window.partitionBy("_chunk").orderBy("position"))
    spread = chunked.withColumn("_ahead", so_far).join(F.broadcast(most), "_chunk")
    k = F.col("position") + F.greatest("_ahead", "_before")["by"]
    return spread.select("request_id", "_base", k.alias("k"))


def _requested_runs(rows: DataFrame) -> DataFrame:
    """Aligned runs of 2^level numbers whose names ``stem_k`` are all requested, and when the last one is."""
    parts = r"(?s)^(.*)_([1-9][0-9]{0,17})$"
    names = rows.filter("k = 0").filter(F.col("_base").rlike(parts)).select(
        F.regexp_extract("_base", parts, 1).alias("stem"),
        F.regexp_extract("_base", parts, 2).cast("bigint").alias("number"),
        "request_id",
        F.explode(F.sequence(F.lit(0), F.lit(RUN_LEVELS - 1))).alias("level"),
    )
    runs = names.groupBy("stem", "level", F.expr("shiftright(number, level)").alias("run"))
    return runs.agg(F.count("*").alias("n"), F.max("request_id").alias("requested")).filter("n = shiftleft(1L, level)")


def _settle(rows: DataFrame) -> DataFrame:
    """Sequential assignment of ``rows(request_id, _base, _repeat)`` in rounds over all requests at once.

    ``k`` is the number a request tries, 0 for its own name. Of the requests
    that try one name the earliest holds it, and the others go on to a later
    number. A number is only passed when an earlier request has it, so once no
    two requests try the same name, each has what it gets one at a time.
    """
    rows = rows.select("request_id", "_base", F.col("_repeat").cast("bigint").alias("k")).checkpoint()
    runs = _requested_runs(rows).checkpoint()
    while True:
        rows = rows.filter("k = 0").unionByName(_spread(rows.filter("k > 0")))
        stem = _stem(F.col("_base"), F.col("k"))
        name = F.when(F.col("k") == 0, F.col("_base")).otherwise(F.concat(stem, F.lit("_"), F.col("k").cast("string")))
        rows = rows.withColumn("username", name).checkpoint()
        clashes = rows.groupBy("username").agg(F.min("request_id").alias("_holder"), F.count("*").alias("n")).filter("n > 1")
        losers = rows.join(clashes, "username").filter("request_id <> _holder").select("request_id", "_base", "k").checkpoint()
        if losers.isEmpty():
            return rows.select("request_id", "username")
        levels = F.explode(F.sequence(F.lit(0), F.lit(RUN_LEVELS - 1))).alias("level")
        tried = losers.filter("k > 0").select(F.col("request_id").alias("_id"), "_base", "k", stem.alias("stem"), levels)
        passed = tried.withColumn("run", F.expr("shiftright(k, level)")).join(runs, ["stem", "level", "run"])
        end = F.expr("shiftleft(run + 1, level)")
        passed = passed.filter((F.col("requested") < F.col("_id")) & (_stem(F.col("_base"), end - 1) == F.col("stem")))
        ends = passed.groupBy("_id").agg(F.max(end).alias("_end"))
        moved = losers.join(ends, losers["request_id"] == ends["_id"], "left")
        moved = moved.select("request_id", "_base", F.greatest(F.col("k") + 1, "_end").alias("k"))
        rows = rows.drop("username").join(losers, "request_id", "left_anti").unionByName(moved)


def dedupe_handles(cleaned: DataFrame) -> DataFrame:
    """Unique usernames in request order, with ``_k`` suffixes for repeats and empties.

    A request keeps its cleaned username unless an earlier request took it or
    it is NULL or empty; then it takes ``base_k`` for the smallest free k,
    with the base cut so that the result fits in 50 characters. The email is
    derived from the username.

    Most bases are independent: when no requested name equals one of
    ``base_1 .. base_n`` (n = the base's repeats) and no cut is needed, the
    j-th repeat simply takes ``base_j``, numbered by a distributed ranking,
    however many repeats there are. Only name roots where a generated name
    can meet a requested one are replayed in request order, one root group
    per task (``applyInPandas``), and roots of more than REPLAYED requests are
    settled in distributed rounds with the same result.
    """
    from souk.plans.storage import shared_dir

    shared_dir(cleaned.sparkSession)
    base = F.coalesce(F.col("username"), F.lit(""))
    rows = cleaned.select("request_id", "username", base.alias("_base"))
    firsts = rows.filter(F.col("_base") != "").groupBy("_base").agg(F.min("request_id").alias("_first"))
    marked = rows.join(firsts, "_base", "left").withColumn(
        "_repeat", (F.col("_base") == "") | (F.col("request_id") != F.col("_first"))
    )
    repeats = marked.groupBy("_base").agg(F.count_if("_repeat").alias("_n"))
    # Requested names of the form prefix_k, split at their last "_digits".
    literal = rows.filter(F.col("_base").rlike(r"_[0-9]+$")).select(
        F.regexp_extract("_base", r"^(.*)_([0-9]+)$", 1).alias("_prefix"),
        F.regexp_extract("_base", r"^(.*)_([0-9]+)$", 2).try_cast("decimal(38,0)").alias("_k"),
    )
    clashing = repeats.join(
        literal, (repeats._base == literal._prefix) & (literal._k >= 1) & (literal._k <= repeats._n), "left_semi"
    ).select("_base")
    needs_cut = repeats.filter(
        (F.col("_n") > 0) & (F.char_length("_base") + F.char_length(F.col("_n").cast("string")) + 1 > USERNAME_MAX)
    ).select("_base")
    # A base that is itself prefix_k can lose its name to prefix's repeats.
    stealable = rows.select("_base").join(
        literal.join(repeats, (literal._prefix == repeats._base) & (literal._k <= repeats._n), "left_semi")
        .select(F.concat("_prefix", F.lit("_"), F.col("_k").cast("string")).alias("_base")),
        "_base",
        "left_semi",
    )
    hard_roots = (
        clashing.unionByName(needs_cut).unionByName(stealable).select(name_root(F.col("_base")).alias("_root")).distinct()
    )
    keyed = marked.withColumn("_root", name_root(F.col("username")))
    sizes = keyed.join(hard_roots, "_root", "left_semi").groupBy("_root").agg(F.count("*").alias("_size")).checkpoint()
    large = sizes.filter(F.col("_size") > REPLAYED)
    hard = keyed.join(sizes.filter(F.col("_size") <= REPLAYED), "_root", "left_semi")
    easy = keyed.join(sizes, "_root", "left_anti")

    kept = easy.filter(~F.col("_repeat")).select("request_id", F.col("_base").alias("username"))
    gens = easy.filter("_repeat").select("request_id", "_base")
    ranked = rank_rows(gens, [F.col("_base").asc(), F.col("request_id").asc()])
    starts = ranked.groupBy("_base").agg(F.min("position").alias("_start"))
    numbered = ranked.join(starts, "_base").select(
        "request_id",
        F.concat("_base", F.lit("_"), (F.col("position") - F.col("_start") + 1).cast("string")).alias("username"),
    )
    replayed = hard.select("request_id", "username", "_root").groupBy("_root").applyInPandas(
        lambda pdf: _assign(pdf[["request_id", "username"]]), "request_id bigint, username string"
    )
    assigned = kept.unionByName(numbered).unionByName(replayed)
    if not large.isEmpty():
        assigned = assigned.unionByName(_settle(keyed.join(large, "_root", "left_semi")))
    return assigned.select("request_id", "username", F.concat("username", F.lit(HANDLE_EMAIL_DOMAIN)).alias("email"))


# DuckDB statement stating what sign-up cleaning returns, over the raw request log.
CLEAN_USERS_SQL = """
WITH r AS (
  SELECT request_id, json_extract_string(body, '$.username') AS username, json_extract_string(body, '$.email') AS email,
         json_extract_string(body, '$.full_name') AS full_name, json_extract_string(body, '$.phone_number') AS phone,
         json_extract_string(body, '$.avatar_url') AS avatar_url
  FROM api_requests
  WHERE resource = 'users' AND action = 'create' AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT request_id,
       left(replace(username, ' ', '_'), 50) AS username,
       CASE WHEN strpos(email, '@') > 0
            THEN left(email[1:strpos(email, '@') - 1], greatest(1, 99 - length(email[strpos(email, '@') + 1:])))
                 || '@' || email[strpos(email, '@') + 1:]
            ELSE left(email, 100) END AS email,
       left(full_name, 100) AS full_name,
       nullif(left(CASE WHEN regexp_matches(phone, '^\\s*[+]') THEN '+' ELSE '' END
                   || regexp_replace(phone, '[^0-9]', '', 'g'), 20), '') AS phone_number,
       left(avatar_url, 500) AS avatar_url
FROM r
"""
