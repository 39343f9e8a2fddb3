"""Declared constraints of the operational tables, checked as violation counts,
and the declared delete rules applied to a set of users.

Constraints are named ``table.column.kind``: ``pk`` (NULL ids plus ids held by
two or more differing rows), ``unique`` (values held by two or more ids),
``not_null`` (NULL count) and ``fk`` (rows whose non-NULL value has no target
row). Identical repeated rows count as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Primary keys: tables keyed by one id column (bridge tables have composite keys).
PRIMARY_KEYS = ["users", "chats", "messages", "marketplace_categories", "seller_profiles", "marketplace_items"]

# Unique columns besides the primary keys.
UNIQUE_COLUMNS = [
    ("users", "username"),
    ("users", "email"),
    ("marketplace_categories", "name"),
    ("seller_profiles", "user_id"),
    ("marketplace_items", "message_id"),
]

# Columns declared NOT NULL besides the keys.
NOT_NULL_COLUMNS = [
    ("users", "username"),
    ("users", "email"),
    ("users", "full_name"),
    ("chats", "chat_type"),
    ("messages", "content"),
    ("messages", "sender_id"),
    ("messages", "chat_id"),
    ("marketplace_items", "message_id"),
    ("marketplace_items", "seller_id"),
    ("marketplace_items", "chat_id"),
    ("marketplace_items", "title"),
    ("marketplace_items", "price"),
    ("marketplace_categories", "name"),
    ("seller_profiles", "user_id"),
]

# Foreign keys: (table, column, referenced table); the referenced column is ``id``.
FOREIGN_KEYS = [
    ("messages", "sender_id", "users"),
    ("messages", "chat_id", "chats"),
    ("chat_members", "user_id", "users"),
    ("chat_members", "chat_id", "chats"),
    ("chats", "created_by", "users"),
    ("marketplace_items", "message_id", "messages"),
    ("marketplace_items", "seller_id", "users"),
    ("marketplace_items", "chat_id", "chats"),
    ("marketplace_items", "category_id", "marketplace_categories"),
    ("seller_profiles", "user_id", "users"),
    ("seller_categories", "seller_profile_id", "seller_profiles"),
    ("seller_categories", "category_id", "marketplace_categories"),
]


def _one(spark: SparkSession, name: str, value: Column) -> DataFrame:
    """One (constraint_name, violations) row from a scalar count column."""
    return spark.range(1).select(F.lit(name).alias("constraint_name"), value.cast("bigint").alias("violations"))


def _scalar(df: DataFrame, agg) -> Column:
    return df.agg(agg).scalar()


def row_digest(df: DataFrame) -> Column:
    """A 96-bit digest of the whole row, so differing rows can be told apart
    without shuffling wide rows (two independent hashes of all columns).

    The hashes skip NULLs, so which columns are NULL is hashed as well."""
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def constraint_names() -> list[str]:
    """Every checked constraint, in report order."""
    names = [f"{t}.id.pk" for t in PRIMARY_KEYS]
    names += [f"{t}.{c}.unique" for t, c in UNIQUE_COLUMNS]
    names += [f"{t}.{c}.not_null" for t, c in NOT_NULL_COLUMNS]
    names += [f"{t}.{c}.fk" for t, c, _ in FOREIGN_KEYS]
    return names


_FACT = "kind string, constraint_name string, _id bigint, _value string, _ref_table string, _ref bigint, _row struct<h1:bigint,h2:int>"


def _facts(table: str, df: DataFrame) -> DataFrame:
    """One narrow row per (row, constraint of this table) from a single scan.

    ``kind`` is pk, not_null, unique or fk; rows that cannot violate a
    constraint (a filled NOT NULL column, a NULL reference) emit nothing.
    """
    row = row_digest(df)
    none_id = F.lit(None).cast("bigint")
    none_text = F.lit(None).cast("string")
    none_row = F.lit(None).cast("struct<h1:bigint,h2:int>")

    def fact(kind, name, _id=none_id, value=none_text, ref_table=none_text, ref=none_id, digest=row):
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(name).alias("constraint_name"),
            _id.alias("_id"),
            value.alias("_value"),
            ref_table.alias("_ref_table"),
            ref.alias("_ref"),
            digest.alias("_row"),
        )

    items = []
    if table in PRIMARY_KEYS:
        items.append(fact("pk", f"{table}.id.pk", _id=F.col("id")))
    for t, c in NOT_NULL_COLUMNS:
        if t == table:
            items.append(F.when(F.col(c).isNull(), fact("not_null", f"{t}.{c}.not_null")))
    for t, c in UNIQUE_COLUMNS:
        if t == table:
            items.append(
                F.when(
                    F.col(c).isNotNull(),
                    fact("unique", f"{t}.{c}.unique", _id=F.col("id"), value=F.col(c).cast("string"), digest=none_row),
                )
            )
    for t, c, ref in FOREIGN_KEYS:
        if t == table:
            items.append(
                F.when(F.col(c).isNotNull(), fact("fk", f"{t}.{c}.fk", ref_table=F.lit(ref), ref=F.col(c).cast("bigint")))
            )
    if not items:
        return df.sparkSession.createDataFrame([], _FACT)
    return df.select(F.inline(F.array_compact(F.array(*items))))


def check_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per constraint with its violation count.

    ``tables`` maps table names to their raw rows. Each table is scanned
    once, emitting one narrow row per constraint a row is subject to; a row
    is represented by a digest of all its columns, so identical copies
    collapse in one shared ``distinct`` and whole rows are never shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    from souk.plans.storage import shared_dir

    shared_dir(spark)
    # The four checks read the same distinct facts; a reliable checkpoint
    # computes them once instead of once per check.
    facts = _union([_facts(t, df) for t, df in tables.items()]).distinct().checkpoint()

    per_id = facts.filter("kind = 'pk'").groupBy("constraint_name", "_id").agg(F.count(F.lit(1)).alias("_variants"))
    pk = per_id.groupBy("constraint_name").agg(
        (
            F.count_if(F.col("_id").isNotNull() & (F.col("_variants") > 1))
            + F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_variants"))), F.lit(0))
        ).alias("violations")
    )
    not_null = facts.filter("kind = 'not_null'").groupBy("constraint_name").agg(F.count(F.lit(1)).alias("violations"))
    per_value = facts.filter("kind = 'unique'").groupBy("constraint_name", "_value").agg(
        F.count_distinct("_id").alias("_ids")
    )
    unique = per_value.groupBy("constraint_name").agg(F.count_if(F.col("_ids") >= 2).alias("violations"))
    parents = sorted({ref for _, _, ref in FOREIGN_KEYS})
    targets = _union(
        [tables[p].filter(F.col("id").isNotNull()).select(F.lit(p).alias("_ref_table"), F.col("id").alias("_ref")) for p in parents]
    ).distinct()
    orphans = facts.filter("kind = 'fk'").join(targets, ["_ref_table", "_ref"], "left_anti")
    fk = orphans.groupBy("constraint_name").agg(F.count(F.lit(1)).alias("violations"))

    counts = _union([pk, not_null, unique, fk])
    # The constraint list is fixed by the schema (a few dozen names), so broadcasting it is bounded.
    names = spark.createDataFrame([(n, i) for i, n in enumerate(constraint_names())], "constraint_name string, _order int")
    return (
        F.broadcast(names)
        .join(counts, "constraint_name", "left")
        .select("constraint_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
    )


CASCADE_TABLES = ["users", "chats", "chat_members", "messages", "marketplace_items", "seller_profiles", "seller_categories"]

# Declared delete rules: (child table, column, parent table, action).
DELETE_RULES = [
    ("chat_members", "user_id", "users", "cascade"),
    ("chat_members", "chat_id", "chats", "cascade"),
    ("messages", "sender_id", "users", "cascade"),
    ("messages", "chat_id", "chats", "cascade"),
    ("marketplace_items", "message_id", "messages", "cascade"),
    ("marketplace_items", "seller_id", "users", "cascade"),
    ("marketplace_items", "chat_id", "chats", "cascade"),
    ("seller_profiles", "user_id", "users", "cascade"),
    ("seller_categories", "seller_profile_id", "seller_profiles", "cascade"),
    ("seller_categories", "category_id", "marketplace_categories", "cascade"),
    ("chats", "created_by", "users", "set_null"),
    ("marketplace_items", "category_id", "marketplace_categories", "set_null"),
]

# Tables in an order where every parent comes before its children.
DELETE_ORDER = [
    "users",
    "marketplace_categories",
    "chats",
    "messages",
    "seller_profiles",
    "chat_members",
    "marketplace_items",
    "seller_categories",
]


def cascade_delete(
    tables: dict[str, DataFrame], entity: str, ids: DataFrame, report: list[str] | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete rows of ``entity`` by id and apply the declared delete rules.

    Tables are visited parents first. A row is removed when it is one of the
    deleted ids or when a ``cascade`` column points at a removed parent; a
    ``set_null`` column pointing at a removed parent becomes NULL. Returns
    per-table counts (rows before, after, and rows whose references were set
    to NULL) for the tables in ``report``, and every table after the delete.
    Identical repeated rows count once.
    """
    present = [t for t in DELETE_ORDER if t in tables]
    rows = {name: tables[name].distinct() for name in present}
    removed: dict[str, DataFrame] = {}
    after: dict[str, DataFrame] = {}
    nulled: dict[str, Column] = {}
    for name in present:
        df = rows[name]
        gone = F.lit(False)
        if name == entity:
            keys = ids.select(F.col("requested_id").alias("_del")).distinct()
            df = df.join(keys, df.id == keys._del, "left").withColumn("_gone", F.col("_del").isNotNull()).drop("_del")
            gone = F.col("_gone")
        hits = []
        for child, col, parent, action in DELETE_RULES:
            if child != name or parent not in removed:
                continue
            tag = f"_hit_{col}_{parent}"
            parents = removed[parent].select(F.col("id").alias(tag)).distinct()
            df = df.join(parents, df[col] == parents[tag], "left").withColumn(tag, F.col(tag).isNotNull())
            if action == "cascade":
                gone = gone | F.col(tag)
            else:
                hits.append((col, tag))
        df = df.withColumn("_removed", gone)
        kept = df.filter(~F.col("_removed"))
        if hits:
            any_hit = F.lit(False)
            for col, tag in hits:
                kept = kept.withColumn(col, F.when(F.col(tag), F.lit(None).cast("bigint")).otherwise(F.col(col)))
                any_hit = any_hit | F.col(tag)
            nulled[name] = _scalar(kept, F.count_if(any_hit))
        if "id" in tables[name].columns:
            removed[name] = df.filter(F.col("_removed")).select("id")
        after[name] = kept.select(*tables[name].columns)
    spark = next(iter(tables.values())).sparkSession
    parts = [
        spark.range(1).select(
            F.lit(name).alias("table_name"),
            _scalar(rows[name], F.count(F.lit(1))).cast("bigint").alias("rows_before"),
            _scalar(after[name], F.count(F.lit(1))).cast("bigint").alias("rows_after"),
            nulled.get(name, F.lit(0)).cast("bigint").alias("rows_nulled"),
        )
        for name in (report or present)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, after


def cascade_delete_users(tables: dict[str, DataFrame], ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete users: their memberships, messages, listings (theirs or on removed
    messages), seller profiles and those profiles' links go; chats they created
    stay with ``created_by`` NULL."""
    counts, after = cascade_delete(tables, "users", ids, CASCADE_TABLES)
    return counts, {name: after[name] for name in CASCADE_TABLES}


def _integrity_sql() -> str:
    parts = []
    for t in PRIMARY_KEYS:
        parts.append(
            f"SELECT '{t}.id.pk' AS constraint_name, CAST((SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {t}) "
            f"WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) + (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) "
            f"WHERE id IS NULL) AS BIGINT) AS violations"
        )
    for t, c in UNIQUE_COLUMNS:
        parts.append(
            f"SELECT '{t}.{c}.unique', CAST((SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
            f"GROUP BY {c} HAVING count(DISTINCT id) >= 2)) AS BIGINT)"
        )
    for t, c in NOT_NULL_COLUMNS:
        parts.append(f"SELECT '{t}.{c}.not_null', CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NULL) AS BIGINT)")
    for t, c, ref in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{t}.{c}.fk', CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) x WHERE {c} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.id = x.{c})) AS BIGINT)"
        )
    return "\nUNION ALL\n".join(parts)


# DuckDB statement stating every constraint's violation count over the raw tables.
CHECK_INTEGRITY_SQL = _integrity_sql()
