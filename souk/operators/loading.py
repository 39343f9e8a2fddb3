"""Loading raw rows under the declared constraints of the operational tables.

A row is kept if its NOT NULL columns are filled, its references have a loaded
target and no loaded row holds one of its unique values. References point to
tables that are loaded earlier, so each table is settled as a whole.

Few rows share a value with another one. They are found by their keys alone, and
only they are compared with each other; the others go straight to their table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.integrity import DELETE_RULES, FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS, UNIQUE_COLUMNS, row_digest
from souk.operators.writes import first_wins

LOAD_ORDER = [
    "users", "chats", "marketplace_categories", "chat_members", "messages", "seller_profiles", "seller_categories", "marketplace_items",
]

# References that are emptied, instead of rejecting the row, when their target is missing.
SET_NULL = {(table, column) for table, column, _, rule in DELETE_RULES if rule == "set_null"}


@dataclass
class Checked:
    """Distinct rows with ``broken``, the constraint that rejects them, and ``nulled``, whether a reference was emptied."""

    rows: DataFrame

    def loaded(self) -> DataFrame:
        return self.rows.filter("broken is null").drop("broken", "nulled")

    def rejected(self) -> DataFrame:
        return self.rows.filter("broken is not null").drop("nulled")


def _shared(df: DataFrame, column: str) -> DataFrame:
    """Hashes ``_same_<column>`` of the values that more than one row holds."""
    held = df.filter(F.col(column).isNotNull()).groupBy(F.xxhash64(column).alias(f"_same_{column}"))
    return held.agg(F.count("*").alias("_n")).filter("_n > 1").drop("_n")


def check_rows(name: str, df: DataFrame, loaded: dict[str, DataFrame], keep: Callable[[str, DataFrame], DataFrame]) -> Checked:
    """Check the raw rows of a table against its constraints and the tables ``loaded`` before it.

    ``keep(step, rows)`` stores rows and reads them back. What is kept is small
    in most tables, and Spark then knows that it can be broadcast.
    """
    columns, keyed = df.columns, name in PRIMARY_KEYS
    rows = df.withColumn("_row", row_digest(df))
    filled = [(c, f"{name}.{c}.not_null") for t, c in NOT_NULL_COLUMNS if t == name]
    if keyed:
        filled.insert(0, ("id", f"{name}.id.pk"))
    broken, nulled = F.lit(None).cast("string"), F.lit(False)
    for column, constraint in filled:
        broken = F.coalesce(broken, F.when(F.col(column).isNull(), F.lit(constraint)))
    for table, column, target in FOREIGN_KEYS:
        if table != name:
            continue
        # Only references without a target are joined to the rows, so a popular target is no hot key.
        named = df.select(F.col(column).alias(f"_no_{column}")).filter(F.col(f"_no_{column}").isNotNull()).distinct()
        lost = keep(f"lost-{column}", named.join(loaded[target].select(F.col("id").alias(f"_no_{column}")), f"_no_{column}", "left_anti"))
        rows = rows.join(lost, F.col(column) == F.col(f"_no_{column}"), "left")
        missing = F.col(f"_no_{column}").isNotNull()
        if (name, column) in SET_NULL:
            nulled = nulled | missing
        else:
            broken = F.coalesce(broken, F.when(missing, F.lit(f"{name}.{column}.fk")))
    emptied = [F.when(F.col(f"_no_{c}").isNull(), F.col(c)).alias(c) if (name, c) in SET_NULL else F.col(c) for c in columns]
    rows = rows.select(*emptied, "_row", broken.alias("broken"), nulled.alias("nulled"))
    if not keyed:
        return Checked(rows.dropDuplicates(["_row"]).drop("_row"))

    unique = {"id": f"{name}.id.pk", **{c: f"{name}.{c}.unique" for t, c in UNIQUE_COLUMNS if t == name}}
    contested = F.col("id").isNull()
    for column in unique:
        rows = rows.join(keep(f"shared-{column}", _shared(df, column)), F.xxhash64(column) == F.col(f"_same_{column}"), "left")
        contested |= F.col(f"_same_{column}").isNotNull()
    alone = rows.filter(~contested).select(*columns, "broken", "nulled")
    rivals = keep("rivals", rows.filter(contested).select(*columns, "_row", "broken", "nulled").dropDuplicates(["_row"]))
    # Rows are taken by ascending id; only keys travel through the rounds.
    order = F.struct("id", "_row").alias("request_id")
    _, beaten = first_wins(rivals.filter("broken is null").select(order, *unique), list(unique), unique)
    beaten = beaten.select(F.col("request_id._row").alias("_row"), F.col("reason").alias("_beaten"))
    settled = rivals.join(beaten, "_row", "left").withColumn("broken", F.coalesce("broken", "_beaten"))
    return Checked(alone.unionByName(keep("settled", settled.select(alone.columns))))
