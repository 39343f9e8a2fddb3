"""The job that loads raw table snapshots under the declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.loading import LOAD_ORDER, check_rows
from souk.plans.storage import run_dir
from souk.sources.tables import Tables, table_path


def load_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the eight tables; returns how many distinct rows of each came in, were loaded, rejected, or lost a reference.

    Below the run folder, ``tables`` holds the loaded tables in the layout that
    all jobs read, and ``rejected`` the other rows with the constraint they broke.
    """
    folder, raw, loaded, counts = out or run_dir(spark, "load"), Tables(spark, root), {}, None

    def keep(step: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{folder}/steps/{step}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/steps/{step}")

    for name in LOAD_ORDER:
        checked = check_rows(name, raw.raw(name), loaded, lambda step, rows: keep(f"{name}/{step}", rows))
        checked.loaded().write.mode("errorifexists").parquet(table_path(f"{folder}/tables", name))
        checked.rejected().write.mode("errorifexists").parquet(f"{folder}/rejected/{name}")
        loaded[name] = Tables(spark, f"{folder}/tables").raw(name)
        own = checked.rows.agg(
            F.count("*").alias("rows_in"),
            F.count_if(F.col("broken").isNull()).alias("rows_loaded"),
            F.count("broken").alias("rows_rejected"),
            F.count_if(F.col("broken").isNull() & F.col("nulled")).alias("rows_nulled"),
        ).select(F.lit(name).alias("table_name"), "*")
        counts = own if counts is None else counts.unionByName(own)
    return counts
