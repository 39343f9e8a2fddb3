"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.plans.storage import run_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and return the written table.

    Later steps read the files instead of repeating the work, and a lost
    executor costs nothing that was written.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
