"""Reading stored marts: from the Parquet reporting store, or from a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.storage import Store


def read_store_mart(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The latest committed version of a mart, without its load bookkeeping column."""
    df = Store(spark, store_root).read(name)
    if df is None:
        raise FileNotFoundError(f"mart {name} has not been loaded into {store_root}")
    return df.drop("updated_at")


def read_jdbc_mart(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """A mart table read over JDBC, split on a numeric key range when one is given.

    Without a partition column the whole table arrives through one
    connection, which only suits small marts.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and greatest value of a key, for splitting a JDBC read."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
