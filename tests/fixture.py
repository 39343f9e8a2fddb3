"""A small hand-made chat platform whose mart values are worked out by hand.

All names, messages and listings are made up for the tests. Dates are in
January 2024; the 1st is a Monday. Each table carries one identical repeated
row, which must count once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from souk.schemas import ENTITY_DDL


def ts(day: int, hh: int = 0, mm: int = 0, ss: int = 0) -> datetime:
    return datetime(2024, 1, day, hh, mm, ss)


def tables(spark: SparkSession) -> dict:
    users = [
        (1, "ana", "ana@d.io", "Ana", None, None, None, True, ts(1), None),
        (2, "bob", "bob@d.io", "Bob", None, None, None, False, ts(1), None),
        (3, "cyd", "cyd@d.io", "Cyd", None, None, None, True, ts(1), None),
        (3, "cyd", "cyd@d.io", "Cyd", None, None, None, True, ts(1), None),
    ]
    chats = [
        (10, None, "private", None, None, ts(1), 1),
        (20, "Bikes", "group", None, None, ts(1), 1),
        (30, "Empty", "group", None, None, ts(1), 3),
    ]
    messages = [
        (1, "hola", 1, 10, ts(1, 9), None, False, "image"),
        (2, "bike", 1, 20, ts(1, 9, 30), None, False, "text"),
        (3, "mine", 2, 20, ts(1, 23, 59, 59), None, False, "text"),
        (3, "mine", 2, 20, ts(1, 23, 59, 59), None, False, "text"),
        (4, "more", 1, 20, ts(2), None, False, "text"),
        (5, "gone", 1, 20, ts(2, 10), None, True, "text"),
        (6, "lost", 1, 99, ts(7, 12), None, False, "text"),
    ]
    categories = [(1, "Sport", None, ts(1)), (2, "Books", None, ts(1))]
    profiles = [
        (1, 1, "Ana shop", None, None, None, ts(1), None),
        (2, 2, "Bob shop", None, None, None, ts(1), None),
        (3, 3, "Cyd shop", None, None, None, ts(1), None),
    ]
    links = [(1, 1, ts(1)), (1, 2, ts(1)), (2, 1, ts(1))]
    items = [
        (1, 2, 1, 20, 1, "Bike", None, "10.00", "USD", None, "active", True, None, ts(1), None),
        (2, 3, 2, 20, 1, "Ball", None, "20.01", "USD", None, "sold", True, None, ts(1), ts(5)),
        (2, 3, 2, 20, 1, "Ball", None, "20.01", "USD", None, "sold", True, None, ts(1), ts(5)),
        (3, 4, 1, 20, None, "Helmet", None, "30.00", "USD", None, "pending", True, None, ts(2), None),
    ]
    members = [(1, 10, ts(1)), (2, 10, ts(1)), (1, 20, ts(1)), (2, 20, ts(1)), (9, 20, ts(1))]

    def frame(name, rows):
        ddl = ENTITY_DDL[name].replace("decimal(10,2)", "string")
        df = spark.createDataFrame(rows, ddl)
        for field in spark.createDataFrame([], ENTITY_DDL[name]).schema.fields:
            df = df.withColumn(field.name, df[field.name].cast(field.dataType))
        return df

    return {
        "users": frame("users", users),
        "chats": frame("chats", chats),
        "messages": frame("messages", messages),
        "marketplace_categories": frame("marketplace_categories", categories),
        "seller_profiles": frame("seller_profiles", profiles),
        "seller_categories": frame("seller_categories", links),
        "marketplace_items": frame("marketplace_items", items),
        "chat_members": frame("chat_members", members),
    }


def write(spark: SparkSession, folder: str) -> str:
    """Write the fixture as ``{folder}/{table}.parquet`` and return the folder."""
    for name, df in tables(spark).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
