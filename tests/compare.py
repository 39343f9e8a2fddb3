"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "users",
    "chats",
    "chat_members",
    "messages",
    "marketplace_categories",
    "seller_profiles",
    "seller_categories",
    "marketplace_items",
    "envelopes",
    "api_requests",
]


def canon(value):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.quantize(decimal.Decimal("0.01"))) if value == value else "nan")
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, int):
        return ("dec", str(decimal.Decimal(value).quantize(decimal.Decimal("0.01"))))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(canon(v) for v in value))
    return value


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(v) for v in row) for row in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(canon(v) for v in row) for row in df.collect()]


def assert_same(df, root: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted, d_sorted = sorted(s_rows, key=repr), sorted(d_rows, key=repr)
    if s_sorted != d_sorted:
        only_s = [r for r in s_sorted if r not in d_sorted][:5]
        only_d = [r for r in d_sorted if r not in s_sorted][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}")
