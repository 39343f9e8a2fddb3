"""Loading under constraints against a plain loop over the rows."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from souk.operators.integrity import FOREIGN_KEYS, NOT_NULL_COLUMNS, UNIQUE_COLUMNS
from souk.operators.loading import LOAD_ORDER, SET_NULL
from souk.plans.load import load_tables
from souk.schemas import ENTITY_DDL
from tests.conftest import data_dir


def plain_load(frames: dict[str, pd.DataFrame]) -> dict[str, tuple[int, int, int, int]]:
    counts, ids = {}, {}
    for name in LOAD_ORDER:
        rows = frames[name].drop_duplicates()
        keyed = "id" in rows.columns
        unique = ["id"] * keyed + [c for t, c in UNIQUE_COLUMNS if t == name]
        filled = ["id"] * keyed + [c for t, c in NOT_NULL_COLUMNS if t == name]
        held, kept, nulled = {c: set() for c in unique}, 0, 0
        for row in (rows.sort_values("id") if keyed else rows).to_dict("records"):
            missing = [c for t, c, target in FOREIGN_KEYS if t == name and not pd.isna(row[c]) and row[c] not in ids[target]]
            if any(pd.isna(row[c]) for c in filled) or any(row[c] in held[c] for c in unique) or any((name, c) not in SET_NULL for c in missing):
                continue
            kept, nulled = kept + 1, nulled + bool(missing)
            for c in unique:
                held[c].add(row[c])
        counts[name], ids[name] = (len(rows), kept, len(rows) - kept, nulled), held.get("id")
    return counts


def found(df) -> dict[str, tuple]:
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_loading_row_by_row(spark, tmp_path, scale):
    root = data_dir(scale)
    counts = found(load_tables(spark, root, f"{tmp_path}/one"))
    assert counts == plain_load({t: pd.read_parquet(f"{root}/{t}.parquet") for t in LOAD_ORDER})
    again = found(load_tables(spark, f"{tmp_path}/one/tables", f"{tmp_path}/two"))
    assert again == {name: (kept, kept, 0, 0) for name, (_, kept, _, _) in counts.items()}


def test_rows_without_rivals_are_written_once(spark, tmp_path):
    load_tables(spark, data_dir("sf0.01"), f"{tmp_path}/out")
    rows = {"tables": 0, "rest": 0}
    for path in (tmp_path / "out").rglob("part-*"):
        part = path.relative_to(tmp_path / "out").parts[0]
        rows["tables" if part == "tables" else "rest"] += pq.read_metadata(path).num_rows
    assert 0 < rows["rest"] < rows["tables"] / 2


def test_rejections_spread_and_name_their_constraint(spark, tmp_path):
    # Made-up rows: user 3 takes the name of 1, user 4 that of the rejected 3's email, and both have dependants.
    rows = {
        "users": [(1, "ann", "a@d.io", "A"), (1, "ann", "a@d.io", "A"), (3, "ann", "c@d.io", "C"), (4, "dan", "c@d.io", "D"), (4, "dora", "e@d.io", "E"), (None, "x", "x", "X")],
        "chats": [(7, "group", 3), (8, "group", 1), (9, None, 1)],
        "marketplace_categories": [(1, "Kites"), (2, "Kites")],
        "chat_members": [(1, 7), (3, 7), (1, 9)],
        "messages": [(20, "hi", 1, 7), (21, "hi", 3, 7), (22, "hi", 1, 9), (23, "hi", 4, 8)],
        "seller_profiles": [(5, 1), (6, 1), (7, 3)],
        "seller_categories": [(5, 1), (6, 1), (5, 2)],
        "marketplace_items": [(30, 20, 1, 7, "t", 1, 2), (31, 21, 1, 7, "t", 1, 1), (32, 20, 1, 7, "t", 1, 1)],
    }
    columns = {
        "users": "id username email full_name", "chats": "id chat_type created_by", "marketplace_categories": "id name", "chat_members": "user_id chat_id",
        "messages": "id content sender_id chat_id", "seller_profiles": "id user_id", "seller_categories": "seller_profile_id category_id",
        "marketplace_items": "id message_id seller_id chat_id title price category_id",
    }
    for name, ddl in ENTITY_DDL.items():
        if name in rows:
            kinds = dict(f.split(" ", 1) for f in ddl.split(", "))
            given = spark.createDataFrame(pd.DataFrame(rows[name], columns=columns[name].split(), dtype=object).astype(str).replace({"None": None, "nan": None}))
            given.select(*[(F.col(c) if c in given.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()]).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    counts = found(load_tables(spark, f"{tmp_path}/raw", f"{tmp_path}/out"))
    assert counts == {
        "users": (5, 2, 3, 0), "chats": (3, 2, 1, 1), "marketplace_categories": (2, 1, 1, 0), "chat_members": (3, 1, 2, 0), "messages": (4, 2, 2, 0),
        "seller_profiles": (3, 1, 2, 0), "seller_categories": (3, 1, 2, 0), "marketplace_items": (3, 1, 2, 1),
    }
    broken = {(n, r["broken"]) for n in os.listdir(f"{tmp_path}/out/rejected") for r in spark.read.parquet(f"{tmp_path}/out/rejected/{n}").collect()}
    assert {b for n, b in broken if n == "users"} == {"users.id.pk", "users.username.unique"}
    assert ("messages", "messages.sender_id.fk") in broken and ("seller_profiles", "seller_profiles.user_id.fk") in broken
