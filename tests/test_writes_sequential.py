"""Order-dependent writes against a plain one-request-at-a-time replay.

The replay reads the same tables with pandas and applies requests in
``request_id`` order with Python dicts, which is the service's semantics; the
Spark operators must reach the same outcome on whole batches.
"""

import json
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from souk.operators import cleaning
from souk.operators import writes as wr
from souk.operators.cleaning import clean_signups, dedupe_handles
from souk.operators.requests import validate
from souk.sources.tables import Tables
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _pd(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _requests(root, resource, action):
    df = _pd(root, "api_requests")
    return df[(df.resource == resource) & (df.action == action)].sort_values("request_id")


def _valid_ids(spark, root):
    v = validate(Tables(spark, root).requests).filter("valid").select("request_id").toPandas()
    return set(v.request_id)


def _body(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("scale", SCALES)
def test_user_signups_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    users = _pd(root, "users").drop_duplicates()
    names, emails = set(users.username), set(users.email)
    next_id = int(users.id.max())
    expected = {}
    for r in _requests(root, "users", "create").itertuples():
        b = _body(r.body) or {}
        if r.request_id not in valid:
            expected[r.request_id] = (False, None)
            continue
        u, e = b.get("username"), b.get("email")
        if u in names or e in emails:
            expected[r.request_id] = (False, None)
            continue
        names.add(u)
        emails.add(e)
        next_id += 1
        expected[r.request_id] = (True, next_id)
    t = Tables(spark, root)
    got = wr.apply_user_signups(t.users, t.requests).outcome.toPandas()
    actual = {row.request_id: (bool(row.accepted), None if pd.isna(row.user_id) else int(row.user_id)) for row in got.itertuples()}
    assert actual == expected


def test_two_key_clash_order(spark):
    # Made-up sign-ups: (a, x), (a, y), (b, y) accept the first and third.
    rows = [
        (1, "2025-01-01 00:00:00", "users", "create", None, json.dumps({"username": "aaa", "email": "x@d.io", "full_name": "A"}), None),
        (2, "2025-01-01 00:00:01", "users", "create", None, json.dumps({"username": "aaa", "email": "y@d.io", "full_name": "A"}), None),
        (3, "2025-01-01 00:00:02", "users", "create", None, json.dumps({"username": "bbb", "email": "y@d.io", "full_name": "B"}), None),
    ]
    req = spark.createDataFrame(rows, "request_id bigint, received_at string, resource string, action string, target_id bigint, body string, client_ip string")
    req = req.withColumn("received_at", req.received_at.cast("timestamp_ntz"))
    users = spark.createDataFrame([(10, "zzz", "z@d.io")], "id bigint, username string, email string")
    out = {r.request_id: (r.accepted, r.user_id) for r in wr.apply_user_signups(users, req).outcome.collect()}
    assert out == {1: (True, 11), 2: (False, None), 3: (True, 12)}


@pytest.mark.parametrize("scale", SCALES)
def test_category_creations_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    cats = _pd(root, "marketplace_categories")
    held = set(cats.name)
    next_id = int(cats.id.max())
    expected = {}
    for r in _requests(root, "categories", "create").itertuples():
        name = (_body(r.body) or {}).get("name")
        if r.request_id in valid and name not in held:
            held.add(name)
            next_id += 1
            expected[r.request_id] = next_id
        else:
            expected[r.request_id] = None
    t = Tables(spark, root)
    got = wr.apply_category_creations(t.categories, t.requests).outcome.toPandas()
    assert {r.request_id: (None if pd.isna(r.category_id) else int(r.category_id)) for r in got.itertuples()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_category_patches_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    cats = _pd(root, "marketplace_categories")
    state = {int(r.id): {"name": r.name, "description": r.description} for r in cats.itertuples()}
    changed = set()
    for r in _requests(root, "categories", "update").itertuples():
        b = _body(r.body)
        if r.request_id not in valid or pd.isna(r.target_id) or int(r.target_id) not in state:
            continue
        target = int(r.target_id)
        if "name" in b and any(cid != target and c["name"] == b["name"] for cid, c in state.items()):
            continue
        for f in ("name", "description"):
            if f in b:
                state[target][f] = b[f]
        changed.add(target)
    t = Tables(spark, root)
    result = wr.apply_category_patches(t.categories, t.requests)
    got = wr.category_states(result.tables["marketplace_categories"], result.outcome).toPandas()
    actual = {int(r.id): (r.name, None if pd.isna(r.description) else r.description, bool(r.changed)) for r in got.itertuples()}
    expected = {
        cid: (c["name"], None if c["description"] is None or pd.isna(c["description"]) else c["description"], cid in changed)
        for cid, c in state.items()
    }
    assert actual == expected


def test_category_names_pass_from_hand_to_hand(spark):
    # Requests made up for the test: three categories compete for few names.
    rng = random.Random(7)
    wishes = [(1, "A"), (2, "A"), (1, "B"), (2, "A"), *((rng.randint(1, 3), rng.choice("ABCDx")) for _ in range(60))]
    names, accepted = {1: "x", 2: "y", 3: "z"}, {}
    for k, (target, name) in enumerate(wishes):
        accepted[k] = all(held != name for other, held in names.items() if other != target)
        if accepted[k]:
            names[target] = name
    categories = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id bigint, name string").withColumn("description", F.lit(None).cast("string")).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    rows = [(k, "categories", "update", target, json.dumps({"name": name})) for k, (target, name) in enumerate(wishes)]
    requests = spark.createDataFrame(rows, "request_id bigint, resource string, action string, target_id bigint, body string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    result = wr.apply_category_patches(categories, requests)
    assert {r.request_id: r.accepted for r in result.outcome.collect()} == accepted
    assert {r.id: r.name for r in result.tables["marketplace_categories"].collect()} == names


@pytest.mark.parametrize("scale", SCALES)
def test_listing_conversions_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    messages = _pd(root, "messages").drop_duplicates("id").set_index("id")
    chats = _pd(root, "chats").drop_duplicates("id").set_index("id")
    listed = set(_pd(root, "marketplace_items").message_id)
    next_id = int(_pd(root, "marketplace_items").id.max())
    expected = {}
    for r in _requests(root, "marketplace_items", "convert").itertuples():
        b = _body(r.body) or {}
        mid, cid = b.get("message_id"), b.get("chat_id")
        ok = (
            r.request_id in valid
            and mid in messages.index
            and messages.loc[mid, "chat_id"] == cid
            and cid in chats.index
            and chats.loc[cid, "chat_type"] == "group"
            and mid not in listed
        )
        if ok:
            listed.add(mid)
            next_id += 1
            expected[r.request_id] = (next_id, int(messages.loc[mid, "sender_id"]))
        else:
            expected[r.request_id] = (None, None)
    t = Tables(spark, root)
    got = wr.apply_listing_conversions(t.items, t.messages, t.chats, t.requests).outcome.toPandas()
    actual = {
        r.request_id: (None if pd.isna(r.item_id) else int(r.item_id), None if pd.isna(r.seller_id) else int(r.seller_id))
        for r in got.itertuples()
    }
    assert actual == expected


@pytest.mark.parametrize("scale", SCALES)
def test_category_deletions_match_replay(spark, scale):
    root = data_dir(scale)
    cats = set(_pd(root, "marketplace_categories").id)
    used = set(_pd(root, "marketplace_items").category_id.dropna().astype(int))
    links = _pd(root, "seller_categories").drop_duplicates(["seller_profile_id", "category_id"])
    expected = {}
    for r in _requests(root, "categories", "delete").itertuples():
        target = None if pd.isna(r.target_id) else int(r.target_id)
        if target is not None and target in cats and target not in used:
            cats.discard(target)
            expected[r.request_id] = int((links.category_id == target).sum())
        else:
            expected[r.request_id] = None
    t = Tables(spark, root)
    got = wr.apply_category_deletions(t.categories, t.items, t.seller_categories, t.requests).outcome.toPandas()
    assert {r.request_id: (None if pd.isna(r.links_removed) else int(r.links_removed)) for r in got.itertuples()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_listing_patches_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    items = _pd(root, "marketplace_items").drop_duplicates("id").set_index("id")
    fields = ["title", "description", "price", "current_price", "is_negotiable", "status"]
    state = {}
    for r in _requests(root, "marketplace_items", "update").itertuples():
        if r.request_id not in valid or pd.isna(r.target_id) or int(r.target_id) not in items.index:
            continue
        b = _body(r.body)
        target = int(r.target_id)
        row = state.setdefault(target, {f: items.loc[target, f] for f in fields})
        for f in fields:
            if f in b:
                row[f] = b[f]
    t = Tables(spark, root)
    result = wr.apply_listing_patches(t.items, t.requests)
    got = wr.changed_listings(result.tables["marketplace_items"], result.outcome).toPandas().set_index("id")
    assert set(got.index) == set(state)

    def same(a, b):
        if a is None or (not isinstance(a, (list, dict, str)) and pd.isna(a)):
            return b is None or (not isinstance(b, (list, dict, str)) and pd.isna(b))
        if isinstance(a, (int, float)) and not isinstance(a, bool):
            return round(float(a), 2) == round(float(b), 2)
        return a == b

    for target, row in state.items():
        for f in fields:
            assert same(row[f], got.loc[target, f]), (target, f, row[f], got.loc[target, f])


def _clean_username(u):
    return None if u is None else u.replace(" ", "_")[:50]


def test_dedupe_handles_match_replay(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    cleaned = clean_signups(t.requests)
    base = {r.request_id: r.username for r in cleaned.select("request_id", "username").collect()}
    taken, expected = set(), {}
    for rid in sorted(base):
        name = base[rid] or ""
        if name and name not in taken:
            chosen = name
        else:
            k = 1
            while True:
                chosen = name[: 50 - len(f"_{k}")] + f"_{k}"
                if chosen not in taken:
                    break
                k += 1
        taken.add(chosen)
        expected[rid] = chosen
    got = {r.request_id: r.username for r in dedupe_handles(cleaned).collect()}
    assert got == expected
    assert len(set(got.values())) == len(got)


def test_dedupe_handles_repeats_and_empties(spark):
    # Made-up cleaned names: repeats, a literal that a generated name would take, NULL and empty.
    rows = [(1, "ana"), (2, "ana"), (3, "ana_1"), (4, None), (5, ""), (6, "ana"), (7, "x" * 50), (8, "x" * 50)]
    df = spark.createDataFrame(rows, "request_id bigint, username string")
    got = {r.request_id: r.username for r in dedupe_handles(df).collect()}
    assert got == {1: "ana", 2: "ana_1", 3: "ana_1_1", 4: "_1", 5: "_2", 6: "ana_2", 7: "x" * 50, 8: "x" * 48 + "_1"}


@pytest.mark.parametrize("scale", SCALES)
def test_chat_creations_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    known = set(_pd(root, "users").id)
    next_id = int(_pd(root, "chats").id.max())
    expected = {}
    for r in _requests(root, "chats", "create").itertuples():
        members = (_body(r.body) or {}).get("member_ids")
        ok = (
            r.request_id in valid
            and all(m in known for m in members)
            and len(set(members)) == len(members)
        )
        if ok:
            next_id += 1
            expected[r.request_id] = (next_id, members[0], len(members))
        else:
            expected[r.request_id] = (None, None, None)
    t = Tables(spark, root)
    got = wr.apply_chat_creations(t.chats, t.users, t.requests).outcome.toPandas()
    actual = {
        r.request_id: tuple(None if pd.isna(v) else int(v) for v in (r.chat_id, r.created_by, r.member_count))
        for r in got.itertuples()
    }
    assert actual == expected


@pytest.mark.parametrize("scale", SCALES)
def test_message_posts_match_replay(spark, scale):
    root = data_dir(scale)
    valid = _valid_ids(spark, root)
    chats, users = set(_pd(root, "chats").id), set(_pd(root, "users").id)
    next_id = int(_pd(root, "messages").id.max())
    expected = {}
    for r in _requests(root, "messages", "create").itertuples():
        b = _body(r.body) or {}
        if r.request_id in valid and b.get("chat_id") in chats and b.get("sender_id") in users:
            next_id += 1
            expected[r.request_id] = (next_id, b.get("message_type") or "text")
        else:
            expected[r.request_id] = (None, None)
    t = Tables(spark, root)
    got = wr.apply_message_posts(t.messages, t.chats, t.users, t.requests).outcome.toPandas()
    actual = {
        r.request_id: (None if pd.isna(r.message_id) else int(r.message_id), r.message_type) for r in got.itertuples()
    }
    assert actual == expected


@pytest.mark.parametrize("scale", SCALES)
def test_seller_signups_match_replay(spark, scale):
    root = data_dir(scale)
    users = set(_pd(root, "users").id)
    owners = set(_pd(root, "seller_profiles").user_id)
    categories = set(_pd(root, "marketplace_categories").id)
    next_id = int(_pd(root, "seller_profiles").id.max())
    expected = {}
    for r in _requests(root, "sellers", "create").itertuples():
        b = _body(r.body)
        uid = None if b is None else b.get("user_id")
        if b is not None and uid in users and uid not in owners:
            owners.add(uid)
            next_id += 1
            ids = sorted({c for c in (b.get("category_ids") or []) if c in categories})
            expected[r.request_id] = (next_id, ids)
        else:
            expected[r.request_id] = (None, None)
    t = Tables(spark, root)
    got = wr.apply_seller_signups(t.seller_profiles, t.seller_categories, t.users, t.categories, t.requests).outcome
    actual = {
        r.request_id: (r.profile_id, None if r.category_ids is None else list(r.category_ids)) for r in got.collect()
    }
    assert actual == expected


@pytest.mark.parametrize("scale", SCALES)
def test_seller_patches_match_replay(spark, scale):
    root = data_dir(scale)
    profiles = _pd(root, "seller_profiles").set_index("id")
    links = _pd(root, "seller_categories").drop_duplicates(["seller_profile_id", "category_id"])
    categories = set(_pd(root, "marketplace_categories").id)
    fields = ["display_name", "bio", "location", "contact_info"]
    state = {}
    for r in _requests(root, "sellers", "update").itertuples():
        b = _body(r.body)
        if b is None or pd.isna(r.target_id) or int(r.target_id) not in profiles.index:
            continue
        pid = int(r.target_id)
        row = state.setdefault(
            pid,
            {
                **{f: profiles.loc[pid, f] for f in fields},
                "category_ids": sorted(links[links.seller_profile_id == pid].category_id),
                "updated_at": profiles.loc[pid, "updated_at"],
            },
        )
        for f in fields:
            if f in b:
                row[f] = b[f]
        if any(f in b for f in fields):
            row["updated_at"] = r.received_at
        if b.get("category_ids") is not None:
            row["category_ids"] = sorted({c for c in b["category_ids"] if c in categories})
    t = Tables(spark, root)
    result = wr.apply_seller_patches(t.seller_profiles, t.seller_categories, t.categories, t.requests)
    got = wr.changed_profiles(result.tables["seller_profiles"], result.tables["seller_categories"], result.outcome)
    actual = {r.id: r.asDict() for r in got.collect()}
    assert set(actual) == set(state)
    for pid, row in state.items():
        for f in fields:
            want = None if row[f] is None or (not isinstance(row[f], str) and pd.isna(row[f])) else row[f]
            assert actual[pid][f] == want, (pid, f)
        assert list(actual[pid]["category_ids"]) == [int(c) for c in row["category_ids"]]
        want_at = None if pd.isna(row["updated_at"]) else pd.Timestamp(row["updated_at"]).to_pydatetime()
        assert actual[pid]["updated_at"] == want_at, pid


@pytest.mark.parametrize("entity,ids", [("users", [1, 2, 3, 5]), ("chats", [1, 2, 17]), ("messages", [1, 2, 3])])
def test_cascade_delete_matches_replay(spark, entity, ids):
    from souk.operators.integrity import cascade_delete
    from souk.operators.nested import id_frame
    from souk.plans.jobs import _raw_tables

    root = data_dir("sf0.01")
    frames = {t: _pd(root, t).drop_duplicates() for t in ["users", "chats", "chat_members", "messages", "marketplace_items", "seller_profiles", "seller_categories"]}
    gone_users = set(ids) if entity == "users" else set()
    gone_chats = set(ids) if entity == "chats" else set()
    msgs = frames["messages"]
    gone_msgs = set(msgs[msgs.sender_id.isin(gone_users) | msgs.chat_id.isin(gone_chats)].id)
    if entity == "messages":
        gone_msgs |= set(ids)
    items = frames["marketplace_items"]
    keep_items = items[~(items.seller_id.isin(gone_users) | items.chat_id.isin(gone_chats) | items.message_id.isin(gone_msgs))]
    profiles = frames["seller_profiles"]
    gone_profiles = set(profiles[profiles.user_id.isin(gone_users)].id)
    members = frames["chat_members"]
    expected_after = {
        "users": len(frames["users"]) - frames["users"].id.isin(gone_users).sum(),
        "chats": len(frames["chats"]) - frames["chats"].id.isin(gone_chats).sum(),
        "chat_members": (~(members.user_id.isin(gone_users) | members.chat_id.isin(gone_chats))).sum(),
        "messages": (~msgs.id.isin(gone_msgs)).sum(),
        "marketplace_items": len(keep_items),
        "seller_profiles": len(profiles) - len(gone_profiles),
        "seller_categories": (~frames["seller_categories"].seller_profile_id.isin(gone_profiles)).sum(),
    }
    counts, _ = cascade_delete(_raw_tables(spark, root), entity, id_frame(spark, ids), list(expected_after))
    got = {r.table_name: r.rows_after for r in counts.collect()}
    assert got == {k: int(v) for k, v in expected_after.items()}


def _replay_handles(names):
    taken, out = set(), {}
    for rid, name in names:
        base = name or ""
        if base and base not in taken:
            chosen = base
        else:
            k = 1
            while True:
                chosen = base[: 50 - len(f"_{k}")] + f"_{k}"
                if chosen not in taken:
                    break
                k += 1
        taken.add(chosen)
        out[rid] = chosen
    return out


def test_dedupe_handles_mixed_groups(spark):
    # Made-up cleaned names: a large repeated group, empties, literal clashes and long names.
    names = [(i, "bea") for i in range(1, 400)]
    names += [(400 + i, None if i % 2 else "") for i in range(60)]
    names += [(500, "bea_7"), (501, "bea_1000"), (502, "cid"), (503, "cid_1"), (504, "cid"), (505, "cid")]
    names += [(600 + i, "y" * 49) for i in range(12)]
    names += [(700, "dan_2"), (701, "dan"), (702, "dan"), (703, "dan"), (704, "eve_x"), (705, "eve_x")]
    df = spark.createDataFrame(names, "request_id bigint, username string")
    got = {r.request_id: r.username for r in dedupe_handles(df).collect()}
    assert got == _replay_handles(sorted(names))


def test_large_clashing_name_groups_are_settled_without_one_task(spark, monkeypatch):
    # Made-up cleaned names: hot names among requested names with numbers, long ones that are cut, and empties.
    rng = random.Random(7)
    pool = ["", "a", "a", "a", "a_1", "a_7", "a_1_1", "a_01", "_2", "b" * 50, "b" * 49, "b" * 48 + "_1", "b" * 47 + "_10"]
    names = [f"u_{k}" for k in range(1, 40)] + ["u"] * 60 + [rng.choice(pool) for _ in range(400)]
    rows = [(i, n or None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "request_id bigint, username string")
    monkeypatch.setattr(cleaning, "REPLAYED", 0)
    monkeypatch.setattr(cleaning, "CHUNK", 50)
    monkeypatch.setattr(cleaning, "_assign", None)
    assert {r.request_id: r.username for r in dedupe_handles(df).collect()} == _replay_handles(rows)
