"""The whole request log against a replay that applies one request after another."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from souk.operators.requests import validate
from souk.plans.request_log import apply_request_log
from souk.sources.tables import Tables
from tests.conftest import data_dir

KEYS = {"chat_members": ["user_id", "chat_id"], "seller_categories": ["seller_profile_id", "category_id"]}
TABLES = ["users", "chats", "chat_members", "messages", "marketplace_categories", "seller_profiles", "seller_categories", "marketplace_items"]


class Service:
    """Tables as dicts of rows; ``apply`` handles one request and returns the id of its record, or None."""

    def __init__(self, frames: dict[str, pd.DataFrame]) -> None:
        rows = lambda name: {r["id"]: r for r in frames[name].to_dict("records")}
        self.users, self.chats, self.messages = rows("users"), rows("chats"), rows("messages")
        self.items, self.categories, self.profiles = rows("marketplace_items"), rows("marketplace_categories"), rows("seller_profiles")
        self.members = {(r.user_id, r.chat_id) for r in frames["chat_members"].itertuples()}
        self.links = {(r.seller_profile_id, r.category_id) for r in frames["seller_categories"].itertuples()}
        self.names, self.emails = {u["username"] for u in self.users.values()}, {u["email"] for u in self.users.values()}
        self.listed, self.owners = {i["message_id"] for i in self.items.values()}, {p["user_id"] for p in self.profiles.values()}
        self.next = {name: max(table, default=0) + 1 for name, table in vars(self).items() if isinstance(table, dict)}

    def add(self, table: str, row: dict) -> int:
        number = self.next[table]
        self.next[table] += 1
        getattr(self, table)[number] = row
        return number

    def link(self, profile: int, ids: list | None) -> None:
        self.links |= {(profile, c) for c in ids or [] if c in self.categories}

    def name_taken(self, name: str, target: int | None = None) -> bool:
        return any(c["name"] == name for k, c in self.categories.items() if k != target)

    def apply(self, kind: tuple[str, str], target: int | None, b: dict) -> int | None:
        match kind:
            case "users", "create" if b["username"] not in self.names and b["email"] not in self.emails:
                self.names.add(b["username"])
                self.emails.add(b["email"])
                return self.add("users", b)
            case "chats", "create" if all(m in self.users for m in b["member_ids"]) and len(set(b["member_ids"])) == len(b["member_ids"]):
                chat = self.add("chats", b)
                self.members |= {(m, chat) for m in b["member_ids"]}
                return chat
            case "messages", "create" if b["chat_id"] in self.chats and b["sender_id"] in self.users:
                return self.add("messages", b)
            case "marketplace_items", "convert":
                message, chat = self.messages.get(b["message_id"]), self.chats.get(b["chat_id"])
                if message and chat and message["chat_id"] == b["chat_id"] and chat["chat_type"] == "group" and b["message_id"] not in self.listed:
                    self.listed.add(b["message_id"])
                    return self.add("items", {"category_id": b.get("category_id"), "title": b["title"]})
            case "marketplace_items", "update" if target in self.items:
                self.items[target].update({k: v for k, v in b.items() if k == "title"})
                return target
            case "categories", "create" if not self.name_taken(b["name"]):
                return self.add("categories", {"name": b["name"]})
            case "categories", "update" if target in self.categories and not ("name" in b and self.name_taken(b["name"], target)):
                self.categories[target].update({k: v for k, v in b.items() if k == "name"})
                return target
            case "categories", "delete" if target in self.categories and all(i["category_id"] != target for i in self.items.values()):
                del self.categories[target]
                self.links = {(p, c) for p, c in self.links if c != target}
                return target
            case "sellers", "create" if b.get("user_id") in self.users and b["user_id"] not in self.owners:
                self.owners.add(b["user_id"])
                profile = self.add("profiles", b)
                self.link(profile, b.get("category_ids"))
                return profile
            case "sellers", "update" if target in self.profiles:
                if b.get("category_ids") is not None:
                    self.links = {(p, c) for p, c in self.links if p != target}
                    self.link(target, b["category_ids"])
                return target
        return None


def check(spark, root: str, out: str) -> pd.DataFrame:
    """Run the job, compare it with the service and return the outcome."""
    frames = {t: pd.read_parquet(f"{root}/{t}.parquet").drop_duplicates(KEYS.get(t, ["id"])) for t in TABLES}
    valid = {r.request_id for r in validate(Tables(spark, root).requests).filter("valid").collect()}
    service, expected = Service(frames), {}
    for r in pd.read_parquet(f"{root}/api_requests.parquet").sort_values("request_id").itertuples():
        target = None if pd.isna(r.target_id) else int(r.target_id)
        expected[r.request_id] = service.apply((r.resource, r.action), target, json.loads(r.body or "{}")) if r.request_id in valid else None
    got = apply_request_log(spark, root, out).toPandas()
    assert {r.request_id: None if pd.isna(r.record_id) else int(r.record_id) for r in got.itertuples()} == expected
    assert (got.accepted == got.record_id.notna()).all()

    after = Tables(spark, f"{out}/tables")
    assert {(r.id, r.name) for r in after.raw("marketplace_categories").collect()} == {(k, c["name"]) for k, c in service.categories.items()}
    assert {(r.id, r.title) for r in after.raw("marketplace_items").collect()} == {(k, i["title"]) for k, i in service.items.items()}
    assert {tuple(r)[:2] for r in after.raw("seller_categories").collect()} == service.links
    assert {tuple(r)[:2] for r in after.raw("chat_members").collect()} == service.members
    for name, own in (("users", service.users), ("chats", service.chats), ("messages", service.messages), ("seller_profiles", service.profiles)):
        assert sorted(r.id for r in after.raw(name).select("id").collect()) == sorted(own)
    assert spark.read.parquet(f"{out}/rejected").filter("reason is null").count() == 0
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_one_request_after_another(spark, tmp_path, scale):
    check(spark, data_dir(scale), f"{tmp_path}/out")


def test_later_requests_see_earlier_ones(spark, tmp_path):
    root = data_dir("sf0.001")
    top = {t: int(pd.read_parquet(f"{root}/{t}.parquet").id.max()) for t in TABLES if t not in KEYS}
    user, chat, message, category, seller = (top[t] + 1 for t in ("users", "chats", "messages", "marketplace_categories", "seller_profiles"))
    # Made-up requests that build on each other, with names that are taken, freed and taken again.
    person = lambda n: {"username": f"new_{n}", "email": f"new_{n}@d.io", "full_name": "N"}
    log = [
        ("messages", "create", None, {"chat_id": chat, "sender_id": user, "content": "too early"}),
        ("users", "create", None, person(1)),
        ("users", "create", None, person(1)),
        ("users", "create", None, person(2)),
        ("chats", "create", None, {"chat_type": "group", "member_ids": [user, user + 1]}),
        ("messages", "create", None, {"chat_id": chat, "sender_id": user + 1, "content": "hello"}),
        ("categories", "create", None, {"name": "Kites"}),
        ("sellers", "create", None, {"user_id": user, "category_ids": [category, category + 1]}),
        ("categories", "create", None, {"name": "Kites"}),
        ("categories", "update", category, {"name": "Wings"}),
        ("categories", "create", None, {"name": "Kites"}),
        ("categories", "delete", category + 1, None),
        ("categories", "update", category, {"name": "Kites"}),
        ("categories", "create", None, {"name": "Wings"}),
        ("marketplace_items", "convert", None, {"message_id": message, "chat_id": chat, "title": "A kite", "price": 5, "category_id": category}),
        ("marketplace_items", "convert", None, {"message_id": message, "chat_id": chat, "title": "Again", "price": 5}),
        ("categories", "delete", category, None),
        ("categories", "delete", category + 2, None),
        ("sellers", "update", seller, {"category_ids": [category, category + 1, category + 2]}),
        ("marketplace_items", "update", top["marketplace_items"] + 1, {"title": "A red kite"}),
        ("sellers", "remove", seller, None),
    ]
    for name in TABLES:
        os.symlink(f"{root}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    rows = [(k + 1, r, a, t, None if b is None else json.dumps(b)) for k, (r, a, t, b) in enumerate(log)]
    frame = spark.createDataFrame(rows, "request_id bigint, resource string, action string, target_id bigint, body string")
    frame = frame.withColumn("received_at", F.lit("2025-01-01").cast("timestamp_ntz")).withColumn("client_ip", F.lit("x"))
    frame.select(Tables(spark, root).requests.columns).write.parquet(f"{tmp_path}/api_requests.parquet")
    got = check(spark, str(tmp_path), f"{tmp_path}/out").sort_values("request_id")
    assert [int(x) for x in got.accepted] == [0, 1, 0, 1, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 1, 0, 0, 1, 1, 1, 0]
