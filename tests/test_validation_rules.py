"""Each validation rule on made-up request bodies, and sign-up field cleaning."""

import json

import pytest
from pyspark.sql import functions as F

from souk.operators.cleaning import clean_signups
from souk.operators.requests import validate

OK_USER = {"username": "ana_b", "email": "ana@mail.example", "full_name": "Ana B", "phone_number": "+34 600"}

# Made-up request bodies: (resource, action, target_id, body, valid)
CASES = [
    ("users", "create", None, OK_USER, True),
    ("users", "create", None, {**OK_USER, "username": "ab"}, False),
    ("users", "create", None, {**OK_USER, "username": "x" * 51}, False),
    ("users", "create", None, {**OK_USER, "email": "a@b"}, False),
    ("users", "create", None, {**OK_USER, "email": "a b@c.de"}, False),
    ("users", "create", None, {**OK_USER, "email": "a@@c.de"}, False),
    ("users", "create", None, {**OK_USER, "email": "@c.de"}, False),
    ("users", "create", None, {**OK_USER, "email": "a@.de"}, False),
    ("users", "create", None, {**OK_USER, "email": "a@b."}, False),
    ("users", "create", None, {**OK_USER, "email": "a@.b.c"}, True),
    ("users", "create", None, {**OK_USER, "full_name": ""}, False),
    ("users", "create", None, {**OK_USER, "phone_number": "1" * 21}, False),
    ("users", "create", None, {k: v for k, v in OK_USER.items() if k != "phone_number"}, True),
    ("chats", "create", None, {"chat_type": "group", "member_ids": [1, 2]}, True),
    ("chats", "create", None, {"chat_type": "channel", "member_ids": [1, 2]}, False),
    ("chats", "create", None, {"chat_type": "private", "member_ids": [1]}, False),
    ("messages", "create", None, {"chat_id": 1, "sender_id": 2, "content": " "}, True),
    ("messages", "create", None, {"chat_id": 1, "sender_id": 2, "content": ""}, False),
    ("messages", "create", None, {"chat_id": 1, "content": "hi"}, False),
    ("marketplace_items", "convert", None, {"message_id": 1, "chat_id": 2, "title": "t", "price": 0.01}, True),
    ("marketplace_items", "convert", None, {"message_id": 1, "chat_id": 2, "title": "t", "price": 0}, False),
    ("marketplace_items", "convert", None, {"message_id": 1, "chat_id": 2, "title": "t", "price": 5, "currency": "EURO"}, False),
    ("marketplace_items", "update", 3, {"status": "sold"}, True),
    ("marketplace_items", "update", 3, {"status": "gone"}, False),
    ("marketplace_items", "update", 3, {"title": None}, False),
    ("marketplace_items", "update", 3, {"price": None}, False),
    ("marketplace_items", "update", 3, {"current_price": None}, True),
    ("marketplace_items", "update", None, {"status": "sold"}, False),
    ("categories", "create", None, {"name": "Bicis"}, True),
    ("categories", "create", None, {"name": ""}, False),
    ("categories", "update", 1, {"name": None}, False),
    ("categories", "update", 1, {"description": None}, True),
    ("categories", "delete", 1, None, True),
    ("categories", "delete", None, None, False),
    ("sellers", "create", None, {"user_id": 1}, True),
    ("sellers", "update", 1, "not json", False),
]


def _requests(spark):
    rows = []
    for i, (res, act, target, body, _) in enumerate(CASES):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((i + 1, "2025-01-01 00:00:00", res, act, target, text, None))
    df = spark.createDataFrame(
        rows, "request_id bigint, received_at string, resource string, action string, target_id bigint, body string, client_ip string"
    )
    return df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def test_rules(spark):
    got = {r.request_id: (r.valid, r.reason) for r in validate(_requests(spark)).collect()}
    for i, case in enumerate(CASES):
        valid, reason = got[i + 1]
        assert valid == case[4], (case, reason)
        assert (reason is None) == valid


@pytest.mark.parametrize(
    "raw,expected",
    [
        ({"username": "a b c", "email": "x" * 120 + "@d.io", "phone_number": " +34 (600) 11-22"}, ("a_b_c", "x" * 95 + "@d.io", "+346001122")),
        ({"username": None, "email": "no-at-" + "y" * 200, "phone_number": "+"}, (None, ("no-at-" + "y" * 200)[:100], "+")),
        ({"username": "u", "email": "a@" + "d" * 120, "phone_number": "abc"}, ("u", "a@" + "d" * 120, None)),
    ],
)
def test_cleaning(spark, raw, expected):
    body = json.dumps({"full_name": "N", **raw})
    df = spark.createDataFrame(
        [(1, "2025-01-01 00:00:00", "users", "create", None, body, None)],
        "request_id bigint, received_at string, resource string, action string, target_id bigint, body string, client_ip string",
    )
    (row,) = clean_signups(df).collect()
    assert (row.username, row.email, row.phone_number) == expected
