"""Write requests: body fields, validation rules and first-failing-rule reasons.

A request is one row of the service's request log (``request_id``,
``received_at``, ``resource``, ``action``, ``target_id``, ``body``). Bodies are
JSON text; a field that is absent reads as NULL, and ``present(field)`` tells
an absent field from an explicit ``null`` where updates need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.jsontext import is_json_object

# Body fields of every request kind; numbers that are money are read as text.
BODY_DDL = (
    "username string, email string, full_name string, phone_number string, bio string, avatar_url string, "
    "name string, chat_type string, description string, member_ids array<bigint>, "
    "chat_id bigint, sender_id bigint, content string, message_type string, "
    "message_id bigint, title string, price string, currency string, category_id bigint, "
    "image_urls string, is_negotiable boolean, current_price string, status string, "
    "user_id bigint, display_name string, location string, contact_info string, category_ids array<bigint>"
)

# Listing states the service accepts.
LISTING_STATUSES = ["active", "sold", "cancelled", "pending"]
# Chat kinds the service accepts at creation.
CHAT_TYPES = ["private", "group"]
# Address shape: one '@', no white space, a local part, and a dot inside the domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def with_body(requests: DataFrame) -> DataFrame:
    """Requests with the parsed body as struct ``b`` and its key list ``keys``."""
    obj = is_json_object(F.col("body"))
    return requests.withColumn("is_object", obj).withColumn(
        "b", F.when(obj, F.from_json(F.col("body"), BODY_DDL))
    ).withColumn("keys", F.when(obj, F.json_object_keys(F.col("body"))))


def field(name: str) -> Column:
    return F.col(f"b.{name}")


def present(name: str) -> Column:
    """True when the body names the field, even with ``null``."""
    return F.coalesce(F.array_contains(F.col("keys"), F.lit(name)), F.lit(False))


def money(name: str) -> Column:
    """A money field as an exact decimal (NULL when absent, null or not a number)."""
    return field(name).try_cast("decimal(38,10)")


def cents(name: str) -> Column:
    return F.round(money(name), 2).try_cast("decimal(10,2)")


def _len_between(c: Column, lo: int, hi: int) -> Column:
    return c.isNotNull() & (F.char_length(c) >= lo) & (F.char_length(c) <= hi)


def _at_most(c: Column, hi: int) -> Column:
    return c.isNull() | (F.char_length(c) <= hi)


def _positive(name: str) -> Column:
    return F.coalesce(money(name) > 0, F.lit(False))


def _rules(resource: str, action: str) -> list[tuple[Column, str]]:
    """(passes, reason) pairs of one request kind, in checking order."""
    if (resource, action) == ("users", "create"):
        email = field("email")
        return [
            (_len_between(field("username"), 3, 50), "username must be 3-50 characters"),
            (email.isNotNull() & (F.char_length(email) <= 100), "email is required, at most 100 characters"),
            (F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False)), "email is not a valid address"),
            (_len_between(field("full_name"), 1, 100), "full_name must be 1-100 characters"),
            (_at_most(field("phone_number"), 20), "phone_number must be at most 20 characters"),
        ]
    if (resource, action) == ("chats", "create"):
        return [
            (F.coalesce(field("chat_type").isin(CHAT_TYPES), F.lit(False)), "chat_type must be private or group"),
            (F.coalesce(F.size(field("member_ids")) >= 2, F.lit(False)), "member_ids must list at least 2 users"),
        ]
    if (resource, action) == ("messages", "create"):
        return [
            (field("chat_id").isNotNull(), "chat_id is required"),
            (field("sender_id").isNotNull(), "sender_id is required"),
            (_len_between(field("content"), 1, 1 << 30), "content must not be empty"),
        ]
    if (resource, action) == ("marketplace_items", "convert"):
        return [
            (field("message_id").isNotNull(), "message_id is required"),
            (field("chat_id").isNotNull(), "chat_id is required"),
            (_len_between(field("title"), 1, 200), "title must be 1-200 characters"),
            (_positive("price"), "price must be greater than 0"),
            (_at_most(field("currency"), 3), "currency must be at most 3 characters"),
        ]
    if (resource, action) == ("marketplace_items", "update"):
        return [
            (~present("title") | _len_between(field("title"), 1, 200), "title must be 1-200 characters"),
            (~present("price") | _positive("price"), "price must be greater than 0"),
            (
                ~present("current_price") | field("current_price").isNull() | _positive("current_price"),
                "current_price must be greater than 0",
            ),
            (
                ~present("status") | field("status").isNull() | field("status").isin(LISTING_STATUSES),
                "status must be active, sold, cancelled or pending",
            ),
        ]
    if (resource, action) == ("categories", "create"):
        return [(_len_between(field("name"), 1, 100), "name must be 1-100 characters")]
    if (resource, action) == ("categories", "update"):
        return [(~present("name") | _len_between(field("name"), 1, 100), "name must be 1-100 characters")]
    return []


def _kind(resource: str, action: str) -> Column:
    return (F.col("resource") == F.lit(resource)) & (F.col("action") == F.lit(action))


KINDS = [
    ("users", "create"),
    ("chats", "create"),
    ("messages", "create"),
    ("marketplace_items", "convert"),
    ("marketplace_items", "update"),
    ("categories", "create"),
    ("categories", "update"),
    ("categories", "delete"),
    ("sellers", "create"),
    ("sellers", "update"),
]


def first_failure(resource: str | None = None, action: str | None = None) -> Column:
    """The reason of the first failing rule, NULL when the request is valid.

    With a kind given, only that kind's rules are built (for filtered inputs).
    """
    needs_body = F.col("action") != F.lit("delete")
    needs_target = F.col("action").isin("update", "delete")
    reason = F.when(needs_body & ~F.col("is_object"), F.lit("body is not a JSON object")).when(
        needs_target & F.col("target_id").isNull(), F.lit("target_id is required")
    )
    kinds = KINDS if resource is None else [(resource, action)]
    for res, act in kinds:
        for ok, why in _rules(res, act):
            reason = reason.when(_kind(res, act) & ~F.coalesce(ok, F.lit(False)), F.lit(why))
    return reason


def validate(requests: DataFrame) -> DataFrame:
    """One row per request: validity and the first failing rule."""
    checked = with_body(requests).withColumn("reason", first_failure())
    return checked.select(
        "request_id", "resource", "action", F.col("reason").isNull().alias("valid"), "reason"
    )


def of_kind(requests: DataFrame, resource: str, action: str) -> DataFrame:
    """Requests of one kind with parsed body and their validation reason."""
    rows = requests.filter(_kind(resource, action))
    return with_body(rows).withColumn("reason", first_failure(resource, action))
