"""JSON text columns: decoding listings' image URLs and reading request bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Text in single quotes is no JSON, though Spark reads it unless told otherwise.
STRICT = {"allowSingleQuotes": "false"}


def decode_url_list(text: Column) -> Column:
    """JSON array text to ``array<string>``.

    An array gives its elements as text (numbers as their decimal text);
    ``[]`` gives an empty list; NULL, blank, invalid JSON or any non-array
    value gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.startswith("["), F.from_json(trimmed, "array<string>"))


def encode_url_list(urls: Column) -> Column:
    """Compact JSON array text; NULL for a NULL or empty list."""
    return F.when(F.size(urls) > 0, F.to_json(urls))


def body_keys(body: Column) -> Column:
    """Top-level keys present in a JSON object body (NULL if not an object)."""
    return F.when(is_json_object(body), F.json_object_keys(body))


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object.

    The parser stops at the end of the first value. Inside an outer object,
    text behind that value breaks the outer one, whose last field then is lost.
    """
    whole = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"ended":true}')), "body string, ended boolean", STRICT)
    is_object = F.trim(body).startswith("{") & F.json_object_keys(body).isNotNull()
    return F.coalesce(is_object & whole.getField("ended"), F.lit(False))


def has_key(body: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(body_keys(body), F.lit(key)), F.lit(False))


def url_list_sql(column: str) -> str:
    """DuckDB expression with the same decoding as ``decode_url_list``."""
    t = f"trim({column})"
    return f"CASE WHEN json_valid({t}) AND json_type({t}) = 'ARRAY' THEN json_extract_string({t}, '$[*]') END"
