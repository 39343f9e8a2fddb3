"""WARC derivatives: linked metadata and plain text of captured responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RECORDS = """refers_to string, record_id string, type string, target_uri string, date string,
content_type string, block_digest string, payload_digest string, record binary"""

_HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|head|body|blockquote|pre)\b[^>]*>")
_TAG = re.compile(r"<[^>]*>")
_TITLE = re.compile(r"(?is)<title[^>]*>(.*?)</title>")
_LINK = re.compile(r"""(?is)<a\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""")
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w-]+)")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, lower-case header fields and body of a WARC record or HTTP message."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    return first, {name.strip().lower(): value.strip() for name, _, value in fields}, body


def build_record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC/1.1 record."""
    fields = {"WARC-Type": kind, **headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in fields.items()], "\r\n"]).encode() + block + b"\r\n\r\n"


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def derive(record: bytes) -> list[tuple]:
    """The metadata and the conversion record of a response record, as rows of RECORDS."""
    _, warc, message = split_headers(record)
    message = message[: int(warc["content-length"])] if warc.get("content-length", "").isdigit() else message
    status, http, payload = split_headers(message)
    source = warc.get("warc-record-id", "")
    named = _CHARSET.search(http.get("content-type", ""))
    try:
        page = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    title = _TITLE.search(page)
    facts = [("status", status), *[(f"http-{k}", v) for k, v in http.items()], ("payload-digest", digest(payload))]
    facts += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    facts += [("outlink", html.unescape(link)) for link in dict.fromkeys(_LINK.findall(page))]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts).encode()),
        "conversion": ("text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace")),
    }
    out = []
    for kind, (content_type, block) in blocks.items():
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind} {digest(message)}')}>"
        headers = {
            "WARC-Record-ID": own,
            "WARC-Refers-To": source,
            "WARC-Target-URI": warc.get("warc-target-uri", ""),
            "WARC-Date": warc.get("warc-date", ""),
            "Content-Type": content_type,
        }
        row = (source, own, kind, headers["WARC-Target-URI"], headers["WARC-Date"], content_type, digest(block), digest(payload))
        out.append((*row, build_record(kind, headers, block)))
    return out


def _derive_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in re.split(r",\s*", RECORDS)]
    for batch in batches:
        yield pd.DataFrame([row for record in batch["record"] if record is not None for row in derive(record)], columns=names)


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response in ``responses(record)``: its metadata and its plain text.

    Both name the response in ``refers_to`` and keep its address and date.
    Identifiers follow from the source, so a repeated run yields the same
    records, and repeated responses yield repeated ones. Empty pages have an
    empty text; NULL isn't a response and yields nothing.
    """
    return responses.select("record").mapInPandas(_derive_batches, RECORDS)
