"""Reading the service's paged list endpoints as a Spark data source.

Each endpoint returns pages ``{"items": [...], "page", "page_size",
"has_next", "total", "total_pages"}``. Page 1 is fetched when the read is
planned, to learn ``total_pages``; the remaining pages are split into input
partitions of consecutive page ranges, so executors fetch them in parallel.
Transient failures (HTTP 429, 500, 502, 503, 504) are retried with
exponential backoff, five attempts in all; a page that still fails fails the
task (or, with ``on_error=skip``, leaves a row with its number and no item).

The source only moves bytes: it yields each item as JSON text, and
``read_paged`` types the items with Spark SQL (``from_json``, UTC times,
exact prices), exactly as for the record log.

``url`` is either an ``http(s)://`` base URL, fetched as
``{url}/{endpoint}?page=N&page_size=S&include_total=true``, or a folder with a
recorded copy of the service's answers. There ``{url}/{endpoint}/block={B}/``
holds the pages whose ``block_of`` is B, one JSON page per line, so that long
lists need few files and each is read once.
"""

from __future__ import annotations

import sys

import glob
import json
import os
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from souk.sources import envelopes as env

# Functions of this module run inside Python workers; shipping them by value
# means workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRY_STATUS = {429, 500, 502, 503, 504}
ATTEMPTS = 5
PAGE_SIZE = 250
# Pages that one task fetches, and that a recorded copy keeps in one folder.
BLOCK_PAGES = 32


class TransientError(Exception):
    """A page fetch that may succeed when tried again."""


def _fetch_http(url: str, endpoint: str, page: int, page_size: int, timeout: float) -> dict:
    target = f"{url.rstrip('/')}/{endpoint}?page={page}&page_size={page_size}&include_total=true"
    try:
        with urllib.request.urlopen(target, timeout=timeout) as response:
            return json.loads(response.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        if err.code in RETRY_STATUS:
            raise TransientError(f"{target}: HTTP {err.code}") from err
        raise
    except urllib.error.URLError as err:
        raise TransientError(f"{target}: {err.reason}") from err


def block_of(page: int | Column) -> int | Column:
    """The recorded folder of a page, named by the number of pages before it."""
    return page - 1 - (page - 1) % BLOCK_PAGES


def _fetch_folder(url: str, endpoint: str, page: int, kept: dict[int, dict[int, dict]]) -> dict:
    """A recorded page; ``kept`` holds the pages of the folder read last, by number."""
    block = block_of(page)
    if block not in kept:
        kept.clear()
        kept[block] = {}
        for path in glob.glob(os.path.join(url, endpoint, f"block={block}", "[!_.]*")):
            with open(path, encoding="utf-8") as handle:
                kept[block].update((body["page"], body) for body in map(json.loads, filter(str.strip, handle)))
    if page not in kept[block]:
        raise FileNotFoundError(f"no page {page} for {endpoint} under {url}")
    return kept[block][page]


def fetch_page(
    url: str, endpoint: str, page: int, page_size: int = PAGE_SIZE, timeout: float = 30.0, kept: dict[int, dict[int, dict]] | None = None
) -> dict:
    """One page, retried with backoff on transient failures.

    Calls for pages of a recorded copy that share ``kept`` read each folder once.
    """
    delay = 0.5
    for attempt in range(1, ATTEMPTS + 1):
        try:
            if url.startswith(("http://", "https://")):
                return _fetch_http(url, endpoint, page, page_size, timeout)
            return _fetch_folder(url, endpoint, page, {} if kept is None else kept)
        except TransientError:
            if attempt == ATTEMPTS:
                raise
            time.sleep(delay)
            delay *= 2
    raise AssertionError("unreachable")


class PageRange(InputPartition):
    def __init__(self, first: int, last: int | None):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.endpoint = options["endpoint"]
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.pages_per_partition = int(options.get("pages_per_partition", BLOCK_PAGES))
        self.skip_errors = options.get("on_error", "fail") == "skip"

    def partitions(self):
        first = fetch_page(self.url, self.endpoint, 1, self.page_size)
        total_pages = first.get("total_pages")
        if total_pages is None:
            total = first.get("total")
            if total is None:
                # Without totals only ``has_next`` tells where the list ends, so one task follows it.
                return [PageRange(1, None)]
            total_pages = -(-int(total) // self.page_size)
        total_pages = max(int(total_pages), 1)
        step = self.pages_per_partition
        return [PageRange(p, min(p + step - 1, total_pages)) for p in range(1, total_pages + 1, step)]

    def read(self, partition: PageRange):
        kept = {}
        for page in range(partition.first, (partition.last or sys.maxsize) + 1):
            try:
                body = fetch_page(self.url, self.endpoint, page, self.page_size, kept=kept)
            except Exception:
                # What follows a failed page is unknown where only ``has_next`` leads on.
                if self.skip_errors and partition.last is not None:
                    yield (page, None)
                    continue
                raise
            for item in body.get("items") or []:
                yield (page, json.dumps(item, ensure_ascii=False))
            if partition.last is None and not body.get("has_next"):
                return


class PagedSource(DataSource):
    """``spark.read.format("souk_paged")``: items of a paged list endpoint as JSON text."""

    @classmethod
    def name(cls) -> str:
        return "souk_paged"

    def schema(self) -> str:
        return "page int, item string"

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(self.options)


# Endpoint name of each resource, and the record layout its items follow.
ENDPOINTS = {"users": "users", "chats": "chats", "messages": "messages", "marketplace_items": "marketplace"}


def _raw_items(spark: SparkSession, url: str, resource: str, page_size: int, on_error: str) -> DataFrame:
    spark.dataSource.register(PagedSource)
    return (
        spark.read.format("souk_paged")
        .option("url", url)
        .option("endpoint", ENDPOINTS[resource])
        .option("page_size", str(page_size))
        .option("on_error", on_error)
        .load()
    )


def _typed(raw: DataFrame, resource: str) -> DataFrame:
    ddl = env.RECORD_DDL[resource]
    names = [f.split()[0] for f in ddl.split(", ")]
    decoded = raw.filter("item is not null").select(F.from_json("item", ddl).alias("r"))
    return decoded.select(*[env.typed_field(n, F.col(f"r.{n}")) for n in names])


def read_paged(spark: SparkSession, url: str, resource: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every item of one resource's endpoint, typed like the operational table; a page that fails fails the read."""
    return _typed(_raw_items(spark, url, resource, page_size, "fail"), resource)


def read_paged_or_skip(spark: SparkSession, url: str, resource: str, page_size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """The items of the pages that could be read, as in ``read_paged``, and the numbers (``page``) of the others.

    Pages are fetched once and kept, so both tables tell of the same fetch.
    """
    from souk.plans.storage import shared_dir

    shared_dir(spark)
    raw = _raw_items(spark, url, resource, page_size, "skip").checkpoint()
    return _typed(raw, resource), raw.filter("item is null").select("page")
