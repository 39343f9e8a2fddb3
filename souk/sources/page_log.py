"""Paging through list endpoints that fail now and then, with a record of every page.

Where pages come from is up to a page source: any object that answers
``source(page, attempt)`` with an HTTP status and the page's items. ``page`` is
the row that asks for it. ``HttpPages`` asks a live service; recorded pages can
travel in the rows themselves, so no service is needed.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from souk.plans.storage import run_dir
from souk.sources.paged import ENDPOINTS, PAGE_SIZE, RETRY_STATUS, _typed

# Requests run inside Python workers, which need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PageSource = Callable[[Row, int], tuple[int, list[str] | None]]

# A request that may succeed when tried again is repeated so often.
REPEATS = 5

# Status of a request that got no answer.
NO_ANSWER = 503

_ANSWER = "requests bigint, status int, received array<string>"


class HttpPages:
    """Pages of the service at ``url``."""

    def __init__(self, url: str, page_size: int = PAGE_SIZE, timeout: float = 30.0) -> None:
        self.url, self.page_size, self.timeout = url.rstrip("/"), page_size, timeout

    def body(self, resource: str, page: int) -> tuple[int, dict]:
        target = f"{self.url}/{ENDPOINTS[resource]}?page={page}&page_size={self.page_size}&include_total=true"
        try:
            with urllib.request.urlopen(target, timeout=self.timeout) as answer:
                return answer.status, json.load(answer)
        except urllib.error.HTTPError as refused:
            return refused.code, {}
        except (urllib.error.URLError, TimeoutError):
            return NO_ANSWER, {}

    def __call__(self, page: Row, attempt: int) -> tuple[int, list[str] | None]:
        status, body = self.body(page["resource"], page["page"])
        return status, [json.dumps(item, ensure_ascii=False) for item in body.get("items", [])]


def request_page(source: PageSource, page: Row, wait: float = 0.5) -> tuple[int, int, list[str] | None]:
    """Requests made for a page, the last status, and the items if it was delivered.

    Overload and server errors are repeated, each time after twice the wait;
    other failures are final.
    """
    for attempt in range(1, REPEATS + 2):
        status, items = source(page, attempt)
        if status not in RETRY_STATUS or attempt > REPEATS:
            break
        time.sleep(wait * 2 ** (attempt - 1))
    return attempt, status, list(items or []) if status == 200 else None


def extract_page_log(pages: DataFrame, source: PageSource, out: str | None = None, wait: float = 0.5) -> DataFrame:
    """Get every page of ``pages(resource, page)`` and go on past lost ones.

    Returns ``resource``, ``page``, ``requests``, ``fetched`` and ``items``, the
    number of rows received. Below the run folder, ``items/<resource>`` holds the
    received rows, typed like the operational tables, and ``lost`` the pages that
    could not be got, with their last status.
    """
    spark = pages.sparkSession
    folder = out or run_dir(spark, "page-log")
    ask = F.udf(lambda page: request_page(source, page, wait), _ANSWER, useArrow=False).asNondeterministic()
    asked = pages.select("resource", "page", ask(F.struct(*pages.columns)).alias("answer"))
    # Written at once, so that no page is asked for again.
    asked.select("resource", "page", "answer.*").write.mode("errorifexists").parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    for resource in ENDPOINTS:
        items = answers.filter(F.col("resource") == resource).select(F.explode("received").alias("item"))
        _typed(items, resource).write.mode("errorifexists").parquet(f"{folder}/items/{resource}")
    fetched = F.col("received").isNotNull()
    answers.filter(~fetched).select("resource", "page", "requests", "status").write.mode("errorifexists").parquet(f"{folder}/lost")
    return answers.select(
        "resource", F.col("page").cast("bigint").alias("page"), "requests", fetched.alias("fetched"), F.coalesce(F.size("received"), F.lit(0)).cast("bigint").alias("items")
    )


def service_pages(spark: SparkSession, source: HttpPages, partitions: int = 8) -> DataFrame:
    """``resource`` and ``page`` for every page that the service says it has; the first page tells how many."""
    rows = []
    for resource in ENDPOINTS:
        status, body = source.body(resource, 1)
        if status != 200:
            raise ConnectionError(f"{resource}: the first page was answered with {status}")
        rows.append((resource, max(1, body["total_pages"])))
    counts = spark.createDataFrame(rows, "resource string, n bigint")
    return counts.select("resource", F.explode(F.sequence(F.lit(1), "n")).alias("page")).repartition(partitions)
