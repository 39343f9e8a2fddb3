"""Browse pages: filtered, totally ordered reads returned one page at a time.

Every ordering ends with the row's key, so a page is a well-defined slice of
the full ordering and ``position`` (the 1-based rank) is exact.

Shallow pages are a bounded top-k (``TakeOrderedAndProject``): each
partition keeps only ``page * page_size`` rows. Deep pages, large samples and
whole-table numbering use ``rank_rows``, which range-partitions the data and
numbers it from per-partition counts, so no task holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pages ending beyond this many rows are numbered with the distributed ranking.
TOP_K_LIMIT = 10_000
MAX_PAGE_SIZE = 250
# Id lists up to this many entries (8 bytes each) are broadcast to every task.
BROADCAST_IDS_LIMIT = 1_000_000


def newest_first(ts: str, key: str = "id") -> list[Column]:
    """Time descending with NULL first, then key ascending."""
    return [F.col(ts).desc_nulls_first(), F.col(key).asc()]


def check_page(page: int, page_size: int) -> None:
    if page < 1:
        raise ValueError("page must be >= 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be between 1 and {MAX_PAGE_SIZE}")


def rank_rows(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position``, the exact 1-based rank of each row in ``order``.

    The order must be total (end with a unique key). Rows are range-partitioned
    on the order, so partition i holds only rows ranked below those of
    partition i+1; each row's rank is the count of rows in lower partitions
    plus its rank inside its own partition. The per-partition counts table has
    one row per partition, so broadcasting it is bounded by the partition count.
    """
    from souk.plans.storage import shared_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    shared_dir(spark)
    # Range bounds come from a sample, so the partitioning is materialized
    # once: the counts and the numbered rows must see the same partitions.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    # In the sorted partitions, monotonically_increasing_id is (partition << 33) + row index.
    numbered = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), 33) + F.lit(1))
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        numbered.join(F.broadcast(before), "_pid")
        .withColumn("position", (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_before", "_mid")
    )


def distinct_head(df: DataFrame, order: list[Column], key: str, n: int) -> DataFrame:
    """The first n distinct records of ``order`` from rows that may hold identical copies.

    Copies are identical, so they sit next to each other in a total order.
    The first k rows (a bounded top-k, no shuffle of the table) are widened
    fourfold until they hold n distinct keys or the input is exhausted; one
    small count per try is the only thing that reaches the driver.
    """
    k = max(n, 1)
    while True:
        head = df.orderBy(*order).limit(k)
        stats = head.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
        if stats["rows"] < k or stats["keys"] >= n:
            return head.dropDuplicates([key])
        k *= 4


def first_rows(df: DataFrame, order: list[Column], n: int, key: str | None = None) -> DataFrame:
    """The first n rows of ``order`` with their ``position``."""
    return slice_rows(df, order, 0, n, key)


def slice_rows(df: DataFrame, order: list[Column], offset: int, size: int, key: str | None = None) -> DataFrame:
    """Rows at positions offset+1 .. offset+size of the total ``order``.

    With ``key``, ``df`` may hold identical copies of a record and positions
    count records, not copies.
    """
    end = offset + size
    if end <= TOP_K_LIMIT:
        head = df.orderBy(*order).limit(end) if key is None else distinct_head(df, order, key, end)
        numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    else:
        numbered = rank_rows(df if key is None else df.dropDuplicates([key]), order)
    return numbered.filter((F.col("position") > F.lit(offset)) & (F.col("position") <= F.lit(end)))


def paginate(df: DataFrame, order: list[Column], page: int = 1, page_size: int = 50, key: str | None = None) -> DataFrame:
    """One page of ``df`` in ``order``, with each row's ``position``."""
    check_page(page, page_size)
    return slice_rows(df, order, (page - 1) * page_size, page_size, key)


def page_info(
    df: DataFrame,
    page: int = 1,
    page_size: int = 50,
    include_total: bool = False,
    key: str | None = None,
    order: list[Column] | None = None,
) -> DataFrame:
    """One row of paging metadata for ``df``.

    Without totals, only the first ``offset + page_size + 1`` records are
    counted, which is enough to know whether a next page exists. With
    ``key``, copies of a record count once.
    """
    check_page(page, page_size)
    end = page * page_size
    if include_total:
        counted = df.agg((F.count(F.lit(1)) if key is None else F.count_distinct(key)).alias("_n"))
    elif key is None:
        counted = df.limit(end + 1).agg(F.count(F.lit(1)).alias("_n"))
    else:
        counted = distinct_head(df, order or [F.col(key).asc()], key, end + 1).agg(F.count(F.lit(1)).alias("_n"))
    agg = counted
    has_next = F.col("_n") > F.lit(end)
    return agg.select(
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        has_next.alias("has_next"),
        F.when(has_next, F.lit(page + 1)).cast("int").alias("next_page"),
        (F.lit(page - 1) if page > 1 else F.lit(None)).cast("int").alias("prev_page"),
        (F.col("_n") if include_total else F.lit(None)).cast("bigint").alias("total"),
        (F.expr(f"CAST(ceil(_n / {page_size}) AS BIGINT)") if include_total else F.lit(None))
        .cast("bigint")
        .alias("total_pages"),
    )


def _blank(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def like_pattern(search: str) -> str:
    """Contains-pattern for ILIKE with ``\\`` as escape.

    ``%`` and ``_`` in the text stay wildcards and a backslash makes the next
    character literal. Spark refuses an escape before an ordinary character,
    so such pairs become the bare character; a trailing backslash is literal.
    """
    out = []
    i = 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            if i + 1 < len(search):
                nxt = search[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def filter_listings(
    items: DataFrame,
    chat_id=None,
    seller_id=None,
    status=None,
    category_id=None,
    min_price=None,
    max_price=None,
    search=None,
) -> DataFrame:
    """AND of the given listing filters; NULL or '' disables one, 0 does not."""
    if not _blank(chat_id):
        items = items.filter(F.col("chat_id") == F.lit(int(chat_id)))
    if not _blank(seller_id):
        items = items.filter(F.col("seller_id") == F.lit(int(seller_id)))
    if not _blank(status):
        items = items.filter(F.col("status") == F.lit(status))
    if not _blank(category_id):
        items = items.filter(F.col("category_id") == F.lit(int(category_id)))
    if not _blank(min_price):
        items = items.filter(F.col("price") >= F.lit(str(min_price)).cast("decimal(38,10)"))
    if not _blank(max_price):
        items = items.filter(F.col("price") <= F.lit(str(max_price)).cast("decimal(38,10)"))
    if not _blank(search):
        pattern = like_pattern(search)
        items = items.filter(F.col("title").ilike(pattern) | F.col("description").ilike(pattern))
    return items


def search_listings(items: DataFrame, page: int = 1, page_size: int = 50, **filters) -> DataFrame:
    """One page of matching listings, newest first."""
    return paginate(filter_listings(items, **filters), newest_first("created_at"), page, page_size, key="id")


def listing_search_page_info(
    items: DataFrame, page: int = 1, page_size: int = 50, include_total: bool = False, **filters
) -> DataFrame:
    return page_info(
        filter_listings(items, **filters), page, page_size, include_total, key="id", order=newest_first("created_at")
    )


def list_users(users: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """Active users, newest first."""
    active = users.filter(F.col("is_active") == F.lit(True))
    return paginate(active, newest_first("created_at"), page, page_size, key="id")


def list_chats(chats: DataFrame, chat_type: str | None = None, page: int = 1, page_size: int = 50) -> DataFrame:
    """Chats, optionally of one exact type, newest first."""
    if not _blank(chat_type):
        chats = chats.filter(F.col("chat_type") == F.lit(chat_type))
    return paginate(chats, newest_first("created_at"), page, page_size, key="id")


def list_messages(messages: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """Live messages across all chats, newest first."""
    live = messages.filter(F.col("is_deleted") == F.lit(False))
    return paginate(live, newest_first("sent_at"), page, page_size, key="id")


def list_chat_messages(
    messages: DataFrame, chats: DataFrame, chat_id: int, page: int = 1, page_size: int = 50
) -> DataFrame:
    """Live messages of one existing chat, newest first; empty when the chat does not exist."""
    chat = chats.filter(F.col("id") == F.lit(chat_id)).select(F.col("id").alias("known_chat"))
    live = messages.filter((F.col("chat_id") == F.lit(chat_id)) & (F.col("is_deleted") == F.lit(False)))
    present = live.join(chat, live.chat_id == chat.known_chat, "left_semi")
    return paginate(present, newest_first("sent_at"), page, page_size, key="id")


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories by name (code-point order, case-sensitive), then id."""
    return rank_rows(categories, [F.col("name").asc(), F.col("id").asc()])


def list_sellers(
    profiles: DataFrame, links: DataFrame, category_id: int | None = None, page: int = 1, page_size: int = 50
) -> DataFrame:
    """Seller profiles, optionally those linked to one category, newest first."""
    if category_id is not None:
        linked = links.filter(F.col("category_id") == F.lit(category_id))
        profiles = profiles.join(linked, profiles.id == linked.seller_profile_id, "left_semi")
    return paginate(profiles, newest_first("created_at"), page, page_size, key="id")


def recent_chat_messages(chats: DataFrame, messages: DataFrame, max_chats: int = 500) -> DataFrame:
    """Live messages of the ``max_chats`` most recently created chats (NULL times last)."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    newest = first_rows(chats.select("id", "created_at"), order, max_chats, key="id").select(F.col("id").alias("recent_id"))
    live = messages.filter(F.col("is_deleted") == F.lit(False))
    # The recent-chat list holds at most max_chats ids; it is broadcast only
    # while that bound is small, otherwise the join is left to the planner.
    if max_chats <= BROADCAST_IDS_LIMIT:
        newest = F.broadcast(newest)
    # Copies of a message are dropped after the join, on the recent chats' messages only.
    picked = live.join(newest, live.chat_id == newest.recent_id, "left_semi")
    return picked.select("id", "chat_id", "sender_id", "sent_at", "content", "message_type").dropDuplicates(["id"])


def listing_candidates(messages: DataFrame, chats: DataFrame, n: int, seed: int) -> DataFrame:
    """A repeatable uniform sample of n live text messages in group chats.

    Each eligible message gets a pseudo-random key from a hash of the seed
    and its id; the n smallest keys form the sample, so the same seed gives
    the same set and every subset of size n is equally likely.
    """
    groups = chats.filter(F.col("chat_type") == F.lit("group")).select(F.col("id").alias("group_id"))
    eligible = messages.filter(
        (F.col("is_deleted") == F.lit(False)) & (F.col("message_type") == F.lit("text"))
    ).join(groups, F.col("chat_id") == F.col("group_id"), "left_semi")
    keyed = eligible.select(
        F.col("id").alias("message_id"), "chat_id", "sender_id", F.xxhash64(F.lit(seed), F.col("id")).alias("_draw")
    )
    picked = first_rows(keyed, [F.col("_draw").asc(), F.col("message_id").asc()], n, key="message_id")
    return picked.select("message_id", "chat_id", "sender_id")


# DuckDB statements stating what the browse reads return, over the raw tables.
LIST_USERS_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS BIGINT) AS position
  FROM (SELECT DISTINCT * FROM users WHERE is_active = true)) WHERE position BETWEEN 1 AND 50
"""

LIST_CHATS_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS BIGINT) AS position
  FROM (SELECT DISTINCT * FROM chats)) WHERE position BETWEEN 1 AND 50
"""

LIST_MESSAGES_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY sent_at DESC NULLS FIRST, id) AS BIGINT) AS position
  FROM (SELECT DISTINCT * FROM messages WHERE is_deleted = false)) WHERE position BETWEEN 1 AND 50
"""

LIST_CATEGORIES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY name COLLATE C, id) AS BIGINT) AS position FROM marketplace_categories
"""

RECENT_CHAT_MESSAGES_SQL = """
WITH top AS (SELECT id FROM (SELECT DISTINCT id, created_at FROM chats) ORDER BY created_at DESC NULLS LAST, id LIMIT 500)
SELECT DISTINCT m.id, m.chat_id, m.sender_id, m.sent_at, m.content, m.message_type
FROM messages m WHERE m.is_deleted = false AND m.chat_id IN (SELECT id FROM top)
"""

LIST_CHAT_MESSAGES_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY sent_at DESC NULLS FIRST, id) AS BIGINT) AS position
  FROM (SELECT DISTINCT * FROM messages WHERE is_deleted = false AND chat_id = 17)
  WHERE EXISTS (SELECT 1 FROM chats WHERE id = 17)) WHERE position BETWEEN 1 AND 50
"""

LIST_SELLERS_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS BIGINT) AS position
  FROM seller_profiles) WHERE position BETWEEN 1 AND 50
"""

SEARCH_LISTINGS_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS BIGINT) AS position
  FROM (SELECT DISTINCT * FROM marketplace_items)) WHERE position BETWEEN 1 AND 50
"""

LISTING_SEARCH_PAGE_INFO_SQL = """
SELECT CAST(1 AS INTEGER) AS page, CAST(50 AS INTEGER) AS page_size, count(*) > 50 AS has_next,
       CAST(CASE WHEN count(*) > 50 THEN 2 END AS INTEGER) AS next_page, CAST(NULL AS INTEGER) AS prev_page,
       CAST(NULL AS BIGINT) AS total, CAST(NULL AS BIGINT) AS total_pages
FROM (SELECT DISTINCT id FROM marketplace_items)
"""
