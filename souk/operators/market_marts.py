"""Marketplace marts: listing counts by status, revenue and mean prices.

Inputs are the ETL snapshot (one row per listing id). Status values are
compared exactly; ``pending``, NULL or other values count only in totals.
Money adds across currencies without conversion and means are exact,
rounded to cents halves up (``souk.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.money import mean_from_cents, sum_cents, total_from_cents
from souk.operators.message_marts import PRIVATE_CHAT_LABEL, chat_label


def _is(status: str):
    return F.col("status") == F.lit(status)


def _count_status(status: str, alias: str):
    return F.count_if(_is(status)).alias(alias)


def marketplace_statistics(items: DataFrame) -> DataFrame:
    """Exactly one row over all listings: counts by status, sold revenue, mean price."""
    sums = items.agg(
        F.count(F.lit(1)).alias("total_items"),
        _count_status("active", "active_items"),
        _count_status("sold", "sold_items"),
        _count_status("cancelled", "cancelled_items"),
        sum_cents(F.when(_is("sold"), F.col("price"))).alias("_revenue_c"),
        sum_cents(F.col("price")).alias("_price_c"),
        F.count("price").alias("_priced"),
    )
    return sums.select(
        "total_items",
        "active_items",
        "sold_items",
        "cancelled_items",
        total_from_cents("_revenue_c").alias("total_revenue"),
        mean_from_cents("_price_c", "_priced").alias("average_price"),
    )


def category_statistics(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category id used by listings: counts by status and mean price."""
    per_cat = (
        items.filter(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("total_items"),
            _count_status("active", "active_items"),
            _count_status("sold", "sold_items"),
            _count_status("cancelled", "cancelled_items"),
            sum_cents(F.col("price")).alias("_price_c"),
            F.count("price").alias("_priced"),
        )
    )
    names = categories.select(F.col("id").alias("cat_id"), F.col("name").alias("category_name"))
    return per_cat.join(names, per_cat.category_id == names.cat_id, "left").select(
        "category_id",
        "category_name",
        "total_items",
        "active_items",
        "sold_items",
        "cancelled_items",
        mean_from_cents("_price_c", "_priced").alias("avg_price"),
    )


def seller_name(username, seller_id):
    """The active user's username, else ``User <id>``."""
    return F.coalesce(username, F.concat(F.lit("User "), seller_id.cast("string")))


def _per_seller(items: DataFrame) -> DataFrame:
    return (
        items.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("total_items_listed"),
            _count_status("active", "active_items"),
            _count_status("sold", "sold_items"),
            sum_cents(F.col("price")).alias("_price_c"),
            F.count("price").alias("_priced"),
            sum_cents(F.when(_is("sold"), F.col("price"))).alias("_sold_c"),
        )
    )


def _named(per_seller: DataFrame, active_users: DataFrame) -> DataFrame:
    names = active_users.select(F.col("id").alias("uid"), F.col("username").alias("_uname"))
    return per_seller.join(names, per_seller.seller_id == names.uid, "left").withColumn(
        "username", seller_name(F.col("_uname"), F.col("seller_id"))
    )


def seller_statistics(items: DataFrame, active_users: DataFrame) -> DataFrame:
    """Per seller (a user id): listings by status, mean price, listed and sold value."""
    return _named(_per_seller(items), active_users).select(
        "seller_id",
        "username",
        "total_items_listed",
        "active_items",
        "sold_items",
        mean_from_cents("_price_c", "_priced").alias("avg_listing_price"),
        total_from_cents("_price_c").alias("total_listed_value"),
        total_from_cents("_sold_c").alias("total_sold_value"),
    )


def top_sellers(items: DataFrame, active_users: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the most sold listings (sellers without sales can fill the list)."""
    ranked = _per_seller(items).orderBy(F.desc("sold_items"), F.asc("seller_id")).limit(k)
    return _named(ranked, active_users).select(
        "seller_id",
        "username",
        F.col("sold_items").alias("items_sold"),
        total_from_cents("_sold_c").alias("total_revenue"),
    )


def top_sellers_by_listings(items: DataFrame, active_users: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the most listings; the listing count is reported as ``items_sold``."""
    ranked = _per_seller(items).orderBy(F.desc("total_items_listed"), F.asc("seller_id")).limit(k)
    return _named(ranked, active_users).select(
        "seller_id",
        "username",
        F.col("total_items_listed").alias("items_sold"),
        total_from_cents("_sold_c").alias("total_revenue"),
    )


def top_sellers_live(items: DataFrame, users: DataFrame, chat_id: int | None = None, k: int = 10) -> DataFrame:
    """The k known users (active or not) with the most sold listings, optionally in one chat."""
    sold = items.filter(_is("sold"))
    if chat_id is not None:
        sold = sold.filter(F.col("chat_id") == F.lit(chat_id))
    per_seller = sold.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_sold"))
    named = per_seller.join(users.select("id", "username"), per_seller.seller_id == users.id, "inner")
    return named.orderBy(F.desc("items_sold"), F.asc("id")).limit(k).select(
        F.col("id").alias("user_id"), "username", "items_sold"
    )


def chat_marketplace_stats(items: DataFrame, chats: DataFrame, label: str = PRIVATE_CHAT_LABEL) -> DataFrame:
    """Per chat with listings: listing counts in total, active and sold."""
    per_chat = (
        items.filter(F.col("chat_id").isNotNull())
        .groupBy("chat_id")
        .agg(
            F.count(F.lit(1)).alias("total_items"),
            _count_status("active", "active_items"),
            _count_status("sold", "sold_items"),
        )
    )
    names = chats.select(F.col("id").alias("cid"), "name")
    return per_chat.join(names, per_chat.chat_id == names.cid, "left").select(
        "chat_id",
        chat_label(F.col("name"), label).alias("chat_name"),
        "total_items",
        "active_items",
        "sold_items",
    )


def daily_marketplace_stats(items: DataFrame) -> DataFrame:
    """Per UTC date: listings created, listings sold (any status) and mean new-listing price.

    Each listing yields two dated events, its creation and its sale, so one
    grouping covers both sides.
    """
    events = items.select(
        F.inline(
            F.array(
                F.struct(
                    F.to_date("created_at").alias("date"),
                    F.lit(1).alias("listed"),
                    F.lit(0).alias("sold"),
                    F.col("price").alias("new_price"),
                ),
                F.struct(
                    F.to_date("sold_at").alias("date"),
                    F.lit(0).alias("listed"),
                    F.lit(1).alias("sold"),
                    F.lit(None).cast("decimal(10,2)").alias("new_price"),
                ),
            )
        )
    ).filter(F.col("date").isNotNull())
    per_day = events.groupBy("date").agg(
        F.sum("listed").cast("bigint").alias("items_listed"),
        F.sum("sold").cast("bigint").alias("items_sold"),
        sum_cents(F.col("new_price")).alias("_price_c"),
        F.count("new_price").alias("_priced"),
    )
    return per_day.select(
        "date", "items_listed", "items_sold", mean_from_cents("_price_c", "_priced").alias("avg_listing_price")
    )


def seller_category_stats(sellers: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: number of seller profiles linked to it.

    ``sellers`` carries each profile's ``category_ids`` (see
    ``souk.operators.nested.seller_category_ids``).
    """
    links = sellers.select("id", F.explode(F.array_distinct("category_ids")).alias("category_id"))
    per_cat = links.groupBy("category_id").agg(F.count_distinct("id").alias("sellers_count"))
    names = categories.select(F.col("id").alias("cat_id"), F.col("name").alias("category_name"))
    return per_cat.join(names, per_cat.category_id == names.cat_id, "left").select(
        "category_id", "category_name", "sellers_count"
    )


def seller_overview(profiles: DataFrame, links: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller profile: linked category count and the listing totals of its user."""
    cats = links.groupBy("seller_profile_id").agg(F.count_distinct("category_id").alias("category_count"))
    sales = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_items_listed"),
        _count_status("sold", "sold_items"),
        sum_cents(F.when(_is("sold"), F.col("price"))).alias("_sold_c"),
    )
    base = profiles.select("id", "user_id", "display_name")
    joined = base.join(cats, base.id == cats.seller_profile_id, "left").join(
        sales, base.user_id == sales.seller_id, "left"
    )
    return joined.select(
        "id",
        "user_id",
        "display_name",
        F.coalesce("category_count", F.lit(0)).cast("bigint").alias("category_count"),
        F.coalesce("total_items_listed", F.lit(0)).cast("bigint").alias("total_items_listed"),
        F.coalesce("sold_items", F.lit(0)).cast("bigint").alias("sold_items"),
        total_from_cents("_sold_c").alias("total_sold_value"),
    )


def chat_overview(chats: DataFrame, messages: DataFrame, items: DataFrame, label: str = PRIVATE_CHAT_LABEL) -> DataFrame:
    """Per chat: message activity and listing activity side by side."""
    talk = messages.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_distinct("sender_id").alias("unique_senders"),
        F.max("sent_at").alias("last_message_date"),
    )
    market = items.groupBy(F.col("chat_id").alias("item_chat_id")).agg(
        F.count(F.lit(1)).alias("total_items"),
        _count_status("active", "active_items"),
        _count_status("sold", "sold_items"),
    )
    base = chats.select(F.col("id").alias("cid"), "name", "chat_type")
    joined = base.join(talk, base.cid == talk.chat_id, "left").join(
        market, base.cid == market.item_chat_id, "left"
    )
    zero = F.lit(0)
    return joined.select(
        F.col("cid").alias("chat_id"),
        chat_label(F.col("name"), label).alias("chat_name"),
        "chat_type",
        F.coalesce("total_messages", zero).cast("bigint").alias("total_messages"),
        F.coalesce("unique_senders", zero).cast("bigint").alias("unique_senders"),
        "last_message_date",
        F.coalesce("total_items", zero).cast("bigint").alias("total_items"),
        F.coalesce("active_items", zero).cast("bigint").alias("active_items"),
        F.coalesce("sold_items", zero).cast("bigint").alias("sold_items"),
    )


def listings_of(items: DataFrame, chat_id: int | None = None, seller_id: int | None = None) -> DataFrame:
    """Listings of one chat, of one seller, or both; all of them by default."""
    if chat_id is not None:
        items = items.filter(F.col("chat_id") == F.lit(chat_id))
    if seller_id is not None:
        items = items.filter(F.col("seller_id") == F.lit(seller_id))
    return items


def marketplace_summary(items: DataFrame, chat_id: int | None = None, seller_id: int | None = None) -> DataFrame:
    """One row of listing counts (total, active, sold) under optional chat and seller filters."""
    return listings_of(items, chat_id, seller_id).agg(
        F.count(F.lit(1)).alias("total_items"),
        _count_status("active", "active_items"),
        _count_status("sold", "sold_items"),
    )


# DuckDB statements stating what the marketplace marts return, over the raw tables.
ITEMS_SQL = "(SELECT DISTINCT * FROM marketplace_items)"


def _mean_sql(price: str) -> str:
    return (
        f"CAST(CASE WHEN count({price}) = 0 THEN 0 ELSE "
        f"((2 * sum(CAST({price} * 100 AS HUGEINT)) + count({price})) // (2 * count({price}))) END "
        f"AS DECIMAL(18,0)) / 100"
    )


MARKETPLACE_STATISTICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_items,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold_items,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_items,
       CAST(coalesce(sum(price) FILTER (WHERE status = 'sold'), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST({_mean_sql('price')} AS DECIMAL(10,2)) AS average_price
FROM {ITEMS_SQL}
"""

CATEGORY_STATISTICS_SQL = f"""
SELECT i.category_id, c.name AS category_name, CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_items,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold_items,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_items,
       CAST({_mean_sql('i.price')} AS DECIMAL(10,2)) AS avg_price
FROM {ITEMS_SQL} i LEFT JOIN marketplace_categories c ON c.id = i.category_id
WHERE i.category_id IS NOT NULL GROUP BY i.category_id, c.name
"""

SELLER_STATISTICS_SQL = f"""
SELECT i.seller_id, coalesce(max(u.username), 'User ' || i.seller_id) AS username,
       CAST(count(*) AS BIGINT) AS total_items_listed,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_items,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold_items,
       CAST({_mean_sql('i.price')} AS DECIMAL(10,2)) AS avg_listing_price,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS total_listed_value,
       CAST(coalesce(sum(i.price) FILTER (WHERE status = 'sold'), 0) AS DECIMAL(20,2)) AS total_sold_value
FROM {ITEMS_SQL} i LEFT JOIN (SELECT DISTINCT id, username FROM users WHERE is_active = true) u ON u.id = i.seller_id
WHERE i.seller_id IS NOT NULL GROUP BY i.seller_id
"""

TOP_SELLERS_SQL = f"""
SELECT seller_id, username, sold_items AS items_sold, total_sold_value AS total_revenue
FROM ({SELLER_STATISTICS_SQL}) s ORDER BY items_sold DESC, seller_id LIMIT 10
"""

TOP_SELLERS_BY_LISTINGS_SQL = f"""
SELECT seller_id, username, total_items_listed AS items_sold, total_sold_value AS total_revenue
FROM ({SELLER_STATISTICS_SQL}) s ORDER BY items_sold DESC, seller_id LIMIT 10
"""

TOP_SELLERS_LIVE_SQL = f"""
SELECT u.id AS user_id, u.username, CAST(count(*) AS BIGINT) AS items_sold
FROM {ITEMS_SQL} i JOIN (SELECT DISTINCT id, username FROM users) u ON u.id = i.seller_id
WHERE i.status = 'sold' GROUP BY u.id, u.username ORDER BY items_sold DESC, user_id LIMIT 10
"""

CHAT_MARKETPLACE_STATS_SQL = f"""
SELECT i.chat_id, coalesce(nullif(max(c.name), ''), 'Chat Privado') AS chat_name,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_items,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold_items
FROM {ITEMS_SQL} i LEFT JOIN (SELECT DISTINCT id, name FROM chats) c ON c.id = i.chat_id
WHERE i.chat_id IS NOT NULL GROUP BY i.chat_id
"""

DAILY_MARKETPLACE_STATS_SQL = f"""
WITH e AS (
  SELECT CAST(created_at AS DATE) AS date, 1 AS listed, 0 AS sold, price FROM {ITEMS_SQL}
  UNION ALL
  SELECT CAST(sold_at AS DATE), 0, 1, NULL FROM {ITEMS_SQL})
SELECT date, CAST(sum(listed) AS BIGINT) AS items_listed, CAST(sum(sold) AS BIGINT) AS items_sold,
       CAST({_mean_sql('price')} AS DECIMAL(10,2)) AS avg_listing_price
FROM e WHERE date IS NOT NULL GROUP BY date
"""

SELLER_CATEGORY_STATS_SQL = """
SELECT l.category_id, c.name AS category_name, CAST(count(DISTINCT l.seller_profile_id) AS BIGINT) AS sellers_count
FROM seller_categories l JOIN seller_profiles p ON p.id = l.seller_profile_id
LEFT JOIN marketplace_categories c ON c.id = l.category_id
GROUP BY l.category_id, c.name
"""

SELLER_OVERVIEW_SQL = f"""
WITH cats AS (SELECT seller_profile_id, count(DISTINCT category_id) AS n FROM seller_categories GROUP BY 1),
sales AS (SELECT seller_id, count(*) AS listed, count(*) FILTER (WHERE status = 'sold') AS sold,
                 sum(price) FILTER (WHERE status = 'sold') AS sold_value
          FROM {ITEMS_SQL} GROUP BY 1)
SELECT p.id, p.user_id, p.display_name, CAST(coalesce(cats.n, 0) AS BIGINT) AS category_count,
       CAST(coalesce(sales.listed, 0) AS BIGINT) AS total_items_listed,
       CAST(coalesce(sales.sold, 0) AS BIGINT) AS sold_items,
       CAST(coalesce(sales.sold_value, 0) AS DECIMAL(20,2)) AS total_sold_value
FROM seller_profiles p LEFT JOIN cats ON cats.seller_profile_id = p.id LEFT JOIN sales ON sales.seller_id = p.user_id
"""

CHAT_OVERVIEW_SQL = f"""
WITH talk AS (SELECT chat_id, count(*) AS n, count(DISTINCT sender_id) AS s, max(sent_at) AS last_at
              FROM (SELECT DISTINCT * FROM messages WHERE is_deleted = false) GROUP BY 1),
market AS (SELECT chat_id, count(*) AS n, count(*) FILTER (WHERE status = 'active') AS a,
                  count(*) FILTER (WHERE status = 'sold') AS s FROM {ITEMS_SQL} GROUP BY 1)
SELECT c.id AS chat_id, coalesce(nullif(c.name, ''), 'Chat Privado') AS chat_name, c.chat_type,
       CAST(coalesce(talk.n, 0) AS BIGINT) AS total_messages, CAST(coalesce(talk.s, 0) AS BIGINT) AS unique_senders,
       talk.last_at AS last_message_date, CAST(coalesce(market.n, 0) AS BIGINT) AS total_items,
       CAST(coalesce(market.a, 0) AS BIGINT) AS active_items, CAST(coalesce(market.s, 0) AS BIGINT) AS sold_items
FROM (SELECT DISTINCT * FROM chats) c LEFT JOIN talk ON talk.chat_id = c.id LEFT JOIN market ON market.chat_id = c.id
"""

MARKETPLACE_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_items,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold_items
FROM {ITEMS_SQL}
"""
