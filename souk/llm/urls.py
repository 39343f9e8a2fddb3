"""URL filters whose decisions follow redirects and canonical links.

Rules allow or block a host with its subdomains below a path. A page that no
rule covers takes the decision of its aliases: addresses joined with it by
redirects, canonical links or differences that servers redirect away. An
explicit allow on any alias outweighs blocks.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.staging import read_corpus, stage


class UrlRule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Whole tags; a ``>`` inside a quoted value doesn't end them.
LINKING_TAG = r"""(?i)<(?:link|meta|base)\b(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?\s*([^"'\s]+)"""


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z in lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address to which servers commonly redirect a page's variants.

    Drops the scheme, a leading ``www.`` or ``m.``, query, fragment, a closing
    slash and ``.html``. NULL for text without a host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(\.html?|/)$", "")))


def attribute(tag: Column, name: str) -> Column:
    """An attribute's value, wherever it stands in the tag; empty without one."""
    value = r"""(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+))"""
    others = rf"(?:[\s/]*+(?!{name}\s*=)[^\s=>/]++(?:\s*+=\s*+{value.replace('([', '(?:[')})?+)*+"
    pattern = rf"(?i)^<\w++{others}[\s/]*+{name}\s*+=\s*+{value}"
    return F.trim(F.concat(*[F.regexp_extract(tag, pattern, k) for k in (1, 2, 3)]))


def without_dots(path: Column) -> Column:
    """The path without ``.`` and ``..`` segments."""
    parts = F.split(path, "/")
    open_end = F.when(F.element_at(parts, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, x: F.when(x == ".", kept).when(x == "..", up(kept)).otherwise(F.array_append(kept, x))
    kept = F.aggregate(parts, F.array().cast("array<string>"), step)
    return F.array_join(F.concat(kept, open_end), "/")


def resolve(target: Column, page: Column) -> Column:
    """The http address that ``target`` means on ``page``; NULL for other schemes."""
    origin, path = F.concat(F.lit("http://"), host_of(page)), path_of(page)
    folder = F.concat(F.lit("/"), F.regexp_replace(path, r"^/|[^/]*$", ""))
    plain = F.regexp_extract(target, r"^[^?#]*", 0)
    return (
        F.when(target.rlike("(?i)^https?://"), target)
        .when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), F.lit(None).cast("string"))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(plain == "", page)
        .when(target.startswith("/"), F.concat(origin, without_dots(plain)))
        .otherwise(F.concat(origin, without_dots(F.concat(folder, plain))))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between plain addresses that canonical links or refreshes in ``html`` join.

    Relative targets are resolved against the page's ``<base>``, or else its address.
    """
    tags = F.regexp_extract_all("html", F.lit(LINKING_TAG), F.lit(0))
    told = F.filter(tags, lambda t: t.rlike("(?i)canonical|refresh"))
    base = F.get(F.filter(tags, lambda t: t.rlike(r"(?is)^<base\b.*\bhref\s*=")), F.lit(0))
    found = pages.select("url", told.alias("told"), base.alias("base")).filter(F.size("told") > 0)
    found = found.select("url", F.coalesce(resolve(attribute(F.col("base"), "href"), F.col("url")), "url").alias("from"), F.explode("told").alias("tag"))
    tag = F.col("tag")
    canonical = tag.rlike(r"(?i)^<link\b") & attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    refresh = tag.rlike(r"(?i)^<meta\b") & (F.lower(attribute(tag, "http-equiv")) == "refresh")
    to = F.when(canonical, attribute(tag, "href")).when(refresh, F.regexp_extract(attribute(tag, "content"), REFRESH_TARGET, 1))
    found = found.select("url", "from", to.alias("to")).filter("to <> ''")
    edges = found.select(plain_address(F.col("url")).alias("a"), plain_address(resolve(F.col("to"), F.col("from"))).alias("b"))
    return edges.filter("a is not null and b is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides. Other pages are blocked if an alias is
    blocked and none allowed, else allowed. ``links(a, b)`` joins plain
    addresses; any redirect log can be added to it. A NULL or malformed url has
    no host, rule or alias and is allowed; repeated pages are judged alike.
    """
    host, path = F.col("host"), F.col("path")
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), F.lit(value(r))) for r in longest_first])
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.select("*", plain_address(F.col("url")).alias("address"))
    judged = stage(judged.select("*", pick(lambda r: r.host + r.path).alias("rule"), pick(lambda r: r.verdict).alias("own")), "urls")

    groups = connected_components(links)
    verdicts = judged.filter("own is not null").groupBy("address").agg(F.min("own").alias("own"))
    linked = verdicts.join(groups, verdicts["address"] == groups["node"], "left")
    by_group = linked.groupBy(F.coalesce("component", "address").alias("component")).agg(F.min("own").alias("inherited"))
    unruled = judged.filter("own is null").select("address").distinct()
    wanted = unruled.join(groups, unruled["address"] == groups["node"], "left")
    wanted = wanted.select("address", F.coalesce("component", "address").alias("component")).join(by_group, "component")
    out = judged.join(wanted.select("address", "inherited"), "address", "left")
    return out.select("page_id", "url", "host", "path", "rule", F.coalesce("own", "inherited", F.lit("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page's address."""
    pages = read_corpus(spark, root, "pages")
    return judge_urls(pages, alias_links(pages)).drop("url")
