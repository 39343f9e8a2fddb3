"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import stage


def _hang_on_least(links: DataFrame) -> DataFrame:
    """Each ``low`` end and the node itself move to the node's smallest neighbour below it."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _hang_above_on_least(links: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the smallest node the node knows, itself included."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    above = links.select(F.col("low").alias("node"), F.col("high").alias("above"))
    known = above.join(least, above["node"] == least["high"], "left")
    return known.select(F.col("above").alias("high"), F.coalesce("least", "node").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges(a, b)``; the smallest node names a component.

    Alternates two steps that hang neighbours on ever smaller nodes until each
    component is a star; the number of rounds grows with the logarithm of its
    diameter. Smallest neighbours are pre-aggregated and joined back, so a node
    with very many neighbours is never gathered in one task. Edges with a NULL
    end are ignored; a node linked only to itself is a component of its own.
    """
    known = edges.filter("a is not null and b is not null")
    known = stage(known.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    links, seen = known.filter("high > low"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = stage(_hang_on_least(_hang_above_on_least(links)), "components")
    alone = known.filter("high = low").select(F.col("low").alias("node"), F.col("low").alias("component"))
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
