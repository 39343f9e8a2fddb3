"""Near duplicates by SetSketch registers.

A document's set holds its distinct 5-word shingles. Each set is reduced to
registers: for every register the smallest of exponentially distributed hash
values, truncated to a power of ``BASE``. The registers of a union are the
maxima of its parts', and equal registers are the likelier the more two sets
overlap, so

1. documents with equal sets are merged at once;
2. sets that agree in any band of registers become candidates, and candidate
   groups are the connected components of those agreements;
3. inside a group, the joint likelihood of two sketches rules out pairs that
   cannot reach the threshold, and the rest are confirmed on full sets.

A pair at the threshold misses all bands at most once in a million pairs; the
likelihood test drops a true pair with a chance below 7 * exp(-20).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.staging import read_corpus, stage
from souk.llm.words import spaced_words

SHINGLE = 5
PERCENT = 85

# One-byte registers of a sketch; ``band_rows`` tells how many make a band.
REGISTERS = 252
BASE, RATE, TOP = 1.2, 20.0, 255

# Shingles of one block of a group; larger groups are compared block by block.
BLOCK_SHINGLES = 1_000_000

# Factor of the rolling hash and its inverse modulo 2^64.
FACTOR = 0x5851F42D4C957F2D
INVERSE = pow(FACTOR, -1, 1 << 64)

SKETCHED = "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, bands array<bigint>"


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self._up) < n:
            self._up = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, FACTOR, np.uint64)])
            self._down = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, INVERSE, np.uint64)])

    def __call__(self, text: str | None) -> np.ndarray:
        """One hash per distinct run of SHINGLE words; fewer words make one run, none an empty array."""
        words = spaced_words(text)
        if not words:
            return np.zeros(0, np.uint64)
        joined = np.frombuffer(b" ".join(words), np.uint8)
        self._reserve(len(joined) + 1)
        sums = np.r_[np.uint64(0), np.cumsum((joined + np.uint64(1)) * self._up[: len(joined)])]
        spaces = np.flatnonzero(joined == 32)
        first, last = np.r_[0, spaces + 1], np.r_[spaces, len(joined)]
        span = min(SHINGLE, len(words)) - 1
        first, last = first[: len(first) - span], last[span:]
        mixed = (sums[last] - sums[first]) * self._down[first]
        for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x9E3779B97F4A7C15), (32, 0xD6E8FEB86659FD93)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


class Sketcher:
    """Turns non-empty sets of hashes into SetSketches of REGISTERS one-byte registers."""

    def __init__(self) -> None:
        rng = np.random.default_rng(20210)
        self._factors = rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._offsets = rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 512):
            hashes = shingles[at : at + 512, None] * self._factors
            hashes += self._offsets
            np.minimum(least, hashes.min(0), out=least)
        exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint8)


def band_rows(percent: int) -> int:
    """Registers of a band: as many as let a pair at the threshold miss all bands at most once in a million."""
    equal = 1 - _fall(1 - percent / 100)
    return next((n for n in (7, 6, 4, 3, 2) if (1 - equal**n) ** (REGISTERS // n) < 1e-6), 1)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One number per band of ``rows`` registers: the registers below, its place above."""
    keys = np.zeros((REGISTERS // rows, 8), np.uint8)
    keys[:, :rows] = sketch.reshape(-1, rows)
    keys[:, 7] = np.arange(len(keys))
    return keys.reshape(-1).view("<i8")


def sketch_of(keys: np.ndarray) -> np.ndarray:
    """The registers that ``band_keys`` packed."""
    return np.asarray(keys, "<i8").view(np.uint8).reshape(-1, 8)[:, : REGISTERS // len(keys)].reshape(-1)


def _sketch_batches(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    shingler, sketcher = Shingler(), Sketcher()
    for batch in batches:
        sets = [shingler(t) for t in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": [len(s) for s in sets],
                "digest": [digest(s) for s in sets],
                "bands": [band_keys(sketcher(s), rows) if len(s) else None for s in sets],
            }
        )


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _fall(x: np.ndarray) -> np.ndarray:
    """Probability that one set's register exceeds the other's, from the share only it holds."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def plausible(sketch: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``sketches`` may reach the threshold with ``sketch``.

    Compares the joint likelihood of the registers at the threshold with that
    at lower similarities; a pair is out where one of those is e^20 times as
    likely.
    """
    above, below = (sketch > sketches).sum(1), (sketch < sketches).sum(1)
    equal = REGISTERS - above - below
    share = size / (size + sizes)

    def likelihood(similarity: float) -> np.ndarray:
        up, down = _fall(share - (1 - share) * similarity), _fall((1 - share) - share * similarity)
        log = lambda p: np.log(np.maximum(p, 1e-12))
        return above * log(up) + below * log(down) + equal * log(1 - up - down)

    lower = [s for s in (0.0, 0.2, 0.35, 0.5, 0.6, 0.7, 0.77) if 100 * s < percent]
    return np.max([likelihood(s) for s in lower], axis=0) - likelihood(percent / 100) < 20


def link_group(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id that confirmed links reach within the group.

    Shared shingles are counted through postings, so a member meets only sets
    that hold one of its shingles, and pairs already joined aren't counted.
    """
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    by_value = np.argsort(values, kind="stable")
    values, owner = values[by_value], owner[by_value]
    label = np.empty(len(sets), np.int64)
    label[order] = np.arange(len(sets))
    for i in order:
        open_pairs = label != label[i]
        if not open_pairs.any():
            break
        if not plausible(sketches[i], sizes[i], sketches[open_pairs], sizes[open_pairs], percent).any():
            continue
        start, end = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], side="right")
        length = end - start
        places = np.repeat(start - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
        shared = np.bincount(owner[places], minlength=len(sets))
        linked = open_pairs & (100 * shared >= percent * (sizes[i] + sizes - shared))
        if linked.any():
            joined = np.unique(np.r_[label[linked], label[i]])
            label[np.isin(label, joined)] = joined[0]
    return ids[order][label]


def _link_blocks(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Confirmed links (a, b) of one pair of blocks, as few as hold its members together."""
    shingler = Shingler()
    sets = [shingler(t) for t in group["text"]]
    # Rows that repeat a doc_id bring texts of other sets along, and copies.
    group["own"] = [digest(s) == d for s, d in zip(sets, group["digest"], strict=True)]
    kept = group.index[group["own"] & ~group.duplicated(["digest", "own"])]
    sketches = np.array([sketch_of(b) for b in group["bands"][kept]])
    a = group.loc[kept, ["doc_id", "part"]].reset_index(drop=True)
    order = a.sort_values(["doc_id", "part"]).index.to_numpy()
    place = np.argsort(order)
    b = a.iloc[order[link_group(place, [sets[k] for k in kept], sketches, percent)]].reset_index(drop=True)
    links = pd.DataFrame({"a_id": a["doc_id"], "a_part": a["part"], "b_id": b["doc_id"], "b_part": b["part"]})
    return links.query("a_id != b_id or a_part != b_part")


def _node() -> Column:
    """Names a set by its doc_id; ``part`` tells sets apart whose rows repeat one."""
    return F.struct("doc_id", F.xxhash64("digest").alias("part"))


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(``node``, ``component``) of sets that agree in some band with another."""
    keyed = sets.select(_node().alias("node"), F.explode("bands").alias("band"))
    heads = keyed.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    return connected_components(keyed.join(heads, "band").select(F.col("node").alias("a"), F.col("head").alias("b")))


def _confirmed_links(docs: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of a candidate group, confirmed on the full sets.

    A group whose shingles exceed a block's is dealt to blocks, and every pair
    of blocks is compared by a task of its own, so no group is gathered whole.
    """
    members = groups.join(sets.withColumn("node", _node()), "node").withColumn("part", F.col("node.part")).drop("node")
    sizes = members.groupBy("component").agg(
        F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "component").select("doc_id", "part", "component", "digest", "bands", "blocks", block.alias("block"))
    texts = docs.select("doc_id", "text").join(placed, "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = texts.select("*", other)
    paired = paired.select(
        "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "doc_id", "part", "text", "digest", "bands"
    )
    links = paired.groupBy("component", "x", "y").applyInPandas(
        lambda group: _link_blocks(group, percent), "a_id bigint, a_part bigint, b_id bigint, b_part bigint"
    )
    end = lambda x: F.struct(F.col(f"{x}_id").alias("doc_id"), F.col(f"{x}_part").alias("part")).alias(x)
    return links.select(end("a"), end("b"))


def _judge(docs: DataFrame, percent: int) -> DataFrame:
    """Result of ``find_near_duplicates`` with each row's ``text_key`` and the ``digest`` of its set."""
    docs, rows = docs.select("doc_id", "text"), band_rows(percent)
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    sketched = stage(keyed.mapInPandas(lambda batches: _sketch_batches(batches, rows), SKETCHED), "sketches")
    usable = sketched.filter("n_shingles > 0 and doc_id is not null")
    sets = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
    sets = stage(sets.select("digest", "first.*"), "sketches")
    groups = connected_components(_confirmed_links(docs, sets, stage(_candidate_groups(sets), "candidates"), percent))
    named = sets.select("digest", _node().alias("node")).join(groups, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component.doc_id", "doc_id"))
    kept = F.col("doc_id").isNull() | F.coalesce(_node() == F.col("component"), F.lit(True))
    out = sketched.join(named, "digest", "left")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "text_key", "digest")


def find_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their sets share at least ``percent`` percent of
    their union; ``component_id`` is the smallest ``doc_id`` that links reach,
    and only that document is kept. Texts without words have an empty set and
    are linked with nothing. Rows that repeat a ``doc_id`` are judged by their
    own texts. A row without ``doc_id`` can't name a component: it gets none
    and is kept.
    """
    return _judge(docs, percent).drop("text_key", "digest")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shingle count, group of near duplicates and whether it is kept."""
    return find_near_duplicates(read_corpus(spark, root, "documents"))


def keep_one_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with the columns it came with.

    Different texts that share a ``doc_id`` are documents of their own.
    """
    kept = _judge(docs, percent).filter("kept and doc_id is not null").groupBy("doc_id", "digest").agg(F.min("text_key").alias("text_key"))
    keyed = docs.filter("doc_id is not null").withColumn("text_key", F.xxhash64("text"))
    named = keyed.join(kept, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"])
    return named.select(*[f"`{c}`" for c in docs.columns]).unionByName(docs.filter("doc_id is null"))
