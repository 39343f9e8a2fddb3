"""The trie of conversation prefixes, read off the sorted order of whole conversations.

Conversations that begin alike stand side by side once they are sorted, so the
members of a prefix are an interval. Neighbours share a number of first turns
(their LCP). Each candidate prefix searches its interval's left and right ends
in a sparse table of LCP minima, on its own and without a stack.

Sorted conversations are cut into blocks. A prefix that reaches over a block's
edge is counted in every block that it touches; all its figures are sums or
minima, so one aggregation puts them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import stage

# A block ends after this many turns or conversations.
BLOCK_TURNS = 1 << 17
BLOCK_CONVERSATIONS = 1 << 15

# Ids of conversations that end in one node travel in rows of this many.
CHUNK_IDS = 1 << 12

# Bytes of a turn's key.
KEY = 16

NOTHING = hashlib.sha256(b"").hexdigest()

_BLOCKS = "part int, number int, first binary, last binary, turns binary, lengths binary, sizes binary, counts binary, ids binary"

_NODES = """part int, number int, key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,
n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends array<binary>"""


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, a ``struct<key, n_bytes>`` for each row of ``turns(conv_id, turn, role, text)``.

    Turns stand in ascending order, NULL first, and equal ones by key. Equal keys
    mean equal role and text, where NULL counts as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out; repeated rows are
    turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    keyed = turns.filter("conv_id is not null").select("conv_id", "turn", key.alias("key"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "key", "n_bytes")))
    return keyed.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["key"].alias("key"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of sorted conversations; equal ones that follow each other become one path with several ids."""
    part, number = TaskContext.get().partitionId(), 0
    paths, sizes, counts, ids, n_turns = [], [], [], [], 0

    def block() -> pd.DataFrame:
        joined = np.concatenate(sizes) if n_turns else np.zeros(0, np.int64)
        lengths = np.array([len(p) // KEY for p in paths], np.int64)
        packed = [joined, np.array(counts, np.int64), np.array(ids, np.int64)]
        row = [part, number, paths[0], paths[-1], b"".join(paths), lengths.tobytes(), *[np.asarray(x, np.int64).tobytes() for x in packed]]
        return pd.DataFrame([row], columns=["part", "number", "first", "last", "turns", "lengths", "sizes", "counts", "ids"])

    for batch in batches:
        for conv_id, path, own in zip(batch["conv_id"], batch["path"], batch["sizes"], strict=True):
            if n_turns >= BLOCK_TURNS or len(ids) >= BLOCK_CONVERSATIONS:
                yield block()
                number, paths, sizes, counts, ids, n_turns = number + 1, [], [], [], [], 0
            if not paths or paths[-1] != path:
                paths.append(path)
                sizes.append(np.asarray(own, np.int64))
                counts.append(0)
                n_turns += len(own)
            counts[-1] += 1
            ids.append(conv_id)
    if ids:
        yield block()


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two paths share; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    differing = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return (int(differing[0]) if len(differing) else n) // KEY


def _neighbours(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each path of a block shares with the next one."""
    keys = np.frombuffer(turns, np.uint64).reshape(-1, KEY // 8)
    shared, open_, depth = np.zeros(max(0, len(lengths) - 1), np.int64), np.arange(len(lengths) - 1), 0
    while len(open_):
        open_ = open_[(lengths[open_] > depth) & (lengths[open_ + 1] > depth)]
        open_ = open_[(keys[starts[open_] + depth] == keys[starts[open_ + 1] + depth]).all(1)]
        depth += 1
        shared[open_] = depth
    return shared


class SparseMinimum:
    """Minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            below, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Minimum of each stretch ``left..right``, both included."""
        level = np.frexp((right - left + 1).astype(float))[1] - 1
        found = np.empty(len(left), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][left[at]], self.levels[k][right[at] - (1 << int(k)) + 1])
        return found

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each position reaches left and right over values between positions that are ``least`` or more."""
        left, right, n = at.copy(), at.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            step, table = 1 << k, self.levels[k]
            ok = (left >= step) & (table[np.clip(left - step, 0, len(table) - 1)] >= least)
            left = np.where(ok, left - step, left)
            ok = (right + step <= n) & (table[np.clip(right, 0, len(table) - 1)] >= least)
            right = np.where(ok, right + step, right)
        return left, right


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the path's first ``depth`` prefixes and the empty one."""
    running, keys = hashlib.blake2b(digest_size=KEY), []
    for k in range(depth + 1):
        keys.append(running.digest())
        running.update(path[k * KEY : (k + 1) * KEY])
    return keys


def block_nodes(turns: bytes, lengths: np.ndarray, sizes: np.ndarray, counts: np.ndarray, ids: np.ndarray, before: int, after: int) -> dict:
    """Columns of the nodes that a block's paths pass through.

    ``before`` and ``after`` are the turns that the first and last path share with
    the neighbouring blocks. Places 0 and ``m + 1`` stand for those neighbours.
    """
    m = len(lengths)
    starts = np.cumsum(lengths) - lengths
    shared = np.r_[before, _neighbours(turns, starts, lengths), after]
    table, places = SparseMinimum(shared), np.arange(1, m + 1)

    # Candidates: where a path ends, and where neighbours part. Some find the same interval.
    partings = np.flatnonzero(shared >= 0)
    at, depth = np.r_[places, np.clip(partings, 1, m)], np.r_[lengths, shared[partings]]
    left, right = table.extents(at, depth)
    _, chosen, same = np.unique(left * (depth.max() + 1) + depth, return_index=True, return_inverse=True)
    # A path that goes on after a parting begins another child there.
    begins_child = (partings < m) & (lengths[np.minimum(partings, m - 1)] > shared[partings])
    more_children = np.bincount(same, np.r_[np.zeros(m), begins_child], len(chosen)).astype(np.int64)
    left, right, depth = left[chosen], right[chosen], depth[chosen]
    outer = np.maximum(np.where(left > 0, shared[left - 1], -1), np.where(right <= m, shared[np.minimum(right, m)], -1))

    whole = np.r_[0, np.cumsum(sizes)]

    def bytes_to(place: np.ndarray, turn: np.ndarray) -> np.ndarray:
        return whole[starts[place - 1] + turn] - whole[starts[place - 1]]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.r_[0, np.cumsum(values)]

    total = bytes_to(places, lengths)
    n_to, weight_to, leaves_to = sums(counts), sums(counts * total), sums(shared[1:] < lengths)
    new_to = sums(total - bytes_to(places, np.maximum(shared[:-1], 0)))
    smallest = SparseMinimum(ids[n_to[:-1]])

    # An interval holds one node for each depth down from the interval around it.
    n_depths = depth - outer
    group = np.repeat(np.arange(len(depth)), n_depths)
    d = np.arange(len(group)) - np.repeat(np.cumsum(n_depths) - n_depths - outer - 1, n_depths)
    first, last = np.maximum(left, 1), np.minimum(right, m)
    conv_id = smallest.between(first - 1, last - 1)[group]
    lowest, top = d == depth[group], d == outer[group] + 1
    from_left, is_open = (left == 0)[group], ((left == 0) | (right > m))[group]

    # The node above lies on the same stretch or, at its top, in the interval around it.
    up_left, up_right = table.extents(first, np.maximum(outer, 0))
    up_conv = smallest.between(np.maximum(up_left, 1) - 1, np.minimum(up_right, m) - 1)[group]
    up_from_left = np.where(top, (up_left == 0)[group], from_left)
    up_open = np.where(top, ((up_left == 0) | (up_right > m))[group], is_open) & (d > 0)

    first, last = first[group], last[group]
    passed = bytes_to(first, np.maximum(d - 1, 0))
    n_convs = n_to[last] - n_to[first - 1]
    written = weight_to[last] - weight_to[first - 1] - n_convs * passed
    needed = new_to[last] - new_to[first] + np.where(from_left, new_to[first] - new_to[first - 1], total[first - 1] - passed)
    goes_on = ~from_left & (lengths[first - 1] > d)

    edges = _prefix_keys(turns[starts[-1] * KEY :], after), _prefix_keys(turns[: lengths[0] * KEY], before)
    ends, digests = [None] * len(group), [NOTHING] * len(group)
    for k in np.flatnonzero(lowest & (lengths[first - 1] == d)):
        own = ids[n_to[first[k] - 1] : n_to[first[k]]]
        if is_open[k]:
            ends[k] = [own[c : c + CHUNK_IDS].tobytes() for c in range(0, len(own), CHUNK_IDS)]
        else:
            digests[k] = _digest([own])
    return {
        "key": [edges[int(side)][k] if o else None for o, side, k in zip(is_open, from_left, d, strict=True)],
        "parent_key": [edges[int(side)][k - 1] if o else None for o, side, k in zip(up_open, up_from_left, d, strict=True)],
        "conv_id": conv_id,
        "depth": d,
        "parent_conv_id": pd.Series(np.where(top, up_conv, conv_id), dtype="Int64").mask(d == 0),
        "n_convs": n_convs,
        "n_children": goes_on + np.where(lowest, more_children[group], 0),
        "n_leaves": leaves_to[last] - leaves_to[first - 1],
        "saved_tokens": written - needed,
        "ends_sha256": digests,
        "ends": ends,
    }


def _digest(chunks: Iterable[np.ndarray]) -> str:
    """SHA-256 of ids in decimal, joined by commas."""
    running, comma = hashlib.sha256(), b""
    for ids in chunks:
        running.update(comma + ",".join(map(str, ids.tolist())).encode())
        comma = b","
    return running.hexdigest()


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            numbers = [np.frombuffer(x, np.int64) for x in (row.lengths, row.sizes, row.counts, row.ids)]
            yield pd.DataFrame({"part": row.part, "number": row.number, **block_nodes(row.turns, *numbers, row.before, row.after)})


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for each key; its chunks arrive in order, and only the running digest is held."""
    chunks = ((key, np.frombuffer(ids, np.int64)) for batch in batches for key, ids in zip(batch["key"], batch["ids"], strict=True))
    for key, own in groupby(chunks, itemgetter(0)):
        yield pd.DataFrame({"key": [key], "ends_sha256": [_digest(ids for _, ids in own)]})


def _with_neighbours(blocks: DataFrame) -> DataFrame:
    """Blocks with ``before`` and ``after``, the turns that they share with the blocks beside them."""
    # The windows see one row for each block, with two paths and then with a number.
    order = Window.orderBy("part", "number")
    edges = blocks.select("part", "number", "first", F.lag("last").over(order).alias("previous"))
    share = F.udf(shared_turns, "int", useArrow=False)
    edges = edges.select("part", "number", share("previous", "first").alias("before"))
    edges = edges.withColumn("after", F.coalesce(F.lead("before").over(order), F.lit(-1)))
    return blocks.join(edges, ["part", "number"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations(conv_id, turns)``, the empty one included.

    ``turns`` is what ``conversations_of`` returns; NULL counts as no turns.

    ==================  ========================================================================
    ``conv_id``         smallest conversation that begins with the sequence; with ``depth`` it names the node
    ``depth``           turns of the sequence
    ``parent_conv_id``  ``conv_id`` of the sequence without its last turn; NULL for the empty one
    ``n_convs``         conversations that begin with it, itself included
    ``n_children``      distinct next turns
    ``n_leaves``        sequences from here on that no conversation continues
    ``saved_tokens``    bytes saved from here on if each node's last text is stored once
    ``ends_sha256``     SHA-256 of the ids of conversations that end here, ascending, joined by commas
    ==================  ========================================================================

    Repeated ids count once for each row. Without conversations there are no nodes.
    A task holds one conversation's keys whole, but no group of alike conversations.
    """
    turns = F.coalesce("turns", F.array())
    path = F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["key"])), ""))
    paths = conversations.select("conv_id", path.alias("path"), F.transform(turns, lambda t: t["n_bytes"]).alias("sizes"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = stage(ordered.mapInPandas(_blocks, _BLOCKS), "trie")
    nodes = stage(_with_neighbours(blocks).mapInPandas(_nodes, _NODES), "trie")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.filter("key is not null")
    merged = parts.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.first("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in figures])
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    ends = parts.filter("ends is not null").select("key", "part", "number", F.posexplode("ends").alias("chunk", "ids"))
    digests = ends.repartition("key").sortWithinPartitions("key", "part", "number", "chunk").mapInPandas(_end_digests, "key binary, ends_sha256 string")
    merged = merged.join(above, "parent_key", "left").join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))

    # A parent that reaches over its block's edge is looked up by block, so a common one is no hot key.
    known = parts.select("part", "number", F.col("key").alias("parent_key"), F.min("conv_id").over(Window.partitionBy("key")).alias("known"))
    inner = nodes.filter("key is null").join(known, ["part", "number", "parent_key"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    return inner.select(columns).unionByName(merged.select(columns))
