import hashlib
import random

import pytest
from pyspark.sql import functions as F

from souk.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, note string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix compared with every conversation."""
    prefixes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {p: sorted(c for c, turns in conversations.items() if tuple(turns[: len(p)]) == p) for p in prefixes}
    below = {p: [q for q in prefixes if q[: len(p)] == p] for p in prefixes}
    children = {p: [q for q in below[p] if len(q) == len(p) + 1] for p in prefixes}
    saved = lambda p: (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
    return {
        (
            members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
            sum(not children[q] for q in below[p]), sum(map(saved, below[p])),
            hashlib.sha256(",".join(str(c) for c in members[p] if len(conversations[c]) == len(p)).encode()).hexdigest(),
        )
        for p in prefixes
    }


@pytest.mark.parametrize(("block", "seed"), [(1, 1), (3, 2), (7, 3), (1 << 15, 4)])
def test_equals_comparing_all_prefixes(spark, monkeypatch, block, seed):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 2)
    rng, conversations = random.Random(seed), {}
    for c in range(90):
        # Made-up turns from a few texts, so that many conversations begin alike; a third are equal.
        turns = [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.randint(1, 6))]
        conversations[c] = [("user", "a"), ("", "é")] if c % 3 == 0 else turns
    rows = [(c, None if k == 0 else k, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    whole = prefix_trie.conversations_of(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS))
    without = spark.createDataFrame([(200,), (201,)], "conv_id bigint").withColumn("turns", F.lit(None).cast(whole.schema["turns"].dataType))
    found = [tuple(r) for r in prefix_trie.prefix_trie(whole.unionByName(without)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations | {200: [], 201: []})


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_trie(prefix_trie.conversations_of(spark.createDataFrame([], TURNS))).count() == 0


def test_repeated_rows_are_turns_and_long_conversations_stay_whole(spark):
    rows = [(1, 1, "user", "a", ""), (1, 1, "user", "a", "")] + [(2, k, "user", "b" * (k % 3), "") for k in range(5_000)]
    nodes = prefix_trie.prefix_trie(prefix_trie.conversations_of(spark.createDataFrame(rows, TURNS)))
    assert {r["conv_id"]: r["n"] for r in nodes.groupBy("conv_id").agg(F.max("depth").alias("n")).collect()} == {1: 2, 2: 5_000}
    assert nodes.count() == 1 + 2 + 5_000
