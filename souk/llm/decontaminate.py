"""Benchmark decontamination with one Aho-Corasick automaton.

Every run of WINDOW consecutive words of a test question or answer goes into
the automaton, and each document is scanned once. Hits are words of the
document inside any occurrence; their places are mapped back to characters of
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.staging import read_corpus, stage
from souk.llm.words import plain_words, searchable

WINDOW = 10

# Benchmark text in one automaton; a larger benchmark is scanned for part by part.
PART_CHARACTERS = 8_000_000

_ORIGINAL_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

FOUND = "n_words bigint, hits array<int>, items array<string>"


def build_automaton(items: list[tuple[str | None, str | None]], shortest: int = 1) -> ahocorasick.Automaton:
    """Windows of all items with ``shortest`` words or more; a window leads to its word count and the ids of the items that hold it."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - WINDOW + 1) if len(words) >= max(1, shortest) else 0):
            window = words[k : k + WINDOW]
            windows.setdefault(searchable(window), (len(window), set()))[1].update([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(window, found)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Word count, places of hit words in order, and ids of the items found."""
    words = plain_words(text)
    if not words or not len(automaton):
        return len(words), np.zeros(0, np.int32), set()
    line, ends, lengths, items = searchable(words), [], [], set()
    for end, (n, ids) in automaton.iter(line):
        ends.append(end)
        lengths.append(n)
        items |= ids
    if not ends:
        return len(words), np.zeros(0, np.int32), items
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, ends)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - lengths, 1)
    np.add.at(change, last, -1)
    return len(words), np.flatnonzero(np.cumsum(change)).astype(np.int32), items


def original_spans(text: str, hits: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of the original text that runs of hit words cover."""
    if not len(hits):
        return []
    places = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    breaks = np.flatnonzero(np.diff(hits) > 1)
    return [(places[a][0], places[b][1]) for a, b in zip(hits[np.r_[0, breaks + 1]], hits[np.r_[breaks, -1]], strict=True)]


def _scanner(items: list[tuple[str | None, str | None]], shortest: int) -> Callable[..., Column]:
    def scan_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(items, shortest)
        for texts in batches:
            found = [scan(t, automaton) for t in texts]
            yield pd.DataFrame([(n, hits, sorted(ids)) for n, hits, ids in found], columns=["n_words", "hits", "items"])

    return F.pandas_udf(scan_batches, FOUND)


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """``row`` (the columns of ``docs``), ``n_words``, ``hits`` and ``items`` of every row.

    ``hits`` holds the places of words inside any window of ``benchmark(item_id,
    text)``, counted from 0 in order, ``items`` the sorted ids of the items with
    windows there. An item of fewer than WINDOW words is one window;
    items of fewer than ``shortest`` words are not looked for. NULL and
    empty texts have no words; an empty benchmark finds nothing; items without
    an id count for hits only.

    The benchmark is read in parts of about PART_CHARACTERS, each small enough
    to send to every worker; with more than one part, what a part found is
    written before the next one is looked for.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = docs.select(row, F.array().cast(f"array<struct<{FOUND}>>").alias("found"))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        scanned = _scanner([(r["item_id"], r["text"]) for r in rows], shortest)
        found = found.select("row", F.array_append("found", scanned(F.col("row.text"))).alias("found"))
        if part < parts - 1:
            found = stage(found, "leaks")
    together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.col(f"found.{name}"))))
    return found.select(
        "row", F.get("found.n_words", F.lit(0)).alias("n_words"), together("hits").alias("hits"), together("items").alias("items")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words, words hit by benchmark windows, and the items they come from."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_corpus(spark, root, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """The documents without any window of items of ``shortest`` words or more, with the columns they came with."""
    return find_leaks(docs, benchmark, shortest).filter(F.size("hits") == 0).select("row.*")
