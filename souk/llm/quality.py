"""Quality rules: a threshold table compiled into one projection.

A rule names a ratio of a document's text and the range in which it must lie.
All ratios are Spark SQL expressions over the row itself, so judging a corpus
is a single scan without a shuffle, and one very frequent source or text costs
no more than any other row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.staging import read_corpus

# Very frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it on with as are was be this by from at or an have not "
    "der die das und in den von zu mit ist im des ein eine nicht auf sich dem als auch für "
    "le la les des et en un une du que est pour dans qui sur au pas par plus ce "
    "el los las de y del se por con una su para es al lo como no"
).split()


class Rule(NamedTuple):
    """``part / whole`` (counts of ``measure``) must lie between ``least`` and ``most``, ends included."""

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 25.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.25),
    Rule("stop_words", "n_stop_words", "n_words", 0.03, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("capitals", "n_capitals", "word_chars", None, 0.4),
)

# Low bits of a window's number that hold its position in the text.
POSITION_BITS = 24


def _count(text: Column, characters: str) -> Column:
    """Characters of ``text`` that match the regular character class."""
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    A column that is named inside a function over array elements would be
    worked out anew for each element wherever the optimizer puts its
    expression in place of the name.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_places(words: Column) -> Column:
    """First positions, in order, of 3-word windows that occur twice or more.

    Each window becomes a number: hash bits above, position below. In sorted
    order, windows whose hash stands alone are unique and drop out; only the
    few others are compared as text, so the answer is exact.
    """
    window = lambda i: [F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)]
    places = F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    number = lambda i: F.shiftleft(F.xxhash64(*window(i)), POSITION_BITS).bitwiseOR(i.cast("bigint"))
    same = lambda x, y: F.coalesce(F.shiftright(x, POSITION_BITS) == F.shiftright(y, POSITION_BITS), F.lit(False))
    twice = lambda items, equal: F.filter(
        items, lambda x, k: equal(x, F.get(items, k - 1)) | equal(x, F.get(items, k + 1))
    )
    place = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    gram = lambda i: F.struct(F.concat_ws(" ", *window(i)).alias("text"), i.alias("place"))
    maybe = _bind(F.sort_array(F.transform(places, number)), lambda numbers: twice(numbers, same))
    grams = F.sort_array(F.transform(maybe, lambda x: gram(place(x))))
    found = _bind(grams, lambda g: twice(g, lambda x, y: x["text"].eqNullSafe(y["text"])))
    return F.sort_array(F.transform(found, lambda x: x["place"]))


def _covered_words(places: Column) -> Column:
    """Words inside 3-word windows that begin at ``places``, each word once."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(i, s["upto"])).alias("n"), (i + 3).alias("upto")),
        lambda s: s["n"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The table's columns and, after them, the counts that rules are made of.

    Words are runs without ASCII white space; NULL text has none.
    ``n_repeat_words`` counts words inside 3-word windows that occur twice or
    more in the text. Texts may hold up to 2^24 words. The result has the
    counts as one struct ``measures``, so no column of the table can clash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^ \\t\\x0B\\f\\r]"))
    words = F.filter(F.split(F.regexp_replace(body, "[\\t\\n\\x0B\\f\\r]", " "), " "), lambda w: w != "")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    split = docs.select(row, body.alias("body"), words.alias("words"), lines.alias("lines"))

    w = F.col("words")
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": _count(F.col("body"), "[#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _covered_words(_bind(w, _repeated_places)),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))),
        "n_capitals": _count(F.col("body"), "[A-Z]+"),
    }
    count = lambda c: c.cast("bigint")
    return split.select("row", F.struct(*[count(c).alias(k) for k, c in counts.items()]).alias("measures"))


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``row`` (the input's columns), ``measures``, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts of which more than
    half lies in repeated 3-word windows. ``failed`` lists the names of the
    broken rules of the threshold table, in its order; a ratio whose divisor is
    zero breaks no rule. ``kept`` is true where neither finds fault. NULL and
    empty texts fail the base; repeated rows are judged alike.
    """
    m = measure(docs, text)
    n = lambda k: F.col(f"measures.{k}")
    base = (n("n_words") < 50) | (100 * n("n_repeat_words") > 50 * n("n_words"))
    broken = []
    for rule in rules:
        ratio = F.try_divide(n(rule.part).cast("double"), n(rule.whole).cast("double"))
        low = F.lit(False) if rule.least is None else ratio < rule.least
        high = F.lit(False) if rule.most is None else ratio > rule.most
        broken.append(F.when(low | high, F.lit(rule.name)))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    judged = m.select("row", "measures", base.alias("base_failed"), failed.alias("failed"))
    return judged.select("*", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts, the rules it breaks and whether it is kept."""
    judged = judge(read_corpus(spark, root, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept", "failed")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    # As a generator the verdict stays above the counts; a filter would be worked out below them again.
    return judge(docs).select(F.inline(F.when(F.col("kept"), F.array("row"))))
