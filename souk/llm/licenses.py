"""License scans: notice phrases and identifier tags.

An Aho-Corasick automaton finds all phrases and tags in one pass over a text.
The expression behind an ``SPDX-License-Identifier:`` tag is turned into
postfix order by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.staging import read_corpus
from souk.llm.words import plain_words, searchable

# Phrases whose places are counted, and the labels they stand for.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further notices; they add labels only.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}

TAG = "spdx license identifier"
TAGGED = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?")
SPACED_TOKEN = re.compile(r"[ \t]*(" + TOKEN.pattern + ")")
BINDS = {"with": 3, "and": 2, "or": 1}

PERMISSIVE = frozenset(["mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by-4.0", "unlicense", "zlib"])

FOUND = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, permitted boolean"


def to_postfix(expression: str) -> list[str] | None:
    """The expression's tokens in postfix order, lower-case; None if it isn't well formed."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression.lower()):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in BINDS and not operand_next:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token not in BINDS and token not in "()" and operand_next:
            out.append(token)
            operand_next = False
        else:
            return None
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def leading_expression(line: str) -> str:
    """The longest well-formed expression that ``line`` starts with; what follows it is no part of the tag."""
    at = end = depth = 0
    operand_next = True
    while found := SPACED_TOKEN.match(line, at):
        token, at = found[1].lower(), found.end()
        if (token == "(" or token not in BINDS and token != ")") != operand_next:
            break
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        operand_next = token == "(" or token in BINDS
        if not operand_next and not depth:
            end = at
    return line[:end]


def is_permitted(postfix: list[str], allowed: Set[str] = PERMISSIVE) -> bool:
    """Whether the licences in ``allowed`` satisfy the expression; an exception never narrows its licence."""
    values: list[bool] = []
    for token in postfix:
        if token in BINDS:
            right, left = values.pop(), values.pop()
            values.append({"and": left and right, "or": left or right, "with": left}[token])
        else:
            values.append(token in allowed)
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    known: dict[str, tuple[int, str | None, str | None]] = {}
    for phrase, label in NOTICES.items():
        known[phrase] = (len(phrase.split()), None, label)
    for phrase, label in BASE_PHRASES.items():
        known[phrase] = (len(phrase.split()), label, label)
    known[TAG] = (len(TAG.split()), None, None)
    for phrase, found in known.items():
        automaton.add_word(f" {phrase} ", found)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Counts, places, labels, score and permission of one text, as in ``FOUND``."""
    words = plain_words(text)
    line = searchable(words)
    places, base, labels, permitted, score = [], set(), set(), None, 0.0
    for end, (n, base_label, label) in automaton.iter(line):
        if base_label:
            places.append(line.count(" ", 0, end) - n)
            base.add(base_label)
        if label:
            labels.add(label)
            score = max(score, 0.9 if base_label else 0.7)
        else:
            for expression in map(to_postfix, map(leading_expression, TAGGED.findall(text))):
                if expression:
                    licences = [t for k, t in enumerate(expression) if t not in BINDS and expression[k + 1 : k + 2] != ["with"]]
                    labels.update(licences)
                    permitted, score = is_permitted(expression) and permitted is not False, 1.0
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score, permitted


def _scan_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    automaton = _automaton()
    names = [field.split()[0] for field in FOUND.split(", ")]
    for texts in batches:
        found = pd.DataFrame([scan(t, automaton) for t in texts], columns=names)
        yield found.astype({"first_word": "Int64", "last_word": "Int64", "permitted": "boolean"}).replace({np.nan: None})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what is known of the licence of every row of ``docs(doc_id, text)``.

    ``n_base`` counts places of BASE_PHRASES, ``first_word`` and ``last_word``
    are where the first and last begin. ``labels`` adds other notices and
    tagged identifiers. ``score`` is 1 with a valid tag, 0.9 with a base
    phrase, 0.7 with another notice, else 0. ``permitted`` tells whether
    PERMISSIVE satisfies every tagged expression, NULL without one. NULL and
    empty texts have no words and no labels.
    """
    return docs.select("doc_id", F.pandas_udf(_scan_batches, FOUND)("text").alias("found")).select("doc_id", "found.*")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices and tags of every document."""
    return scan_licenses(read_corpus(spark, root, "documents"))
