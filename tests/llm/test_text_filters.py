"""Quality rules, decontamination, licence scans and URL filters on small rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.llm import decontaminate, licenses, quality, urls

# Made-up texts: odd white space, repeated words, NULL, empty and very long ones.
TEXTS = [
    None, "", " \n\t ", "one", "a b a b a b", "x\ny\nx\n\nx", "é ß ### $$$ <b>", "\x0ba\x0cb\rc", "the cat sat on the mat " * 4000,
    " ".join(f"word{k} the" for k in range(60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "mine", "kept") for k, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "one", "mine", "kept")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, row string")


def expected_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_counting(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality.judge(docs).select("row.text", *[f"measures.{n}" for n in names]).collect()
    assert len(rows) == 12
    for row in rows:
        assert tuple(row)[1:] == expected_counts(row["text"])


def test_quality_keeps_plain_prose_with_its_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [9]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_decontamination_finds_windows_and_original_places(spark, docs):
    long_item = " ".join(f"w{k}" for k in range(12))
    bench = spark.createDataFrame([(1, long_item), (2, "Cat, SAT"), (3, None), (None, "no id")], "item_id bigint, text string")
    text = "Before: W1 w2, w3 w4 w5 w6 w7 w8 w9 w10 -- after"
    more = docs.unionByName(spark.createDataFrame([(50, text, None, None)], docs.schema))
    found = {r["row"]["doc_id"]: r for r in decontaminate.find_leaks(more, bench).collect()}
    assert (found[50]["n_words"], found[50]["hits"], found[50]["items"]) == (12, list(range(1, 11)), ["1"])
    start, end = decontaminate.original_spans(text, np.array(found[50]["hits"]))[0]
    assert text[start:end] == "W1 w2, w3 w4 w5 w6 w7 w8 w9 w10"
    assert len(found[8]["hits"]) == 8000 and found[8]["items"] == ["2"]
    assert found[None]["hits"] == [0, 1] and found[None]["items"] == []
    assert found[0]["n_words"] == 0
    clean = decontaminate.drop_leaks(more, bench)
    assert clean.columns == docs.columns and clean.count() == 13 - 3


def test_corpus_keeps_documents_that_share_only_a_short_item(spark, tmp_path):
    # Made-up items: a one-word answer and a full window.
    window = " ".join(f"w{k}" for k in range(10))
    spark.createDataFrame([(1, "Paris"), (2, window)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "a week in Paris"), (2, f"see {window}")], "doc_id bigint, text string")
    assert [r["doc_id"] for r in corpus_pipeline.benchmark_text(spark, docs, str(tmp_path)).collect()] == [1]


def test_parts_of_a_large_benchmark_give_the_same_result(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(["cat sat", "mat the", "one"])], "item_id bigint, text string")
    read = lambda: sorted(map(str, decontaminate.find_leaks(docs, bench).collect()))
    whole = read()
    monkeypatch.setattr(decontaminate, "PART_CHARACTERS", 6)
    assert read() == whole


def test_license_labels_and_places(spark):
    texts = ["Released under the MIT License. CC-BY NC", "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH x) AND ISC", None, "limit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert tuple(rows[0])[1:8] == (8, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit", 0.9)
    assert rows[1]["permitted"] is True and rows[1]["labels"] == "gpl-2.0-only,isc,mit" and rows[1]["n_base"] == 0
    assert rows[2]["n_words"] == 0 and rows[2]["first_word"] is None and rows[3]["score"] == 0


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [("MIT and (ISC or GPL)", ["mit", "isc", "gpl", "or", "and"]), ("MIT or ISC and GPL", ["mit", "isc", "gpl", "and", "or"]), ("MIT or", None), ("(MIT", None), ("", None)],
)
def test_expressions(expression, postfix):
    assert licenses.to_postfix(expression) == postfix


@pytest.mark.parametrize(
    ("line", "expression"),
    [("MIT -->", "MIT"), ("MIT-->", "MIT"), ("MIT Copyright 2020", "MIT"), ("(MIT OR ISC) AND (GPL", "(MIT OR ISC)"), ("GPL-2.0+ WITH x */", "GPL-2.0+ WITH x"), ("MIT) x", "MIT"), ("MIT, ISC", "MIT"), ("(MIT", ""), ("--", "")],
)
def test_tags_end_where_their_expression_ends(line, expression):
    assert licenses.leading_expression(line) == expression
    found = licenses.scan(f"<!-- SPDX-License-Identifier: {line}", licenses._automaton())
    assert found[6] == (1.0 if expression else 0.0)


def test_url_rules_and_aliases(spark):
    addresses = [
        "HTTP://A.Example.com/en/x?y", "http://www.example.com/en/1", "http://q.com", "http://b.net/es/1", "https://c.org/1", "d.org", None, "http://e.org/a#b", "http://c.org/1.html",
    ]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id bigint, url string")
    links = spark.createDataFrame([("c.org/1", "b.net/es/1"), ("e.org/a", "b.net/es/1"), ("e.org/a", "q.com/ok"), (None, "x")], "a string, b string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, links).collect()}
    assert rows[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert rows[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert rows[2] == ("q.com", "", None, "allow")
    assert rows[5] == rows[6] == ("", "", None, "allow")
    assert rows[4][3] == rows[7][3] == rows[8][3] == "block"
    allowed = pages.unionByName(spark.createDataFrame([(20, "http://q.com/ok")], pages.schema))
    assert {r["page_id"]: r["verdict"] for r in urls.judge_urls(allowed, links).filter(F.col("page_id").isin(3, 4)).collect()} == {3: "block", 4: "allow"}


@pytest.mark.parametrize(
    ("html", "target"),
    [
        ("<link rel='canonical' href='https://b.net/es/1'>", "b.net/es/1"),
        ('<LINK href="/es/1?x" title="a > b" rel=canonical>', "a.org/es/1"),
        ('<link href=../up/./1.html rel="x canonical"/>', "a.org/up/1"),
        ("<link rel=canonical href=next>", "a.org/d/next"),
        ('<meta content="0; URL=//www.c.com/z" http-equiv="Refresh">', "c.com/z"),
        ("<base href='/other/'><link href='1' rel='canonical'>", "a.org/other/1"),
        ("<link title='rel=canonical' href='/es/1' rel='next'>", None),
        ("<link rel=canonical href='mailto:x'>", None),
        (None, None),
    ],
)
def test_links_are_read_in_any_order_and_resolved(spark, html, target):
    # Made-up pages.
    pages = spark.createDataFrame([("http://www.a.org/d/page?q", html)], "url string, html string")
    assert [tuple(r) for r in urls.alias_links(pages).collect()] == ([("a.org/d/page", target)] if target else [])
