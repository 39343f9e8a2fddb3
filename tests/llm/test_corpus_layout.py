"""Near duplicates, token files, shards, derivatives, pieces and toxicity on small rows."""

import os
import random
import string
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from souk.llm import derivatives, near_duplicates, pieces, reshard, token_file, toxicity
from souk.llm.components import connected_components

# Made-up texts: runs of spaces, special tokens, unknown characters, NULL and long words.
TEXTS = [None, "", " ", "  a  b ", "Hello, world's end.\n\nNew line \n x", "<|endoftext|> <s>", "日本 😀 ☃\x00", "a" * 3000, "tail ", "﷐ odd", "word " * 5000]


def random_text(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randint(0, 99)) for _ in range(n))


def test_components_of_chain_star_and_loop(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7000, 7000), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 160)}, 7000: 7000}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng, texts = random.Random(3), [None, "", "one two", "One  two"]
    for _ in range(6):
        base = random_text(rng, 150).split()
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(150)] = "changed"
            texts.append(" ".join(own))
    docs = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    sets = [frozenset(zip(*[w[k:] for k in range(5)], strict=False)) if len(w) > 4 else frozenset([tuple(w)] if w else []) for w in ((t or "").lower().split() for _, t in docs)]
    label = {d: d for d, _ in docs if d is not None}
    for _ in docs:
        for (a, _), x in zip(docs, sets, strict=True):
            for (b, _), y in zip(docs, sets, strict=True):
                if a is not None and b is not None and x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    for block in (1_000_000, 600):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        rows = near_duplicates.find_near_duplicates(table).collect()
        assert len(rows) == len(docs)
        assert {(r["doc_id"], r["component_id"]) for r in rows} == {*label.items(), (None, None)}
    kept = near_duplicates.keep_one_each(table)
    assert kept.columns == table.columns and kept.count() == len(set(label.values())) + 1


def test_corpus_keeps_one_of_copies_from_80_percent_on(spark, tmp_path):
    words = random_text(random.Random(5), 104).split()
    # Made-up copies: 2 changed words leave 90 of 110 shingles shared, 3 leave 85 of 115.
    two, three = list(words), list(words)
    for k in (20, 50, 80):
        three[k] = "changed"
    two[20] = two[50] = "altered"
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(two)), (3, " ".join(three))], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.duplicates(spark, docs, str(tmp_path)).collect()} == {1, 3}
    assert near_duplicates.keep_one_each(docs).count() == 3


def test_texts_that_share_a_doc_id_are_kept_apart(spark):
    rng = random.Random(9)
    one, two, three = (random_text(rng, 60) for _ in range(3))
    # Made-up rows: 5 names two texts, of which one is a near copy of 3's; 7 names a text and its near copy.
    rows = [(3, one), (5, one + " end"), (5, two), (5, two), (7, three), (7, three + " end"), (8, two + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((r["doc_id"], r["text"]) for r in near_duplicates.keep_one_each(docs).collect())
    assert kept[:2] == [(3, one), (5, two)] and [d for d, _ in kept[2:]] == [7]


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_hold_all_registers_and_rarely_miss(percent):
    rows = near_duplicates.band_rows(percent)
    sketch = np.arange(near_duplicates.REGISTERS).astype(np.uint8)
    assert (near_duplicates.sketch_of(near_duplicates.band_keys(sketch, rows)) == sketch).all()
    equal = 1 - near_duplicates._fall(1 - percent / 100)
    assert (1 - equal**rows) ** (near_duplicates.REGISTERS // rows) < 1e-6


def test_token_file_reads_back_what_the_library_encodes(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(9 - k, t) for k, t in enumerate(TEXTS)], "doc_id bigint, text string")
    token_file.write_token_file(docs, f"{tmp_path}/tokens", path)
    rows = token_file.read_token_file(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_cut_texts_have_the_ids_of_the_library():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(4)
    # Made-up texts: white space of all kinds beside letters, digits, marks, contractions and a special token.
    parts = ["a", "The", " ", " ", "\n", "\n", "\r", "\t", "end.", "it's", "'", "42", "é", "²", "日", "\u3000", "\x85", "\x1c", "\x00", "!", "x" * 70, "<|endoftext|>"]
    texts = ["".join(rng.choices(parts[: rng.choice([9, 15, 21, 22])], k=rng.randint(0, 14))) for _ in range(5000)]
    encoder, library = token_file.Encoder(path), Tokenizer.from_file(path)
    for k in range(0, len(texts), 100):
        ids, sizes = encoder(texts[k : k + 100])
        found = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [[*library.encode(t, add_special_tokens=False).ids, 0] for t in texts[k : k + 100]]


def test_words_are_tokenized_once_whatever_stands_beside_them(monkeypatch):
    encoder, tokenized = token_file.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    encode = encoder._words._encode
    monkeypatch.setattr(encoder._words, "_encode", lambda words: tokenized.extend(words) or encode(words))
    words = ["".join(random.Random(k).choices(string.ascii_letters, k=8)) for k in range(50)]
    encoder([f" {word}{mark} {word}\n{word}" for mark in ".,;:!?)" for word in words])
    # With a space before them and without, and the marks and the line break.
    assert len(tokenized) <= 2 * len(words) + 10


@pytest.mark.parametrize("n", [1, 511, 512, 70_000])
def test_blocks_round_trip_and_detect_damage(n):
    places = np.minimum(np.random.default_rng(n).geometric(0.02, n), 900)
    symbols, share = token_file.frequency_table(places)
    block = token_file.encode_block(np.searchsorted(symbols, places), share)
    assert (symbols[token_file.decode_block(block, share)] == places).all()
    with pytest.raises(ValueError, match="checksum"):
        token_file.decode_block(block[:20] + bytes([block[20] ^ 1]) + block[21:], share)


def test_flow_moves_only_the_excess():
    supply, room = np.array([70, 10, 20]), np.array([25, 25, 25, 25])
    flow = reshard.cheapest_flow(supply, room, 1.0 - np.eye(3, 4))
    assert (flow.sum(1) == supply).all() and (flow.sum(0) <= room).all()
    assert flow.sum() - np.trace(flow) == 45


def test_shards_hold_every_row_once_and_are_even(spark, tmp_path):
    rng = random.Random(5)
    rows = [(k, None if k % 50 == 0 else random_text(rng, rng.randint(0, 40))) for k in range(900)] + [(1, "copy")] * 30
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    placed = reshard.rewrite_shards(reshard.read_rows(spark, f"{tmp_path}/documents.parquet"), f"{tmp_path}/new", 7).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in placed) == sorted((i, t or "") for i, t in rows)
    by_shard = [[r for r in placed if r["shard"] == s] for s in range(7)]
    sizes = [sum(r["size"] for r in own) for own in by_shard]
    assert max(sizes) - min(sizes) < 0.1 * max(sizes)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard)


def test_derivatives_refer_to_their_source(spark):
    page = "<title>A &amp; B</title><script>x</script><p>One <b>two</b><p>three<a href=/z>z</a>"
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page.encode()
    record = derivatives.build_record("response", {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a/"}, message)
    rows = derivatives.build_derivatives(spark.createDataFrame([(bytearray(record),), (None,), (bytearray(b""),)], "record binary")).collect()
    metadata, conversion = rows[:2]
    assert len(rows) == 4 and metadata["refers_to"] == conversion["refers_to"] == "<urn:uuid:1>"
    _, headers, block = derivatives.split_headers(bytes(conversion["record"]))
    assert block == b"A & B\nOne two\nthreez\r\n\r\n" and headers["warc-block-digest"] == derivatives.digest(block[:-4])
    assert conversion["payload_digest"] == derivatives.digest(page.encode())
    assert b"outlink: /z" in bytes(metadata["record"])


def test_pieces_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab cdeéth in\n\t.,!日") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    rows = pieces.encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert (row["ids"], row["decoded"]) == (library.encode(text), text)


def test_toxicity_on_held_out_rows(spark):
    rng, docs, labels = random.Random(2), [(None, None, "x"), (5000, "", "x")], []
    for k in range(600):
        # "grumf" and "blarg" are made up to stand for insults.
        insult = [f" you {rng.choice(['grumf', 'blarg'])}{rng.choice(['', 'ing', 'er'])}" for _ in range(3)] if k % 4 == 0 else []
        docs.append((k, random_text(rng, 40) + "".join(insult), "x"))
        labels.append((k, int(k % 4 == 0)))
    docs, labels = spark.createDataFrame(docs, "doc_id bigint, text string, score string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    held_out = [r for r in rows if r["row"]["doc_id"] is not None and r["row"]["doc_id"] < 600 and zlib.crc32(str(r["row"]["doc_id"]).encode()) % 3 == 1]
    right = [(r["score"] >= 0.7) == (r["row"]["doc_id"] % 4 == 0) for r in held_out]
    assert len(rows) == 602 and len(held_out) > 100 and np.mean(right) > 0.95
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 602
