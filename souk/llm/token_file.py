"""Token ids in files of independent entropy-coded blocks.

Documents are tokenized in ascending ``doc_id`` order and written as segments.
A segment holds whole documents, one frequency table shared by its blocks, and
the blocks: each is coded by a static range asymmetric numeral system with
LANES interleaved states. Checkpoints inside a block store all states, so its
parts decode side by side; a checksum guards each block. Segments are rows of a
Parquet table, which any file system Spark knows can hold.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm.remembered import RememberedIds, once_per_worker
from souk.llm.staging import read_corpus
from souk.plans.storage import run_dir

END_ID = 0

SEGMENT_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 18
LANES = 2048
CHECKPOINT_STEPS = 128

# Words that a worker remembers the ids of.
REMEMBERED = 700_000

# Words that the splitting rule may cut are tokenized in rows of this many.
JOINED = 1000

# Documents are tokenized together up to about this many characters.
SLICE_CHARACTERS = 1 << 21

# Kinds of characters by which the vocabulary's splitting rule cuts; OTHER may be letters, digits or marks.
OTHER, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, BREAK, END = range(8)
_TEXT = (OTHER, LETTER, DIGIT, MARK, APOSTROPHE)

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Words that the rule leaves whole.
_UNCUT = re.compile(rf" ?(?:[{_LETTERS}]+|[0-9]+|[\x00-\x08\x0e-\x1f!-/:-@\[-`{{-\x7f]+)|\s+")

# Frequencies of a table add up to 2^SCALE; states stay in [2^31, 2^63).
SCALE = 18
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)

SEGMENTS = """part int, first bigint, doc_ids array<bigint>, lengths array<bigint>,
symbols binary, counts binary, blocks array<binary>"""


def byte_characters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies spell each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds[:128] = MARK
    kinds[[ord(c) for c in map(chr, range(0x250)) if re.match(f"[{_LETTERS}]", c)]] = LETTER
    kinds[ord("0") : ord("9") + 1] = DIGIT
    # Python also counts the separators U+001C to U+001F as white space.
    kinds[[k for k in range(0x3001) if chr(k).isspace() and not 0x1C <= k <= 0x1F]] = BREAK
    kinds[ord("'")], kinds[ord(" ")] = APOSTROPHE, SPACE
    return kinds


def _cuts() -> tuple[np.ndarray, np.ndarray]:
    """For kinds ``a`` and ``b`` of neighbours, at ``8 * a + b``: whether the rule cuts before ``a``, and between them.

    Text loses white space before it but for one space, which is cut from other
    white space. Letters, digits and marks are cut from each other, but an
    apostrophe may keep letters behind it.
    """
    before, between = np.zeros((8, 8), bool), np.zeros((8, 8), bool)
    before[np.ix_((SPACE, BREAK), _TEXT)] = True
    between[np.ix_(_TEXT, (SPACE, BREAK))] = between[BREAK, _TEXT] = True
    between[LETTER, [DIGIT, MARK, APOSTROPHE]] = between[DIGIT, [LETTER, MARK, APOSTROPHE]] = True
    between[MARK, [LETTER, DIGIT]] = between[APOSTROPHE, DIGIT] = True
    between[END] = between[:, END] = True
    return before.ravel(), between.ravel()


class Encoder:
    """Ids of whole texts; each distinct word is tokenized once.

    Texts are cut where the vocabulary's splitting rule always cuts, so their ids
    are those of the words between, which keep their leading space. Texts that
    hold a special token are tokenized whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        # The vocabulary spells every byte as one character.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._model = self._tokenizer.model
        self._characters = byte_characters()
        self._kinds, (self._before, self._between) = _kinds(), _cuts()
        self._words = RememberedIds(self._encode_words, REMEMBERED)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes

    def _spell(self, text: str) -> list[int]:
        """Ids of a text that the splitting rule leaves whole."""
        if text.isascii() and text.isprintable():
            spelled = text.replace(" ", self._characters[ord(" ")])
        else:
            spelled = text.encode().decode("latin-1").translate(self._characters)
        return [token.id for token in self._model.tokenize(spelled)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts for words as ``_cut`` returns them."""
        found = [self._spell(w) if _UNCUT.fullmatch(w) else None for w in words]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(others, self._encode_others([words[k] for k in others]), strict=True):
            found[k] = ids.tolist()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def _encode_others(self, words: list[str]) -> list[np.ndarray]:
        """Words with a leading space are tokenized in rows of JOINED, and their ids told apart by the bytes they spell."""
        spaced = [w for w in words if w[0] == " "]
        ids, _ = self._encode(["".join(spaced[k : k + JOINED]) for k in range(0, len(spaced), JOINED)])
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(w.encode()) for w in spaced], dtype=np.int64)) + 1
        own_ids, own_sizes = self._encode([w for w in words if w[0] != " "])
        joined, own = iter(np.split(ids, ends[:-1])), iter(np.split(own_ids, np.cumsum(own_sizes)[:-1]))
        return [next(joined if w[0] == " " else own) for w in words]

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All words of the texts in a row, each text followed by a word of one character, and the places after these."""
        joined = "\0".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = self._kinds[points]
        ends = np.cumsum([len(t) + 1 for t in texts])
        kinds[ends - 1] = END
        pairs = (kinds[:-1] << 3) | kinds[1:]
        cut = np.ones(len(points) + 1, bool)
        cut[1:-1] = self._between[pairs]
        cut[:-2] |= self._before[pairs]
        starts = np.flatnonzero(cut)
        places = np.searchsorted(starts, ends)
        if not joined.isascii():
            widths = 1 + (points > 0x7F).view(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
            starts = np.r_[0, np.cumsum(np.add.reduceat(widths, starts[:-1], dtype=np.int64))]
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined.encode())]
        return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers), places

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, END_ID after each, and each text's count with it."""
        if whole := [k for k, t in enumerate(texts) if any(map(t.__contains__, self._special))]:
            return self._with_whole(texts, whole)
        words, places = self._cut(texts)
        distinct = words.dictionary_encode()
        ids, sizes = self._words.at(distinct.dictionary.to_numpy(zero_copy_only=False), distinct.indices.to_numpy())
        ends = np.cumsum(sizes)[places - 1]
        ids[ends - 1] = END_ID
        return ids, np.diff(ends, prepend=0)

    def _with_whole(self, texts: list[str], whole: list[int]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self(["" if k in set(whole) else t for k, t in enumerate(texts)])
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for k in whole:
            parts[k] = np.r_[self._encode([texts[k]])[0], parts[k]]
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of 2^SCALE, at least 1 each."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    share = np.maximum(1, (counts * (1 << SCALE)) // counts.sum())
    excess = int(share.sum()) - (1 << SCALE)
    if excess > 0:
        spare = share - 1
        share -= spare * excess // spare.sum()
        excess = int(share.sum()) - (1 << SCALE)
        share[np.argsort(-share, kind="stable")[:excess]] -= 1
    else:
        share[np.argmax(share)] -= excess
    return symbols.astype(np.uint32), share.astype(np.uint32)


def encode_block(places: np.ndarray, share: np.ndarray) -> bytes:
    """Code ``places`` (positions in the table). Layout: length, checkpoints, their word offsets, states, words, CRC-32."""
    share = share.astype(np.uint64)
    below = np.cumsum(share) - share
    steps = -(-len(places) // LANES)
    grid = np.full(steps * LANES, int(np.argmax(share)), np.int64)
    grid[: len(places)] = places
    grid = grid.reshape(steps, LANES)
    state, words, saved = np.full(LANES, _LOW, np.uint64), [], []
    for step in range(steps - 1, -1, -1):
        f = share[grid[step]]
        full = state >= f << np.uint64(63 - SCALE)
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        state = (quotient << np.uint64(SCALE)) + (state - quotient * f) + below[grid[step]]
        if step % CHECKPOINT_STEPS == 0:
            saved.append(state)
    words.reverse()
    saved.reverse()
    before = np.r_[0, np.cumsum([len(w) for w in words])][: len(words) : CHECKPOINT_STEPS].astype("<u4")
    body = struct.pack("<II", len(places), len(saved)) + before.tobytes() + np.array(saved, "<u8").tobytes()
    body += np.concatenate(words).astype("<u4").tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes, share: np.ndarray) -> np.ndarray:
    """The places that ``encode_block`` coded; raises ValueError if the block is damaged."""
    if zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("token block fails its checksum")
    n, checkpoints = struct.unpack_from("<II", block)
    word_at = np.frombuffer(block, "<u4", checkpoints, 8).astype(np.int64)
    state = np.frombuffer(block, "<u8", checkpoints * LANES, 8 + 4 * checkpoints).reshape(checkpoints, LANES).copy()
    at = 8 + 4 * checkpoints + 8 * checkpoints * LANES
    words = np.frombuffer(block, "<u4", (len(block) - 4 - at) // 4, at).astype(np.uint64)
    share = share.astype(np.uint64)
    below, owner = np.cumsum(share) - share, np.repeat(np.arange(len(share), dtype=np.int32), share.astype(np.int64))
    steps = -(-n // LANES)
    out = np.zeros((checkpoints, CHECKPOINT_STEPS, LANES), np.int32)
    for step in range(min(steps, CHECKPOINT_STEPS)):
        # The last checkpoint may have fewer steps than the others.
        live = checkpoints if (checkpoints - 1) * CHECKPOINT_STEPS + step < steps else checkpoints - 1
        now = state[:live]
        slot = now & np.uint64((1 << SCALE) - 1)
        place = owner[slot.astype(np.int64)]
        out[:live, step] = place
        now = share[place] * (now >> np.uint64(SCALE)) + slot - below[place]
        low = now < _LOW
        taken = low.sum(1)
        source = np.repeat(word_at[:live] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
        now[low] = (now[low] << _WORD) | words[source]
        word_at[:live] += taken
        state[:live] = now
    return out.reshape(-1)[:n]


def _segment(part: int, first: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    joined = np.concatenate(ids)
    symbols, share = frequency_table(joined)
    place_of = np.zeros(int(symbols[-1]) + 1, np.int32)
    place_of[symbols] = np.arange(len(symbols))
    places = place_of[joined]
    return {
        "part": part,
        "first": first,
        "doc_ids": doc_ids,
        "lengths": [len(x) for x in ids],
        "symbols": symbols.astype("<u4").tobytes(),
        "counts": share.astype("<u4").tobytes(),
        "blocks": [encode_block(places[k : k + BLOCK_TOKENS], share) for k in range(0, len(places), BLOCK_TOKENS)],
    }


def _writer(tokenizer: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    worker_encoder = once_per_worker(lambda: Encoder(tokenizer))

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Spark runs a task per core; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part = worker_encoder(), TaskContext.get().partitionId()
        first, size, doc_ids, ids = 0, 0, [], []
        for batch in batches:
            read = np.cumsum([len(t or "") for t in batch["text"]], dtype=np.int64)
            for _, rows in batch.groupby(read // SLICE_CHARACTERS):
                found, lengths = encoder([t or "" for t in rows["text"]])
                for doc_id, own in zip(rows["doc_id"], np.split(found, np.cumsum(lengths)[:-1]), strict=True):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    ids.append(own)
                    size += len(own)
                    if size >= SEGMENT_TOKENS:
                        yield pd.DataFrame([_segment(part, first, doc_ids, ids)])
                        first, size, doc_ids, ids = first + size, 0, [], []
        if ids:
            yield pd.DataFrame([_segment(part, first, doc_ids, ids)])

    return write_batches


def write_token_file(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenize ``docs(doc_id, text)`` and write the ids to ``path`` in ascending ``doc_id`` order.

    NULL texts count as empty, END_ID follows every document, rows without a
    ``doc_id`` come first and repeated ones follow each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
    ordered.mapInPandas(_writer(tokenizer), SEGMENTS).write.option("compression", "none").parquet(path)


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            symbols, share = np.frombuffer(row.symbols, "<u4"), np.frombuffer(row.counts, "<u4")
            ids = symbols[np.concatenate([decode_block(b, share) for b in row.blocks])]
            ends = np.cumsum(row.lengths)
            yield pd.DataFrame(
                {
                    "part": row.part,
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                    "start": row.first + ends - row.lengths,
                    "ids": [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])],
                }
            )


def _checksums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _read_batches(batches):
        batch["n_tokens"] = [len(x) // 4 for x in batch["ids"]]
        batch["ids_crc32"] = [zlib.crc32(x) for x in batch["ids"]]
        yield batch.drop(columns="ids")


def _with_starts(read: DataFrame, segments: DataFrame) -> DataFrame:
    """Turn starts within a part into starts within the file."""
    # One row per part file, whatever the size of the corpus.
    parts = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return read.join(F.broadcast(parts.select("part", before.alias("before"))), "part").withColumn("start", F.col("start") + F.col("before"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in the file) and ``ids`` (little-endian unsigned 32-bit) per document."""
    segments = spark.read.parquet(path)
    read = segments.mapInPandas(_read_batches, "part int, doc_id bigint, start bigint, ids binary")
    return _with_starts(read, segments).select("doc_id", "start", "ids")


def token_file(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids and return each one's place and checksum as read back from the files."""
    path = run_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_file(read_corpus(spark, root, "documents"), path, tokenizer)
    segments = spark.read.parquet(path)
    read = segments.mapInPandas(_checksums, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return _with_starts(read, segments).select("doc_id", "start", "n_tokens", "ids_crc32")
