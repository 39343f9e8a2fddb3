"""SentencePiece encoding and decoding by a shared-prefix forward pass.

The model merges pairs of pieces by priority, and no piece continues after a
space, so a text's pieces are those of its words. In such a model the pieces of
a word are those of a shorter prefix and one last piece. The forward column of
a word therefore holds one last piece per position. New words are sorted, which
walks their trie depth-first: a word keeps the column of the prefix that it
shares with the word before it and computes the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from souk.llm.remembered import RememberedIds, once_per_worker
from souk.llm.staging import read_corpus

SPACE = "▁"

# Priority of pairs that never merge.
NEVER = float("-inf")

# Pairs of pieces whose answer is remembered.
PAIRS = 1 << 18

# Texts that are encoded and handed on together.
SLICE = 256

# Stands before a word, and for endings that are no pieces.
NO_PIECE = -1


class PieceCodec:
    """Encodes texts as the model's library does, and decodes ids."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self._size = model.vocab_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        pieces = {model.id_to_piece(i): i for i in range(self._size) if not special(i)}
        self._priority = {piece: model.get_score(i) for piece, i in pieces.items()}
        # Every ending of a piece; those that are pieces themselves have their id.
        self._endings = {piece[k:]: pieces.get(piece[k:], NO_PIECE) for piece in pieces for k in range(len(piece))}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._text = [""] * self._size
        self._spelled = [b""] * self._size
        for piece, i in pieces.items():
            self._text[i], self._spelled[i] = piece, piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self._bytes):
            self._spelled[i] = bytes([b])
        self._lengths = list(map(len, self._text))
        self._apart: dict[int, bool] = {}
        self._words = RememberedIds(lambda words: self._encode_words([SPACE + w for w in words]))

    def _merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging, first the pair of highest priority."""
        parts, priority = list(text), lambda a, b: self._priority.get(a + b, NEVER)
        waiting = list(map(priority, parts, parts[1:]))
        while waiting and (best := max(waiting)) > NEVER:
            at = waiting.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del waiting[at]
            if at:
                waiting[at - 1] = priority(parts[at - 1], parts[at])
            if at < len(waiting):
                waiting[at] = priority(parts[at], parts[at + 1])
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces yields just these two; nothing merges with an unknown character."""
        before = [self._text[left]] if 0 <= left < self._size else []
        return self._merge("".join(before) + self._text[right]) == [*before, self._text[right]]

    def _extend(self, word: str, column: list[int]) -> None:
        """Complete ``column``, the last pieces of the shortest prefixes of ``word``, up to the whole word.

        A character that is no piece has its code point behind the last id.
        """
        endings, apart, size = self._endings, self._apart, self._size
        for end in range(len(column), len(word) + 1):
            last = size + ord(word[end - 1])
            for start in range(end - 1, -1, -1):
                piece = endings.get(word[start:end])
                if piece is None:
                    break
                if piece >= 0:
                    left = column[start]
                    pair = (left if left < size else size) * size + piece
                    known = apart.get(pair)
                    if known is None:
                        if len(apart) >= PAIRS:
                            apart.clear()
                        known = apart[pair] = self._stay_apart(left, piece)
                    if known:
                        last = piece
                        break
            column.append(last)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: dict[str, list[int]] = {}
        column, before, size, lengths = [NO_PIECE], "", self._size, self._lengths
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del column[shared + 1 :]
            self._extend(word, column)
            before, at, ids = word, len(word), []
            while at:
                piece = column[at]
                if piece < size:
                    ids.append(piece)
                    at -= lengths[piece]
                else:
                    ids += [self._bytes[b] for b in reversed(chr(piece - size).encode("utf-8", "replace"))]
                    at -= 1
            ids.reverse()
            found[word] = ids
        every = [found[w] for w in words]
        sizes = np.fromiter(map(len, every), np.int64, len(every))
        return np.fromiter(chain.from_iterable(every), np.uint32, sizes.sum()), sizes

    def _split(self, text: str) -> list[str]:
        """Words without the mark that each of them begins with."""
        if SPACE not in text and "  " not in text and text[:1] not in ("", " "):
            return text.split(" ")
        marked = f"{SPACE}{text}".replace(" ", SPACE) if text else ""
        return [word[1:] for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        return self._words([self._split(t) for t in texts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding put before it."""
        return b"".join(map(self._spelled.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def coded_column(text: Column, model: str) -> Column:
    """``struct<ids, decoded>`` of a text column: its piece ids, and the text decoded from them.

    NULL and empty texts have no ids and decode to an empty text.
    """
    worker_codec = once_per_worker(lambda: PieceCodec(model))

    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = worker_codec()
        for texts in batches:
            for k in range(0, len(texts), SLICE):
                ids = [own.astype(np.int32) for own in codec.encode([t or "" for t in texts.iloc[k : k + SLICE]])]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(codec.decode, ids), dtype=object)})

    return F.pandas_udf(code, "ids array<int>, decoded string")(text)


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and the text ``decoded`` from the ids, for every row of ``docs(doc_id, text)``.

    ``decoded`` equals the text, but for the mark U+2581, which stands for a
    space. NULL texts count as empty; repeated rows have equal results.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", coded_column(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").cast("bigint").alias("n_ids"), "coded.decoded")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids and the text they decode to."""
    return encode_and_decode(read_corpus(spark, root, "documents"))
