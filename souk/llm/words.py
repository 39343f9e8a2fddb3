"""Words of a text as bytes, fast enough for whole corpora."""

from __future__ import annotations

import string

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_KEPT = set((string.digits + string.ascii_letters).encode()) | set(range(128, 256))
_WORDS_ONLY = bytes(_LOWER[c] if c in _KEPT else 32 for c in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS_ONLY).split()


def searchable(words: list[bytes]) -> str:
    """The words with single spaces around them, one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
