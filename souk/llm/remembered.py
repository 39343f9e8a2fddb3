"""Encoding each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

T = TypeVar("T")

# Words a worker remembers, unless told otherwise.
REMEMBERED_WORDS = 400_000
# Longer words are encoded each time, so that a few of them can't fill the memory.
LONGEST = 64


def once_per_worker(make: Callable[[], T]) -> Callable[[], T]:
    """A function for use in tasks that returns ``make()``, which runs once in each Python worker.

    A worker keeps its own copy of a broadcast value from task to task, so a
    later task finds what an earlier one put there.
    """
    kept = SparkSession.active().sparkContext.broadcast({})

    def get() -> T:
        if "made" not in kept.value:
            kept.value["made"] = make()
        return kept.value["made"]

    return get


class _Numbers(dict):
    """Numbers words in the order they are first looked up; long ones get a new number each time."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        super().__init__(zip(words, count()))
        self.next = len(self)
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number, self.next = self.next, self.next + 1
        if len(word) <= LONGEST:
            self[word] = number
        self.fresh.append(word)
        return number


class RememberedIds:
    """Ids of words from ``encode``, which gets new words and returns all their ids and each word's count.

    Beyond ``most`` words, the quarter of them that was met most often is kept.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = REMEMBERED_WORDS) -> None:
        self._encode, self._most = encode, most
        self._numbers, self._ids = _Numbers(), np.zeros(0, np.uint32)
        self._starts = self._sizes = self._met = np.zeros(0, np.int64)

    def _forget(self) -> None:
        words, numbers = list(self._numbers), np.fromiter(self._numbers.values(), np.int64, len(self._numbers))
        often = np.sort(np.argsort(-self._met[numbers], kind="stable")[: self._most // 4])
        numbers = numbers[often]
        self._ids = self._look_up(numbers)
        self._sizes, self._met = self._sizes[numbers], self._met[numbers] // 2
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._numbers = _Numbers(words[k] for k in often)

    def __call__(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each list of words, their ids in a row."""
        if self._numbers.next > self._most:
            self._forget()
        numbers = [np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words)) for words in texts]
        self._learn()
        for own in numbers:
            self._met[own] += 1
        return [self._look_up(own) for own in numbers]

    def at(self, words: Sequence[str], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids in a row, and the count of each place, for ``places`` in a list of distinct words."""
        if self._numbers.next > self._most:
            self._forget()
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        self._learn()
        self._met[numbers] += np.bincount(places, minlength=len(words))
        numbers = numbers[places]
        return self._look_up(numbers), self._sizes[numbers]

    def _learn(self) -> None:
        if self._numbers.fresh:
            ids, sizes = self._encode(self._numbers.fresh)
            self._starts = np.r_[self._starts, len(self._ids) + np.cumsum(sizes) - sizes]
            self._sizes, self._ids = np.r_[self._sizes, sizes], np.r_[self._ids, ids]
            self._met = np.r_[self._met, np.zeros(len(sizes), np.int64)]
            self._numbers.fresh = []

    def _look_up(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self._sizes[numbers]
        ends = np.cumsum(sizes)
        total = ends[-1] if len(ends) else 0
        return self._ids[np.repeat(self._starts[numbers] - ends + sizes, sizes) + np.arange(total)]
