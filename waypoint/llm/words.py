"""Numbered distinct words of a stream of texts, and their characters as arrays."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

MOST_WORDS = 300_000
MOST_CHARACTERS_PER_WORD = 16
NEW_WORDS_AT_ONCE = 16_384
TEXTS_AT_ONCE = 1024
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class WordRows(dict):
    """Gives each distinct white-space separated word a row number, kept between batches.

    `features(words)` makes the rows of new words, so each is worked out once per worker; `table`
    holds them. Beyond `most` words, or as many characters as words of 16 have, the table starts afresh
    with the next batch.
    """

    def __init__(self, features, most: int = MOST_WORDS):
        super().__init__()
        self.features, self.most, self.new, self.table, self.characters = features, most, [], features([]).copy(), 0

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self.characters += len(word)
        row = self[word] = len(self)
        return row

    def rows(self, texts: list[str | None]) -> list[np.ndarray]:
        """The row numbers of each text's words; none for null."""
        if len(self) > self.most or self.characters > MOST_CHARACTERS_PER_WORD * self.most:
            self.clear()
            self.characters = 0
            self.table = self.table[:0].copy()
        found = []
        for text in texts:
            words = (text or "").split()
            found.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
        if self.new:
            # Grown in place: a copy would take the table's memory twice.
            first = len(self.table)
            self.table.resize((first + len(self.new), *self.table.shape[1:]), refcheck=False)
            for at in range(0, len(self.new), NEW_WORDS_AT_ONCE):
                made = self.features(self.new[at:at + NEW_WORDS_AT_ONCE])
                self.table[first + at:first + at + len(made)] = made
            self.new = []
        return found


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros to the longest."""
    width = max(map(len, words), default=0)
    padded = "".join([word.ljust(width, "\0") for word in words])
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), width)


def substring_hashes(points: np.ndarray, longest: int):
    """For each length 1..longest, the hashes of all substrings of that length by start."""
    points = points.astype(np.uint64) + np.uint64(1)
    hashes = np.zeros_like(points)
    for length in range(1, min(longest, points.shape[1]) + 1):
        count = points.shape[1] - length + 1
        hashes = (hashes[:, :count] + points[:, length - 1:]) * HASH_BASE
        yield length, hashes


def in_steps(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch, some at a time, so that they never lie in Python's memory all at once."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield texts[at:at + TEXTS_AT_ONCE].to_pylist()


_kept: dict[str, Any] = {}


def kept_rows(name: str, make: Callable[[], Any]) -> Any:
    """The word table of the model or tokenizer `name`, made when this worker first needs it. A worker keeps one."""
    if name not in _kept:
        forget_rows()
        _kept[name] = make()
    return _kept[name]


def forget_rows() -> None:
    """Free the word table that an earlier model or tokenizer left in this worker."""
    if _kept:
        _kept.clear()
        gc.collect()  # tables whose functions refer back to them
