"""Exact, cached encoding of whole texts with a tokenizer file of the `tokenizers` library.

Both supported kinds of tokenizer (byte-level BPE that keeps a space with the word after it, and
word BPE that drops white space) never merge across the gap between two words. A text's ids are
therefore its words' ids in order, and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer

from .words import kept_rows

MOST_CACHED = 400_000
MOST_IDS_CACHED = 600_000  # ids alone are small
# str.split() treats these four control characters as white space; the tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = "\u0120"  # how byte-level text writes a space
WORD_GAP = re.compile(r"(?<=\S)(?= \S)")


class OddGap(Exception):
    """Two words are parted by something other than one space."""


def plain_letters(word: str) -> tuple[str, str]:
    """A word of ASCII letters and the full stop or comma after it; two empty texts for any other."""
    if word.isascii():
        if word.isalpha():
            return word, ""
        if word[-1] in ".," and word[:-1].isalpha():
            return word[:-1], word[-1]
    return "", ""


class Cache(dict):
    """A dict that fills itself through `make` and starts afresh beyond `most` entries."""

    def __init__(self, make, most: int = MOST_CACHED):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes texts to one value per word, joined by the caller.

    `unit_value` turns one pre-tokenised unit into a value, `ids_value` does the same for a list
    of ids (special tokens take that way), and `join` joins values.
    """

    def __init__(self, path: str, unit_value=None, ids_value=None, join=b"".join,
                 most_cached: int = MOST_CACHED):
        self.tokenizer = Tokenizer.from_file(path)
        model = self.tokenizer.model
        self.ids_value = ids_value or (lambda ids: struct.pack(f"<{len(ids)}I", *ids))
        self.join = join
        self.normalizer = self.tokenizer.normalizer
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.keeps_spaces = len(self.split("a b")[1][0]) > 1
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.units = Cache(unit_value or (lambda unit: self.ids_value([t.id for t in model.tokenize(unit)])), most_cached)
        self.words = Cache(self.spaced_word if self.keeps_spaces else self.plain_word, most_cached)

    def plain_word(self, word: str):
        letters, mark = plain_letters(word)
        if letters:
            unit = self.units[letters.lower()]
            return self.join([unit, self.units[mark]]) if mark else unit
        return self.piece(self.normalizer.normalize_str(word))

    def spaced_word(self, word: str):
        if not word or word[0].isspace():
            raise OddGap
        letters, mark = plain_letters(word)
        if letters:
            unit = self.units[SPACE + letters]
            return self.join([unit, self.units[mark]]) if mark else unit
        return self.piece(" " + word)

    def piece(self, text: str):
        return self.join([self.units[unit] for unit, _ in self.split(text)])

    def values(self, text: str | None) -> list:
        """The values of a text's words in order; null and empty texts have none."""
        if not text:
            return []
        if any(mark in text for mark in self.special):
            # Every second part is a special token; the stretches between them are texts of their own.
            return [value for i, part in enumerate(self.special_marks.split(text))
                    for value in ([self.ids_value([self.special[part]])] if i % 2 else self.values(part))]
        if any(c in text for c in SEPARATORS):
            return [self.piece(text if self.keeps_spaces else self.normalizer.normalize_str(text))]
        if not self.keeps_spaces:
            return list(map(self.words.__getitem__, text.split()))
        first, *rest = text.split(" ")
        try:
            return [self.piece(first), *map(self.words.__getitem__, rest)]
        except OddGap:
            return [self.piece(part) for part in WORD_GAP.split(text)]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return self.join(self.values(text))


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept between tasks until the worker needs another word table."""
    return kept_rows(path, lambda: TextEncoder(path, most_cached=MOST_IDS_CACHED))
