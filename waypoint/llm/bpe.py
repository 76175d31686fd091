"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one last token in its BPE encoding. An automaton over the
vocabulary lists the tokens that end at each position; the right one is the token whose left
neighbour, the stored last token of the shorter prefix, is pair-compatible with it: encoding the
two tokens' joined text gives the two tokens back. Following the stored tokens backwards gives the
encoding. No merge queue is kept, and the work per word is linear in its matches.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from .tokens import TextEncoder

WORD_END = "</w>"
END_MARK = " "  # stands for WORD_END inside the automaton; byte-level text holds no space


class PrefixEncoder:
    """BPE of pre-tokenised, byte-level words, from the vocabulary and merges of a tokenizer file.

    Words are given without their end mark. A word with a character outside the byte-level
    alphabet has no encoding and raises ValueError.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.tokens = {i: token for token, i in vocabulary.items()}
        self.tokens |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.ends_words = model["end_of_word_suffix"] == WORD_END
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, merge
        self.apart = functools.lru_cache(maxsize=1_000_000)(self.stays_apart)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)}
        for (left, right), i in self.merges.items():
            made = vocabulary[self.tokens[left] + self.tokens[right]]
            reachable = all(self.is_symbol(t) or t in self.parts for t in (left, right))
            if made not in self.parts and reachable and self.stays_apart(left, right, i):
                self.parts[made] = left, right, i
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in self.parts or self.is_symbol(i):
                text = token.removesuffix(WORD_END) + END_MARK if self.marked(token) else token
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

    def marked(self, token: str) -> bool:
        return self.ends_words and token.endswith(WORD_END) and token != WORD_END

    def is_symbol(self, token_id: int) -> bool:
        token = self.tokens[token_id]
        return len(token.removesuffix(WORD_END) if self.marked(token) else token) == 1

    def stays_apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge numbered under `before` joins text across the border of two tokens.

        The tokens are taken apart again, the later-made one first. At each step the two parts at
        the border would have merged if their merge comes before both parts are used up inside
        their own tokens; of equal merges the left one is done first.
        """
        left_used = right_used = before
        while True:
            merge = self.merges.get((left, right), math.inf)
            if merge < left_used and merge <= right_used:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[2] > b[2]:
                left, left_used = a[1], a[2]
            else:
                right, right_used = b[0], b[2]

    def encode(self, word: str) -> list[int]:
        """The ids of one word."""
        if not word:
            return []
        text = word + END_MARK if self.ends_words else word
        last: list[tuple[int, int] | None] = [None] * len(text)  # by end: length and id
        for end, (length, token) in self.automaton.iter(text):
            if last[end] is None:
                start = end - length
                if start < 0 or last[start] is not None and self.apart(last[start][1], token):
                    last[end] = length, token
        ids, end = [], len(text) - 1
        while end >= 0:
            if last[end] is None:
                raise ValueError(f"no encoding for {word!r}")
            length, token = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by one space, as for a tokenizer file without a decoder."""
        return " ".join(self.tokens[i] for i in ids)


class _Digests(TextEncoder):
    """Per word: its ids in decimal and its decoded text, each led by a space."""

    def __init__(self, path: str):
        self.bpe = PrefixEncoder(path)
        super().__init__(path, unit_value=lambda unit: self.texts(self.bpe.encode(unit)),
                         ids_value=self.texts, join=self.joined)

    def texts(self, ids: list[int]) -> tuple[bytes, bytes]:
        if not ids:
            return b"", b""
        return b" " + " ".join(map(str, ids)).encode(), b" " + self.bpe.decode(ids).encode()

    @staticmethod
    def joined(values) -> tuple[bytes, bytes]:
        return b"".join([v[0] for v in values]), b"".join([v[1] for v in values])


@functools.lru_cache(maxsize=1)
def _digests(path: str) -> _Digests:
    return _Digests(path)


@functools.lru_cache(maxsize=1)
def _prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(path)


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    bpe = _prefix_encoder(path)
    return TextEncoder(path, unit_value=lambda unit: np.array(bpe.encode(unit), "<u4").tobytes())


def bpe_ids(text: Column, tokenizer_path: str) -> Column:
    """The token ids of each text as array<int>; null and empty texts have an empty array."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = _encoder(tokenizer_path).encode
        return pa.array([np.frombuffer(encode(t), "<i4") for t in texts.to_pylist()], pa.list_(pa.int32()))

    return ids(text)


def bpe_text(ids: Column, tokenizer_path: str) -> Column:
    """The decoded text of each array of token ids; null for null."""
    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        decode = _prefix_encoder(tokenizer_path).decode
        return pa.array([None if a is None else decode(a) for a in arrays.to_pylist()], pa.string())

    return text(ids)


def round_trip_digests(text: Column, tokenizer_path: str) -> Column:
    """Encode each text, decode the ids, and return both as digests.

    struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>: the digest of the decimal
    ids joined by one space and that of the decoded text. Null texts count as empty.
    """
    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = _digests(tokenizer_path)
        counts, of_ids, of_text = [], [], []
        for one in texts.to_pylist():
            ids, decoded = encoder.joined(encoder.values(one))
            counts.append(ids.count(b" "))
            of_ids.append(hashlib.sha256(ids[1:]).hexdigest())
            of_text.append(hashlib.sha256(decoded[1:]).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
