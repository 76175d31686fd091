"""Importance resampling against a plain version. Texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from waypoint.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest, buckets=10_000):
    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets
    source = Counter(bucket(g) for _, text in rows for g in grams(text, longest)[1])
    wanted = Counter(bucket(g) for text, in target for g in grams(text, longest)[1])

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets))))
    scored = []
    for doc_id, text in rows:
        words, found = grams(text, longest)
        weight = sum(gain(bucket(g)) for g in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32))), words))
    enough = sorted((row for row in scored if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    quota = 10 * len(enough) // 100
    ranks = [*range(1, quota + 1), *[None] * (len(enough) - quota)]
    return Counter([(*row[:4], rank) for row, rank in zip(enough, ranks)] + [(*row[:4], None) for row in scored if row[4] < 20])


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "STEP_BYTES", 300)
    random.seed(1)
    vocabulary = "a bb Ccc d1 é 22 the-x ßİ longerword".split()
    rows = [(i, None if i == 3 else "" if i == 4 else "_ ".join(random.choices(vocabulary, k=random.randint(1, 60)))) for i in range(200)]
    rows += [(7, "a " * 30)] * 2
    target = [("the é é bb " * 5,), (None,), ("zzz",)]
    docs, wanted = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(target, "text string")
    assert Counter(map(tuple, resampling.resample(docs, wanted, 10, 2024, longest).collect())) == plain(rows, target, longest)
    assert resampling.resample(docs.limit(0), wanted, 10, 2024).count() == 0


def test_equal_hashes_of_other_bytes_get_their_own_slots():
    data = b"ab cd ab ef"
    start, length, key = np.array([0, 3, 6, 9]), np.full(4, 2), np.full(4, 7, np.uint64)
    slots, holder = resampling.intern(np.frombuffer(data, np.uint8), start, length, key)
    assert slots[0] == slots[2] and len(set(slots.tolist())) == 3
    assert {data[start[i]:start[i] + 2] for i in holder[slots]} == {b"ab", b"cd", b"ef"}
