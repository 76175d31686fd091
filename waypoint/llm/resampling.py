"""Choose documents that look like a target: importance resampling on hashed n-grams.

Every n-gram falls into one of a fixed number of buckets. A bucket's gain tells how much commoner it is
in the target than in the documents. A document's weight is the mean gain of its n-grams; with Gumbel
noise added, taking the highest scores draws documents in proportion to their weights, without
replacement.

The n-grams of a batch are interned in an open-addressed table, so each distinct one is hashed into
its bucket once; every occurrence keeps its slot, through which it gathers its gain.
"""

from __future__ import annotations

import string
import zlib
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from waypoint.session import new_work_dir

# Letters, digits and all bytes beyond ASCII make up words; capitals become small letters.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
CLEANED = bytes(byte if byte in WORD_BYTES else 32 for byte in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))
STEP_BYTES = 4 << 20


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the stretches of `length` bytes from a and from b are equal, pair by pair."""
    same = np.ones(len(a), bool)
    left = np.flatnonzero((length > 0) & (a != b))
    at = 0
    while len(left):
        equal = data[a[left] + at] == data[b[left] + at]
        same[left[~equal]] = False
        at += 1
        left = left[equal & (length[left] > at)]
    return same


def intern(data: np.ndarray, start: np.ndarray, length: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every stretch of bytes, and for each slot a stretch that it stands for, or -1.

    Stretches share a slot only if their bytes are equal. All of them probe from their key's slot on in
    step: the first to reach a free slot takes it, those with other bytes go on to the next slot.
    """
    size = 1 << max(3, (2 * len(key)).bit_length())
    holder, slot = np.full(size, -1), np.empty(len(key), np.int64)
    left, probe = np.arange(len(key)), (key & np.uint64(size - 1)).astype(np.int64)
    while len(left):
        free = holder[probe] < 0
        holder[probe[free]] = left[free]
        by = holder[probe]
        same = (key[by] == key[left]) & (length[by] == length[left])
        same[same] = same_bytes(data, start[by[same]], start[left[same]], length[left[same]])
        slot[left[same]] = probe[same]
        left, probe = left[~same], (probe[~same] + 1) & (size - 1)
    return slot, holder


class Grams:
    """The n-grams of some texts: `texts` tells each one's text, `slots` its slot; `buckets` is by slot."""

    def __init__(self, texts: list[bytes], longest: int, buckets: int):
        words = [text.translate(CLEANED).split() for text in texts]
        self.words = np.array([len(found) for found in words], np.int64)
        flat = [word for found in words for word in found]
        joined = b" ".join(flat)
        length = np.fromiter(map(len, flat), np.int64, len(flat))
        first = np.cumsum(length + 1) - length - 1
        text = np.repeat(np.arange(len(texts)), self.words)
        starts, lengths, keys, owners = [], [], [], []
        for size in range(1, longest + 1):
            inside = text[:len(text) - size + 1] == text[size - 1:]
            start, end = first[:len(inside)][inside], (first + length)[size - 1:][inside]
            grams = flat if size == 1 else [joined[a:b] for a, b in zip(start.tolist(), end.tolist())]
            starts.append(start), lengths.append(end - start), owners.append(text[:len(inside)][inside])
            keys.append(np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams)))
        start, length, self.texts = np.concatenate(starts), np.concatenate(lengths), np.concatenate(owners)
        self.slots, holder = intern(np.frombuffer(joined, np.uint8), start, length, np.concatenate(keys))
        self.buckets = np.zeros(len(holder), np.int64)
        used = np.flatnonzero(holder >= 0)
        at = holder[used]
        self.buckets[used] = [zlib.crc32(joined[a:a + n]) % buckets for a, n in zip(start[at].tolist(), length[at].tolist())]

    def counts(self, buckets: int) -> np.ndarray:
        """How many n-grams fall into each bucket."""
        per_slot = np.bincount(self.slots, minlength=len(self.buckets))
        return np.bincount(self.buckets, per_slot, buckets).astype(np.int64)


def in_steps(texts: list[str | None]):
    """Texts as bytes, some megabytes at a time."""
    step, held = [], 0
    for text in texts:
        step.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(step[-1])
        if held >= STEP_BYTES:
            yield step
            step, held = [], 0
    if step:
        yield step


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; one row per bucket reaches the driver."""
    def count(batches):
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for step in in_steps(batch.column(0).to_pylist()):
                found += Grams(step, longest, buckets).counts(buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "grams"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, grams bigint").groupBy("bucket").agg(F.sum("grams")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of how much commoner each bucket is in the target.

    One is added to every count, so that a bucket missing on one side has a gain too.
    """
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([int(1000 * log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))) // 1)
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(gains: np.ndarray, longest: int):
    """Adds to each text's row its number of words and n-grams and the mean gain of the latter."""
    def weighed(batches):
        for batch in batches:
            parts = []
            for step in in_steps(batch.column("text").to_pylist()):
                grams = Grams(step, longest, len(gains))
                count = np.bincount(grams.texts, minlength=len(step))
                gained = np.zeros(len(step), np.int64)
                np.add.at(gained, grams.texts, gains[grams.buckets][grams.slots])
                parts.append((grams.words, count, np.where(count > 0, gained // np.maximum(count, 1), 0)))
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, map(np.concatenate, zip(*parts)))],
                                                 ["doc_id", "n_words", "n_features", "weight"])
    return weighed


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, those most like the target likeliest.

    `docs` has doc_id and text, `target` has text; null texts have no words. N-grams are runs of 1 to
    `longest` words. Returns for every row doc_id, n_features (its n-grams), weight, score and rank: 1 for
    the highest score drawn, null for what isn't drawn. Ties go to the smaller doc_id. Repeated rows are
    drawn each for itself; a null doc_id gets no noise, hence a null score, and is never drawn.
    """
    spark, path = docs.sparkSession, f"{new_work_dir(docs.sparkSession, 'resampling')}/scores"
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weights = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(weigh(gains, longest), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(path)
    scored = spark.read.parquet(path)

    # Ranks need no global sort: a score's rows come after those of all higher scores. Scores are whole
    # thousandths of logarithms, so there are some ten thousands of them, however many documents.
    may_be_drawn = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ahead, before = 0, []
    for score, count in sorted(map(tuple, scored.where(may_be_drawn).groupBy("score").count().collect()), reverse=True):
        before.append((score, ahead))
        ahead += count
    quota = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    higher = F.broadcast(spark.createDataFrame([row for row in before if row[1] < quota], "score bigint, higher bigint"))
    among = F.row_number().over(Window.partitionBy("score", "_open").orderBy("doc_id"))
    place = F.when(F.col("_open"), F.col("higher") + among)
    return (scored.join(higher, "score", "left").withColumn("_open", may_be_drawn & F.col("higher").isNotNull())
            .withColumn("rank", place).select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= quota, F.col("rank")).alias("rank")))
