"""Near-copies by SimHash fingerprints, with candidates from chains of fingerprint segments.

Two fingerprints within 3 bits, seen as a ring of four 16-bit segments, have some segment from
which the differences added up over 1, 2, 3 and 4 consecutive segments stay within 3/4 of a bit per
segment: at most 0, 1, 2 and 3. Candidates must agree in such a first segment and, but for one
4-bit group that may hold the single difference, in the second; these 28 bits are the join key. The
rest of the chain is checked before the full distance.

Only distinct fingerprints are compared, so copies cost nothing. A key shared by more fingerprints
than MOST_PER_KEY isn't joined pairwise: there, fingerprints meet at the values a flip or two away.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from waypoint.session import shared_dir

from .components import connected_components
from .words import forget_rows

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
SEGMENT_BITS = 16
MOST_PER_KEY = 1000
SHINGLES_AT_ONCE = 1 << 16
BYTES_AT_ONCE = 1 << 18
GAP = re.compile(rb"[\x20\x09-\x0D]")


def text_shingles(text: str | None, shingle_words: int) -> Iterator[bytes]:
    """The word shingles of a text in order, with A-Z in lower case; a text with fewer words is one shingle.

    Long texts are split a stretch at a time, so their words never lie in memory all at once.
    """
    data, at = (text or "").encode("utf-8", "surrogatepass"), 0  # bytes: only A-Z and ASCII white space matter
    words, short = [], True
    while at < len(data):
        gap = GAP.search(data, at + BYTES_AT_ONCE)
        end = gap.start() if gap else len(data)
        words += data[at:end].lower().split()
        at = end
        if len(words) >= shingle_words:
            yield from map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            words, short = words[len(words) - shingle_words + 1:], False
    if short and words:
        yield b" ".join(words)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text as a signed integer; 0 without words."""
    hashes = map(functools.partial(xxhash.xxh64_intdigest, seed=SEED), text_shingles(text, shingle_words))
    ones, count = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(itertools.islice(hashes, SHINGLES_AT_ONCE), np.uint64)):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
        count += len(some)
    # Without words, no bit is set in over half of no shingles.
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text's word shingles as a bigint; null counts as empty."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        forget_rows()
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def _turned(value: Column, segment: int) -> Column:
    """The ring of segments, starting at one of them."""
    return F.shiftleft(value, SEGMENT_BITS * segment).bitwiseOR(F.shiftrightunsigned(value, 64 - SEGMENT_BITS * segment))


def _chain_keys(value: Column) -> Column:
    """Per first segment and left-out group of the second: the 28 bits to agree in, and which."""
    return F.array(*[
        F.struct(F.shiftrightunsigned(_turned(value, segment), 32).bitwiseAND(F.lit(0xFFFFFFFF ^ 0xF << 4 * group))
                 .bitwiseOR(F.lit(4 * segment + group << 32)).alias("key"), F.lit(segment).alias("segment"))
        for segment in range(4) for group in range(4)])


def near_fingerprints(prints: DataFrame, most_per_key: int = MOST_PER_KEY) -> DataFrame:
    """Links a, b that join all distinct values of column `fingerprint` within 3 bits.

    Pairs from crowded keys may be linked through a third value that is within 3 bits of both, so
    the links have the same connected components as all pairs, not always the same rows.
    """
    keyed = prints.select("fingerprint", F.inline(_chain_keys(F.col("fingerprint"))))
    crowded = keyed.groupBy("key").count().where(F.col("count") > most_per_key).select("key")
    usual = keyed.join(crowded, "key", "left_anti")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    turned = F.element_at(F.array(*[_turned(differ, i) for i in range(4)]), F.col("segment") + 1)
    pairs = (usual.withColumnRenamed("fingerprint", "a")
             .join(usual.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.shiftrightunsigned(turned, 32)) <= 1)
                    & (F.bit_count(F.shiftrightunsigned(turned, 16)) <= 2) & (F.bit_count(differ) <= MOST_BITS)))
    dense = keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct()
    return pairs.select("a", "b").distinct().union(_links_by_flips(dense))


def _links_by_flips(prints: DataFrame) -> DataFrame:
    """Links among fingerprints within 3 bits, in time linear in their number.

    Each goes to every value at most two flips away. If one that is at most one flip away meets
    others there, it is within 3 bits of each. At most 2081 fingerprints can meet at a value.
    """
    flips = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i in range(64) for j in range(i))]
    masks = np.array(flips, np.uint64).view(np.int64)

    def flipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                own = batch["fingerprint"][at:at + 500].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"value": (own[:, None] ^ masks).ravel(), "own": np.repeat(own, len(masks)),
                                                  "near": np.tile(np.arange(len(masks)) < 65, len(own))})

    met = (prints.mapInArrow(flipped, "value bigint, own bigint, near boolean").groupBy("value")
           .agg(F.min(F.when(F.col("near"), F.col("own"))).alias("a"), F.collect_set("own").alias("all")))
    return met.where("a is not null").select("a", F.explode("all").alias("b")).where("a != b").distinct()


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id, group and text_hash of every row.

    `docs` has an integer doc_id and text; other columns are ignored. Rows whose fingerprints differ
    in at most 3 bits are linked; component_id is the smallest doc_id reachable, null if no row there has
    one. Texts without words have fingerprint zero and are linked like others. Where rows share a doc_id,
    group (the smallest fingerprint reachable) and text_hash tell them apart.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
                         F.xxhash64("text").alias("text_hash")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    found = connected_components(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(found, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.select("fingerprint", "group").join(least, "group"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group", "text_hash"))
