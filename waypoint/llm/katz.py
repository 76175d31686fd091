"""Language-model scores: bigrams with Katz backoff, learned from any number of documents.

A word that followed another one in training gets its Good-Turing discounted share of that word's
count. Any other word gets the share that is left over, spread by the words' own discounted
probabilities; the backoff weight makes all continuations of a word sum to exactly one. Words never
seen in training together get what the single words leave over.

No table of counts fits one machine, and rows for single n-grams would fill many times the space of the
texts. So texts are numbered in blocks of some megabytes. Each block asks for the total counts of its
distinct words and word pairs, as compressed arrays cut by ranges of their hashes. The count tables
are partitioned by these ranges, however often one word or pair occurs. Of the blocks that share a pair,
one owns it and adds it to the sums from which the pair's first word gets its backoff weight.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from waypoint.session import new_work_dir

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
BLOCK_BYTES = 8 << 20
KEYS_PER_RANGE = 1_500_000
# Counts up to this one are discounted.
RARE = 5

BLOCKS = "block bigint, doc_ids array<bigint>, train array<boolean>, lengths array<bigint>, tokens binary, words binary"
REQUESTS = "size int, range int, block bigint, keys binary, counts binary"
ANSWERS = "size int, range int, block bigint, totals binary, owned binary, seen bigint, distinct bigint, rare array<bigint>"
SCORED = ("block bigint, place int, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
          "context bigint, context_count bigint, used double, covered double, times bigint")


def pack(numbers: np.ndarray) -> bytes:
    """Integers as compressed planes of bytes; the first eight bytes hold their number."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * count, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, count).T).view("<u8").ravel()


def number_texts(batches):
    """Blocks of documents with each token as a place in the block's list of distinct words.

    Place 0 is the end of a text, which also stands before the next text's first word.
    """
    task, count = TaskContext.get().partitionId(), 0

    def block(rows, tokens, places):
        words = np.fromiter((xxhash.xxh64_intdigest(word) for word in places), np.uint64, len(places))
        ids, train, lengths = zip(*rows)
        return pa.RecordBatch.from_pydict(
            {"block": pa.array([task << 32 | count]), "doc_ids": pa.array([ids], pa.list_(pa.int64())), "train": [train],
             "lengths": pa.array([lengths], pa.list_(pa.int64())), "tokens": [pack(np.concatenate(tokens))], "words": [words.tobytes()]})

    rows, tokens, places, held = [], [], {b"": 0}, 0
    for batch in batches:
        for doc_id, text, train in zip(*(column.to_pylist() for column in batch.columns)):
            found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
            found.append(b"")
            tokens.append(np.fromiter((places.setdefault(word, len(places)) for word in found), np.uint32, len(found)))
            rows.append((doc_id, bool(train), len(found)))
            held += len(text or "") + 1
            if held >= BLOCK_BYTES:
                yield block(rows, tokens, places)
                rows, tokens, places, held, count = [], [], {b"": 0}, 0, count + 1
    if rows:
        yield block(rows, tokens, places)


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two."""
    key = (first * np.uint64(0x9E3779B97F4A7C15) ^ (second >> np.uint64(29)) ^ second) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


class Block:
    """A block's tokens, its distinct words and pairs in the order of their hashes, and its counts of each."""

    def __init__(self, row: dict):
        self.doc_ids, self.lengths = row["doc_ids"], np.array(row["lengths"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = unpack(row["tokens"]).astype(np.int64)
        self.train = np.repeat(np.array(row["train"], bool), self.lengths)
        before = np.concatenate([[0], self.tokens[:-1]])
        pairs, pair_of = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.first, self.second = pairs >> 32, pairs & 0xFFFFFFFF
        self.keys, self.orders, self.places, self.counts = {}, {}, {1: self.tokens, 2: pair_of}, {}
        for size, keys in ((1, self.words), (2, mixed(self.words[self.first], self.words[self.second]))):
            self.orders[size] = np.argsort(keys, kind="stable")
            self.keys[size] = keys[self.orders[size]]
            self.counts[size] = np.bincount(self.places[size][self.train], minlength=len(keys))[self.orders[size]]


def range_ends(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of so many equal ranges of hashes ends in sorted keys."""
    tops = [((i + 1 << 64) // ranges) - 1 for i in range(ranges)]
    return np.searchsorted(keys, np.array(tops, np.uint64), side="right")


def ask(ranges: int):
    """Every block's counts of its words and pairs, cut by ranges of hashes."""
    def asked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for size, keys in block.keys.items():
                    ends = range_ends(keys, ranges)
                    for i, (lo, hi) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
                        if lo < hi:
                            steps = np.diff(keys[lo:hi], prepend=np.uint64(0))
                            yield pa.RecordBatch.from_pydict({
                                "size": pa.array([size], pa.int32()), "range": pa.array([i], pa.int32()), "block": [row["block"]],
                                "keys": [pack(steps)], "counts": [pack(block.counts[size][lo:hi])]})
    return asked


def total(requests: pa.Table) -> pa.Table:
    """The total counts of one range, for each block that asked, and how many keys have each low count."""
    rows = sorted(requests.to_pylist(), key=lambda row: row["block"])
    keys = [np.cumsum(unpack(row["keys"]), dtype=np.uint64) for row in rows]
    counts = np.concatenate([unpack(row["counts"]) for row in rows]).astype(np.int64)
    distinct, first, key_of = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, key_of, counts)
    owned = np.zeros(len(counts), bool)
    owned[first] = True
    answers, start = [], 0
    for row, own in zip(rows, keys):
        part = slice(start, start + len(own))
        start += len(own)
        answers.append({"size": row["size"], "range": row["range"], "block": row["block"], "totals": pack(totals[key_of[part]]),
                        "owned": np.packbits(owned[part]).tobytes()})
    answers.append({"size": rows[0]["size"], "range": rows[0]["range"], "seen": int(totals.sum()), "distinct": int((totals > 0).sum()),
                    "rare": np.bincount(totals[totals <= RARE + 1], minlength=RARE + 2).tolist()})
    return pa.Table.from_pylist(answers, ANSWER_SCHEMA)


ANSWER_SCHEMA = pa.schema([("size", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("totals", pa.binary()), ("owned", pa.binary()),
                           ("seen", pa.int64()), ("distinct", pa.int64()), ("rare", pa.list_(pa.int64()))])


def good_turing(rare: list[int]) -> np.ndarray:
    """What remains of each count from 0 to RARE, from how many keys have each count up to RARE + 1.

    Where these are too few to give a share between 0 and 1, half a count is taken off.
    """
    kept = np.zeros(RARE + 1)
    common = (RARE + 1) * rare[RARE + 1] / rare[1] if rare[1] else 1.0
    for count in range(1, RARE + 1):
        share = 0.0
        if rare[count] and common < 1:
            share = ((count + 1) * rare[count + 1] / (count * rare[count]) - common) / (1 - common)
        kept[count] = count * share if 0 < share < 1 else count - 0.5
    return kept


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return np.where(counts <= RARE, kept[np.minimum(counts, RARE)], counts)


def score_block(model: dict):
    """Scores without backoff weights, what the weights are made from, and where they are needed."""
    def scored(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0])
        totals, owned = {}, {}
        rows = sorted(answers.to_pylist(), key=lambda row: row["range"])
        for size in (1, 2):
            own = [row for row in rows if row["size"] == size]
            found = [unpack(row["totals"]).astype(np.int64) for row in own]
            mine = [np.unpackbits(np.frombuffer(row["owned"], np.uint8), count=len(t)) for row, t in zip(own, found)]
            totals[size], owned[size] = np.empty(len(block.orders[size]), np.int64), np.empty(len(block.orders[size]), bool)
            totals[size][block.orders[size]], owned[size][block.orders[size]] = np.concatenate(found), np.concatenate(mine)

        words, pairs, seen = totals[1], totals[2], model["tokens"]
        # Each word keeps one count for what never followed it, so that there is always some share left.
        alone = np.where(words > 0, discounted(words, model["kept"][1]) / (seen + 1), model["unknown"])
        share = discounted(pairs, model["kept"][2])
        after = np.where(pairs > 0, share / (words[block.first] + 1), alone[block.second])

        starts = np.cumsum(block.lengths) - block.lengths
        known = np.add.reduceat((words > 0)[block.tokens].astype(np.int64), starts)
        base = np.add.reduceat(np.log10((words + 0.1) / (seen + 0.1 * (model["distinct"] + 1)))[block.tokens], starts)
        score = np.add.reduceat(np.log10(after)[block.places[2]], starts)

        counted = owned[2] & (pairs > 0)
        first = block.first[counted]
        used = np.bincount(first, share[counted], len(words))
        covered = np.bincount(first, alone[block.second[counted]], len(words))
        contexts = np.unique(first)

        unseen = ((pairs == 0) & (words[block.first] > 0))[block.places[2]]
        doc_of = np.repeat(np.arange(len(starts)), block.lengths)[unseen]
        backed, times = np.unique(doc_of << 32 | block.first[block.places[2][unseen]], return_counts=True)
        keys, number = block.words.view(np.int64), blocks["block"][0].as_py()
        docs = {"place": np.arange(len(starts)), "doc_id": block.doc_ids, "n_tokens": block.lengths, "n_known": known,
                "base_score": base, "score": score}
        sums = {"context": keys[contexts], "context_count": words[contexts], "used": used[contexts], "covered": covered[contexts]}
        needs = {"place": backed >> 32, "context": keys[backed & 0xFFFFFFFF], "times": times}
        return pa.concat_tables([_table(kind, number) for kind in (docs, sums, needs)])
    return scored


SCORED_SCHEMA = pa.schema([("block", pa.int64()), ("place", pa.int32()), *[(c, pa.int64()) for c in ("doc_id", "n_tokens", "n_known")],
                           ("base_score", pa.float64()), ("score", pa.float64()), ("context", pa.int64()), ("context_count", pa.int64()),
                           ("used", pa.float64()), ("covered", pa.float64()), ("times", pa.int64())])


def _table(columns: dict, block: int) -> pa.Table:
    size = len(next(iter(columns.values())))
    columns = columns | {"block": np.full(size, block)}
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in SCORED_SCHEMA],
                    schema=SCORED_SCHEMA)


def katz_scores(docs: DataFrame, train: Column) -> DataFrame:
    """Score every document's text with a model of those for which `train` is true.

    ASCII capitals count as small letters, words are parted by ASCII white space, and every text ends in
    one more token. Null texts count as empty, and a null `train` as false. Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (single words, 0.1 added to each count)
    and score, the log10 probability; one row per row of `docs`, also for repeated ids. Without training
    texts every score is 0.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "language-model")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    blocks = store(texts.mapInArrow(number_texts, BLOCKS), "blocks")
    tokens = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-tokens // KEYS_PER_RANGE))
    answers = store(blocks.mapInArrow(ask(ranges), REQUESTS).groupBy("size", "range").applyInArrow(total, ANSWERS), "counts")

    stats = {row["size"]: row for row in answers.where("block is null").groupBy("size").agg(
        F.sum("seen").alias("seen"), F.sum("distinct").alias("distinct"),
        F.array(*[F.sum(F.col("rare")[i]) for i in range(RARE + 2)]).alias("rare")).collect()}
    kept = {size: good_turing(row["rare"]) for size, row in stats.items()}
    model = {"kept": kept, "tokens": 0, "distinct": 0, "unknown": 1.0}
    if stats:
        seen, rare = stats[1]["seen"], stats[1]["rare"]
        lost = sum(rare[c] * (c - kept[1][c]) for c in range(1, RARE + 1))
        model |= {"tokens": seen, "distinct": stats[1]["distinct"], "unknown": (1 + lost) / (seen + 1)}

    scored = store(blocks.groupBy("block").cogroup(answers.where("block is not null").groupBy("block"))
                   .applyInArrow(score_block(model), SCORED), "scores")
    left, free = 1 - F.sum("used") / (F.max("context_count") + 1), 1 - F.sum("covered")
    weights = scored.where("used is not null").groupBy("context").agg(F.log10(left / free).alias("weight"))
    backoff = (scored.where("times is not null").select("block", "place", "context", "times").join(weights, "context")
               .groupBy("block", "place").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff")))
    return (scored.where("n_tokens is not null").drop("context", "times").join(backoff, ["block", "place"], "left")
            .select("doc_id", "n_tokens", "n_known", F.lit(model["tokens"]).cast("bigint").alias("train_tokens"), "base_score",
                    (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score")))
