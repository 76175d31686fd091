"""The trie of conversation prefixes: which beginnings are shared, by how many, and what that saves.

Conversations are sorted by their turns, so all that share a prefix lie side by side. The number of
turns that neighbours have in common, as a sparse table of range minima, lets every candidate prefix
find its own extent by two binary searches, one to the left and one to the right.

Each task holds one stretch of the sorted conversations, with a hash for every turn. Prefixes that
reach the edge of a stretch may go on in the next one. They are at most as many as the turns of the
first and the last conversation of each stretch, and are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from waypoint.session import new_work_dir

EMPTY = hashlib.sha256(b"").hexdigest()
NODES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                   ("own_key", pa.binary()), ("parent_key", pa.binary()), ("last_size", pa.int64()), ("ends", pa.binary()), ("first_end", pa.int64())])
NODE_TYPES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
              "ends_sha256 string, own_key binary, parent_key binary, last_size bigint, ends binary, first_end bigint")


class RangeMinima:
    """The least value of any stretch, from the minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << len(self.levels) - 1) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """The least value in each non-empty [lo, hi)."""
        level = np.frexp(hi - lo)[1] - 1
        found = np.empty(len(lo), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][lo[at]], self.levels[k][hi[at] - (1 << k)])
        return found

    def end_of(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from `start` on with a value below `bound`, or the end."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(at + (1 << k) <= len(self.levels[0]))
            go = inside[self.levels[k][at[inside]] >= bound[inside]]
            at[go] += 1 << k
        return at

    def start_of(self, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place before `end` with a value below `bound`; there must be one."""
        at = end.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(at >= 1 << k)
            go = inside[self.levels[k][at[inside] - (1 << k)] >= bound[inside]]
            at[go] -= 1 << k
        return at - 1


def shared_turns(first: np.ndarray, length: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before; -1 for the first."""
    shared = np.zeros(len(first), np.int64)
    shared[:1] = -1
    left, depth = np.arange(1, len(first)), 0
    while len(left):
        left = left[np.minimum(length[left], length[left - 1]) > depth]
        left = left[(turns[first[left] + depth] == turns[first[left - 1] + depth]).all(axis=1)]
        depth += 1
        shared[left] = depth
    return shared


def stretch_nodes(ids: np.ndarray, length: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """The trie nodes of one stretch of sorted conversations.

    Nodes at an edge of the stretch carry the hash of their prefix and, instead of totals, only what lies
    below them away from the edges.
    """
    count, first = len(ids), np.cumsum(length) - length
    shared = shared_turns(first, length, turns)
    table = RangeMinima(shared)
    # A conversation brings in the prefixes that go beyond what it shares with the one before.
    new = length - shared
    node_of = np.cumsum(new) - new
    at = np.repeat(np.arange(count), new)
    depth = shared[at] + 1 + np.arange(len(at)) - node_of[at]
    end = table.end_of(at + 1, depth)
    # The first of them hangs below a prefix that an earlier conversation brought in.
    top = np.flatnonzero((depth == shared[at] + 1) & (depth > 0))
    owner = table.start_of(at[top] + 1, depth[top] - 1)
    parent = np.arange(len(at)) - 1
    parent[top] = node_of[owner] + depth[top] - 2 - shared[owner]
    convs, last = end - at, np.where(depth > 0, sizes[np.maximum(first[at] + depth - 1, 0)] if len(sizes) else 0, 0)

    edge = (at == 0) | (end == count)
    below = np.append(node_of, len(at))[end]
    inner, leaf = ~edge, np.ones(len(at), bool)
    leaf[parent[1:]] = False

    def under(values: np.ndarray) -> np.ndarray:
        """Sums over each node's subtree, which is a stretch of nodes; at the edges without edge nodes'."""
        summed = np.append(0, np.cumsum(np.where(inner, values, 0)))
        found = summed[below] - summed[np.arange(len(at))]
        own = found.copy()
        hangs = np.flatnonzero(edge[1:]) + 1
        np.subtract.at(own, parent[hangs], found[hangs])
        return own

    children = np.bincount(parent[1:][inner[1:]], minlength=len(at))
    members = RangeMinima(ids).least(at, end)

    # Equal conversations lie side by side in the order of their ids, from where their prefix begins.
    ends = np.flatnonzero(depth == length[at])
    same = np.append(np.flatnonzero(new > 0), count)
    until = same[np.searchsorted(same, at[ends], side="right")]
    listed: list[bytes | None] = [None] * len(at)
    texts = ids.astype(str).tolist()
    for node, lo, hi in zip(ends.tolist(), at[ends].tolist(), until.tolist()):
        listed[node] = ",".join(texts[lo:hi]).encode()

    keys: list[bytes | None] = [None] * len(at)
    for node in np.flatnonzero(edge).tolist():
        turn = turns[first[at[node]] + depth[node] - 1].tobytes() if depth[node] else b""
        keys[node] = hashlib.sha256((keys[parent[node]] if node else b"") + turn).digest()
    away = np.flatnonzero(inner)
    parent_keys: list[bytes | None] = [None] * len(at)
    for node in np.flatnonzero(edge[parent] & (depth > 0)).tolist():
        parent_keys[node] = keys[parent[node]]
    digests = [EMPTY] * len(at)
    for node in away.tolist():
        if listed[node] is not None:
            digests[node], listed[node] = hashlib.sha256(listed[node]).hexdigest(), None
    columns = {"conv_id": members, "depth": depth, "parent_conv_id": pa.array(members[parent], mask=edge | edge[parent]), "n_convs": convs,
               "n_children": children, "n_leaves": under(leaf.astype(np.int64)), "saved_tokens": under((convs - 1) * last), "ends_sha256": digests,
               "own_key": keys, "parent_key": parent_keys, "last_size": last, "ends": listed, "first_end": ids[at]}
    return pa.table([pa.array(columns[f.name], f.type) for f in NODES], schema=NODES)


def sorted_stretches(batches):
    """Read one task's stretch of sorted conversations whole and return its nodes."""
    stretch = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if stretch is not None and len(stretch):
        turns = stretch.column("turns").combine_chunks()
        length, flat = turns.value_lengths().to_numpy(), turns.flatten()
        hashes = np.stack([flat.field(name).to_numpy() for name in ("a", "b")], axis=1)
        yield from stretch_nodes(stretch.column("conv_id").to_numpy(), length.astype(np.int64), hashes, flat.field("size").to_numpy()).to_batches()


def join_edges(rows: list) -> list[tuple]:
    """Whole nodes from their parts at the edges of all stretches: key, parent's key and totals."""
    parts, below = {}, defaultdict(lambda: np.zeros(3, np.int64))
    for row in rows:
        parts.setdefault(row["own_key"], []).append(row)
    done = []
    for key, own in sorted(parts.items(), key=lambda item: -item[1][0]["depth"]):
        convs = sum(row["n_convs"] for row in own)
        found = below[key] + np.sum([[row["n_children"], row["n_leaves"], row["saved_tokens"]] for row in own], axis=0)
        found += [0, int(found[0] == 0), (convs - 1) * own[0]["last_size"]]
        below[own[0]["parent_key"]] += [1, found[1], found[2]]
        done.append((key, own[0]["parent_key"], own[0]["depth"], min(row["conv_id"] for row in own), convs, *found.tolist()))
    return done


def hash_lists(batches):
    """One SHA-256 per key over its parts joined by commas; parts come sorted and one by one."""
    key, state = None, None
    for batch in batches:
        for own, part in zip(batch.column("own_key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"own_key": [key], "digest": [state.hexdigest()]})
                key, state = own, hashlib.sha256(part)
            else:
                state.update(b"," + part)
    if key is not None:
        yield pa.RecordBatch.from_pydict({"own_key": [key], "digest": [state.hexdigest()]})


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the conversations, from the empty one on.

    `conversations` has conv_id and turns, an array of (a, b, size): two hashes of a turn and its length.
    Every row is one member, also if it has no turns. Returns the smallest conv_id of the members, the
    prefix's depth and parent, the numbers of members, of children and of childless nodes below, the text
    that storing the prefixes once saves below, and a hash of the members that end there. No conversation,
    no node. The driver holds the prefixes at the edges of the stretches, at most two conversations for each.
    """
    spark, folder = conversations.sparkSession, new_work_dir(conversations.sparkSession, "prefixes")
    # Ranges include the id, so a conversation that many share is cut too.
    in_order = conversations.select("conv_id", "turns").repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    in_order.mapInArrow(sorted_stretches, NODE_TYPES).write.parquet(folder)
    nodes = spark.read.parquet(folder)
    at_edge = nodes.where("own_key is not null")
    edges = spark.createDataFrame(
        join_edges(at_edge.select("own_key", "parent_key", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "last_size").collect()),
        "own_key binary, parent_key binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
    digests = (at_edge.where("ends is not null").select("own_key", "first_end", "ends").repartition("own_key")
               .sortWithinPartitions("own_key", "first_end").select("own_key", "ends").mapInArrow(hash_lists, "own_key binary, digest string"))
    names = edges.select(F.col("own_key").alias("parent_key"), F.col("conv_id").alias("named"))
    whole = edges.join(digests, "own_key", "left").select(
        *edges.columns[1:], F.lit(None).cast("bigint").alias("parent_conv_id"), F.coalesce("digest", F.lit(EMPTY)).alias("ends_sha256"))
    rest = nodes.where("own_key is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    hanging = rest.where("parent_key is not null").select("parent_key", *columns).unionByName(whole).join(names, "parent_key", "left")
    return (rest.where("parent_key is null").select(*columns)
            .union(hanging.withColumn("parent_conv_id", F.col("named")).select(*columns)))


def hashed_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order, each as two hashes and its length.

    Null turn numbers come first; rows with the same number go by their hashes. Null roles and texts count
    as empty; rows without a conv_id are left out. Only hashes are shuffled, not texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.length(text).cast("bigint").alias("size"))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.struct("turn", turn.alias("said")).alias("row"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.transform("rows", lambda row: row["said"]).alias("turns")))
