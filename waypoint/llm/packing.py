"""Pack tokenised documents into fixed-length training sequences, best fit first.

Documents longer than a sequence are first cut into full windows, each a sequence of its own. What
is left of every document is placed longest first into the open window with the least room that
still holds it. A segment tree over the remaining capacities finds that window in a few steps.

Only piece lengths travel between executors, never token ids, and each packing group holds a
bounded number of documents, so no task grows with the table.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .tokens import encoder

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_GROUP = 16_000
GROUP_ID_BITS = 32
PIECES = "struct<doc_tokens: bigint, pieces: array<struct<start: bigint, length: bigint, ids_crc32: bigint>>>"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree whose nodes tell if any is below."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least `need`, and that room."""
        node = need + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: everything to its right lies under another parent
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return window, room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The window and the offset there of each piece, given longest first."""
    tree, windows, offsets, made = OpenWindows(capacity), [], [], 0
    for length in lengths:
        found = tree.take(length) if length < capacity else None
        window, room = found or (made, capacity)
        made += found is None
        windows.append(window)
        offsets.append(capacity - room)
        if room > length:
            tree.add(window, room - length)
    return windows, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS,
                   documents_per_group: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """One row per piece: where each document's tokens lie in the packed sequences.

    `docs` has `doc_id` and `text`; other columns are ignored. Each document is its text's ids and
    `end_id`, so null and empty texts are one token long. Columns: doc_id, start (the document's
    ids before the piece), length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id, offset. An empty table gives no rows; repeated rows are packed each.
    """
    end = np.array([end_id], "<u4").tobytes()
    piece_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encode, sizes, pieces = encoder(tokenizer_path).encode, [], []
        for text in texts.to_pylist():
            ids = memoryview(encode(text) + end)
            sizes.append(len(ids) // 4)
            pieces.append([{"start": at, "length": min(sequence_tokens, sizes[-1] - at),
                            "ids_crc32": zlib.crc32(ids[4 * at:4 * (at + sequence_tokens)])}
                           for at in range(0, sizes[-1], sequence_tokens)])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(pieces, pa.list_(piece_type))],
                                          names=["doc_tokens", "pieces"])

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit(group["length"].to_pylist(), sequence_tokens)
        base = group["packing_group"][0].as_py() << GROUP_ID_BITS
        return (group.drop_columns("packing_group")
                .append_column("sequence_id", pa.array(np.array(windows, np.int64) + base))
                .append_column("offset", pa.array(offsets, pa.int64())))

    groups = max(1, -(-docs.count() // documents_per_group))
    pieces = (docs.select("doc_id", cut("text").alias("cut"))
              .select("doc_id", "cut.doc_tokens", F.inline("cut.pieces"))
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)).alias("packing_group")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("packing_group").applyInArrow(
        place, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
