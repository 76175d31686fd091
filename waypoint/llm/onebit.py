"""Approximate nearest neighbours from randomly rotated one-bit codes.

A vector is turned by a fixed random rotation and kept as the signs of its components, one bit
each, with two scalars: its length, and the inner product of its direction with the code's. They
give an unbiased estimate of the inner product with a query, and a bound on its error that holds
with high probability. Vectors with the best estimates are scored exactly first; that sets a score
to beat, and only vectors whose upper bound reaches it are scored exactly too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .vectors import best_rows, in_blocks, matrix, ranked, usable_vectors

ERROR_DEVIATIONS = 2.5
ROUNDING = 2.0**-18  # of estimates in single precision, relative to the vectors' lengths
ROTATION_SEED = 7
QUERIES_AT_ONCE = 128


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and code agreements of non-zero vectors."""
    turned, length = vectors @ rotation(vectors.shape[1]), np.linalg.norm(vectors, axis=1)
    agreement = np.abs(turned).sum(1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), length, agreement


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add code, length and agreement to rows of vec_id and embedding; zero vectors are left out."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch["embedding"].value_lengths())
            for size in np.unique(sizes):
                some = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
                values = matrix(some["embedding"])
                some = some.filter(pa.array(values.any(1)))
                if len(some):
                    bits, length, agreement = encode(values[values.any(1)])
                    yield from (some.append_column("code", pa.array([row.tobytes() for row in bits], pa.binary()))
                                .append_column("length", pa.array(length)).append_column("agreement", pa.array(agreement)).to_batches())

    return vectors.select("vec_id", "embedding").mapInArrow(
        add, "vec_id bigint, embedding array<double>, code binary, length double, agreement double")


def nearest(queries: DataFrame, vectors: DataFrame, most: int = 20) -> DataFrame:
    """Each query's `most` nearest vectors found: query_id, rank (from 1), vec_id and score.

    Both tables have an integer vec_id and an embedding of numbers, all of one length; other columns
    are ignored. Nearness is the inner product of the original vectors in double precision; ties go
    to the smaller vec_id, and a query's own vec_id is no candidate. Unusable and zero vectors take
    no part on either side, and repeated rows count once. With fewer candidates than `most`, all are returned.
    """
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(right):
            # Repeated rows meet in one block; each would take up a neighbour's place.
            rows = zip(right["vec_id"].to_pylist(), map(bytes, matrix(right["embedding"])))
            right = right.take(list({row: at for at, row in enumerate(rows)}.values()))
        if len(left) and len(right):
            asked, ids, values = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), matrix(right["embedding"])
            size = values.shape[1]
            bits = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
            # Estimates are for queries of length 1 and a longest vector of 1, which single precision holds at any scale.
            length, agreement = right["length"].to_numpy(), right["agreement"].to_numpy()
            longest = length.max()
            length = length / longest
            signs *= (length / agreement / np.sqrt(size))[:, None].astype(np.float32)
            spread = (length * np.sqrt(np.maximum(1 / agreement**2 - 1, 0) / max(1, size - 1)) * ERROR_DEVIATIONS).astype(np.float32)
            spread += (length * ROUNDING).astype(np.float32)
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                own, query = asked[at:at + QUERIES_AT_ONCE], matrix(left["embedding"][at:at + QUERIES_AT_ONCE])
                norm = np.linalg.norm(query, axis=1)[:, None]
                turned = (query / norm @ rotation(size)).astype(np.float32)
                estimate = turned @ signs.T
                estimate[own[:, None] == ids] = -np.inf
                first = min(2 * most, len(ids))
                likely = np.argpartition(-estimate, first - 1, axis=1)[:, :first]
                exact = np.einsum("qd,qcd->qc", query, values[likely])
                exact[own[:, None] == ids[likely]] = -np.inf
                to_beat = np.sort(exact, axis=1)[:, -min(most, first)]
                estimate += spread
                q, v = np.nonzero((estimate >= (to_beat[:, None] / norm / longest).astype(np.float32)) & (own[:, None] != ids))
                score = np.einsum("nd,nd->n", query[q], values[v])
                keep = best_rows(np.concatenate([q, np.repeat(np.arange(len(own)), first)]),
                                 *(both := (np.concatenate([ids[v], ids[likely].ravel()]), np.concatenate([score, exact.ravel()]))), 2 * most)
                q = np.concatenate([q, np.repeat(np.arange(len(own)), first)])[keep]
                found.append((own[q], both[0][keep], both[1][keep]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    found = in_blocks(usable_vectors(queries).where("exists(embedding, x -> x != 0)"), with_codes(usable_vectors(vectors)), search,
                      "query_id bigint, vec_id bigint, score double")
    return ranked(found.where("score > double('-infinity')").distinct(), most)
