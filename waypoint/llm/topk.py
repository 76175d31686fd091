"""Exact top-k inner products by a uniform threshold, in three phases.

The dimensions are cut into slices; each slice gives a list of partial scores, and a score is the
sum of its partial scores over all slices.

1. Every block's lists hand in their best entries. Their full scores give each query a score that
   at least k vectors reach: its cutoff.
2. The cutoffs go back to all blocks. A vector that reaches the cutoff has a partial score of at
   least cutoff / slices in some list, so the entries above that hold the whole answer.
3. Partial scores bound those vectors' scores from above; what can still reach the cutoff is
   scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .vectors import best_rows, in_blocks, matrix, ranked, usable_vectors

SLICES = 4
QUERIES_AT_ONCE = 128
EXACT_IN_DOUBLE = 2.0**53
NONE = np.iinfo(np.int64).min


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, in the fastest type that holds them exactly."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**24:
        return queries.astype(np.float32) @ vectors.astype(np.float32).T
    return queries @ vectors.T if most < EXACT_IN_DOUBLE else queries.astype(np.int64) @ vectors.astype(np.int64).T


def top_products(queries: DataFrame, vectors: DataFrame, most: int = 20, slices: int = SLICES) -> DataFrame:
    """Each query's `most` highest integer inner products: query_id, rank (from 1), vec_id, score.

    Both tables have an integer vec_id and an embedding of whole numbers, all of one length; other
    columns are ignored. Ties go to the smaller vec_id, and a query's own vec_id is no candidate.
    Vectors that are null, empty or hold a null or non-finite component take no part. With fewer
    candidates than `most`, all are returned. Products must fit 64-bit integers.
    """
    def lists(query: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        return [_products(q, v) for q, v in zip(np.array_split(query, slices, 1), np.array_split(values, slices, 1))]

    def cutoffs(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        if len(left) and len(right) > most:
            asked, ids, values = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), matrix(right["embedding"])
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                own, query = asked[at:at + QUERIES_AT_ONCE], matrix(left["embedding"][at:at + QUERIES_AT_ONCE])
                parts = lists(query, values)
                # One more than asked for, as the query itself may be among them.
                best = np.concatenate([np.argpartition(-part, most, axis=1)[:, :most + 1] for part in parts], axis=1)
                best.sort(axis=1)
                scores = sum(np.take_along_axis(part, best, 1).astype(np.int64) for part in parts)
                again = np.zeros(best.shape, bool)
                again[:, 1:] = best[:, 1:] == best[:, :-1]
                scores[again | (ids[best] == own[:, None])] = NONE
                cutoff = np.sort(scores, axis=1)[:, -most]
                sure = cutoff > NONE
                found.append((own[sure], cutoff[sure]))
        return pa.table({"query_id": np.concatenate([f[0] for f in found]), "cutoff": np.concatenate([f[1] for f in found])})

    def entries(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(left) and len(right):
            asked, ids, values = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), matrix(right["embedding"])
            cutoff = left["cutoff"].fill_null(NONE).to_numpy()
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                own, query = asked[at:at + QUERIES_AT_ONCE], matrix(left["embedding"][at:at + QUERIES_AT_ONCE])
                least = cutoff[at:at + QUERIES_AT_ONCE, None]
                parts = lists(query, values)
                share = least // slices
                # Where a list has no entry for a vector, its partial score is below the share.
                bound = sum(np.maximum(part, share.astype(part.dtype)).astype(np.result_type(part.dtype, np.float32), copy=False) for part in parts)
                # In single precision, a bound near the cutoff may be rounded down by this much.
                rounded = np.abs(least.astype(np.float64)) * slices * 2.0**-23
                listed = np.logical_or.reduce([part >= share for part in parts])
                q, v = np.nonzero(listed & (bound >= least - rounded) & (own[:, None] != ids))
                score = np.einsum("nd,nd->n", query[q].astype(np.int64), values[v].astype(np.int64))
                keep = score >= least[q, 0]
                q, vec_id, score = q[keep], ids[v[keep]], score[keep]
                keep = best_rows(q, vec_id, score, most)
                found.append((own[q[keep]], vec_id[keep], score[keep]))
        return pa.table({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    queries, vectors = usable_vectors(queries), usable_vectors(vectors)
    reached = (in_blocks(queries, vectors, cutoffs, "query_id bigint, cutoff bigint")
               .groupBy(F.col("query_id").alias("vec_id")).agg(F.max("cutoff").alias("cutoff")))
    return ranked(in_blocks(queries.join(reached, "vec_id", "left"), vectors, entries, "query_id bigint, vec_id bigint, score bigint"), most)
