"""Queries against all vectors in bounded blocks, shared by the vector searches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLOCK_ROWS = 8192


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be searched.

    Vectors that are null or empty, or hold a null or non-finite component, take no part, nor do
    rows without a vec_id.
    """
    # Named anew, so that two uses of one table can meet in a join.
    vectors = table.select(F.col("vec_id").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long number lists as one array of rows."""
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1)


def in_blocks(queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Call `search(queries, vectors)` once for every block of queries and block of vectors.

    Both tables have vec_id. Blocks are dealt by a hash of vec_id and hold about `block_rows` rows,
    so each call's memory is bounded, whatever the tables' sizes.
    """
    parts = {name: max(1, -(-frame.count() // block_rows)) for name, frame in (("q", queries), ("v", vectors))}

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        # An int like the other table's exploded numbers: equal keys of two types can hash to different partitions.
        block = F.pmod(F.xxhash64("vec_id"), F.lit(parts[own])).cast("int").alias(own)
        return frame.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))).alias(other))

    def call(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left.drop_columns(["q", "v"]), right.drop_columns(["q", "v"]))

    return (dealt(queries, "q", "v").groupBy("q", "v")
            .cogroup(dealt(vectors, "v", "q").groupBy("q", "v")).applyInArrow(call, schema))


def best_rows(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Positions of each query's `most` best entries: highest score first, then smallest vec_id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.searchsorted(query, query, "left")
    return order[np.arange(len(query)) - first < most]


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The `most` best of each query over all blocks, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
