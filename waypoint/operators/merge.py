"""Keyed merges: upsert, change classification and full replacement content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Every batch row, plus each stored row whose key is not in the batch.

    Keys compare exactly; nothing is deleted; the batch's columns decide the output order.
    Applying the same batch twice gives the same table. The anti join shuffles both sides on
    the key, which is unique in a keyed table, so no key is hot.
    """
    cols = batch.columns
    kept = stored.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def classify_changes(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row per batch key: 'new', 'changed' (any column differs, NULL equal to NULL) or 'same'."""
    others = [c for c in batch.columns if c not in keys]
    s = stored.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in others],
                      F.lit(True).alias("__present"))
    joined = batch.join(s, keys, "left")
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in others], F.lit(True))
    change = (F.when(F.col("__present").isNull(), F.lit("new"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return joined.select(*keys, change.alias("change"))
