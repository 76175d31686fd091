"""Fixity audit of archive replicas with hash trees over offset ranges.

Every record of an archive is hashed. Records are grouped into ranges of offsets, ranges into wider
ranges, and each group's hash covers its members' positions and hashes in order; the widest is the
archive's root. Replicas are compared root first, and only ranges that differ are looked into, so an
intact archive costs one comparison and no record is sent anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from waypoint.session import shared_dir

RANGE_BYTES = 1 << 20
FANOUT = 64
LEVELS = 3


def _covering(position: str) -> Column:
    """One hash over a group's positions and hashes, in order of position."""
    members = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col(position), F.lit(-1)).alias("at"), F.col("hash"))))
    return F.sha2(F.concat_ws(",", F.transform(members, lambda m: F.concat_ws(":", m["at"].cast("string"), m["hash"]))), 256)


def hash_trees(records: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT, levels: int = LEVELS) -> list[DataFrame]:
    """The hash tree of every archive, a table per level: offsets, then ever wider ranges, then roots.

    `records` has archive, offset and record (binary). Each table has archive, at (the offset, or the
    range's number; 0 for roots) and hash. Rows that share an offset are hashed together.
    """
    shared_dir(records.sparkSession)
    hashed = records.select("archive", F.col("offset").alias("at"), F.coalesce(F.sha2(F.col("record").cast("binary"), 256), F.lit("null")).alias("hash"))
    trees = [hashed.groupBy("archive", "at").agg(F.sha2(F.concat_ws(",", F.sort_array(F.collect_list("hash"))), 256).alias("hash")).checkpoint()]
    for level in range(levels + 1):
        width = F.lit(range_bytes if level == 0 else fanout)
        wider = F.floor(F.col("at") / width) if level < levels else F.lit(0).cast("bigint")
        trees.append(trees[-1].withColumn("up", wider).groupBy("archive", "up").agg(_covering("at").alias("hash")).withColumnRenamed("up", "at"))
    return trees


def differing_records(primary: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT,
                      levels: int = LEVELS) -> DataFrame:
    """The records in which two replicas differ: archive, offset and fault.

    Both tables have archive, offset and record; other columns are ignored. fault is `changed`,
    `missing` (only the primary has the offset) or `added` (only the replica has it). Null records
    equal only null records. Equal replicas, and two empty tables, give no rows.
    """
    ours, theirs = (hash_trees(side, range_bytes, fanout, levels) for side in (primary, replica))
    suspect = None
    for level in range(levels + 1, -1, -1):
        sides = []
        for tree, name in ((ours, "ours"), (theirs, "theirs")):
            nodes = tree[level].select(F.col("archive").alias("archive"), F.col("at").alias("at"), F.col("hash").alias(name))
            if suspect is not None:
                below = F.floor(nodes["at"] / (F.lit(range_bytes) if level == 0 else F.lit(fanout))) if level < levels else F.lit(0).cast("bigint")
                nodes = nodes.join(suspect, nodes["archive"].eqNullSafe(suspect["in_archive"]) & below.eqNullSafe(suspect["in_range"]), "left_semi")
            sides.append(nodes)
        left, right = sides
        compared = left.join(right.withColumnsRenamed({"archive": "archive_2", "at": "at_2"}),
                             F.col("archive").eqNullSafe(F.col("archive_2")) & F.col("at").eqNullSafe(F.col("at_2")), "full")
        found = compared.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select(
            F.when(F.col("ours").isNull(), F.col("archive_2")).otherwise(F.col("archive")).alias("in_archive"),
            F.when(F.col("ours").isNull(), F.col("at_2")).otherwise(F.col("at")).alias("in_range"),
            F.when(F.col("ours").isNull(), "added").when(F.col("theirs").isNull(), "missing").otherwise("changed").alias("fault"))
        suspect = found.checkpoint() if level else found
    return suspect.select(F.col("in_archive").alias("archive"), F.col("in_range").alias("offset"), "fault")
