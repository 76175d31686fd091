"""Distance mart: displacement of each vehicle within each operating period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.geo import great_circle
from waypoint.plans.vehicles import earliest_first, latest_first
from waypoint.schemas import VEHICLE_OP_STATS, columns


def vehicle_period_stats(fact: DataFrame) -> DataFrame:
    """One row per (vehicle, period) with a first- and a last-in-period update.

    first_op_* come from the earliest `is_first_op_update` row and last_op_* from the latest
    `is_last_op_update` row; distance_km is the great-circle distance between them: the
    displacement, not the path length. A single aggregation with partial results.
    """
    position = F.struct(F.col("event_at").alias("at"), F.col("latitude").alias("lat"),
                        F.col("longitude").alias("lng"))
    keyed = fact.where(F.col("vehicle_id").isNotNull() & F.col("operating_period_id").isNotNull()
                       & (F.col("is_first_op_update") | F.col("is_last_op_update")))
    agg = keyed.groupBy("vehicle_id", "operating_period_id").agg(
        F.min_by(F.when(F.col("is_first_op_update"), position),
                 F.when(F.col("is_first_op_update"), earliest_first())).alias("first"),
        F.max_by(F.when(F.col("is_last_op_update"), position),
                 F.when(F.col("is_last_op_update"), latest_first())).alias("last"))
    return displacements(agg.where(F.col("first").isNotNull() & F.col("last").isNotNull()))


def displacements(ends: DataFrame) -> DataFrame:
    """Mart rows from each vehicle's `first` and `last` update in a period (structs of at, lat and lng)."""
    return ends.select(
        "vehicle_id", "operating_period_id",
        F.col("first.at").alias("first_op_update_at"),
        F.col("first.lat").alias("first_op_update_latitude"),
        F.col("first.lng").alias("first_op_update_longitude"),
        F.col("last.at").alias("last_op_update_at"),
        F.col("last.lat").alias("last_op_update_latitude"),
        F.col("last.lng").alias("last_op_update_longitude"),
        great_circle("first.lat", "first.lng", "last.lat", "last.lng", "K").alias("distance_km"),
    ).select(*columns(VEHICLE_OP_STATS))
