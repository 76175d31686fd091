"""Reports on the size of each organisation's fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypoint.jobs.loads import keyed_upsert_vehicles
from waypoint.operators.intervals import hour_of, instant


def fleet_peaks(vehicles: DataFrame) -> DataFrame:
    """How many vehicles each organisation had registered at once, per day that its fleet changed.

    A vehicle counts from registered_at to deregistered_at, both included; rows without either, or with
    the two in the wrong order, are left out. `vehicles` counts those registered at any instant of
    the day, `peak` those at its fullest instant, `peak_at` (the earliest such), and `at_end` those left
    when it is over. Changes are added up within each hour first, so a large fleet is spread over
    many tasks and only one row per hour remains to be put in order.
    """
    begin, end = F.col("registered_at"), F.col("deregistered_at")
    nothing = F.lit(0)

    def change(at, by, hour, begun, ended):
        return F.struct(at.alias("at"), by.alias("by"), hour.alias("hour"), begun.alias("begun"), ended.alias("ended"))

    def midnight(at):
        start = F.to_date(at).cast("timestamp_ntz")
        return change(start, nothing, start, nothing, nothing)

    one = F.lit(1)
    changes = (vehicles.where(begin <= end).select("organization_id", F.inline(F.array(
        change(begin, one, hour_of(begin), one, nothing),
        # Still registered at its last instant, so it is taken off one instant later.
        change(end + instant(), -one, hour_of(end), nothing, one),
        midnight(begin), midnight(end))))
        .groupBy("organization_id", "hour", "at").agg(*[F.sum(c).alias(c) for c in ("by", "begun", "ended")]))
    in_hour = Window.partitionBy("organization_id", "hour").orderBy("at")
    hours = (changes.withColumn("open", F.sum("by").over(in_hour)).groupBy("organization_id", "hour")
             .agg(F.max("open").alias("most"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("most_at"),
                  *[F.sum(c).alias(c) for c in ("by", "begun", "ended")]))
    earlier = Window.partitionBy("organization_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("by").over(earlier), nothing)).withColumn("most", F.col("before") + F.col("most"))
    at_start = F.min_by("before", "hour")
    return (hours.groupBy("organization_id", F.to_date("hour").alias("day"))
            .agg((at_start + F.sum("begun")).alias("vehicles"), F.max("most").alias("peak"),
                 F.min_by("most_at", F.struct(-F.col("most"), "most_at")).alias("peak_at"),
                 (at_start + F.sum("begun") - F.sum("ended")).alias("at_end")))


def fleet_peak_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vehicles each organisation had registered at once, with the feed's vehicles merged in."""
    return fleet_peaks(keyed_upsert_vehicles(spark, tables_dir))
