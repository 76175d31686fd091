"""Reports on how vehicles move: impossible speeds, use of operating periods, and handovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypoint.functions.geo import great_circle
from waypoint.functions.times import seconds_between
from waypoint.jobs.events import all_periods, all_vehicle_rows
from waypoint.jobs.models import batch_fact, vehicle_period_displacement
from waypoint.operators.intervals import hour, hour_of, instant, intervals_holding, valid_intervals
from waypoint.sources.feeds import EVENT_ORDER

FASTEST_KMH = 200


def implausible_jumps(spark: SparkSession, tables_dir: str, limit_kmh: float = FASTEST_KMH) -> DataFrame:
    """Successive positions of a vehicle that imply a speed above `limit_kmh`.

    Two different positions at the same time count too; their speed is NULL. Positions are compared
    within each day, and each day's last one with the first of the vehicle's next day, so that no
    task holds a whole vehicle.
    """
    placed = (all_vehicle_rows(spark, tables_dir)
              .where((F.col("event") == "update") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .withColumn("day", F.to_date("event_at"))
              .withColumn("a", F.struct("event_at", "latitude", "longitude")))
    order = F.struct(*EVENT_ORDER)
    in_day = Window.partitionBy("vehicle_id", "day").orderBy(*EVENT_ORDER)
    steps = placed.select("vehicle_id", "a", F.lead("a").over(in_day).alias("b"))
    days = placed.groupBy("vehicle_id", "day").agg(F.min_by("a", order).alias("opening"), F.max_by("a", order).alias("a"))
    next_day = F.lead("opening").over(Window.partitionBy("vehicle_id").orderBy("day"))
    steps = steps.union(days.select("vehicle_id", "a", next_day)).where(F.col("b").isNotNull())
    hours = seconds_between("a.event_at", "b.event_at") / 3600
    moved = (F.col("a.latitude") != F.col("b.latitude")) | (F.col("a.longitude") != F.col("b.longitude"))
    return (steps.where(moved)
            .select("vehicle_id", F.col("a.event_at").alias("from_at"), F.col("b.event_at").alias("to_at"),
                    great_circle("a.latitude", "a.longitude", "b.latitude", "b.longitude").alias("distance_km"), hours.alias("hours"))
            .withColumn("speed_kmh", F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours")))
            .where((F.col("hours") == 0) | (F.col("speed_kmh") > limit_kmh)).drop("hours"))


def reporting_spans(updates: DataFrame, periods: DataFrame) -> DataFrame:
    """Each vehicle's `first` and `last` update within every period that holds any of its updates.

    For the hours that lie wholly in a period, each vehicle's first and last update of the hour are
    enough; only in the hours where a period starts or ends are single updates compared.
    """
    timed = updates.select("vehicle_id", "event_at", hour_of(F.col("event_at")).alias("hour"))
    hourly = timed.groupBy("vehicle_id", "hour").agg(F.min("event_at").alias("first"), F.max("event_at").alias("last"))
    usable = valid_intervals(periods, "operating_period_id", "started_at", "ended_at").select("operating_period_id", "started_at", "ended_at")
    # A period overlaps an hour if it holds the hour's first instant or starts within the hour.
    hours = timed.select("hour").distinct()
    begun = intervals_holding(hours, "hour", usable, "operating_period_id", "started_at", "ended_at").select("hour", F.col("id").alias("operating_period_id"))
    parts = (begun.union(usable.select(hour_of(F.col("started_at")), "operating_period_id")).distinct().join(usable, "operating_period_id")
             .withColumn("whole", (F.col("started_at") <= F.col("hour")) & (F.col("hour") + hour() <= F.col("ended_at") + instant())))
    inside = hourly.join(parts.where("whole"), "hour").select("operating_period_id", "vehicle_id", "first", "last")
    at_ends = (timed.join(parts.where("not whole"), "hour").where("event_at between started_at and ended_at")
               .select("operating_period_id", "vehicle_id", F.col("event_at").alias("first"), F.col("event_at").alias("last")))
    return (inside.union(at_ends).groupBy("operating_period_id", "vehicle_id")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")))


def merged_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Per key, the spans [first, last] with overlapping or touching ones made into one."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.when(F.col("first") <= reached, 0).otherwise(1))
            .withColumn("span", F.sum("apart").over(in_order))
            .groupBy(*keys, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span"))


def period_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operating period, the share of its duration in which at least one vehicle reports.

    A vehicle reports from its first to its last update in the period. Spans are merged by the hour
    they start in before they are merged for the whole period, which keeps a busy period small.
    """
    periods = all_periods(spark, tables_dir)
    spans = reporting_spans(batch_fact(spark, tables_dir).where(F.col("event") == "update"), periods)
    hourly = merged_spans(spans.withColumn("hour", hour_of(F.col("first"))), "operating_period_id", "hour")
    covered = (merged_spans(hourly.drop("hour"), "operating_period_id").groupBy("operating_period_id")
               .agg(F.sum(seconds_between("first", "last")).alias("covered")))
    vehicles = spans.groupBy("operating_period_id").agg(F.count(F.lit(1)).alias("vehicles"))
    length = seconds_between("started_at", "ended_at")
    seconds = F.coalesce("covered", F.lit(0.0))
    return (periods.join(vehicles, "operating_period_id", "left").join(covered, "operating_period_id", "left")
            .select("operating_period_id", F.coalesce("vehicles", F.lit(0)).alias("vehicles"), seconds.alias("covered_seconds"),
                    F.when(length > 0, seconds / length).alias("utilisation")))


def period_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles seen in two consecutive periods of an organisation, and the gap between.

    The gap runs from the last update in the earlier period to the first in the later one. Each
    vehicle's period takes part in two pairs, so one grouping finds them without a self-join.
    """
    in_turn = Window.partitionBy("organization_id").orderBy("started_at", "operating_period_id")
    own = F.col("operating_period_id")
    periods = (valid_intervals(all_periods(spark, tables_dir), "operating_period_id", "started_at", "ended_at")
               .where(F.col("organization_id").isNotNull())
               .select(own, "organization_id", F.lag(own).over(in_turn).alias("before"), F.lead(own).over(in_turn).alias("after")))

    def side(earlier, later, left_at, entered_at):
        return F.struct(earlier.alias("from_period_id"), later.alias("to_period_id"),
                        left_at.alias("left_at"), entered_at.alias("entered_at"))

    never = F.lit(None).cast("timestamp_ntz")
    sides = F.inline(F.array(side(own, F.col("after"), F.col("last_op_update_at"), never),
                             side(F.col("before"), own, never, F.col("first_op_update_at"))))
    pairs = (vehicle_period_displacement(spark, tables_dir).join(periods, "operating_period_id")
             .select("vehicle_id", "organization_id", sides)
             .groupBy("vehicle_id", "from_period_id", "to_period_id", "organization_id")
             .agg(F.max("left_at").alias("last_update_at"), F.max("entered_at").alias("first_update_at")))
    return (pairs.where(F.col("last_update_at").isNotNull() & F.col("first_update_at").isNotNull())
            .withColumn("gap_seconds", seconds_between("last_update_at", "first_update_at")))
