"""Vehicle-event fact: rank, lifecycle check, period tag and first/last flags.

A vehicle's events are numbered within each day, and a small table of day totals turns these
places into ranks and tells where the vehicle's first and last rows are. One busy vehicle is thus
spread over as many tasks as it has days, and the events themselves are shuffled once. Only days that
hold too many of a vehicle's events for one task are cut further, into ranges of the event order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.operators.intervals import tag_with_interval
from waypoint.operators.lifecycle import rejection_reason
from waypoint.schemas import VEHICLE_EVENTS, columns
from waypoint.session import estimated_bytes
from waypoint.sources.feeds import EVENT_ORDER


MOST_IN_SLICE = 5_000_000
LEAST_ROW_BYTES = 8


def is_update() -> F.Column:
    return F.col("event") == "update"


@dataclass
class FactBuild:
    """The fact rows of a batch and the rows it rejected."""

    fact: DataFrame
    rejected: DataFrame
    numbered: DataFrame

    def kept(self) -> FactBuild:
        """Keep the numbered rows on the executors' disks, so that writing both results numbers them once."""
        self.numbered.persist(StorageLevel.DISK_ONLY)
        return self

    def release(self) -> None:
        self.numbered.unpersist()


def in_slices(rows: DataFrame, most: int, tagged: DataFrame | None = None) -> DataFrame:
    """Add `_slice`, which cuts a vehicle's events in order so that no slice holds far more than `most`.

    With `tagged`, the same rows with more columns, the slices are added to that.

    A slice is a day and, where a vehicle has more than `most` events on it, a range of the event order
    on that day. Such days are looked for only if the rows are large enough to have any.
    """
    day = F.to_date("event_at")
    by_day = (rows if tagged is None else tagged).withColumn("_slice", F.struct(day.alias("day"), F.lit(0).alias("range")))
    if estimated_bytes(rows) < most * LEAST_ROW_BYTES:
        return by_day
    counts = rows.groupBy("vehicle_id", day.alias("_day")).count().where(F.col("count") > most)
    # There are at most as many crowded days as `most` goes into the number of rows.
    crowded = counts.agg(F.collect_list(F.struct("vehicle_id", "_day")).alias("days"), F.sum("count").alias("rows")).first()
    if not crowded["days"]:
        return by_day
    days = F.broadcast(rows.sparkSession.createDataFrame(crowded["days"], counts.drop("count").schema))
    marked = by_day.withColumn("_day", day)
    cut = (marked.join(days, ["vehicle_id", "_day"], "left_semi")
           .repartitionByRange(2 * -(-crowded["rows"] // most), "vehicle_id", *EVENT_ORDER)
           .withColumn("_slice", F.struct("_slice.day", (F.spark_partition_id() + 1).alias("range"))))
    return marked.join(days, ["vehicle_id", "_day"], "left_anti").unionByName(cut).drop("_day")


def number_vehicle_events(rows: DataFrame, periods: DataFrame | None,
                          earlier_of_ties: bool = False, most_in_slice: int = MOST_IN_SLICE) -> DataFrame:
    """Tag rows with their period and number them per vehicle in event order.

    Adds `operating_period_id` (when `periods` is given), `rank`, the vehicle's `first_event` and
    `last_event`, and the booleans `is_first_update`, `is_last_update` and, with periods,
    `is_first_op_update`, `is_last_op_update`. The last update is the one with the highest rank;
    with `earlier_of_ties` it is the lowest-ranked one of the latest time.
    """
    tagged = tag_with_interval(rows, periods) if periods is not None else rows
    day, place = "_slice", F.col("_place")
    in_day = Window.partitionBy("vehicle_id", day).orderBy(*EVENT_ORDER)
    placed = in_slices(rows, most_in_slice, tagged).withColumn("_place", F.row_number().over(in_day))
    last = F.struct("event_at", -place) if earlier_of_ties else place

    def ends(where: F.Column) -> list[F.Column]:
        return [F.min(F.when(where, place)).alias("_first"),
                F.max_by(place, F.when(where, last)).alias("_last")]

    in_order = Window.partitionBy("vehicle_id").orderBy(day)
    all_days = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    has_update = F.when(F.col("_first").isNotNull(), F.col(day))
    days = placed.groupBy("vehicle_id", day).agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by("event", place).alias("_opening"),
        F.max_by("event", place).alias("_closing"), *ends(is_update())).select(
        "vehicle_id", day,
        F.coalesce(F.sum("_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.first("_opening").over(all_days).alias("first_event"),
        F.last("_closing").over(all_days).alias("last_event"),
        F.when(F.col(day) == F.min(has_update).over(all_days), F.col("_first")).alias("_first"),
        F.when(F.col(day) == F.max(has_update).over(all_days), F.col("_last")).alias("_last"))
    flags = [(place == F.col("_first"), "is_first_update"), (place == F.col("_last"), "is_last_update")]
    if periods is not None:
        # At most one place per period that the vehicle reports from on that day.
        pair = Window.partitionBy("vehicle_id", "operating_period_id")
        period_days = (placed.where(is_update() & F.col("operating_period_id").isNotNull())
                       .groupBy("vehicle_id", "operating_period_id", day).agg(*ends(F.lit(True)))
                       .withColumn("_from", F.min(day).over(pair)).withColumn("_to", F.max(day).over(pair))
                       .groupBy("vehicle_id", day).agg(
                           F.collect_list(F.when(F.col(day) == F.col("_from"), F.col("_first"))).alias("_op_first"),
                           F.collect_list(F.when(F.col(day) == F.col("_to"), F.col("_last"))).alias("_op_last")))
        days = days.join(period_days, ["vehicle_id", day], "left")
        flags += [(in_place(is_update(), "_op_first", place), "is_first_op_update"),
                  (in_place(is_update(), "_op_last", place), "is_last_op_update")]
    return placed.join(days, ["vehicle_id", day]).select(
        *[placed[c] for c in tagged.columns], (F.col("_before") + place).cast("int").alias("rank"), "first_event", "last_event",
        *[F.coalesce(flag, F.lit(False)).alias(name) for flag, name in flags])


def in_place(where: F.Column, places: str, place: F.Column) -> F.Column:
    return where & F.array_contains(F.col(places), place)


def build_vehicle_events(rows: DataFrame, periods: DataFrame) -> FactBuild:
    """Fact rows for usable vehicle rows of one window (see `sources.feeds.vehicle_rows`).

    A vehicle whose first event is not 'register' or whose last is not 'deregister' loses all
    its rows; they are returned as `rejected` with the reason.
    """
    numbered = number_vehicle_events(rows, periods)
    reason = rejection_reason("first_event", "last_event")
    fact = numbered.where(reason.isNull()).select(
        "event", "event_at", "organization_id", "vehicle_id", "latitude", "longitude",
        "rank", "operating_period_id",
        "is_first_update", "is_last_update", "is_first_op_update", "is_last_op_update",
        F.to_date("event_at").alias("event_date"))
    rejected = numbered.where(reason.isNotNull()).select(
        "source_file", "vehicle_id", "event", "event_at", reason.alias("reason"))
    return FactBuild(fact.select(*columns(VEHICLE_EVENTS)), rejected, numbered)


def build_days_apart(rows: DataFrame, periods: DataFrame) -> FactBuild:
    """As `build_vehicle_events` for each day's rows alone, for all days at once.

    Each vehicle counts as another one every day, so its ranks, flags and lifecycle stay within the day.
    """
    apart = rows.withColumn("vehicle_id", F.struct(F.to_date("event_at").alias("day"), "vehicle_id"))
    build = build_vehicle_events(apart, periods)
    return FactBuild(*[part.withColumn("vehicle_id", F.col("vehicle_id.vehicle_id")) for part in (build.fact, build.rejected)], build.numbered)
