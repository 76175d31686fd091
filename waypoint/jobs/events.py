"""Jobs on the vehicle event stream: ordering, lifecycle, period tagging and flags.

Vehicle rows throughout are the feed's rows whose `on` is exactly 'vehicle', with a vehicle
id and an ISO-8601 `at`; `event_at` is that instant in UTC. Case and blanks matter and
repeated rows stay. Events rank by time, then file name, then table order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.geo import nan_to_null
from waypoint.functions.times import iso_to_utc
from waypoint.operators.intervals import tag_with_interval
from waypoint.operators.lifecycle import bad_end, bad_start, rejection_reason
from waypoint.plans.fact import number_vehicle_events
from waypoint.plans.periods import build_operating_periods
from waypoint.sources import tables as t
from waypoint.sources.feeds import EVENT_ORDER, vehicle_rows


def all_vehicle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_rows(t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED))


def all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored period dimension with every period event of the feed upserted."""
    return build_operating_periods(t.read_feed_table(spark, tables_dir, t.PERIOD_FEED),
                                   t.read_table(spark, tables_dir, t.PERIODS))


def event_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each vehicle's events 1, 2, ... in time order, over all dates and kinds."""
    numbered = number_vehicle_events(all_vehicle_rows(spark, tables_dir), None)
    return numbered.select("vehicle_id", "event", "event_at", "source_file", "rank")


def lifecycle_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose history does not start with register and end with deregister."""
    numbered = number_vehicle_events(all_vehicle_rows(spark, tables_dir), None)
    firsts = numbered.where(F.col("rank") == 1)
    return firsts.select(
        "vehicle_id", "first_event", "last_event",
        bad_start("first_event").alias("bad_start"), bad_end("last_event").alias("bad_end"),
    ).where(F.col("bad_start") | F.col("bad_end"))


def lifecycle_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the vehicles with a valid lifecycle; the others lose all their events."""
    numbered = number_vehicle_events(all_vehicle_rows(spark, tables_dir), None)
    return (numbered.where(rejection_reason("first_event", "last_event").isNull())
            .select("vehicle_id", "event", "event_at", "latitude", "longitude"))


def rejected_vehicle_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events of the vehicles the lifecycle check rejects, with the reason."""
    numbered = number_vehicle_events(all_vehicle_rows(spark, tables_dir), None)
    reason = rejection_reason("first_event", "last_event")
    return (numbered.where(reason.isNotNull())
            .select("vehicle_id", "event", "event_at", reason.alias("reason")))


def last_event_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's highest-ranked event: the latest, a tie going to the higher file name,
    then to the later table row. Partial results keep a busy vehicle's rows where they are."""
    latest = F.max_by(F.struct("event", "event_at"), F.struct(*EVENT_ORDER)).alias("latest")
    return (all_vehicle_rows(spark, tables_dir).groupBy("vehicle_id").agg(latest)
            .select("vehicle_id", "latest.event", "latest.event_at"))


def period_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle event with the period whose closed interval holds its time (lowest id
    when several do, NULL when none); the organization plays no part."""
    tagged = tag_with_interval(all_vehicle_rows(spark, tables_dir), all_periods(spark, tables_dir))
    return tagged.select("vehicle_id", "event", "event_at", "operating_period_id")


def update_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each vehicle's first and last position update; other kinds are false."""
    rows = all_vehicle_rows(spark, tables_dir)
    numbered = number_vehicle_events(rows, None, earlier_of_ties=True)
    return numbered.select("vehicle_id", "event", "event_at", "source_file",
                           "is_first_update", "is_last_update")


def period_update_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each vehicle's first and last update within each operating period."""
    numbered = number_vehicle_events(all_vehicle_rows(spark, tables_dir),
                                     all_periods(spark, tables_dir), earlier_of_ties=True)
    return numbered.select("vehicle_id", "event", "event_at", "source_file",
                           "operating_period_id", "is_first_op_update", "is_last_op_update")


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event-time text with its UTC instant, or NULL and valid = false."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    texts = feed.select("at").where(F.col("at").isNotNull()).distinct()
    parsed = iso_to_utc("at")
    return texts.select("at", parsed.alias("event_at"),
                        F.coalesce(parsed.isNotNull(), F.lit(False)).alias("valid"))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds flattened and renamed into one cleaned event frame; NaN becomes NULL."""
    def flat(name: str) -> DataFrame:
        return t.read_table(spark, tables_dir, name).select(
            "event", F.col("on").alias("event_entity_type"), F.col("at").alias("event_at"),
            F.col("data.id").alias("entity_id"),
            nan_to_null("data.location.lat").alias("latitude"),
            nan_to_null("data.location.lng").alias("longitude"),
            F.col("data.start").alias("entity_start"), F.col("data.finish").alias("entity_end"),
            "organization_id")
    return flat(t.VEHICLE_FEED).unionByName(flat(t.PERIOD_FEED))
