"""Operational reports on the feed: lateness, repeats and daily reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.geo import great_circle
from waypoint.functions.names import file_date
from waypoint.jobs.events import all_vehicle_rows
from waypoint.sources import tables as t
from waypoint.sources.feeds import FILE_COL, ROW_COL


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: rows, rows that came in files dated later, and the largest delay in
    days; sizes reload windows. Rows whose file name holds no date are left out."""
    rows = all_vehicle_rows(spark, tables_dir).select(
        F.to_date("event_at").alias("event_date"), file_date("source_file").alias("file_date"))
    rows = rows.where(F.col("file_date").isNotNull())
    late_by = F.datediff("file_date", "event_date")
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late_by > 0).alias("late_rows"),
        F.coalesce(F.max(F.when(late_by > 0, late_by)), F.lit(0)).cast("int").alias("max_days_late"))


def repeated_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, in the same file or a later one.

    Rows are grouped on every column but the file name; NULL equals NULL and NaN equals
    NaN in Spark's grouping. Partial aggregation keeps a large group of copies cheap.
    """
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    content = [c for c in feed.columns if c != "source_file"]
    grouped = feed.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"),
                                         F.count_distinct("source_file").alias("files"))
    return grouped.where(F.col("copies") > 1).select(
        F.col("data.id").alias("vehicle_id"), "event", "at", "copies", "files")


def approx_distinct_vehicles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles (1% relative standard deviation) and exact rows per day."""
    rows = all_vehicle_rows(spark, tables_dir).withColumn("event_date", F.to_date("event_at"))
    return rows.groupBy("event_date").agg(
        F.approx_count_distinct("vehicle_id", 0.01).alias("vehicles"),
        F.count(F.lit(1)).alias("rows"))


def vehicle_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: position updates, first and last update time, and the
    straight-line distance between the day's first and last position; spots idle or
    runaway trackers. First and last follow the event order (time, file name, table row).
    One aggregation with map-side partial results, so a tracker that reports all day does
    not load one task."""
    rows = all_vehicle_rows(spark, tables_dir).where(F.col("event") == "update")
    position = F.struct(F.col("event_at").alias("at"), F.col("latitude").alias("lat"),
                        F.col("longitude").alias("lng"))
    order = F.struct("event_at", "source_file", FILE_COL, ROW_COL)
    daily = rows.groupBy("vehicle_id", F.to_date("event_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.min_by(position, order).alias("first"),
        F.max_by(position, order).alias("last"))
    return daily.select(
        "vehicle_id", "event_date", "updates",
        F.col("first.at").alias("first_update_at"), F.col("last.at").alias("last_update_at"),
        great_circle("first.lat", "first.lng", "last.lat", "last.lng", "K")
        .alias("displacement_km"))
