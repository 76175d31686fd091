"""Ingestion jobs: raw lines to events, file filters and raw-day scans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.names import file_date, is_json_file
from waypoint.functions.times import may_fall_within, text_within, utc_date
from waypoint.plans.landing import take_in_lines
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import Warehouse
from waypoint.sources import tables as t
from waypoint.sources.lines import parse_lines, quarantine
from waypoint.sources.raw import reload_days

FEED_COLUMNS = ["source_file", "event", "on", "at", "data", "organization_id"]


def parse_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line parsed with the envelope's field names and types, flattened; an array
    line gives one row per element, in order; bad lines give none."""
    parsed = parse_lines(t.read_table(spark, tables_dir, t.FEED_LINES))
    return parsed.select(
        "source_file", "line_no", "event", "on", "at",
        F.col("data.id").alias("id"), F.col("data.location.lat").alias("lat"),
        F.col("data.location.lng").alias("lng"), F.col("data.location.at").alias("location_at"),
        F.col("data.start").alias("start"), F.col("data.finish").alias("finish"),
        "organization_id")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that give no event, unchanged, with file, line number and reason."""
    return quarantine(t.read_table(spark, tables_dir, t.FEED_LINES))


def json_file_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file for files named `*.json` (case-sensitive); other names are skipped."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    return (feed.where(is_json_file("source_file")).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows")))


def file_date_window_scan(spark: SparkSession, tables_dir: str,
                          lo: str = "2024-05-08", hi: str = "2024-05-09") -> DataFrame:
    """Rows of `*.json` files whose name date lies in [lo, hi]; event times play no part."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    day = file_date("source_file")
    named = text_within("source_file", date.fromisoformat(lo), date.fromisoformat(hi))
    return feed.where(named & is_json_file("source_file") & day.between(F.to_date(F.lit(lo)),
                                                                F.to_date(F.lit(hi)))
                      ).select(*FEED_COLUMNS)


def raw_day_scan(spark: SparkSession, tables_dir: str, day: str = "2024-05-10") -> DataFrame:
    """Rows whose event time falls on UTC `day`, any file name; no data gives no rows."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    near = may_fall_within("at", date.fromisoformat(day), date.fromisoformat(day))
    return feed.where(near & (utc_date("at") == F.to_date(F.lit(day)))).select(*FEED_COLUMNS)


def raw_range_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid reload request, every day of its window: present in the raw data or
    not, and how many events it holds."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    per_day = (feed.select(utc_date("at").alias("day")).where(F.col("day").isNotNull())
               .groupBy("day").agg(F.count(F.lit(1)).alias("events")))
    days = reload_days(t.read_table(spark, tables_dir, t.RUN_REQUESTS))
    joined = days.join(per_day, "day", "left")
    return joined.select("run_id", "day", F.col("events").isNotNull().alias("present"),
                         F.coalesce("events", F.lit(0)).alias("events"))


RAW_COLUMNS = ["event_date", "source_date", "source_file", "line_no", "event", "on", "at",
               "data", "organization_id"]


def land_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw event files into the raw layer, partitioned by event date then file
    date, quarantining bad lines; returns the raw layer read back."""
    wh = Warehouse(spark, new_work_dir(spark, "landing"))
    lines = t.read_table(spark, tables_dir, t.FEED_LINES)
    wh.land_raw(take_in_lines(wh, lines))
    return wh.read_raw().select(*RAW_COLUMNS)
