"""Envelope-shaped event feeds and the vehicle and period rows taken from them.

A feed is a table of producer events in the envelope schema plus `source_file`, one row per
line in arrival order. Its table order is kept as two hidden columns, the physical file and
the row index inside it, read from Parquet's `_metadata`; they break ties between events
with the same time and file without adding a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.geo import nan_to_null
from waypoint.functions.names import is_json_file
from waypoint.functions.times import iso_to_utc

FILE_COL = "_part_file"
ROW_COL = "_row_index"
# Order of a vehicle's events: time, then file name, then position in the table.
EVENT_ORDER = ["event_at", "source_file", FILE_COL, ROW_COL]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read an envelope feed stored as Parquet, keeping its table order."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL))


def vehicle_rows(feed: DataFrame, json_files_only: bool = False,
                 lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Usable vehicle events of a feed, flattened.

    Rows whose `on` is exactly 'vehicle', with a vehicle id and an `at` that parses as
    ISO-8601; `event_at` is that instant in UTC. Case and blanks matter; repeats stay.
    `json_files_only` keeps only files named `*.json`; `lo`/`hi` bound the UTC event date.
    """
    rows = feed.where(F.col("on") == "vehicle")
    if json_files_only:
        rows = rows.where(is_json_file("source_file"))
    # Generated, not projected, so that the filter on it doesn't parse each text again.
    timed = F.inline(F.array(F.struct(iso_to_utc("at").alias("event_at"))))
    rows = rows.where(F.col("data.id").isNotNull()).select("*", timed).where(F.col("event_at").isNotNull()).select(
        F.col("data.id").alias("vehicle_id"), "event", "event_at", "organization_id",
        nan_to_null("data.location.lat").alias("latitude"),
        nan_to_null("data.location.lng").alias("longitude"),
        "source_file", FILE_COL, ROW_COL)
    return within_dates(rows, F.to_date("event_at"), lo, hi)


def unusable_vehicle_rows(feed: DataFrame) -> DataFrame:
    """Vehicle rows that cannot enter the fact, each with a reason.

    'null_id' when the vehicle id is missing, else 'bad_time' when `at` is NULL or not
    ISO-8601. With the rows of `vehicle_rows` they account for every vehicle row.
    """
    rows = feed.where(F.col("on") == "vehicle")
    reason = (F.when(F.col("data.id").isNull(), F.lit("null_id"))
              .when(iso_to_utc("at").isNull(), F.lit("bad_time")))
    return (rows.select("source_file", "event", "at", F.col("data.id").alias("vehicle_id"),
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def period_rows(feed: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Operating-period events of a feed, with times parsed to UTC.

    Rows whose `on` is exactly 'operating_period' and that carry an id, whatever the event
    kind; `lo`/`hi` bound the UTC date of `at` when given.
    """
    rows = feed.where((F.col("on") == "operating_period") & F.col("data.id").isNotNull())
    rows = rows.select(
        F.col("data.id").alias("operating_period_id"), "organization_id", "event",
        iso_to_utc("at").alias("created_at"),
        iso_to_utc("data.start").alias("started_at"),
        iso_to_utc("data.finish").alias("ended_at"),
        FILE_COL, ROW_COL,
    )
    return within_dates(rows, F.to_date("created_at"), lo, hi)


def within_dates(df: DataFrame, day, lo: str | None, hi: str | None) -> DataFrame:
    """Keep rows whose `day` lies in [lo, hi]; a missing bound is open."""
    if lo is not None:
        df = df.where(day >= F.to_date(F.lit(lo)))
    if hi is not None:
        df = df.where(day <= F.to_date(F.lit(hi)))
    return df
