"""Named tables stored as Parquet under one folder: `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypoint.sources.feeds import read_feed

VEHICLE_FEED = "vehicle_feed"
PERIOD_FEED = "period_feed"
FEED_LINES = "feed_lines"
FACT = "fact_vehicle_events"
VEHICLES = "dim_vehicles"
PERIODS = "dim_operating_periods"
MART = "mart_op_stats"
RUN_REQUESTS = "run_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_feed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A feed table with its table order attached (see `sources.feeds.read_feed`)."""
    return read_feed(spark, table_path(folder, name))
