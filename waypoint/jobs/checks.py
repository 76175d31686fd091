"""Data-quality jobs: warnings on each batch and constraint reports on stored tables.

The batch checks only report; the rows they flag still load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.sources import tables as t
from waypoint.sources.feeds import unusable_vehicle_rows

# Declared text widths, in characters, of the modelled tables' columns.
TEXT_WIDTHS = {"event": 12, "organization_id": 6, "vehicle_id": 37, "operating_period_id": 4}

STORED_KEYS = {
    t.VEHICLES: ["vehicle_id"],
    t.PERIODS: ["operating_period_id"],
    t.MART: ["vehicle_id", "operating_period_id"],
}


def location_time_mismatch() -> F.Column:
    """The location time is present and differs from the event time, compared as text."""
    loc = F.col("data.location.at")
    return loc.isNotNull() & ~loc.eqNullSafe(F.col("at"))


def carries_period_bounds() -> F.Column:
    return (F.col("on") == "vehicle") & (F.col("data.start").isNotNull()
                                         | F.col("data.finish").isNotNull())


def non_create_period_event() -> F.Column:
    return (F.col("on") == "operating_period") & ~F.col("event").eqNullSafe(F.lit("create"))


def ignored_entity() -> F.Column:
    return ~F.coalesce(F.col("on").isin("vehicle", "operating_period"), F.lit(False))


def timestamp_agreement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose location time is present and disagrees with the event time as text."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    return feed.where(location_time_mismatch()).select(
        "source_file", F.col("data.id").alias("vehicle_id"), "at",
        F.col("data.location.at").alias("location_at"))


def period_event_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-period events whose kind is not exactly 'create'."""
    feed = t.read_table(spark, tables_dir, t.PERIOD_FEED)
    return feed.where(non_create_period_event()).select(
        F.col("data.id").alias("period_id"), "event", "at")


def vehicle_rows_with_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows that carry a period start or finish."""
    feed = t.read_table(spark, tables_dir, t.VEHICLE_FEED)
    return feed.where(carries_period_bounds()).select(
        "source_file", F.col("data.id").alias("vehicle_id"), "at",
        F.col("data.start").alias("start"), F.col("data.finish").alias("finish"))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of whole-batch warning counts over both feeds, and whether all are zero."""
    cols = ["on", "event", "at", "data"]
    feeds = (t.read_table(spark, tables_dir, t.VEHICLE_FEED).select(*cols, F.lit(True).alias("v"))
             .unionByName(t.read_table(spark, tables_dir, t.PERIOD_FEED)
                          .select(*cols, F.lit(False).alias("v"))))
    v = F.col("v")
    counts = feeds.agg(
        F.count_if(v & location_time_mismatch()).alias("location_time_mismatches"),
        F.count_if(~v & non_create_period_event()).alias("non_create_period_events"),
        F.count_if(v & carries_period_bounds()).alias("vehicle_rows_with_bounds"),
        F.count_if(ignored_entity()).alias("ignored_entity_rows"))
    total = reduce(lambda a, b: a + b, [F.col(c) for c in counts.columns])
    return counts.withColumn("all_clean", total == 0)


def route_by_entity_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per entity type across both feeds and where they go."""
    ons = (t.read_table(spark, tables_dir, t.VEHICLE_FEED).select("on")
           .unionByName(t.read_table(spark, tables_dir, t.PERIOD_FEED).select("on")))
    route = (F.when(F.col("on") == "vehicle", F.lit("vehicle"))
             .when(F.col("on") == "operating_period", F.lit("operating_period"))
             .otherwise(F.lit("ignored")))
    return ons.groupBy("on").agg(F.count(F.lit(1)).alias("rows")).select(
        "on", route.alias("route"), "rows")


def reject_unusable_vehicle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows that cannot enter the fact: 'null_id' or 'bad_time'."""
    return unusable_vehicle_rows(t.read_table(spark, tables_dir, t.VEHICLE_FEED))


def text_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text values longer than their column's declared width, with counts."""
    parts = []
    for name in (t.FACT, t.VEHICLES, t.PERIODS, t.MART):
        table = t.read_table(spark, tables_dir, name)
        for column, width in TEXT_WIDTHS.items():
            if column not in table.columns:
                continue
            parts.append(table.select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("value"), F.char_length(column).alias("length"))
                .where(F.col("length") > width))
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("table_name", "column_name", "value", "length").agg(
        F.count(F.lit(1)).alias("rows")).select(
        "table_name", "column_name", "value", F.col("length").cast("int"), "rows")


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the stored dimensions and mart that repeat or have a NULL part."""
    parts = []
    for name, keys in STORED_KEYS.items():
        table = t.read_table(spark, tables_dir, name)
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        grouped = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(grouped.where((F.col("rows") > 1) | has_null).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys]).alias("key_text"),
            "rows", has_null.alias("has_null")))
    return reduce(DataFrame.unionByName, parts)
