"""Ranks and flags from day totals equal plain window functions over whole vehicles."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from waypoint.plans.fact import number_vehicle_events
from waypoint.sources.feeds import EVENT_ORDER, read_feed, vehicle_rows


def by_plain_windows(rows):
    vehicle = Window.partitionBy("vehicle_id").orderBy(*EVENT_ORDER)
    whole = vehicle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.row_number().over(vehicle)
    update = F.when(F.col("event") == "update", F.col("rank"))
    return (rows.withColumn("rank", rank)
            .withColumn("first_event", F.first("event").over(whole))
            .withColumn("last_event", F.last("event").over(whole))
            .withColumn("is_first_update", F.coalesce(update == F.min(update).over(whole), F.lit(False)))
            .withColumn("is_last_update", F.coalesce(update == F.max(update).over(whole), F.lit(False))))


def test_matches_plain_windows(spark, odd_dir):
    rows = vehicle_rows(read_feed(spark, os.path.join(odd_dir, "vehicle_feed.parquet")))
    got, want = number_vehicle_events(rows, None), by_plain_windows(rows)
    assert got.columns == want.columns
    assert got.count() == rows.count()
    assert got.exceptAll(want).count() == 0


def test_busy_vehicle_is_split_by_day(spark):
    # Made-up events: one vehicle has a third of all rows, spread over ten days.
    vehicle = F.when(F.col("id") % 3 == 0, "busy").otherwise(F.concat(F.lit("v"), (F.col("id") % 100).cast("string")))
    rows = spark.range(30_000).select(
        vehicle.alias("vehicle_id"), F.lit("update").alias("event"),
        F.timestamp_seconds(F.col("id") * 29 % 864_000).cast("timestamp_ntz").alias("event_at"),
        F.lit("f.json").alias("source_file"), F.lit("t").alias("_part_file"), F.col("id").alias("_row_index"))
    got = number_vehicle_events(rows, None)
    assert got.exceptAll(by_plain_windows(rows)).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
