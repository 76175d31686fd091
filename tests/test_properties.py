"""Whole-table properties of the fact build on the odd tables (nulls, repeats, repeated keys)."""

from pyspark.sql import functions as F

from waypoint.jobs import events
from waypoint.plans.fact import build_vehicle_events
from waypoint.sources import tables as t
from waypoint.sources.feeds import unusable_vehicle_rows, vehicle_rows


def test_rows_are_kept_or_rejected_and_flags_are_unique(spark, odd_dir):
    feed = t.read_feed_table(spark, odd_dir, t.VEHICLE_FEED)
    rows = vehicle_rows(feed)
    build = build_vehicle_events(rows, events.all_periods(spark, odd_dir))
    fact = build.fact.cache()
    n_rows, n_fact, n_rejected = rows.count(), fact.count(), build.rejected.count()
    assert n_fact + n_rejected == n_rows
    vehicle_feed_rows = feed.where(F.col("on") == "vehicle").count()
    assert n_rows + unusable_vehicle_rows(feed).count() == vehicle_feed_rows

    per_vehicle = fact.groupBy("vehicle_id").agg(
        F.count_if("is_first_update").alias("firsts"), F.count_if("is_last_update").alias("lasts"),
        F.count_if(F.col("event") == "update").alias("updates"),
        F.count_if(F.col("rank") == 1).alias("rank_ones"), F.max("rank").alias("top"),
        F.count(F.lit(1)).alias("n"))
    bad = per_vehicle.where(
        (F.col("updates") > 0) & ((F.col("firsts") != 1) | (F.col("lasts") != 1))
        | (F.col("updates") == 0) & ((F.col("firsts") != 0) | (F.col("lasts") != 0))
        | (F.col("rank_ones") != 1) | (F.col("top") != F.col("n")))
    assert bad.count() == 0

    per_pair = fact.where(F.col("operating_period_id").isNotNull()).groupBy(
        "vehicle_id", "operating_period_id").agg(
        F.count_if("is_first_op_update").alias("firsts"),
        F.count_if("is_last_op_update").alias("lasts"),
        F.count_if(F.col("event") == "update").alias("updates"))
    assert per_pair.where((F.col("updates") > 0) & ((F.col("firsts") != 1) | (F.col("lasts") != 1))).count() == 0
    assert fact.where(F.col("operating_period_id").isNull()
                      & (F.col("is_first_op_update") | F.col("is_last_op_update"))).count() == 0
    fact.unpersist()


def test_tagging_keeps_every_row(spark, odd_dir):
    tagged = events.period_interval_join(spark, odd_dir)
    assert tagged.count() == events.all_vehicle_rows(spark, odd_dir).count()
