"""Physical plans, approximate answers against exact ones, and streams against batches."""

import os

from pyspark.sql import functions as F

from waypoint.jobs import events, ingest, loads, models, reports
from waypoint.streaming import jobs as streams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_displacement_plan_has_no_nested_loop_or_row_udf(spark, sf001):
    plan = _plan(models.vehicle_period_displacement(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_window_scan_pushes_the_date_filter(spark, sf001):
    plan = _plan(loads.fact_window_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2024-05-04)" in plan


def test_approx_distinct_within_five_percent(spark, odd_dir):
    approx = {r.event_date: (r.vehicles, r.rows)
              for r in reports.approx_distinct_vehicles_per_day(spark, odd_dir).collect()}
    rows = events.all_vehicle_rows(spark, odd_dir).withColumn("d", F.to_date("event_at"))
    exact = {r.d: (r.v, r.n) for r in rows.groupBy("d").agg(
        F.count_distinct("vehicle_id").alias("v"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for day, (v, n) in exact.items():
        assert approx[day][1] == n
        assert abs(approx[day][0] - v) <= 0.05 * v


def test_approx_quantiles_within_one_percent_of_rank(spark, odd_dir):
    approx = {r.operating_period_id: r for r in models.approx_distance_quantiles(spark, odd_dir).collect()}
    stats = models.vehicle_period_displacement(spark, odd_dir).where(F.col("distance_km").isNotNull())
    values = {}
    for r in stats.select("operating_period_id", "distance_km").collect():
        values.setdefault(r.operating_period_id, []).append(r.distance_km)
    assert set(approx) == set(values)
    for period, xs in values.items():
        xs.sort()
        n = len(xs)
        assert approx[period].pairs == n
        slack = max(1, int(0.01 * n))
        for q, got in ((0.5, approx[period].p50_km), (0.9, approx[period].p90_km)):
            lo_rank = sum(1 for x in xs if x < got)
            hi_rank = sum(1 for x in xs if x <= got)
            target = q * n
            assert lo_rank - slack <= target <= hi_rank + slack


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_tagging_equals_batch(spark, sf001):
    assert _multiset(streams.stream_period_tagging(spark, sf001)) == \
        _multiset(events.period_interval_join(spark, sf001))


def test_stream_landing_equals_batch_landing(spark, sf001):
    assert _multiset(streams.stream_land_raw_events(spark, sf001)) == \
        _multiset(ingest.land_raw_events(spark, sf001))


def test_stream_quality_counts_match_batch(spark, sf001):
    got = {r.event_date: r for r in streams.stream_quality_counts(spark, sf001).collect()}
    feed = spark.read.parquet(os.path.join(sf001, "vehicle_feed.parquet"))
    want = {r.event_date: r for r in streams.quality_counts(feed).collect()}
    assert got == want
