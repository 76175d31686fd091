"""Rows that are easy to lose: trailing text, unreadable times, empty windows, late stream files.

All events below are made up for the test.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from waypoint.jobs import queries
from waypoint.plans.runs import RunRequest, run_pipeline
from waypoint.schemas import ENVELOPE
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import FACT, Warehouse
from waypoint.sources.feeds import read_feed
from waypoint.streaming import jobs as streams

FEED = f"source_file string, event string, on string, at string, data {ENVELOPE['data'].dataType.simpleString()}, organization_id string"


def vehicle(event, at, lat=None, name="v1", file="2024-05-07-9-0-0-events.json"):
    return (file, event, "vehicle", at, (name, (lat, 13.0, at) if lat else None, None, None), "org-1")


def period(name, start, finish):
    return ("2024-05-06-1-0-0-events.json", "create", "operating_period", "2024-05-06T01:00:00Z", (name, None, start, finish), "org-1")


def feed(spark, rows, folder, name):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return read_feed(spark, f"{folder}/{name}.parquet")


@pytest.mark.parametrize("mode", ["reload", "incremental", "full_refresh"])
def test_every_mode_returns_unusable_rows(spark, mode):
    folder = new_work_dir(spark, "unusable")
    vehicles = feed(spark, [vehicle("register", "2024-05-07T09:00:00Z"), vehicle("update", "2024-05-07T09:10:00Z", 52.0),
                            vehicle("update", "soon", 52.1), vehicle("update", "2024-05-07T09:20:00Z", 52.1, name=None),
                            vehicle("deregister", "2024-05-07T10:00:00Z")], folder, "vehicle_feed")
    periods = feed(spark, [period("p1", "2024-05-07T08:00:00Z", "2024-05-07T11:00:00Z")], folder, "period_feed")
    result = run_pipeline(Warehouse(spark, f"{folder}/tables"), vehicles, periods, RunRequest(mode, "2024-05-08", "2024-05-07", "2024-05-07"))
    assert sorted(r.reason for r in result.rejected.collect()) == ["bad_time", "null_id"]


def test_window_without_input_is_no_error(spark):
    folder = new_work_dir(spark, "no-input")
    rows = feed(spark, [vehicle("register", "2024-05-07T09:00:00Z")], folder, "vehicle_feed")
    result = run_pipeline(Warehouse(spark, f"{folder}/tables"), rows, rows, RunRequest("reload", "2024-05-08", "2024-04-01", "2024-04-02"))
    assert result.mart_rows.count() == 0


def test_failed_fact_replacement_keeps_the_old_rows(spark, sf001):
    warehouse = Warehouse(spark, new_work_dir(spark, "failed"))
    stored = spark.read.parquet(f"{sf001}/fact_vehicle_events.parquet")
    warehouse.replace(FACT, stored)
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(FACT, stored.withColumn("rank", F.raise_error(F.lit("made to fail")).cast("int")))
    assert Warehouse(spark, warehouse.root).read(FACT).count() == stored.count()


def test_stream_counts_late_updates_beside_a_long_period(spark):
    folder = new_work_dir(spark, "late")
    feed(spark, [period("long", "2024-05-01T00:00:00Z", "2024-06-30T00:00:00Z"), period("a", "2024-05-07T08:00:00Z", "2024-05-07T12:00:00Z")], folder, "period_feed")
    spark.createDataFrame([], "operating_period_id string, organization_id string, created_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
                          "_last_updated_at timestamp_ntz").write.parquet(f"{folder}/dim_operating_periods.parquet")
    for at in ("2024-05-07T08:10:00Z", "2024-06-20T08:00:00Z", "2024-05-07T09:00:00Z", "2024-05-07T11:50:00Z"):
        feed(spark, [vehicle("update", at, 52.0)], folder, "vehicle_feed")
    found = {r.operating_period_id: (r.first_op_update_at, r.last_op_update_at) for r in streams.stream_vehicle_period_stats(spark, folder).collect()}
    assert found == {"a": (datetime(2024, 5, 7, 8, 10), datetime(2024, 5, 7, 11, 50)), "long": (datetime(2024, 6, 20, 8),) * 2}


def test_silent_vehicles_and_path_length(spark):
    folder = new_work_dir(spark, "reports")
    feed(spark, [period("p1", "2024-05-07T08:00:00Z", "2024-05-08T11:00:00Z")], folder, "period_feed")
    spark.createDataFrame([], "operating_period_id string, organization_id string, created_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
                          "_last_updated_at timestamp_ntz").write.parquet(f"{folder}/dim_operating_periods.parquet")
    feed(spark, [vehicle("register", "2024-05-07T09:00:00Z"), vehicle("update", "2024-05-07T09:10:00Z", 52.0), vehicle("update", "2024-05-07T09:20:00Z", 53.0),
                 vehicle("update", "2024-05-07T09:30:00Z"), vehicle("update", "2024-05-08T09:30:00Z", 52.0), vehicle("deregister", "2024-05-08T10:00:00Z"),
                 vehicle("register", "2024-05-18T00:00:00Z", name="quiet"), vehicle("register", "2024-05-19T00:00:00Z", name="just in time")], folder, "vehicle_feed")
    (path,) = queries.vehicle_period_path_length(spark, folder).collect()
    assert (path.vehicle_id, path.positions) == ("v1", 3) and path.path_km == pytest.approx(2 * 111.18957696)
    assert [(r.vehicle_id, r.silent_hours) for r in queries.silent_vehicles(spark, folder).collect()] == [("quiet", 48.0)]
