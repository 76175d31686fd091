"""Reports over time, with expected rows written by hand. All events are made up for the test."""

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from waypoint.jobs import histories
from waypoint.plans.fact import in_slices, number_vehicle_events
from waypoint.plans.history import snapshot_history
from waypoint.schemas import ENVELOPE, VEHICLES
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import VEHICLE_DIM, Warehouse
from waypoint.sources.feeds import EVENT_ORDER

FEED = f"source_file string, event string, on string, at string, data {ENVELOPE['data'].dataType.simpleString()}, organization_id string"


def vehicle(name, event, at, file="2024-05-07-9-0-0-events.json", lat=None):
    return (file, event, "vehicle", at, (name, (lat, 13.0, at), None, None), "org-1")


def tables(spark, vehicles):
    folder = new_work_dir(spark, "histories")
    spark.createDataFrame(vehicles, FEED).coalesce(1).write.parquet(f"{folder}/vehicle_feed.parquet")
    spark.createDataFrame([], FEED).write.parquet(f"{folder}/period_feed.parquet")
    spark.createDataFrame([], "operating_period_id string, organization_id string, created_at timestamp_ntz, started_at timestamp_ntz, "
                          "ended_at timestamp_ntz, _last_updated_at timestamp_ntz").write.parquet(f"{folder}/dim_operating_periods.parquet")
    return folder


def test_registration_faults(spark):
    nan = float("nan")
    folder = tables(spark, [
        vehicle("v", "update", "2024-05-07T08:00:00Z"), vehicle("v", "register", "2024-05-07T09:00:00Z"),
        vehicle("v", "register", "2024-05-07T09:00:00Z", "2024-05-08-1-0-0-events.json"),  # delivered again
        vehicle("v", "ping", "2024-05-07T09:30:00Z"), vehicle("v", "register", "2024-05-09T10:00:00Z"),
        vehicle("v", "deregister", "2024-05-10T10:00:00Z"), vehicle("v", "update", "2024-05-12T10:00:00Z", lat=nan),
        vehicle("v", "update", "2024-05-12T10:00:00Z", lat=nan), vehicle("v", "deregister", "2024-05-12T11:00:00Z"),
        vehicle("v", "register", "2024-05-13T11:00:00Z"), vehicle("w", "deregister", "2024-05-07T08:00:00Z")])
    found = {(r.vehicle_id, r.event, r.event_at.day, r.fault, r.since and r.since.day) for r in histories.lifecycle_faults(spark, folder).collect()}
    assert found == {("v", "update", 7, "not_registered", None), ("v", "register", 9, "registered_twice", 7), ("v", "update", 12, "after_deregister", 10),
                     ("v", "deregister", 12, "after_deregister", 10), ("w", "deregister", 7, "not_registered", None)}
    assert histories.lifecycle_faults(spark, folder).count() == 5


def test_active_vehicles_of_a_week_and_a_month(spark):
    folder = tables(spark, [vehicle(name, "update", f"2024-05-{day:02d}T08:00:00Z") for name, days in
                            {"a": (1, 2, 30), "b": (2,), "c": (8,), "d": (28,)}.items() for day in days])
    found = {r.event_date.day: tuple(r)[1:] for r in histories.rolling_active_vehicles(spark, folder).collect()}
    assert found == {1: (1, 1, 1), 2: (2, 2, 2), 8: (3, 3, 3), 28: (1, 4, 4), 30: (2, 3, 3)}


def test_late_files_reload_the_days_they_touch(spark):
    late = "2024-05-09-1-0-0-events.json"
    folder = tables(spark, [
        vehicle("v", "register", "2024-05-07T08:00:00Z"), vehicle("v", "deregister", "2024-05-07T09:00:00Z"),
        vehicle("w", "register", "2024-05-07T08:00:00Z"), vehicle("w", "update", "2024-05-08T08:00:00Z", late),
        vehicle("w", "deregister", "2024-05-07T10:00:00Z", late), vehicle("v", "update", "2024-05-07T11:00:00Z", "2024-05-10-1-0-0-events.json"),
        vehicle("x", "update", "2024-05-07T11:00:00Z", "undated.json")])
    found = sorted(map(tuple, histories.reload_touched_days(spark, folder).collect()))
    day = date(2024, 5, 7)
    assert found == [(day, day, 3, 3, 2), (date(2024, 5, 9), day, 1, 4, 4), (date(2024, 5, 9), date(2024, 5, 8), 1, 1, 0), (date(2024, 5, 10), day, 1, 5, 2)]


def test_history_joins_equal_neighbours_and_notes_gaps(spark):
    wh = Warehouse(spark, new_work_dir(spark, "history"))
    schema = VEHICLES.simpleString()[7:-1] + ",_last_updated_at:timestamp_ntz"

    def rows(*named, at=0):
        return spark.createDataFrame([(name, org, *[None] * 8, datetime(2024, 1, 1, at)) for name, org in named], schema)
    outside = f"{wh.root}-stored"
    rows(("a", "x"), ("b", None), ("c", "x")).write.parquet(outside)
    wh.adopt(VEHICLE_DIM, outside)
    wh.mark_date(VEHICLE_DIM, "2024-05-01")
    wh.upsert(VEHICLE_DIM, rows(("a", "x"), ("b", "y"), at=1))
    wh.mark_date(VEHICLE_DIM, "2024-05-02")
    wh.mark_date(VEHICLE_DIM, "2024-05-04")
    wh.replace(VEHICLE_DIM, rows(("a", "x"), ("b", "y")))
    wh.mark_date(VEHICLE_DIM, "2024-05-05")
    wh.upsert(VEHICLE_DIM, rows(("b", None), ("c", "x")))
    wh.mark_date(VEHICLE_DIM, "2024-05-06")
    found = {(r.vehicle_id, r.organization_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in snapshot_history(wh, VEHICLE_DIM).collect()}
    assert found == {("a", "x", 1, None), ("b", None, 1, 1), ("b", "y", 2, 5), ("b", None, 6, None), ("c", "x", 1, 4), ("c", "x", 6, None)}


@pytest.mark.parametrize("most", [100, 1_000_000])
def test_a_day_too_full_for_one_task_is_cut_into_ranges(spark, most):
    # A busy vehicle with 3000 events in one day, many at the same time, beside two quiet ones.
    rows = spark.range(3600).select(
        F.when(F.col("id") < 3000, "busy").otherwise(F.concat(F.lit("quiet"), F.col("id") % 2)).alias("vehicle_id"),
        F.when(F.col("id") % 3 == 0, "register").otherwise("update").alias("event"),
        F.expr("timestamp_ntz '2024-05-07 00:00:00' + make_dt_interval(if(id < 3000, 0, id % 40), 0, 0, (id * 7) % 50)").alias("event_at"),
        F.lit("f").alias("source_file"), F.lit("p").alias("_part_file"), F.col("id").alias("_row_index"))
    plain = rows.withColumn("want", F.row_number().over(Window.partitionBy("vehicle_id").orderBy(*EVENT_ORDER))).select("_row_index", "want")
    numbered = number_vehicle_events(rows, None, most_in_slice=most)
    assert numbered.join(plain, "_row_index").where("rank = want").count() == 3600
    assert numbered.where("is_first_update").count() == numbered.where("is_last_update").count() == 3
    largest = in_slices(rows, most).groupBy("vehicle_id", "_slice").count().agg(F.max("count")).first()[0]
    assert largest == 3000 if most > 3000 else largest < 3 * most
