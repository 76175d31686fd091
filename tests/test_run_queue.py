"""The queue of requested runs, and the date ranges that reach the feed scan. All rows are made up for the test."""

from datetime import date

from waypoint.jobs import ingest, loads
from waypoint.schemas import ENVELOPE, OPERATING_PERIODS, VEHICLE_EVENTS, VEHICLE_OP_STATS, VEHICLES
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import with_audit

FEED = f"source_file string, event string, on string, at string, data {ENVELOPE['data'].dataType.simpleString()}, organization_id string"
REQUESTS = "run_id long, requested_at int, pipeline_mode string, run_date string, reload_from string, reload_to string, drop_tables boolean"


def test_each_request_sees_the_tables_that_the_one_before_left(spark):
    folder = new_work_dir(spark, "queue")
    events = [("2024-05-07-9-0-0-events.json", event, "vehicle", f"2024-05-07T{hour}:00:00Z", ("v", (52.0, 13.0, None), None, None), "org-1")
              for hour, event in (("09", "register"), ("10", "update"), ("11", "deregister"))]
    spark.createDataFrame(events, FEED).write.parquet(f"{folder}/vehicle_feed.parquet")
    spark.createDataFrame([], FEED).write.parquet(f"{folder}/period_feed.parquet")
    for name, schema in (("dim_operating_periods", OPERATING_PERIODS), ("fact_vehicle_events", VEHICLE_EVENTS),
                         ("dim_vehicles", VEHICLES), ("mart_op_stats", VEHICLE_OP_STATS)):
        spark.createDataFrame([], with_audit(schema)).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([
        (5, 1, "incremental", "2024-05-08", None, None, False), (4, 2, "incremental", "2024-05-08", None, None, False),
        (3, 3, "reload", "2024-05-08", "2024-05-07", None, True), (2, 4, "full_refresh", "2024-05-08", None, None, None),
        (1, 5, "reload", "2024-05-08", "2024-05-01", "2024-05-02", True)], REQUESTS).write.parquet(f"{folder}/run_requests.parquet")
    day = date(2024, 5, 7)
    assert [tuple(r) for r in loads.process_run_requests(spark, folder).collect()] == [
        (5, 1, "done", day, day, 0, 3, 1, 0), (4, 2, "up_to_date", None, None, 0, 3, 1, 0), (3, 3, "invalid", None, None, 0, 3, 1, 0),
        (2, 4, "invalid", None, None, 0, 3, 1, 0), (1, 5, "no_input", date(2024, 5, 1), date(2024, 5, 2), 0, 0, 0, 0)]


def test_date_ranges_reach_the_scan(spark, sf001):
    for scan, bound in ((ingest.raw_day_scan, "GreaterThanOrEqual(at,2024-05-09)"),
                        (ingest.file_date_window_scan, "GreaterThanOrEqual(source_file,2024-05-08)")):
        assert bound in scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
