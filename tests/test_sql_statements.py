"""Jobs against plain DuckDB statements of the same rules, on tables with nulls and repeated rows."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from waypoint.jobs import checks, events, ingest, loads, models, reports
from waypoint.jobs import statements as ref
from waypoint.streaming import jobs as streams

TABLES = ["vehicle_feed", "period_feed", "dim_operating_periods", "fact_vehicle_events",
          "dim_vehicles", "mart_op_stats", "feed_lines", "run_requests"]

CASES = {
    "vehicle_period_displacement": (models.vehicle_period_displacement, ref.VEHICLE_PERIOD_DISPLACEMENT_SQL),
    "event_sequence": (events.event_sequence, ref.EVENT_SEQUENCE_SQL),
    "lifecycle_violations": (events.lifecycle_violations, ref.LIFECYCLE_VIOLATIONS_SQL),
    "lifecycle_filter": (events.lifecycle_filter, ref.LIFECYCLE_FILTER_SQL),
    "rejected_vehicle_events": (events.rejected_vehicle_events, ref.REJECTED_VEHICLE_EVENTS_SQL),
    "last_event_per_vehicle": (events.last_event_per_vehicle, ref.LAST_EVENT_PER_VEHICLE_SQL),
    "update_flags": (events.update_flags, ref.UPDATE_FLAGS_SQL),
    "period_interval_join": (events.period_interval_join, ref.PERIOD_INTERVAL_JOIN_SQL),
    "period_update_flags": (events.period_update_flags, ref.PERIOD_UPDATE_FLAGS_SQL),
    "vehicles_from_batch": (models.vehicles_from_batch, ref.VEHICLES_FROM_BATCH_SQL),
    "vehicles_per_period": (models.vehicles_per_period, ref.VEHICLES_PER_PERIOD_SQL),
    "period_coverage_per_day": (models.period_coverage_per_day, ref.PERIOD_COVERAGE_PER_DAY_SQL),
    "cross_organisation_tags": (models.cross_organisation_tags, ref.CROSS_ORGANISATION_TAGS_SQL),
    "vehicles_changed_by_upsert": (models.vehicles_changed_by_upsert, ref.VEHICLES_CHANGED_BY_UPSERT_SQL),
    "great_circle_distance": (models.great_circle_distance, ref.GREAT_CIRCLE_DISTANCE_SQL),
    "distance_unit_codes": (models.distance_unit_codes, ref.DISTANCE_UNIT_CODES_SQL),
    "recompute_mart_distances": (models.recompute_mart_distances, ref.RECOMPUTE_MART_DISTANCES_SQL),
    "timestamp_agreement_check": (checks.timestamp_agreement_check, ref.TIMESTAMP_AGREEMENT_CHECK_SQL),
    "period_event_domain_check": (checks.period_event_domain_check, ref.PERIOD_EVENT_DOMAIN_CHECK_SQL),
    "vehicle_rows_with_period_bounds": (checks.vehicle_rows_with_period_bounds,
                                        ref.VEHICLE_ROWS_WITH_PERIOD_BOUNDS_SQL),
    "quality_summary": (checks.quality_summary, ref.QUALITY_SUMMARY_SQL),
    "route_by_entity_type": (checks.route_by_entity_type, ref.ROUTE_BY_ENTITY_TYPE_SQL),
    "reject_unusable_vehicle_rows": (checks.reject_unusable_vehicle_rows,
                                     ref.REJECT_UNUSABLE_VEHICLE_ROWS_SQL),
    "key_violations": (checks.key_violations, ref.KEY_VIOLATIONS_SQL),
    "text_width_violations": (checks.text_width_violations, ref.TEXT_WIDTH_VIOLATIONS_SQL),
    "json_file_filter": (ingest.json_file_filter, ref.JSON_FILE_FILTER_SQL),
    "file_date_window_scan": (ingest.file_date_window_scan, ref.FILE_DATE_WINDOW_SCAN_SQL),
    "raw_day_scan": (ingest.raw_day_scan, ref.RAW_DAY_SCAN_SQL),
    "late_arrival_report": (reports.late_arrival_report, ref.LATE_ARRIVAL_REPORT_SQL),
    "parse_event_times": (events.parse_event_times, ref.PARSE_EVENT_TIMES_SQL),
    "clean_events": (events.clean_events, ref.CLEAN_EVENTS_SQL),
    "high_water_mark": (loads.high_water_mark, ref.HIGH_WATER_MARK_SQL),
    "fact_window_scan": (loads.fact_window_scan, ref.FACT_WINDOW_SCAN_SQL),
    "build_operating_periods": (loads.build_operating_periods, ref.BUILD_OPERATING_PERIODS_SQL),
    "build_vehicle_period_stats": (loads.build_vehicle_period_stats, ref.BUILD_VEHICLE_PERIOD_STATS_SQL),
    "keyed_upsert_vehicles": (loads.keyed_upsert_vehicles, ref.KEYED_UPSERT_VEHICLES_SQL),
    "mart_upsert": (loads.mart_upsert, ref.MART_UPSERT_SQL),
    "build_vehicle_events_fact": (loads.build_vehicle_events_fact, ref.BUILD_VEHICLE_EVENTS_FACT_SQL),
    "partition_replace_fact": (loads.partition_replace_fact, ref.PARTITION_REPLACE_FACT_SQL),
    "run_full_refresh": (loads.run_full_refresh, ref.RUN_FULL_REFRESH_SQL),
    "build_vehicles_dimension": (loads.build_vehicles_dimension, ref.BUILD_VEHICLES_DIMENSION_SQL),
    "resolve_run_windows": (loads.resolve_run_windows, ref.RESOLVE_RUN_WINDOWS_SQL),
    "overlapping_periods": (models.overlapping_periods, ref.OVERLAPPING_PERIODS_SQL),
    "raw_range_coverage": (ingest.raw_range_coverage, ref.RAW_RANGE_COVERAGE_SQL),
    "repeated_event_report": (reports.repeated_event_report, ref.REPEATED_EVENT_REPORT_SQL),
    "parquet_run_snapshot": (loads.parquet_run_snapshot, ref.PARQUET_RUN_SNAPSHOT_SQL),
    "run_reload": (loads.run_reload, ref.RUN_RELOAD_SQL),
    "run_incremental": (loads.run_incremental, ref.RUN_INCREMENTAL_SQL),
    "parse_event_lines": (ingest.parse_event_lines, ref.PARSE_EVENT_LINES_SQL),
    "quarantine_bad_lines": (ingest.quarantine_bad_lines, ref.QUARANTINE_BAD_LINES_SQL),
    "land_raw_events": (ingest.land_raw_events, ref.LAND_RAW_EVENTS_SQL),
    "stream_quality_counts": (streams.stream_quality_counts, ref.STREAM_QUALITY_COUNTS_SQL),
    "vehicle_day_activity": (reports.vehicle_day_activity, ref.VEHICLE_DAY_ACTIVITY_SQL),
}


def duck(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Row):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows):
    return Counter(normal(tuple(r)) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, odd_dir, name):
    folder = odd_dir
    job, sql = CASES[name]
    got = job(spark, folder)
    cols, want = duck(folder, sql)
    assert got.columns == cols
    got_rows, want_rows = multiset(got.collect()), multiset(want)
    missing, extra = want_rows - got_rows, got_rows - want_rows
    assert (list(missing)[:3], list(extra)[:3]) == ([], [])
