"""Reports on movements, with expected rows written by hand. All events are made up for the test."""

from datetime import datetime

import pytest

from waypoint.jobs import movements
from waypoint.schemas import ENVELOPE
from waypoint.session import new_work_dir

FEED = f"source_file string, event string, on string, at string, data {ENVELOPE['data'].dataType.simpleString()}, organization_id string"
STORED_PERIODS = ("operating_period_id string, organization_id string, created_at timestamp_ntz, started_at timestamp_ntz, "
                  "ended_at timestamp_ntz, _last_updated_at timestamp_ntz")
DEGREE_KM = 111.18957696


def vehicle(name, event, at, lat=None):
    return ("2024-05-07-9-0-0-events.json", event, "vehicle", at, (name, (lat, 13.0, at), None, None), "org-1")


def period(name, start, finish, organisation="org-1"):
    return ("2024-05-06-1-0-0-events.json", "create", "operating_period", "2024-05-06T01:00:00Z", (name, None, start, finish), organisation)


def tables(spark, vehicles, periods=()):
    folder = new_work_dir(spark, "movements")
    spark.createDataFrame(vehicles, FEED).coalesce(1).write.parquet(f"{folder}/vehicle_feed.parquet")
    spark.createDataFrame(list(periods), FEED).coalesce(1).write.parquet(f"{folder}/period_feed.parquet")
    spark.createDataFrame([], STORED_PERIODS).write.parquet(f"{folder}/dim_operating_periods.parquet")
    return folder


def trip(name, *updates):
    """A whole history with updates at the given times."""
    return [vehicle(name, "register", "2024-05-07T00:00:00Z"), *[vehicle(name, "update", at, 52.0) for at in updates],
            vehicle(name, "deregister", "2024-05-12T00:00:00Z")]


def test_jumps_within_a_day_over_midnight_and_at_one_time(spark):
    folder = tables(spark, [
        vehicle("v", "update", "2024-05-07T10:00:00Z", 50.0), vehicle("v", "update", "2024-05-07T10:30:00Z", 51.0),
        vehicle("v", "update", "2024-05-07T10:45:00Z"), vehicle("v", "update", "2024-05-07T23:45:00Z", 51.0),
        vehicle("v", "update", "2024-05-08T00:15:00Z", 52.0), vehicle("v", "update", "2024-05-08T00:15:00Z", 52.0),
        vehicle("v", "update", "2024-05-08T10:15:00Z", 53.0), vehicle("v", "update", "2024-05-08T10:15:00Z", 53.5)])
    found = sorted(map(tuple, movements.implausible_jumps(spark, folder).collect()))
    fast = pytest.approx(2 * DEGREE_KM)
    assert found == [("v", datetime(2024, 5, 7, 10), datetime(2024, 5, 7, 10, 30), pytest.approx(DEGREE_KM), fast),
                     ("v", datetime(2024, 5, 7, 23, 45), datetime(2024, 5, 8, 0, 15), pytest.approx(DEGREE_KM), fast),
                     ("v", datetime(2024, 5, 8, 10, 15), datetime(2024, 5, 8, 10, 15), pytest.approx(DEGREE_KM / 2), None)]


def test_utilisation_counts_shared_time_once(spark):
    day = "2024-05-08T"
    folder = tables(
        spark, trip("a", f"{day}08:10:00Z", f"{day}10:30:00Z") + trip("b", f"{day}10:00:00Z", f"{day}11:00:00Z", f"{day}12:00:00Z", f"{day}12:00:00.5Z")
        + trip("c", f"{day}11:30:00Z", f"{day}11:36:00Z"),
        [period("long", f"{day}08:00:00Z", f"{day}12:00:00Z"), period("part", f"{day}10:15:00Z", f"{day}10:45:00Z"),
         period("moment", f"{day}11:00:00Z", f"{day}11:00:00Z"), period("open", f"{day}08:00:00Z", None),
         period("idle", f"{day}13:00:00Z", f"{day}14:00:00Z")])
    found = {r[0]: tuple(r)[1:] for r in movements.period_utilisation(spark, folder).collect()}
    assert found == {"long": (3, 13800.0, pytest.approx(13800 / 14400)), "part": (1, 0.0, 0.0), "moment": (1, 0.0, None),
                     "open": (0, 0.0, None), "idle": (0, 0.0, 0.0)}


def test_handover_needs_neighbouring_periods_of_one_organisation(spark):
    day = "2024-05-08T"
    folder = tables(
        spark, trip("a", f"{day}08:10:00Z", f"{day}08:50:00Z", f"{day}10:05:00.5Z") + trip("b", f"{day}08:10:00Z", f"{day}12:10:00Z"),
        [period("p1", f"{day}08:00:00Z", f"{day}09:00:00Z"), period("p2", f"{day}10:00:00Z", f"{day}11:00:00Z"),
         period("p3", f"{day}12:00:00Z", f"{day}13:00:00Z"), period("other", f"{day}09:30:00Z", f"{day}09:40:00Z", "org-2")])
    assert [tuple(r) for r in movements.period_handover(spark, folder).collect()] == [
        ("a", "p1", "p2", "org-1", datetime(2024, 5, 8, 8, 50), datetime(2024, 5, 8, 10, 5, 0, 500000), 4500.5)]
