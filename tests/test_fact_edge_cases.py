"""Hand-made vehicles that each exercise one rule of the fact, dimension and mart builds.

All events below are made up for the test. Period p1 is 2024-03-01 10:00-11:00 and p2 runs
23:00 to 01:00 the next day.
"""

import pytest
from pyspark.sql import functions as F

from waypoint.plans.fact import build_vehicle_events
from waypoint.plans.mart import vehicle_period_stats
from waypoint.plans.periods import period_batch
from waypoint.plans.vehicles import vehicles_from_fact
from waypoint.schemas import ENVELOPE
from waypoint.sources.feeds import vehicle_rows

D1, D2 = "2024-03-01", "2024-03-02"
EVENTS = [
    # vehicle, kind, day, time, lat, lng
    ("A", "register", D1, "09:00:00.000", None, None),
    ("A", "update", D1, "09:30:00.000", 52.40, 13.30),
    ("A", "update", D1, "10:00:00.000", 52.50, 13.40),
    ("A", "update", D1, "10:30:00.000", 52.60, 13.50),
    ("A", "update", D1, "11:00:00.000", 52.52, 13.41),
    ("A", "update", D1, "11:00:00.001", 52.53, 13.42),
    ("A", "deregister", D1, "12:00:00.000", None, None),
    ("B", "update", D1, "10:10:00.000", 52.0, 13.0),
    ("B", "deregister", D1, "10:20:00.000", None, None),
    ("C", "register", D1, "10:00:00.000", None, None),
    ("C", "update", D1, "10:10:00.000", 52.0, 13.0),
    ("D", "register", D1, "10:00:00.000", None, None),
    ("D", "deregister", D1, "10:05:00.000", None, None),
    ("E", "register", D1, "10:00:00.000", None, None),
    ("E", "update", D1, "10:15:00.000", 52.0, 13.0),
    ("E", "deregister", D1, "10:30:00.000", None, None),
    ("F", "register", D1, "10:00:00.000", None, None),
    ("F", "update", D1, "10:10:00.000", 52.0, 13.0),
    ("F", "update", D1, "10:20:00.000", 52.1, 13.0),
    ("F", "update", D1, "10:20:00.000", 52.2, 13.0),
    ("F", "deregister", D1, "10:30:00.000", None, None),
    ("G", "register", D1, "22:50:00.000", None, None),
    ("G", "update", D1, "23:30:00.000", 52.0, 13.0),
    ("G", "update", D2, "00:30:00.000", 53.0, 13.0),
    ("G", "deregister", D2, "01:10:00.000", None, None),
    ("H", "register", D1, "10:00:00.000", None, None),
    ("H", "update", D1, "10:05:00.000", 52.0, 13.0),
    ("H", "deregister", D1, "10:10:00.000", None, None),
    ("H", "register", D1, "10:20:00.000", None, None),
    ("H", "update", D1, "10:25:00.000", 52.0, 14.0),
    ("H", "deregister", D1, "10:30:00.000", None, None),
    ("I", "register", D1, "10:00:00.000", None, None),
    ("I", "update", D1, "10:10:00.000", None, None),
    ("I", "update", D1, "10:20:00.000", 52.0, 13.0),
    ("I", "deregister", D1, "10:30:00.000", None, None),
]

EXPECTED_KM = {("A", "p1"): 2.324, ("E", "p1"): 0.0, ("F", "p1"): 22.238,
               ("G", "p2"): 111.190, ("H", "p1"): 68.455, ("I", "p1"): None}


def _feed(spark, rows):
    data = []
    for i, (vid, kind, day, clock, lat, lng) in enumerate(rows):
        at = f"{day}T{clock}Z"
        location = (lat, lng, at) if kind == "update" and lat is not None else None
        data.append(("2024-03-01-9-0-0-events.json", kind, "vehicle", at,
                     (vid, location, None, None), "org-0", "made-up", i))
    schema = ("source_file string, event string, on string, at string, data "
              + ENVELOPE["data"].dataType.simpleString()
              + ", organization_id string, _part_file string, _row_index long")
    return spark.createDataFrame(data, schema)


def _periods(spark):
    schema = ("source_file string, event string, on string, at string, data "
              + ENVELOPE["data"].dataType.simpleString()
              + ", organization_id string, _part_file string, _row_index long")
    rows = [("f.json", "create", "operating_period", "2024-03-01T08:00:00.000Z",
             ("p1", None, "2024-03-01T10:00:00.000Z", "2024-03-01T11:00:00.000Z"), "org-9", "p", 0),
            ("f.json", "create", "operating_period", "2024-03-01T08:00:00.000Z",
             ("p2", None, "2024-03-01T23:00:00.000Z", "2024-03-02T01:00:00.000Z"), "org-9", "p", 1)]
    return period_batch(spark.createDataFrame(rows, schema))


def test_fact_vehicles_and_mart(spark):
    rows = vehicle_rows(_feed(spark, EVENTS))
    assert rows.count() == 35
    build = build_vehicle_events(rows, _periods(spark))
    fact = build.fact.cache()
    assert fact.count() == 31
    assert fact.where(F.col("operating_period_id").isNull()).count() == 6
    rejected = {r.vehicle_id: r.reason for r in build.rejected.select("vehicle_id", "reason").distinct().collect()}
    assert rejected == {"B": "bad_start", "C": "bad_end"}

    mart = {(r.vehicle_id, r.operating_period_id): r.distance_km
            for r in vehicle_period_stats(fact).collect()}
    assert set(mart) == set(EXPECTED_KM)
    for key, km in EXPECTED_KM.items():
        if km is None:
            assert mart[key] is None
        else:
            assert mart[key] == pytest.approx(km, abs=5e-4)

    vehicles = {r.vehicle_id: r for r in vehicles_from_fact(fact).collect()}
    assert set(vehicles) == {"A", "E", "F", "G", "H", "I"}
    h = vehicles["H"]
    assert str(h.registered_at) == "2024-03-01 10:00:00"
    assert str(h.deregistered_at) == "2024-03-01 10:30:00"

    ranks = {(r.vehicle_id, r.rank) for r in fact.where(F.col("vehicle_id") == "A").collect()}
    assert ranks == {("A", i) for i in range(1, 8)}
    f_last = fact.where((F.col("vehicle_id") == "F") & F.col("is_last_update")).collect()
    assert [r.latitude for r in f_last] == [52.2]
    fact.unpersist()
