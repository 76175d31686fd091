"""The fact and the mart after operating periods changed, with expected rows written by hand. All rows are made up."""

from datetime import datetime

from waypoint.plans.restating import restate_periods
from waypoint.schemas import OPERATING_PERIODS, VEHICLE_EVENTS, VEHICLE_OP_STATS
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import FACT, MART, PERIODS, Warehouse, audit

BEFORE, NOW = datetime(2024, 5, 1), datetime(2024, 5, 20)


def at(day, hour, minute=0):
    return datetime(2024, 5, day, hour, minute)


def event(vehicle, kind, when, rank, period=None, first=False, last=False):
    return (kind, when, "org", vehicle, 50.0 + rank, 13.0, rank, period, False, False, first, last, when.date())


def stats(vehicle, period, first, last):
    return (vehicle, period, first, 50.0, 13.0, last, 50.0, 13.0, 0.0)


def warehouse(spark, periods, fact, mart):
    wh = Warehouse(spark, new_work_dir(spark, "restating"))
    for table, rows, schema in ((PERIODS, periods, OPERATING_PERIODS), (FACT, fact, VEHICLE_EVENTS), (MART, mart, VEHICLE_OP_STATS)):
        wh.replace(table, audit(spark.createDataFrame(rows, schema), BEFORE))
    return wh


def changes(report):
    return {(r["vehicle_id"], r["operating_period_id"]): (r["change"], r["first_op_update_at"], r["last_op_update_at"])
            for r in report.collect()}


def test_moved_period_corrects_tags_flags_and_mart(spark):
    early, late = ("early", "org", BEFORE, at(7, 8), at(7, 9)), ("late", "org", BEFORE, at(8, 8), at(8, 9))
    fact = [event("v", "register", at(7, 7), 1), event("v", "update", at(7, 8, 30), 2, "early", True, True),
            event("v", "update", at(7, 10), 3), event("v", "update", at(7, 10), 3), event("v", "deregister", at(7, 10, 30), 4),
            event("w", "update", at(7, 8, 30), 1, "early", True, True),
            event("w", "update", at(8, 8, 30), 2, "late", True, True)]
    mart = [stats("v", "early", at(7, 8, 30), at(7, 8, 30)), stats("w", "early", at(7, 8, 30), at(7, 8, 30)),
            stats("w", "late", at(8, 8, 30), at(8, 8, 30)), stats("gone", "early", at(7, 8), None)]
    wh = warehouse(spark, [early, late], fact, mart)
    untouched = wh.stored(FACT).folders["2024-05-08"]
    moved = spark.createDataFrame([("early", "org", BEFORE, at(7, 9, 30), at(7, 11)), late], OPERATING_PERIODS)

    expected = {("v", "early"): ("moved", at(7, 10), at(7, 10)), ("w", "early"): ("removed", None, None),
                ("w", "late"): ("same", at(8, 8, 30), at(8, 8, 30)), ("gone", "early"): ("kept", at(7, 8), None)}
    assert changes(restate_periods(wh, moved, NOW)) == expected

    day = wh.read(FACT).where("event_date = '2024-05-07'").collect()
    assert len(day) == 6 and wh.stored(FACT).folders["2024-05-08"] == untouched
    assert {(r["vehicle_id"], r["event_at"], r["operating_period_id"]) for r in day} == {
        ("v", at(7, 7), None), ("v", at(7, 8, 30), None), ("v", at(7, 10), "early"), ("v", at(7, 10, 30), "early"), ("w", at(7, 8, 30), None)}
    # Of two equal updates, one is the first and one the last.
    assert [sum(r[flag] for r in day) for flag in ("is_first_op_update", "is_last_op_update")] == [1, 1]
    assert {r["event_at"]: r["_last_updated_at"] for r in day if r["vehicle_id"] == "v"}[at(7, 7)] == BEFORE
    assert {(r["vehicle_id"], r["operating_period_id"]) for r in wh.read(MART).collect()} == {("v", "early"), ("w", "late"), ("gone", "early")}
    assert {r[0]: r[-1] for r in wh.read(PERIODS).collect()} == {"early": NOW, "late": BEFORE}

    versions = len(wh.commits())
    again = changes(restate_periods(wh, moved, NOW))
    assert {key: change[0] for key, change in again.items()} == {("v", "early"): "same", ("w", "late"): "same", ("gone", "early"): "kept"}
    assert len(wh.commits()) == versions


def test_empty_tables(spark):
    wh = warehouse(spark, [], [], [])
    assert changes(restate_periods(wh, spark.createDataFrame([], OPERATING_PERIODS), NOW)) == {}
    period = spark.createDataFrame([("p", None, None, at(7, 8), at(7, 9))], OPERATING_PERIODS)
    assert changes(restate_periods(wh, period, NOW)) == {} and wh.read(PERIODS).count() == 1
    assert wh.high_water_mark() is None
