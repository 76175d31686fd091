"""Round trips of the writers and the run modes, each in a fresh warehouse folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from waypoint.jobs.loads import loaded_event_lines, recovered_warehouse, seeded_warehouse
from waypoint.operators.merge import classify_changes, upsert
from waypoint.plans.runs import InvalidRun, RunRequest, Window, resolve_window, run_pipeline
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import FACT, MART, PERIODS, VEHICLE_DIM, Warehouse
from waypoint.sources import tables as t

RUN_TS = dt.datetime(2024, 5, 20, 3, 0)


def test_upsert_keeps_replaces_and_adds(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    merged = sorted(tuple(r) for r in upsert(stored, batch, ["k"]).collect())
    assert merged == [(1, "a"), (2, "B"), (3, "C")]
    again = sorted(tuple(r) for r in upsert(upsert(stored, batch, ["k"]), batch, ["k"]).collect())
    assert again == merged
    changes = {r.k: r.change for r in classify_changes(
        stored, spark.createDataFrame([(1, "a"), (2, "x"), (4, None)], "k int, v string"),
        ["k"]).collect()}
    assert changes == {1: "same", 2: "changed", 4: "new"}


def test_versioned_replace_and_snapshot(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-sinks"))
    wh.setup()
    assert wh.read(VEHICLE_DIM).count() == 0
    dim = t.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), t.VEHICLES)
    wh.replace(VEHICLE_DIM, dim)
    assert wh.read(VEHICLE_DIM).count() == dim.count()
    reopened = Warehouse(spark, wh.root)
    assert reopened.read(VEHICLE_DIM).count() == dim.count()
    wh.snapshot(VEHICLE_DIM, dim.limit(3), "2024-05-19")
    wh.snapshot(VEHICLE_DIM, dim, "2024-05-20")
    wh.snapshot(VEHICLE_DIM, dim, "2024-05-20")
    assert wh.read_snapshot(VEHICLE_DIM, "2024-05-20").count() == dim.count()
    assert wh.read_snapshot(VEHICLE_DIM, "2024-05-19").count() == 3


def test_snapshot_without_rows_replaces_the_earlier_one(spark, sf001):
    wh = Warehouse(spark, new_work_dir(spark, "test-empty-snapshot"))
    fact = t.read_table(spark, sf001, t.FACT)
    for rows in (fact, fact.limit(0)):
        wh.snapshot(FACT, rows, "2024-05-20")
        folder = wh.write(FACT, rows)
        wh.snapshot_fact(folder, "2024-05-21")
    assert wh.read_snapshot(FACT, "2024-05-20").count() == wh.read_snapshot(FACT, "2024-05-21").count() == 0
    assert wh.read_snapshot(FACT, "2024-05-22").count() == 0


def test_upsert_leaves_the_files_of_untouched_parts(spark, sf01):
    wh = Warehouse(spark, new_work_dir(spark, "test-upsert"))
    stored = t.read_table(spark, sf01, t.VEHICLES)
    wh.adopt(VEHICLE_DIM, t.table_path(sf01, t.VEHICLES))
    batch = stored.orderBy("vehicle_id").limit(5).withColumn("organization_id", F.lit("org-new"))
    for expected in (batch, batch.where("false")):
        wh.upsert(VEHICLE_DIM, expected)
        assert wh.read(VEHICLE_DIM).count() == stored.count()
        assert wh.read(VEHICLE_DIM).where("organization_id = 'org-new'").count() == 5
    wh.replace(VEHICLE_DIM, stored)
    before = set(wh.read(VEHICLE_DIM).inputFiles())
    wh.upsert(VEHICLE_DIM, batch.limit(1))
    after = set(wh.read(VEHICLE_DIM).inputFiles())
    assert len(before - after) == 1 and len(after - before) == 1
    assert Warehouse(spark, wh.root).read(VEHICLE_DIM).where("organization_id = 'org-new'").count() == 1


def test_partition_replace_touches_only_batch_dates(spark, sf001):
    wh = Warehouse(spark, new_work_dir(spark, "test-fact"))
    stored = t.read_table(spark, sf001, t.FACT)
    wh.adopt(FACT, t.table_path(sf001, t.FACT))
    before = {r.event_date: r["count"] for r in stored.groupBy("event_date").count().collect()}
    days = sorted(before)
    batch = stored.where(F.col("event_date") == days[0]).limit(2)
    wh.replace_fact_dates(batch, [days[0], days[1]])
    after = {r.event_date: r["count"] for r in wh.read(FACT).groupBy("event_date").count().collect()}
    assert after[days[0]] == 2
    assert days[1] not in after
    for d in days[2:]:
        assert after[d] == before[d]
    wh.replace_fact_dates(batch.limit(0), [])
    assert wh.read(FACT).count() == sum(after.values())


@pytest.mark.parametrize("request_, mark, expected", [
    (RunRequest("incremental", "2024-01-10"), None, Window(dt.date(2024, 1, 9), dt.date(2024, 1, 9))),
    (RunRequest("incremental", "2024-01-13"), dt.date(2024, 1, 9),
     Window(dt.date(2024, 1, 10), dt.date(2024, 1, 12))),
    (RunRequest("reload", "2024-05-21", "2024-05-06", "2024-05-07"), None,
     Window(dt.date(2024, 5, 6), dt.date(2024, 5, 7))),
    (RunRequest("full_refresh", "2024-05-21"), None, Window(None, None, unbounded=True)),
])
def test_resolve_window(request_, mark, expected):
    assert resolve_window(request_, mark) == expected


def test_up_to_date_incremental_is_empty():
    assert resolve_window(RunRequest("incremental", "2024-01-10"), dt.date(2024, 1, 9)).empty


@pytest.mark.parametrize("request_", [
    RunRequest("reload", "2024-05-21", "2024-05-11", "2024-05-09"),
    RunRequest("reload", "2024-05-21", "2024-13-01", "2024-05-07"),
    RunRequest("reload", "2024-05-21", None, "2024-05-07"),
    RunRequest("weekly", "2024-05-21"),
])
def test_bad_requests_fail_before_writing(spark, request_):
    wh = Warehouse(spark, new_work_dir(spark, "test-bad"))
    with pytest.raises(InvalidRun):
        run_pipeline(wh, None, None, request_, RUN_TS)
    assert not wh.exists(MART)


def test_reload_twice_and_resume(spark, sf001):
    vfeed = t.read_feed_table(spark, sf001, t.VEHICLE_FEED)
    pfeed = t.read_feed_table(spark, sf001, t.PERIOD_FEED)
    request = RunRequest("reload", "2024-05-20", "2024-05-08", "2024-05-10")

    def tables(wh):
        return {name: sorted(map(tuple, wh.read(name).collect()), key=repr)
                for name in (PERIODS, FACT, VEHICLE_DIM, MART)}

    once = Warehouse(spark, new_work_dir(spark, "test-once"))
    first = run_pipeline(once, vfeed, pfeed, request, RUN_TS)
    assert first.mart_rows.count() > 0
    snapshot_once = tables(once)
    run_pipeline(once, vfeed, pfeed, request, RUN_TS)
    assert tables(once) == snapshot_once

    resumed = Warehouse(spark, new_work_dir(spark, "test-resume"))
    from waypoint.plans.runs import RunStopped
    with pytest.raises(RunStopped):
        run_pipeline(resumed, vfeed, pfeed, request, RUN_TS, stop_after="mart")
    assert resumed.high_water_mark() is None
    run_pipeline(resumed, vfeed, pfeed, request, RUN_TS)
    assert tables(resumed) == snapshot_once


def test_days_left_out_by_a_failed_fact_write_are_made_good(spark, sf001):
    feeds = [t.read_feed_table(spark, sf001, name) for name in (t.VEHICLE_FEED, t.PERIOD_FEED)]
    undisturbed = seeded_warehouse(spark, sf001, "undisturbed")
    for day in ("2024-05-19", "2024-05-20"):
        run_pipeline(undisturbed, *feeds, RunRequest("incremental", day), RUN_TS)
    recovered = recovered_warehouse(spark, sf001, "2024-05-19", "2024-05-20")
    for name in (PERIODS, FACT, VEHICLE_DIM, MART):
        found, wanted = ([tuple(r) for r in wh.read(name).collect()] for wh in (recovered, undisturbed))
        assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert len({r[0] for r in recovered.read(FACT).select("event_date").collect()}) > 8
    assert recovered.unfinished_runs() == []


def test_event_lines_load_periods_of_all_dates(spark, odd_dir):
    wh = loaded_event_lines(spark, odd_dir)
    announced = {r[0] for r in t.read_feed_table(spark, odd_dir, t.PERIOD_FEED).select("data.id").collect()} - {None}
    assert announced <= {r[0] for r in wh.read(PERIODS).select("operating_period_id").collect()}
    # Its only event has no time.
    assert wh.read(MART).where("operating_period_id = 'op_27'").count() == 8
