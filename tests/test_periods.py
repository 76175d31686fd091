"""Operating periods: latest event wins, overlaps and touches, inverted and open bounds, and
the lowest id when an event falls in several periods. All rows are made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

from waypoint.jobs import events, models
from waypoint.operators.intervals import aligned_spans, tag_with_interval
from waypoint.schemas import ENVELOPE, OPERATING_PERIODS

FEED_SCHEMA = ("source_file string, event string, on string, at string, data "
               + ENVELOPE["data"].dataType.simpleString() + ", organization_id string")


def _period(pid, start, finish, at="2024-03-01T00:00:00.000Z", event="create", org="org-1"):
    return ("2024-03-01-0-0-0-events.json", event, "operating_period", at,
            (pid, None, start, finish), org)


def _vehicle(vid, at):
    return ("2024-03-01-0-0-0-events.json", "update", "vehicle", at,
            (vid, (1.0, 2.0, at), None, None), "org-1")


def _tables(spark, periods, vehicles):
    folder = tempfile.mkdtemp(prefix="periods-")
    spark.createDataFrame(periods, FEED_SCHEMA).write.parquet(os.path.join(folder, "period_feed.parquet"))
    spark.createDataFrame(vehicles, FEED_SCHEMA).write.parquet(os.path.join(folder, "vehicle_feed.parquet"))
    stored = [("p0", "org-1", None, None, None)]
    (spark.createDataFrame(stored, OPERATING_PERIODS).withColumn("_last_updated_at", F.lit(None).cast("timestamp_ntz"))
     .write.parquet(os.path.join(folder, "dim_operating_periods.parquet")))
    return folder


PERIODS = [
    _period("a", "2024-03-01T10:00:00Z", "2024-03-01T12:00:00Z"),
    _period("b", "2024-03-01T11:00:00Z", "2024-03-01T13:00:00Z"),        # overlaps a
    _period("c", "2024-03-01T13:00:00Z", "2024-03-01T14:00:00Z"),        # touches b
    _period("d", "2024-03-01T16:00:00Z", "2024-03-01T15:00:00Z"),        # inverted
    _period("e", "2024-03-01T17:00:00Z", None),                          # open
    _period("f", "2024-03-01T20:00:00Z", "2024-03-01T21:00:00Z"),
    _period("f", "2024-03-01T22:00:00Z", "2024-03-02T01:00:00+02:00", at="2024-03-01T05:00:00.000Z"),
    _period("g", "2024-03-01T09:00:00Z", "2024-03-01T09:30:00Z", event="update"),
]


def test_overlaps_touches_and_bad_bounds(spark):
    folder = _tables(spark, PERIODS, [_vehicle("v", "2024-03-01T10:30:00Z")])
    got = {(r.a, r.b, r.kind) for r in models.overlapping_periods(spark, folder).collect()}
    assert got == {("a", "b", "overlap"), ("b", "c", "touch"), ("d", None, "inverted"),
                   ("e", None, "open"), ("p0", None, "open")}


def test_latest_event_wins_and_lowest_id_tags(spark):
    vehicles = [_vehicle("v", t) for t in (
        "2024-03-01T11:30:00Z",   # in a and b -> a
        "2024-03-01T13:00:00Z",   # end of b and start of c -> b
        "2024-03-01T15:30:00Z",   # inside the inverted period only -> none
        "2024-03-01T20:30:00Z",   # the first version of f, replaced -> none
        "2024-03-01T22:30:00Z",   # the latest version of f -> f
        "2024-03-01T23:00:00.000001Z",  # past f's end, 23:00 UTC -> none
        "2024-03-01T09:15:00Z",   # g came from an update event; it still loads -> g
    )]
    folder = _tables(spark, PERIODS, vehicles)
    tagged = {r.event_at.strftime("%H:%M:%S.%f"): r.operating_period_id
              for r in events.period_interval_join(spark, folder).collect()}
    assert tagged == {"11:30:00.000000": "a", "13:00:00.000000": "b", "15:30:00.000000": None,
                      "20:30:00.000000": None, "22:30:00.000000": "f",
                      "23:00:00.000001": None, "09:15:00.000000": "g"}


def test_thousands_of_overlapping_periods_on_one_day(spark):
    # Made-up periods: period i covers i to 4000 + i seconds of the day, so thousands overlap.
    start = F.timestamp_seconds(F.col("id")).cast("timestamp_ntz")
    periods = spark.range(2000).select(
        F.format_string("op_%04d", "id").alias("operating_period_id"), start.alias("started_at"),
        F.timestamp_seconds(F.col("id") + 4000).cast("timestamp_ntz").alias("ended_at"))
    rows = spark.range(0, 8000, 7).select("id", start.alias("event_at"))
    tagged = tag_with_interval(rows, periods)
    found = {r["id"]: r["operating_period_id"] for r in tagged.collect()}
    assert found == {i: f"op_{max(0, i - 4000):04d}" if i <= 5999 else None for i in range(0, 8000, 7)}
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "collect_list" not in plan


def test_long_and_open_ended_periods_equal_a_plain_range_join(spark):
    # Made-up periods from a second to all of time, some starting in one hour, with events at their bounds.
    rows = [("all", "0001-01-01 00:00:00", "9999-12-31 23:59:59.999999"), ("open", "2024-03-01 10:00:00", "9999-12-31 00:00:00"),
            ("century", "1920-05-05 05:05:05.000005", "2020-05-05 05:05:05.000005"), ("old", "1960-01-01 00:30:00", "1969-12-31 23:59:59.999999")]
    rows += [(f"b{i:03d}", f"2024-03-01 10:{i % 60:02d}:00", f"2024-03-{1 + i % 28:02d} 11:{i % 60:02d}:00.5") for i in range(300)]
    periods = spark.createDataFrame(rows, "operating_period_id string, s string, e string").selectExpr(
        "operating_period_id", "cast(s as timestamp_ntz) started_at", "cast(e as timestamp_ntz) ended_at")
    for chosen in (periods, periods.where("operating_period_id != 'all'")):
        times = (chosen.selectExpr("explode(array(started_at, ended_at, started_at + interval '61' second, "
                                   "cast('1969-12-31 23:59:59.999999' as timestamp_ntz), null)) event_at"))
        want = {(r[0], r[1]) for r in times.join(chosen, F.expr("event_at between started_at and ended_at"), "left")
                .groupBy("event_at").agg(F.min("operating_period_id")).collect()}
        tagged = tag_with_interval(times, chosen)
        assert tagged.count() == times.count()
        assert {tuple(r) for r in tagged.collect()} == want
    assert aligned_spans(periods.where("operating_period_id = 'open'"), "operating_period_id", "started_at", "ended_at").count() < 120
