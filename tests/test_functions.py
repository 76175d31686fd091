"""Time parsing, file-name dates and distance expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waypoint.functions import file_date, great_circle, is_json_file, iso_to_utc
from waypoint.functions.geo import register_distance_function


@pytest.mark.parametrize("text, expected", [
    ("2024-05-13T20:30:29.741+02:00", dt.datetime(2024, 5, 13, 18, 30, 29, 741000)),
    ("2024-05-10T04:13:31Z", dt.datetime(2024, 5, 10, 4, 13, 31)),
    ("2024-05-10T04:13:31.1234567Z", dt.datetime(2024, 5, 10, 4, 13, 31, 123456)),
    ("2024-05-10T00:30:00-05:30", dt.datetime(2024, 5, 10, 6, 0)),
    ("2024-05-10T23:30:00-01:00", dt.datetime(2024, 5, 11, 0, 30)),
    ("2024-05-10T10:00Z", dt.datetime(2024, 5, 10, 10)), ("2024-05-10T10:00:00Z\n", None), ("2024-05-10T10:00:00\n", None),
    ("n/a", None), ("", None), ("1715000000000", None), ("2024/05/07 10:00:00", None),
    ("2024-02-30T01:00:00Z", None), ("2024-05-07T25:61:00.000Z", None), (None, None),
])
def test_iso_to_utc(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([(text,)], "at string").select(iso_to_utc("at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_file_names(spark):
    rows = spark.createDataFrame(
        [("2024-05-06-3-26-14-events.json",), ("2024-05-06-3-26-14-events.json.tmp",),
         ("2024-05-06-4-47-5-events.JSON",), ("2024-13-01-1-1-1-events.json",), (None,)], "n string")
    got = rows.select(is_json_file("n").alias("j"), file_date("n").alias("d")).collect()
    assert [r.j for r in got] == [True, False, False, True, False]
    assert [r.d for r in got] == [dt.date(2024, 5, 6), dt.date(2024, 5, 6), dt.date(2024, 5, 6),
                                  None, None]


def test_one_degree_in_each_unit(spark):
    row = spark.range(1).select(
        great_circle(F.lit(52.0), F.lit(13.0), F.lit(53.0), F.lit(13.0), "K").alias("km"),
        great_circle(F.lit(52.0), F.lit(13.0), F.lit(53.0), F.lit(13.0), "M").alias("mi"),
        great_circle(F.lit(52.0), F.lit(13.0), F.lit(53.0), F.lit(13.0), "N").alias("nmi"),
        great_circle(F.lit(52.0), F.lit(13.0), F.lit(53.0), F.lit(13.0), F.lit(None)).alias("null_unit"),
        great_circle(F.lit(1.5), F.lit(2.5), F.lit(1.5), F.lit(2.5), "K").alias("same"),
        great_circle(F.lit(None).cast("double"), F.lit(2.5), F.lit(1.5), F.lit(2.5), "K").alias("null"),
        great_circle(F.lit(float("nan")), F.lit(2.5), F.lit(1.5), F.lit(2.5), "K").alias("nan"),
        great_circle(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0), "K").alias("antipode"),
    ).first()
    assert row.km == pytest.approx(111.18957696, rel=1e-9)
    assert row.mi == pytest.approx(69.09, rel=1e-9)
    assert row.nmi == pytest.approx(59.997756, rel=1e-9)
    assert row.null_unit == pytest.approx(69.09, rel=1e-9)
    assert row.same == 0.0 and row.null is None and row.nan is None
    assert row.antipode == pytest.approx(180 * 111.18957696, rel=1e-9)


def test_distance_is_symmetric_and_sql_matches(spark):
    register_distance_function(spark)
    pts = spark.createDataFrame([(52.5, 13.4, 48.1, 11.6), (0.0, 0.0, -33.9, 151.2),
                                 (91.5, 200.25, 0.0, 0.0), (None, 1.0, 2.0, 3.0)],
                                "a double, b double, c double, d double")
    out = pts.select(great_circle("a", "b", "c", "d", "K").alias("ab"),
                     great_circle("c", "d", "a", "b", "K").alias("ba"),
                     F.expr("calculate_distance(a, b, c, d, 'K')").alias("sql")).collect()
    for r in out:
        if r.ab is None:
            assert r.ba is None and r.sql is None
        else:
            assert r.ab == pytest.approx(r.ba, rel=1e-12)
            assert r.sql == pytest.approx(r.ab, rel=1e-12)
