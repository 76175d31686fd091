"""Interval joins: which closed intervals hold a time, and the lowest id among them.

A bare `BETWEEN` join plans as a nested-loop join of all events with all intervals. Here every
interval is made up of aligned spans whose lengths are powers of two microseconds. An interval needs
at most two spans of each length, so one that ends in the year 9999 makes about a hundred rows, and
a time lies in exactly one aligned span of each length. Both sides thus meet by equality.

Events don't take part in that join. They are tagged by the hour: for each hour in which any event
lies, the intervals' bounds cut it into pieces that don't overlap, and each piece gets the lowest id
that covers it. An event matches at most one piece of its hour, so no row is gained or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 59 microseconds are longer than the time from year 1 to 9999.
LONGEST_SPAN = 59


def hour() -> F.Column:
    return F.expr("INTERVAL '1' HOUR")


def instant() -> F.Column:
    """The smallest step of a timestamp: the end of a closed interval plus this lies outside it."""
    return F.expr("INTERVAL '0.000001' SECOND")


def hour_of(time: F.Column) -> F.Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


def microseconds(time: F.Column) -> F.Column:
    """A TIMESTAMP_NTZ as microseconds since 1970, in any session time zone."""
    since = time - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def valid_intervals(intervals: DataFrame, id_col: str, start_col: str, end_col: str) -> DataFrame:
    """Intervals that can match anything: id and both bounds present, start <= end."""
    return intervals.where(F.col(id_col).isNotNull() & F.col(start_col).isNotNull()
                           & F.col(end_col).isNotNull() & (F.col(start_col) <= F.col(end_col)))


def aligned_spans(intervals: DataFrame, id_col: str, start_col: str, end_col: str) -> DataFrame:
    """The fewest aligned spans that make up each valid interval: id, length and number.

    Span n of length k covers the microseconds from n * 2^k to before (n + 1) * 2^k.
    """
    start, stop = microseconds(F.col(start_col)), microseconds(F.col(end_col)) + 1
    shifted = (valid_intervals(intervals, id_col, start_col, end_col)
               .select(F.col(id_col).alias("id"), start.alias("start"), stop.alias("stop"))
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_SPAN))).alias("length"))
               .select("id", "length", F.expr("-shiftright(-start, length)").alias("first"), F.expr("shiftright(stop, length)").alias("end"))
               .where("first < end"))
    # A span that isn't half of a longer one inside the interval stands for itself.
    own = F.array(F.when(F.col("first") % 2 != 0, F.col("first")), F.when(F.col("end") % 2 != 0, F.col("end") - 1))
    return shifted.select("id", "length", F.explode(F.array_compact(own)).alias("number"))


def with_spans_around(times: DataFrame, time_col: str) -> DataFrame:
    """Each row once for every aligned span that holds its time: one of each length."""
    lengths = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_SPAN))).alias("length")
    return (times.withColumn("_at", microseconds(F.col(time_col))).select("*", lengths)
            .withColumn("number", F.expr("shiftright(_at, length)")).drop("_at"))


def intervals_holding(times: DataFrame, time_col: str, intervals: DataFrame, id_col: str, start_col: str, end_col: str) -> DataFrame:
    """Every pair of a row of `times` and the `id` of an interval that holds its time."""
    spans = aligned_spans(intervals, id_col, start_col, end_col)
    return with_spans_around(times, time_col).join(spans, ["length", "number"]).drop("length", "number")


def interval_pieces(hours: DataFrame, intervals: DataFrame, id_col: str, start_col: str, end_col: str) -> DataFrame:
    """Non-overlapping pieces [lo, hi) with the lowest id that covers each, for all the given hours.

    Hours in which an interval starts or ends may have pieces too without being asked for.
    """
    bounds = (valid_intervals(intervals, id_col, start_col, end_col)
              .select(F.explode(F.array(F.col(start_col), F.col(end_col) + instant())).alias("lo"))
              .select(hour_of(F.col("lo")).alias("hour"), "lo"))
    by_hour = Window.partitionBy("hour").orderBy("lo")
    cuts = (hours.select("hour", F.col("hour").alias("lo")).union(bounds).distinct()
            .withColumn("hi", F.coalesce(F.lead("lo").over(by_hour), F.col("hour") + hour())))
    spans = aligned_spans(intervals, id_col, start_col, end_col).groupBy("length", "number").agg(F.min("id").alias("id"))
    return (with_spans_around(cuts, "lo").join(spans, ["length", "number"])
            .groupBy("hour", "lo", "hi").agg(F.min("id").alias("id")))


def tag_with_interval(events: DataFrame, intervals: DataFrame, *, time_col: str = "event_at",
                      id_col: str = "operating_period_id", start_col: str = "started_at",
                      end_col: str = "ended_at", out_col: str | None = None) -> DataFrame:
    """Add `out_col` (default `id_col`): the lowest id whose [start, end] holds `time_col`.

    Bounds are inclusive, NULL bounds never match, inverted intervals are ignored, and an
    event outside every interval gets NULL. Row count is unchanged. The times are read once
    beforehand to find the hours that matter, so a stream tags each of its batches.
    """
    out_col = out_col or id_col
    time = events[time_col]
    hours = events.select(hour_of(time).alias("hour")).where("hour is not null").distinct()
    pieces = interval_pieces(hours, intervals, id_col, start_col, end_col).select(
        *[F.col(c).alias(f"_piece_{c}") for c in ("hour", "lo", "hi", "id")])
    joined = events.join(pieces, (hour_of(time) == F.col("_piece_hour")) & (F.col("_piece_lo") <= time)
                         & (time < F.col("_piece_hi")), "left")
    return joined.select(*[events[c] for c in events.columns if c != out_col],
                         F.col("_piece_id").alias(out_col))
