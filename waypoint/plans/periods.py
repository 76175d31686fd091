"""Operating-period dimension built from period events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.merge import upsert
from waypoint.schemas import KEYS, OPERATING_PERIODS, columns
from waypoint.sources.feeds import FILE_COL, ROW_COL, period_rows


def non_create_events(period_feed: DataFrame) -> DataFrame:
    """Period events whose kind is not exactly 'create' (NULL included); they still load."""
    return (period_feed.where((F.col("on") == "operating_period")
                              & ~F.col("event").eqNullSafe(F.lit("create")))
            .select(F.col("data.id").alias("period_id"), "event", "at"))


def period_batch(period_feed: DataFrame, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """One row per period id from a batch of period events.

    created_at is the event time, started_at and ended_at its bounds, all in UTC. The event
    with the latest created_at wins (one whose time does not parse loses to any that does);
    on a tie the later row of the feed wins. The organization comes from the winner.
    """
    rows = period_rows(period_feed, lo, hi)
    winner_order = F.struct(F.col("created_at").isNotNull(), F.col("created_at"),
                            F.col(FILE_COL), F.col(ROW_COL))
    payload = F.struct(*[F.col(c) for c in columns(OPERATING_PERIODS)[1:]])
    won = rows.groupBy("operating_period_id").agg(F.max_by(payload, winner_order).alias("w"))
    return won.select("operating_period_id", *[F.col(f"w.{c}").alias(c)
                                               for c in columns(OPERATING_PERIODS)[1:]])


def build_operating_periods(period_feed: DataFrame, stored: DataFrame,
                            lo: str | None = None, hi: str | None = None) -> DataFrame:
    """The stored dimension with the batch's periods upserted by id."""
    batch = period_batch(period_feed, lo, hi)
    return upsert(stored.select(*columns(OPERATING_PERIODS)), batch, KEYS["operating_periods"])
