"""Vehicle dimension from fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.schemas import VEHICLES, columns


def earliest_first() -> F.Column:
    """Ordering for "earliest row": by time, then rank, NULLs after any value."""
    return F.struct(F.col("event_at").isNull(), F.col("event_at"),
                    F.col("rank").isNull(), F.col("rank"))


def latest_first() -> F.Column:
    """Ordering for "latest row" (used with max_by): NULL times and ranks lose."""
    return F.struct(F.col("event_at").isNotNull(), F.col("event_at"),
                    F.col("rank").isNotNull(), F.col("rank"))


def vehicles_by_day(fact: DataFrame) -> DataFrame:
    """As `vehicles_from_fact` for each day's fact rows alone, with their `event_date`."""
    apart = vehicles_from_fact(fact.withColumn("vehicle_id", F.when(
        F.col("vehicle_id").isNotNull(), F.struct("event_date", "vehicle_id"))))
    return apart.select("vehicle_id.event_date", "vehicle_id.vehicle_id", *columns(VEHICLES)[1:])


def vehicles_from_fact(fact: DataFrame) -> DataFrame:
    """One row per vehicle that has a register, a deregister and a first and last update.

    registered_at is the earliest registration, with its organization; deregistered_at the
    latest deregistration; the first and last positions come from the earliest
    `is_first_update` row and the latest `is_last_update` row. One aggregation with
    map-side partial results, so a vehicle with a huge history does not load one task.
    """
    ev = F.col("event")
    position = F.struct(F.col("event_at").alias("at"), F.col("latitude").alias("lat"),
                        F.col("longitude").alias("lng"))
    first_flag, last_flag = F.col("is_first_update"), F.col("is_last_update")
    wanted = ev.isin("register", "deregister") | first_flag | last_flag
    agg = fact.where(F.col("vehicle_id").isNotNull() & wanted).groupBy("vehicle_id").agg(
        F.min_by(F.when(ev == "register", F.struct("event_at", "organization_id")),
                 F.when(ev == "register", earliest_first())).alias("reg"),
        F.count_if(ev == "deregister").alias("deregisters"),
        F.max(F.when(ev == "deregister", F.col("event_at"))).alias("deregistered_at"),
        F.min_by(F.when(first_flag, position), F.when(first_flag, earliest_first())).alias("first"),
        F.max_by(F.when(last_flag, position), F.when(last_flag, latest_first())).alias("last"))
    # A vehicle qualifies by holding each kind of row; a row's time may still be NULL.
    out = agg.where(F.col("reg").isNotNull() & (F.col("deregisters") > 0)
                    & F.col("first").isNotNull() & F.col("last").isNotNull())
    return out.select(
        "vehicle_id", F.col("reg.organization_id").alias("organization_id"),
        F.col("reg.event_at").alias("registered_at"), "deregistered_at",
        F.col("first.at").alias("first_location_update_at"),
        F.col("first.lat").alias("first_location_latitude"),
        F.col("first.lng").alias("first_location_longitude"),
        F.col("last.at").alias("last_location_update_at"),
        F.col("last.lat").alias("last_location_latitude"),
        F.col("last.lng").alias("last_location_longitude"),
    ).select(*columns(VEHICLES))
