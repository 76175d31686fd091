"""Bring the fact's period tags and the distance mart back into line after operating periods changed.

All updates are tagged anew, so tags that were wrong before are mended too. Only days with a wrong tag or
flag and mart parts with a wrong row are written. A restatement that stopped part way is simply
started again: it compares with whatever is stored then.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.operators.intervals import tag_with_interval
from waypoint.plans.fact import is_update
from waypoint.plans.mart import displacements
from waypoint.plans.vehicles import earliest_first, latest_first
from waypoint.schemas import AUDIT_COLUMN, KEYS, OPERATING_PERIODS, VEHICLE_EVENTS, VEHICLE_OP_STATS, columns
from waypoint.session import shared_dir
from waypoint.sinks.warehouse import FACT, MART, PERIODS, Warehouse, audit, part_of
from waypoint.sources.feeds import FILE_COL, ROW_COL

FLAGS = {"is_first_op_update": "first", "is_last_op_update": "last"}


def differ(left: str, right: str) -> F.Column:
    return ~F.col(left).eqNullSafe(F.col(right))


def upsert_changed_periods(wh: Warehouse, periods: DataFrame, run_ts: datetime) -> None:
    """Upsert those of `periods` that aren't stored just so already."""
    wanted = periods.select(*columns(OPERATING_PERIODS))
    wh.upsert(PERIODS, audit(wanted.exceptAll(wh.read(PERIODS).select(*wanted.columns)), run_ts).checkpoint())


def period_ends(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Each vehicle's first and last update in each period, and outside all periods (a null period).

    `fact` has the places of its rows. Updates go by time, then rank, then place. One aggregation with
    partial results, so a busy vehicle doesn't load one task.
    """
    place = [FILE_COL, ROW_COL]
    update = F.struct(F.col("event_at").alias("at"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), *place)
    usable = fact.where(is_update() & F.col("vehicle_id").isNotNull() & F.col("event_at").isNotNull())
    return tag_with_interval(usable, periods).groupBy("vehicle_id", "operating_period_id").agg(
        F.min_by(update, F.struct(earliest_first(), *place)).alias("first"),
        F.max_by(update, F.struct(latest_first(), *place)).alias("last"))


def retagged(fact: DataFrame, periods: DataFrame, ends: DataFrame) -> DataFrame:
    """Fact rows with right period tags and flags, and `changed` where the stored ones were others."""
    old = {c: f"_old_{c}" for c in ("operating_period_id", *FLAGS)}
    tagged = tag_with_interval(fact.withColumnsRenamed(old), periods)
    found = tagged.join(ends.where("operating_period_id is not null"), ["vehicle_id", "operating_period_id"], "left")
    for flag, end in FLAGS.items():
        own = (F.col(f"{end}.{FILE_COL}") == F.col(FILE_COL)) & (F.col(f"{end}.{ROW_COL}") == F.col(ROW_COL))
        found = found.withColumn(flag, F.coalesce(own, F.lit(False)))
    changed = F.lit(False)
    for name, stored in old.items():
        changed = changed | differ(name, stored)
    return found.select(*columns(VEHICLE_EVENTS), AUDIT_COLUMN, changed.alias("changed"))


def restamped(rows: DataFrame, changed: str, run_ts: datetime) -> DataFrame:
    """Give changed rows the run's time; the others keep theirs."""
    return audit(rows.withColumnRenamed(AUDIT_COLUMN, "_before"), run_ts).withColumn(
        AUDIT_COLUMN, F.when(F.col(changed), F.col(AUDIT_COLUMN)).otherwise(F.col("_before"))).drop("_before")


def compare_mart(stored: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per key of the stored mart or the right one, with what happens to it.

    `change` is 'new', 'same' (both times as stored), 'moved', 'removed' (the vehicle has updates, but none
    in that period) or 'kept' (the fact has no updates of the vehicle, so the stored row stays). `now`
    holds the right values, null for removed rows, and `differs` tells whether they are stored already.
    """
    keys = KEYS[MART]
    values = [c for c in columns(VEHICLE_OP_STATS) if c not in keys]
    right = displacements(ends.where("operating_period_id is not null")).select(*keys, F.struct(*values).alias("new"))
    reporting = ends.select("vehicle_id", F.lit(True).alias("reports")).distinct()
    change = (F.when(F.col("new").isNull(), F.when(F.col("reports"), "removed").otherwise("kept"))
              .when(F.col("old").isNull(), "new")
              .when(differ("new.first_op_update_at", "old.first_op_update_at")
                    | differ("new.last_op_update_at", "old.last_op_update_at"), "moved").otherwise("same"))
    return (right.join(stored.select(*keys, F.struct(*values).alias("old"), AUDIT_COLUMN), keys, "full_outer")
            .join(reporting, "vehicle_id", "left").withColumn("change", change)
            .withColumn("now", F.when(F.col("change") == "kept", F.col("old")).otherwise(F.col("new")))
            .select(*keys, "change", "now", differ("now", "old").alias("differs"), AUDIT_COLUMN))


def restate_periods(wh: Warehouse, periods: DataFrame, run_ts: datetime) -> DataFrame:
    """Store changed periods, then correct the fact's tags and flags and the mart; returns what became of
    each mart row (see `compare_mart`), with its times and distance."""
    shared_dir(wh.spark)
    upsert_changed_periods(wh, periods, run_ts)
    periods, fact = wh.read(PERIODS), wh.read(FACT, placed=True)
    ends = period_ends(fact, periods).checkpoint()

    wrong = retagged(fact, periods, ends).where("changed and event_date is not null").select("event_date").distinct()
    days = sorted(row[0] for row in wrong.collect())
    if days:
        rows = retagged(fact.where(F.col("event_date").isin(days)), periods, ends)
        wh.replace_fact_dates(restamped(rows, "changed", run_ts), days)

    report = compare_mart(wh.read(MART), ends).checkpoint()
    parts = [row[0] for row in report.where("differs").select(part_of(MART)).distinct().collect()]
    if parts:
        rows = report.where((F.col("change") != "removed") & part_of(MART).isin(parts))
        stamped = restamped(rows, "differs", run_ts).select(*KEYS[MART], "now.*", AUDIT_COLUMN)
        wh.put(MART, wh.write(MART, stamped), [str(part) for part in parts])
    return report.select(*KEYS[MART], "change", "now.first_op_update_at", "now.last_op_update_at", "now.distance_km")
