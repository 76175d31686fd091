"""Jobs that follow vehicles and tables over time: registration faults, active fleets, daily reloads, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waypoint.jobs.events import all_periods, all_vehicle_rows
from waypoint.jobs.loads import RUN_TS, seeded_warehouse
from waypoint.plans.fact import build_days_apart
from waypoint.plans.history import snapshot_history
from waypoint.plans.runs import landed_rows
from waypoint.plans.vehicles import vehicles_by_day
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import FACT, VEHICLE_DIM, Warehouse, audit
from waypoint.sources import tables as t
from waypoint.sources.feeds import EVENT_ORDER, FILE_COL, ROW_COL, unusable_vehicle_rows, vehicle_rows

ACTIVE_DAYS = 28
# Distinct vehicles are within 0.8 % in two of three cases, from a summary of at most 16 KB a day.
SKETCH_SIZE = 14


def lifecycle_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that contradict the vehicle's registration at that moment.

    An event delivered again counts once. What a vehicle's latest registration or deregistration is at
    the start of a day comes from one row per day, so no task holds a whole vehicle.
    """
    feed = t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED)
    place = ["source_file", FILE_COL, ROW_COL]
    content = [c for c in feed.columns if c not in place]
    once = feed.groupBy(*content).agg(F.min(F.struct(*place)).alias("place")).select(*content, "place.*")
    kind = F.col("event")
    state = F.when(kind.isin("register", "deregister"), F.struct("event", "event_at"))
    rows = (vehicle_rows(once).where(kind.isin("register", "update", "deregister"))
            .withColumn("day", F.to_date("event_at")).withColumn("state", state))
    in_day = Window.partitionBy("vehicle_id", "day").orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left = (rows.groupBy("vehicle_id", "day").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.struct(*EVENT_ORDER))).alias("left"))
            .select("vehicle_id", "day", F.last("left", ignorenulls=True).over(by_day).alias("earlier")))
    found = (rows.withColumn("same_day", F.last("state", ignorenulls=True).over(in_day)).join(left, ["vehicle_id", "day"])
             .withColumn("before", F.coalesce("same_day", "earlier")))
    was = F.col("before.event")
    fault = (F.when(kind == "register", F.when(was == "register", "registered_twice"))
             .when(was.isNull(), "not_registered").when(was == "deregister", "after_deregister"))
    return (found.select("vehicle_id", "event", "event_at", fault.alias("fault"), F.col("before.event_at").alias("since"))
            .where(F.col("fault").isNotNull()))


def store_active_vehicles(rows: DataFrame, folder: str) -> None:
    """Store one summary of the distinct vehicles of each day, whose size doesn't grow with them."""
    (rows.groupBy(F.to_date("event_at").alias("event_date")).agg(F.hll_sketch_agg("vehicle_id", SKETCH_SIZE).alias("vehicles"))
     .write.mode("errorifexists").parquet(folder))


def active_vehicles(summaries: DataFrame) -> DataFrame:
    """For each day with a summary, about how many vehicles the 7 and 28 days up to it saw."""
    reach = F.posexplode(F.sequence("event_date", F.date_add("event_date", ACTIVE_DAYS - 1))).alias("ago", "day")
    in_week = F.when(F.col("ago") < 7, F.col("vehicles"))
    spread = (summaries.select("vehicles", reach).groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg(in_week)).alias("vehicles_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_28d"), F.count(F.lit(1)).alias("days_28d"),
        F.count_if(F.col("ago") == 0).alias("own")))
    return spread.where("own > 0").select(F.col("day").alias("event_date"), "vehicles_7d", "vehicles_28d", "days_28d")


def rolling_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly active vehicles for every day, from stored day summaries."""
    folder = new_work_dir(spark, "active-vehicles")
    store_active_vehicles(all_vehicle_rows(spark, tables_dir), folder)
    return active_vehicles(spark.read.parquet(folder))


def reload_touched(wh: Warehouse, arrivals: DataFrame, periods: DataFrame) -> list[tuple]:
    """Land arriving raw rows and load the event days they touch anew, each by itself.

    Returns for each such day how many rows arrived, are landed and are in the fact now. Rejected rows
    are kept with their reasons.
    """
    wh.land_raw(arrivals)
    arrived = dict(map(tuple, arrivals.groupBy("event_date").count().collect()))
    landed = wh.read_raw().where(F.col("event_date").isin(list(arrived)))
    build = build_days_apart(vehicle_rows(landed, json_files_only=True), periods).kept()
    folder = wh.write(FACT, audit(build.fact, RUN_TS))
    build.rejected.write.mode("append").parquet(wh.path("rejected"))
    build.release()
    wh.put_fact_dates(folder, sorted(arrived))
    held, loaded = (dict(map(tuple, rows.groupBy("event_date").count().collect())) for rows in (landed, wh.read_folders(FACT, [folder])))
    return [(day, count, held[day], loaded.get(day, 0)) for day, count in arrived.items()]


def reload_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the files of each date in turn and reload exactly the event days they touch, so that late
    events reach the fact. Rows of files without a date are left out."""
    wh = seeded_warehouse(spark, tables_dir, "touched-days", ())
    periods = all_periods(spark, tables_dir).cache()
    feed = t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED)
    vehicles = feed.where((F.col("on") == "vehicle") & F.col("source_file").endswith(".json"))
    unusable_vehicle_rows(vehicles).select("source_file", "vehicle_id", "event", F.lit(None).cast("timestamp_ntz").alias("event_at"), "reason").write.parquet(wh.path("rejected"))
    staged = wh.path("_staging", "arrivals")
    (landed_rows(vehicles).where("source_date is not null and event_date is not null and data.id is not null")
     .hint("rebalance", "source_date").write.partitionBy("source_date").parquet(staged))
    arrivals = spark.read.parquet(staged)
    report = []
    for day in sorted(row[0] for row in arrivals.select("source_date").distinct().collect()):
        report += [(day, *row) for row in reload_touched(wh, arrivals.where(F.col("source_date") == day), periods)]
    periods.unpersist()
    return spark.createDataFrame(report, "file_date date, event_date date, arrived bigint, landed bigint, fact_rows bigint")


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's states over time, from daily snapshots of the vehicle dimension.

    Every day's vehicles are merged into the table that the day before left, which is then that day's snapshot.
    """
    wh = seeded_warehouse(spark, tables_dir, "history", (VEHICLE_DIM,))
    rows = vehicle_rows(t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED), json_files_only=True)
    staged = wh.path("_staging", "vehicles")
    fact = build_days_apart(rows, all_periods(spark, tables_dir).limit(0)).fact
    audit(vehicles_by_day(fact), RUN_TS).write.partitionBy("event_date").parquet(staged)
    batches = spark.read.schema(wh.read(VEHICLE_DIM).schema.add("event_date", T.DateType())).parquet(staged)
    for day in sorted(row[0] for row in rows.select(F.to_date("event_at")).distinct().collect()):
        wh.upsert(VEHICLE_DIM, batches.where(F.col("event_date") == day))
        wh.mark_date(VEHICLE_DIM, day.isoformat())
    return snapshot_history(wh, VEHICLE_DIM)
