"""Load jobs: table builds, merges, partition replacement, snapshots and whole runs.

Each job makes a fresh warehouse folder under the session's shared folder, lets its tables begin
with the stored ones (read where they lie in `tables_dir`, which stays untouched), performs
its writes, and returns what it reads back from the warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.jobs.models import batch_fact, vehicle_period_displacement, vehicles_from_batch
from waypoint.plans.fact import build_vehicle_events
from waypoint.plans.landing import take_in_lines
from waypoint.plans.mart import vehicle_period_stats
from waypoint.plans.periods import build_operating_periods as merge_periods
from waypoint.plans.periods import non_create_events, period_batch
from waypoint.plans.runs import (RunRequest, RunStopped, Window, load_keyed, load_periods, resolve_window, resolve_windows,
                                 run_pipeline)
from waypoint.plans.vehicles import vehicles_from_fact
from waypoint.schemas import OPERATING_PERIODS, VEHICLE_EVENTS, VEHICLE_OP_STATS, VEHICLES, columns
from waypoint.session import new_work_dir
from waypoint.sinks.warehouse import FACT, MART, PERIODS, TABLES, VEHICLE_DIM, Warehouse, audit
from waypoint.sources import tables as t
from waypoint.functions.names import is_json_file
from waypoint.functions.times import utc_date
from waypoint.sources.feeds import FILE_COL, unusable_vehicle_rows, vehicle_rows, within_dates

# Fixed timestamp for the audit column of job outputs, so reruns compare equal.
RUN_TS = datetime(2024, 5, 20, 3, 0, 0)
RUN_DATE = "2024-05-20"
SPAN = ("2024-05-06", "2024-05-19")

STORED = {PERIODS: t.PERIODS, FACT: t.FACT, VEHICLE_DIM: t.VEHICLES, MART: t.MART}


def seeded_warehouse(spark: SparkSession, tables_dir: str, label: str,
                     tables: tuple[str, ...] = TABLES) -> Warehouse:
    """A new warehouse whose `tables` begin with the stored ones; no row is copied."""
    wh = Warehouse(spark, new_work_dir(spark, label))
    wh.commit([(table, None, t.table_path(tables_dir, STORED[table]) if table in tables else None) for table in TABLES])
    return wh


def _stage(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    path = wh.path("_staging", name)
    rows.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest event date already loaded into the fact (NULL for an empty fact)."""
    fact = t.read_table(spark, tables_dir, t.FACT)
    return fact.agg(F.max("event_date").alias("last_update_date"))


def resolve_run_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested run validated, with the date window it would load."""
    mark = high_water_mark(spark, tables_dir).first()["last_update_date"]
    requests = t.read_table(spark, tables_dir, t.RUN_REQUESTS)
    return resolve_windows(requests, F.lit(mark).cast("date"))


def fact_window_scan(spark: SparkSession, tables_dir: str, lo: str | None = "2024-05-04",
                     hi: str | None = "2024-05-06") -> DataFrame:
    """Stored fact rows with lo <= event_date <= hi (a missing bound is open), all columns.
    The date predicate reaches the scan, so a partitioned fact reads only those dates."""
    fact = t.read_table(spark, tables_dir, t.FACT)
    return within_dates(fact, F.col("event_date"), lo, hi)


def parquet_run_snapshot(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Snapshot the vehicle dimension for `run_date` twice and read that date back; the
    second write replaces the first, and snapshots of other run dates are not touched."""
    wh = Warehouse(spark, new_work_dir(spark, "snapshot"))
    dim = t.read_table(spark, tables_dir, t.VEHICLES)
    wh.snapshot(VEHICLE_DIM, dim, run_date)
    wh.snapshot(VEHICLE_DIM, dim, run_date)
    return wh.read_snapshot(VEHICLE_DIM, run_date).select(*dim.columns)


def full_replace_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the vehicle dimension with the feed's vehicles; the new content is
    complete before the table is switched to it."""
    wh = seeded_warehouse(spark, tables_dir, "full-replace", (VEHICLE_DIM,))
    wh.replace(VEHICLE_DIM, audit(vehicles_from_batch(spark, tables_dir), RUN_TS))
    return wh.read(VEHICLE_DIM).select(*columns(VEHICLES))


def keyed_upsert_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's vehicles into the stored dimension by vehicle_id."""
    wh = seeded_warehouse(spark, tables_dir, "vehicle-upsert", (VEHICLE_DIM,))
    wh.upsert(VEHICLE_DIM, _stage(wh, audit(vehicles_from_batch(spark, tables_dir), RUN_TS), "vehicles"))
    return wh.read(VEHICLE_DIM).select(*columns(VEHICLES))


def partition_replace_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored fact's dates that the feed touches; other dates stay as they were.
    A touched date whose vehicles were all rejected ends with no rows."""
    wh = seeded_warehouse(spark, tables_dir, "partition-replace", (FACT,))
    feed = t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED)
    usable = vehicle_rows(feed, json_files_only=True)
    dates = [r["d"] for r in usable.select(F.to_date("event_at").alias("d")).distinct().collect()]
    wh.replace_fact_dates(audit(batch_fact(spark, tables_dir), RUN_TS), dates)
    return wh.read(FACT).select(*columns(VEHICLE_EVENTS))


def mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed's vehicle-period distances into the stored mart on its composite key."""
    wh = seeded_warehouse(spark, tables_dir, "mart-upsert", (MART,))
    wh.upsert(MART, _stage(wh, audit(vehicle_period_displacement(spark, tables_dir), RUN_TS), "mart"))
    return wh.read(MART).select(*columns(VEHICLE_OP_STATS))


def build_operating_periods(spark: SparkSession, tables_dir: str, lo: str | None = None,
                            hi: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Build the period dimension from period events and upsert it into the stored one;
    non-create events are counted as a warning and the batch is snapshotted."""
    wh = seeded_warehouse(spark, tables_dir, "periods", (PERIODS,))
    feed = t.read_feed_table(spark, tables_dir, t.PERIOD_FEED)
    non_create_events(feed).count()
    load_keyed(wh, PERIODS, audit(period_batch(feed, lo, hi), RUN_TS), run_date, replace=False)
    return wh.read(PERIODS).select(*columns(OPERATING_PERIODS))


def build_vehicle_events_fact(spark: SparkSession, tables_dir: str, lo: str | None = None,
                              hi: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Rank, lifecycle-check, period-tag and flag the window's vehicle events; the fact's
    dates in the window are replaced and the new rows snapshotted. Returns the new rows."""
    wh = seeded_warehouse(spark, tables_dir, "fact", (PERIODS,))
    vfeed = t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED)
    pfeed = t.read_feed_table(spark, tables_dir, t.PERIOD_FEED)
    periods = merge_periods(pfeed, wh.read(PERIODS), lo, hi)
    rows = vehicle_rows(vfeed, json_files_only=True, lo=lo, hi=hi)
    build = build_vehicle_events(rows, periods)
    folder = wh.write(FACT, audit(build.fact, RUN_TS))
    unusable = unusable_vehicle_rows(vfeed.where(is_json_file("source_file")))
    _stage(wh, build.rejected.unionByName(unusable.drop("at"), allowMissingColumns=True), "rejected")
    dates = [r["d"] for r in rows.select(F.to_date("event_at").alias("d")).distinct().collect()]
    wh.put_fact_dates(folder, dates)
    wh.snapshot_fact(folder, run_date)
    return wh.read_snapshot(FACT, run_date).select(*columns(VEHICLE_EVENTS))


def build_vehicles_dimension(spark: SparkSession, tables_dir: str, lo: str | None = None,
                             hi: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Vehicles from the stored fact rows of [lo, hi], upserted into the stored dimension."""
    wh = seeded_warehouse(spark, tables_dir, "vehicles", (VEHICLE_DIM,))
    fact = within_dates(t.read_table(spark, tables_dir, t.FACT), F.col("event_date"), lo, hi)
    load_keyed(wh, VEHICLE_DIM, audit(vehicles_from_fact(fact), RUN_TS), run_date, replace=False)
    return wh.read(VEHICLE_DIM).select(*columns(VEHICLES))


def build_vehicle_period_stats(spark: SparkSession, tables_dir: str, lo: str | None = None,
                               hi: str | None = None) -> DataFrame:
    """Vehicle-period distances from the stored fact rows of [lo, hi], upserted into the
    stored mart on (vehicle_id, operating_period_id)."""
    wh = seeded_warehouse(spark, tables_dir, "mart", (MART,))
    fact = within_dates(t.read_table(spark, tables_dir, t.FACT), F.col("event_date"), lo, hi)
    wh.upsert(MART, _stage(wh, audit(vehicle_period_stats(fact), RUN_TS), "mart"))
    return wh.read(MART).select(*columns(VEHICLE_OP_STATS))


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED),
            t.read_feed_table(spark, tables_dir, t.PERIOD_FEED))


def _mart_rows(result) -> DataFrame:
    if result.mart_rows is None:
        return None
    return result.mart_rows.select(*columns(VEHICLE_OP_STATS))


def _empty_mart(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], VEHICLE_OP_STATS)


def run_reload(spark: SparkSession, tables_dir: str, reload_from: str = SPAN[0],
               reload_to: str = SPAN[1]) -> DataFrame:
    """Reload [reload_from, reload_to] end to end; returns the window's new mart rows."""
    wh = seeded_warehouse(spark, tables_dir, "reload")
    request = RunRequest("reload", RUN_DATE, reload_from, reload_to)
    result = run_pipeline(wh, *_feeds(spark, tables_dir), request, RUN_TS)
    return _mart_rows(result)


def run_incremental(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Load the days after the fact's latest date up to the day before `run_date`; returns
    the window's new mart rows (none when already up to date)."""
    wh = seeded_warehouse(spark, tables_dir, "incremental")
    result = run_pipeline(wh, *_feeds(spark, tables_dir), RunRequest("incremental", run_date),
                          RUN_TS)
    rows = _mart_rows(result)
    return rows if rows is not None else _empty_mart(spark)


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all four tables from every raw day, replacing rather than merging."""
    wh = Warehouse(spark, new_work_dir(spark, "full-refresh"))
    result = run_pipeline(wh, *_feeds(spark, tables_dir), RunRequest("full_refresh", RUN_DATE),
                          RUN_TS)
    return _mart_rows(result)


def load_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load undecoded JSON event lines end to end; returns the stored mart afterwards.

    Bad lines go to the quarantine with a reason. Period events come from the period feed and, after
    it, from the lines. They load whatever their date, also without a readable one, since a period may
    be announced long before or after the events inside it.
    """
    return loaded_event_lines(spark, tables_dir).read(MART).select(*columns(VEHICLE_OP_STATS))


def loaded_event_lines(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse after `load_event_lines`."""
    wh = seeded_warehouse(spark, tables_dir, "event-lines")
    events = take_in_lines(wh, t.read_table(spark, tables_dir, t.FEED_LINES))
    lines = events.drop("event_date", "source_date", "line_no")
    periods = _feeds(spark, tables_dir)[1].withColumn(FILE_COL, F.concat(F.lit("feed "), FILE_COL))
    later = lines.withColumn(FILE_COL, F.concat(F.lit("lines "), "source_file", F.lit(" "), FILE_COL))
    load_periods(wh, periods.unionByName(later), RUN_DATE, RUN_TS)
    days = events.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if days["lo"] is not None:
        request = RunRequest("reload", RUN_DATE, days["lo"].isoformat(), days["hi"].isoformat())
        run_pipeline(wh, later, periods, request, RUN_TS, periods_loaded=True)
    return wh


def daily_incremental_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental load for each requested incremental run, in run-date order, each
    on the tables the previous one left; returns the stored mart at the end."""
    wh = seeded_warehouse(spark, tables_dir, "backfill")
    requests = (t.read_table(spark, tables_dir, t.RUN_REQUESTS)
                .where(F.col("pipeline_mode") == "incremental")
                .orderBy("run_date", "run_id").select("run_date").collect())
    vfeed, pfeed = _feeds(spark, tables_dir)
    for r in requests:
        run_pipeline(wh, vfeed, pfeed, RunRequest("incremental", r["run_date"]), RUN_TS)
    return wh.read(MART).select(*columns(VEHICLE_OP_STATS))


def process_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work through the requested runs in order and report what each did to the tables.

    An invalid request ('invalid'), a window without days ('up_to_date') and one without input
    ('no_input') load nothing; a valid request that asks for it empties the tables first.
    """
    wh = seeded_warehouse(spark, tables_dir, "requests")
    feeds, asked = _feeds(spark, tables_dir), t.read_table(spark, tables_dir, t.RUN_REQUESTS)
    checked = resolve_windows(asked, F.lit(None).cast("date")).select("run_id", "valid")
    queue = asked.join(checked, "run_id").orderBy("requested_at", "run_id").collect()
    days = {r["day"] for feed in feeds for r in feed.select(utc_date("at").alias("day")).distinct().collect()} - {None}
    sizes, report = [wh.read(table).count() for table in TABLES], []
    for position, r in enumerate(queue, 1):
        status, window = "invalid", Window(None, None)
        if r["valid"] and r["drop_tables"] is not None:
            if r["drop_tables"]:
                wh.setup(drop=True)
                sizes = [0] * len(TABLES)
            request = RunRequest(r["pipeline_mode"], r["run_date"], r["reload_from"], r["reload_to"])
            window = resolve_window(request, wh.high_water_mark())
            if window.empty:
                status = "up_to_date"
            elif not (days if window.unbounded else days.intersection(window.days())):
                status = "no_input"
            else:
                status = "done"
                run_pipeline(wh, *feeds, request, RUN_TS, window=window)
                sizes = [wh.read(table).count() for table in TABLES]
        report.append((r["run_id"], position, status, window.lo, window.hi, *sizes))
    return spark.createDataFrame(report, "run_id bigint, position bigint, status string, window_from date, window_to date, "
                                         "periods bigint, fact_rows bigint, vehicles bigint, mart_rows bigint")


def resume_after_stop(spark: SparkSession, tables_dir: str, reload_from: str = SPAN[0],
                      reload_to: str = SPAN[1], stop_after: str = "vehicles") -> DataFrame:
    """A reload stopped after `stop_after` and started again ends with the tables of an
    uninterrupted run; returns the stored mart after the second run."""
    wh = seeded_warehouse(spark, tables_dir, "resume")
    request = RunRequest("reload", RUN_DATE, reload_from, reload_to)
    vfeed, pfeed = _feeds(spark, tables_dir)
    try:
        run_pipeline(wh, vfeed, pfeed, request, RUN_TS, stop_after=stop_after)
    except RunStopped:
        pass
    run_pipeline(wh, vfeed, pfeed, request, RUN_TS)
    return wh.read(MART).select(*columns(VEHICLE_OP_STATS))


class DiesInFactWrite(Warehouse):
    """A warehouse whose fact write puts only the latest day in place before it fails."""

    def put_fact_dates(self, folder: str, dates: list) -> None:
        super().put_fact_dates(folder, dates[-1:])
        raise RunStopped("fact_write")


def recover_incremental_run(spark: SparkSession, tables_dir: str,
                            run_dates: tuple[str, str] = ("2024-05-19", "2024-05-20")) -> DataFrame:
    """Two incremental runs, of which the first dies while it writes the fact's days; the second makes
    good the days left out before it loads its own. Returns the stored fact by day afterwards."""
    return recovered_warehouse(spark, tables_dir, *run_dates).read(FACT).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vehicle_id").alias("vehicles"),
        F.count("operating_period_id").alias("in_period"))


def recovered_warehouse(spark: SparkSession, tables_dir: str, first: str, second: str) -> Warehouse:
    """The warehouse after `recover_incremental_run`."""
    root, feeds = seeded_warehouse(spark, tables_dir, "recovery").root, _feeds(spark, tables_dir)
    try:
        run_pipeline(DiesInFactWrite(spark, root), *feeds, RunRequest("incremental", first), RUN_TS)
    except RunStopped:
        pass
    wh = Warehouse(spark, root)
    run_pipeline(wh, *feeds, RunRequest("incremental", second), RUN_TS)
    return wh


def setup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each requested run's table setup in request order: create missing tables, or
    drop and recreate them when the request asks; reports each action and the rows each
    table holds once all requests are applied."""
    wh = seeded_warehouse(spark, tables_dir, "setup")
    requests = (t.read_table(spark, tables_dir, t.RUN_REQUESTS)
                .orderBy("requested_at", "run_id").select("run_id", "drop_tables").collect())
    out = []
    for r in requests:
        actions = wh.setup(drop=bool(r["drop_tables"]))
        for table, action in actions.items():
            out.append((r["run_id"], table, action))
    report = spark.createDataFrame(out, "run_id bigint, table_name string, action string")
    sizes = spark.createDataFrame(
        [(table, wh.read(table).count()) for table in TABLES],
        "table_name string, rows_at_end bigint")
    return report.join(F.broadcast(sizes), "table_name").select(
        "run_id", "table_name", "action", "rows_at_end")
