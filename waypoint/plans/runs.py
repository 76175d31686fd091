"""End-to-end loads: reload a window, load incrementally, or rebuild everything.

A run lands the raw layer, upserts the operating periods, builds the fact rows of its
window, derives vehicles and the distance mart from those new rows, and puts the fact's days
in place last. Every run is logged when it begins and when it ends. An incremental run first
redoes the windows of runs that stopped part way, each by itself, and only then takes its own
window from the fact's latest date. Every write is idempotent (keyed replace or partition
replace), so a rerun ends with the same tables.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.functions.names import file_date
from waypoint.functions.times import may_fall_within, text_within, utc_date
from waypoint.plans.fact import build_vehicle_events
from waypoint.plans.mart import vehicle_period_stats
from waypoint.plans.periods import non_create_events, period_batch
from waypoint.plans.vehicles import vehicles_from_fact
from waypoint.schemas import AUDIT_COLUMN
from waypoint.sinks.warehouse import FACT, MART, PERIODS, VEHICLE_DIM, Warehouse, audit
from waypoint.sources.feeds import FILE_COL, ROW_COL, unusable_vehicle_rows, vehicle_rows
from waypoint.sources.raw import strict_date

LOG = logging.getLogger(__name__)
MODES = ("reload", "incremental", "full_refresh")
STEPS = ("setup", "land", "periods", "fact_build", "vehicles", "mart", "fact_write")


class RunStopped(RuntimeError):
    """Raised after the named step when a run is asked to stop part way."""


class InvalidRun(ValueError):
    """A run request that must fail before anything is written."""


@dataclass(frozen=True)
class RunRequest:
    mode: str
    run_date: str
    reload_from: str | None = None
    reload_to: str | None = None
    drop_tables: bool = False


@dataclass(frozen=True)
class Window:
    lo: date | None
    hi: date | None
    unbounded: bool = False

    @property
    def empty(self) -> bool:
        return not self.unbounded and (self.lo is None or self.hi is None or self.lo > self.hi)

    def days(self) -> list[date]:
        if self.unbounded or self.empty:
            return []
        return [self.lo + timedelta(days=i) for i in range((self.hi - self.lo).days + 1)]

    def text(self) -> tuple[str | None, str | None]:
        return (self.lo.isoformat() if self.lo else None, self.hi.isoformat() if self.hi else None)


@dataclass
class RunResult:
    window: Window
    mart_rows: DataFrame | None = None
    rejected: DataFrame | None = None
    warnings: dict[str, int] = field(default_factory=dict)


def _parse_day(text: str | None) -> date | None:
    if text is None or len(text) != 10:
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def resolve_window(request: RunRequest, mark: date | None) -> Window:
    """The date window a run loads; `mark` is the fact's latest event date, read once."""
    if request.mode == "full_refresh":
        return Window(None, None, unbounded=True)
    run_day = _parse_day(request.run_date)
    if request.mode == "incremental":
        if run_day is None:
            raise InvalidRun(f"run_date must be YYYY-MM-DD, got {request.run_date!r}")
        last = run_day - timedelta(days=1)
        if mark is None:
            return Window(last, last)
        lo = mark + timedelta(days=1)
        return Window(lo, last) if lo <= last else Window(None, None)
    if request.mode == "reload":
        lo, hi = _parse_day(request.reload_from), _parse_day(request.reload_to)
        if lo is None or hi is None:
            raise InvalidRun("reload needs reload_from and reload_to as YYYY-MM-DD")
        if lo > hi:
            raise InvalidRun("reload_from is after reload_to")
        return Window(lo, hi)
    raise InvalidRun(f"unknown pipeline mode {request.mode!r}")


def resolve_windows(requests: DataFrame, mark: Column) -> DataFrame:
    """Validate every requested run and resolve its window, as one DataFrame.

    `mark` is the fact's latest event date (a literal or scalar column). Modes compare
    exactly; reload dates must be exact `YYYY-MM-DD` texts in order.
    """
    mode = F.col("pipeline_mode")
    lo, hi = strict_date("reload_from"), strict_date("reload_to")
    run_day = strict_date("run_date")
    inc_lo = F.coalesce(F.date_add(mark, 1), F.date_sub(run_day, 1))
    inc_hi = F.date_sub(run_day, 1)
    inc_empty = F.coalesce(inc_lo > inc_hi, F.lit(True))
    reason = (F.when(mode == "reload",
                     F.when(lo.isNull() | hi.isNull(), F.lit("bad_dates"))
                     .when(lo > hi, F.lit("reversed")))
              .when(mode.isin("incremental", "full_refresh"), F.lit(None))
              .otherwise(F.lit("bad_mode")))
    valid = reason.isNull()
    window_from = (F.when(mode == "reload", lo)
                   .when(mode == "incremental", F.when(~inc_empty, inc_lo)))
    window_to = (F.when(mode == "reload", hi)
                 .when(mode == "incremental", F.when(~inc_empty, inc_hi)))
    return requests.select(
        "run_id", valid.alias("valid"), reason.alias("reason"),
        F.when(valid, window_from).cast("date").alias("window_from"),
        F.when(valid, window_to).cast("date").alias("window_to"),
        (valid & (mode == "full_refresh")).alias("unbounded"),
        (valid & (mode == "incremental") & inc_empty).alias("empty"))


def landed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows as raw-layer rows: partition columns from the event time and file name."""
    return feed.select(
        utc_date("at").alias("event_date"), file_date("source_file").alias("source_date"),
        "source_file", "event", "on", "at", "data", "organization_id", FILE_COL, ROW_COL)


def _in_window(rows: DataFrame, window: Window) -> DataFrame:
    """Rows of the window's event days; those without a readable time go by their file's date."""
    if window.unbounded:
        return rows
    lo, hi = (F.to_date(F.lit(day)) for day in window.text())
    near = may_fall_within("at", window.lo, window.hi) | text_within("source_file", window.lo, window.hi)
    return rows.where(near).where(F.col("event_date").between(lo, hi)
                      | F.col("event_date").isNull() & F.col("source_date").between(lo, hi))


def load_periods(warehouse: Warehouse, events: DataFrame, run_date: str, run_ts: datetime,
                 replace: bool = False) -> int:
    """Upsert the periods of all `events` into the dimension, or make them its whole content,
    and snapshot them; returns how many period events are not of kind 'create'."""
    load_keyed(warehouse, PERIODS, audit(period_batch(events), run_ts), run_date, replace)
    return non_create_events(events).count()


def load_keyed(warehouse: Warehouse, table: str, batch: DataFrame, run_date: str, replace: bool) -> DataFrame:
    """Store a batch as the table's snapshot of the run date and load it from there: as the whole
    table, which then refers to the same files, or by key."""
    stored = warehouse.snapshot(table, batch, run_date)
    if replace:
        warehouse.adopt(table, warehouse.snapshot_folder(table, run_date))
    else:
        warehouse.upsert(table, stored)
    return stored


def run_pipeline(warehouse: Warehouse, vehicle_feed: DataFrame, period_feed: DataFrame,
                 request: RunRequest, run_ts: datetime | None = None,
                 stop_after: str | None = None, window: Window | None = None,
                 periods_loaded: bool = False) -> RunResult:
    """Run one load of the feeds into the warehouse; see the module docstring.

    `stop_after` names a step of `STEPS` after which the run raises `RunStopped`, to show
    that a rerun recovers. `window` is the window to load if the caller has resolved it. With
    `periods_loaded` the period dimension stays as the caller has loaded it. Returns the window,
    the window's new mart rows (before merging) and the rejected vehicle rows with their reasons.
    """
    spark = warehouse.spark
    run_ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None)
    run_id = uuid.uuid4().hex[:12]

    clock = [time.monotonic()]

    def done(step: str) -> None:
        now = time.monotonic()
        LOG.info("run %s: step %s took %.1fs", run_id, step, now - clock[0])
        clock[0] = now
        if stop_after == step:
            raise RunStopped(step)

    if request.mode not in MODES:
        raise InvalidRun(f"unknown pipeline mode {request.mode!r}")
    if request.mode == "reload":
        resolve_window(request, None)  # fail on bad dates before writing anything
    warehouse.setup(drop=request.drop_tables)
    done("setup")

    if request.mode == "incremental" and window is None:
        # Days that a stopped run left out may lie before the mark, so its window comes first, by itself.
        for mode, run_date, lo, hi in warehouse.unfinished_runs():
            run_pipeline(warehouse, vehicle_feed, period_feed, RunRequest(mode, run_date, *Window(lo, hi).text()),
                         run_ts, window=Window(lo, hi, unbounded=mode == "full_refresh"))
    window = window or resolve_window(request, warehouse.high_water_mark())
    if window.empty:
        return RunResult(window)
    warehouse.log_run(run_id, False, request.mode, request.run_date, window.lo, window.hi)
    full = request.mode == "full_refresh"

    # Land the raw layer for the window, then read it back pruned to the window.
    raw_vehicles = _in_window(landed_rows(vehicle_feed), window)
    raw_periods = _in_window(landed_rows(period_feed), window)
    warehouse.land_raw(raw_vehicles.unionByName(raw_periods))
    done("land")
    raw = _in_window(warehouse.read_raw(), window)

    # Operating periods: the batch's latest event per id, upserted (replaced on refresh).
    warnings = {}
    if not periods_loaded:
        dated = raw if full else raw.where(F.col("event_date").isNotNull())
        warnings["non_create_period_events"] = load_periods(warehouse, dated, request.run_date, run_ts, full)
    done("periods")

    # Fact rows of the window, written once: later steps, the table and its snapshot read these files.
    build = build_vehicle_events(vehicle_rows(raw, json_files_only=True), warehouse.read(PERIODS)).kept()
    folder = warehouse.write(FACT, audit(build.fact, run_ts))
    rejected = unusable_vehicle_rows(raw.where(F.col("source_file").endswith(".json"))).select(
        "source_file", "vehicle_id", "event", F.lit(None).cast("timestamp_ntz").alias("event_at"),
        "reason").unionByName(build.rejected)
    rejected_path = warehouse.path("rejected", f"run_id={run_id}")
    rejected.write.mode("errorifexists").parquet(rejected_path)
    build.release()
    fact = warehouse.read_folders(FACT, [folder])
    done("fact_build")

    load_keyed(warehouse, VEHICLE_DIM, audit(vehicles_from_fact(fact), run_ts), request.run_date, full)
    done("vehicles")

    mart_rows = load_keyed(warehouse, MART, audit(vehicle_period_stats(fact), run_ts), request.run_date, full)
    done("mart")

    # The fact goes last: only now does the high-water mark move.
    if full:
        warehouse.put(FACT, folder)
    else:
        warehouse.put_fact_dates(folder, window.days())
    warehouse.snapshot_fact(folder, request.run_date)
    warehouse.log_run(run_id, True, request.mode, request.run_date, window.lo, window.hi)
    done("fact_write")
    return RunResult(window, mart_rows.drop(AUDIT_COLUMN), spark.read.parquet(rejected_path), warnings)
