"""The modelled tables on shared storage, and how each is written.

Layout under one root folder (any Hadoop path: local, HDFS, object store):

* `raw/` - landed events, partitioned by `event_date` then `source_date`.
* `vehicles_events/`, `operating_periods/`, `vehicles/`, `vehicles_op_stats/` - the modelled tables.
  Each is cut into parts: the fact by `event_date`, the others by a hash of their key. A write makes a
  new `v=<version>` folder with just the parts it changes.
* `_commits/` - which folder holds each part. A write appends one file here when all its rows are
  stored; only then do readers see it. A stopped write therefore changes nothing, a table is never
  read and overwritten in one job, and parts that a write doesn't touch keep their files.
* `snapshots/<table>/run_date=<d>/` - the rows a run produced; the latest of a run date counts.
* `_runs/` - runs begun and finished, so that a later run can make good what a stopped one left.
* `quarantine/` - raw lines that could not be parsed, with the reason.

A table may start from files stored elsewhere (`adopt`), which stay as they are. Old versions are
kept; removing them is a retention task for the operator. One writer at a time per root is assumed.

Partitioned writes carry a `rebalance` hint: adaptive execution then sizes the output
partitions (coalescing small ones, splitting a hot date across tasks), so a date directory
gets a few well-sized files instead of one file per task, and no task holds a whole day.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waypoint.operators.merge import upsert as merge
from waypoint.schemas import (AUDIT_COLUMN, KEYS, OPERATING_PERIODS, RAW_EVENTS, VEHICLE_EVENTS, VEHICLE_OP_STATS,
                              VEHICLES)
from waypoint.sources.feeds import FILE_COL, ROW_COL

PERIODS = "operating_periods"
FACT = "vehicles_events"
VEHICLE_DIM = "vehicles"
MART = "vehicles_op_stats"
TABLES = (PERIODS, FACT, VEHICLE_DIM, MART)

SCHEMAS = {
    PERIODS: OPERATING_PERIODS,
    FACT: VEHICLE_EVENTS,
    VEHICLE_DIM: VEHICLES,
    MART: VEHICLE_OP_STATS,
}

# Parts of the keyed tables. The number is fixed, as stored rows are found by it; parts hold many files.
KEY_PARTS = {PERIODS: 1, VEHICLE_DIM: 16, MART: 16}

COMMITS = "version string, table_name string, part string, folder string"
RUNS = "logged string, run_id string, finished boolean, mode string, run_date string, window_from date, window_to date"


def with_audit(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(AUDIT_COLUMN, T.TimestampNTZType())])


def part_column(table: str) -> str:
    return "event_date" if table == FACT else "part"


def part_of(table: str) -> Column:
    """The part that a row belongs to."""
    return F.col("event_date") if table == FACT else F.pmod(F.xxhash64(*KEYS[table]), F.lit(KEY_PARTS[table])).cast("int")


def part_value(table: str, part: str):
    return date.fromisoformat(part) if table == FACT else int(part)


@dataclass
class Stored:
    """Where a table's rows lie: `base` for all parts that `folders` doesn't name. A part without
    rows has no folder."""

    base: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)


class Warehouse:
    """Read and write the modelled tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[tuple] | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read_log(self, name: str, schema: str) -> list[tuple]:
        try:
            return sorted((tuple(r) for r in self.spark.read.schema(schema).parquet(self.path(name)).collect()),
                          key=lambda r: r[0])
        except AnalysisException:
            return []

    def _append(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.path(name))

    # ---- commits -----------------------------------------------------------------------
    def commits(self) -> list[tuple]:
        """The commit log, one row per changed part. It is read once per Warehouse object, which is
        the single writer, and kept current by `commit`."""
        if self._log is None:
            self._log = self._read_log("_commits", COMMITS)
        return self._log

    def commit(self, changes: list[tuple[str, str | None, str | None]]) -> str:
        """Make (table, part, folder) changes current at once; part None stands for the whole table."""
        log, version = self.commits(), f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = [(version, *change) for change in changes]
        self._append("_commits", rows, COMMITS)
        log += rows
        return version

    def stored(self, table: str, until: str | None = None) -> Stored | None:
        """Where the table's current rows lie, or those of an earlier version; None if it isn't there."""
        found = None
        for version, name, part, folder in self.commits():
            if name != table or (until is not None and version > until):
                continue
            if part is None:
                found = Stored(folder)
            else:
                found.folders[part] = folder
                if len(found.folders) == KEY_PARTS.get(table):
                    found.base = None
        return found

    def exists(self, table: str) -> bool:
        return self.stored(table) is not None

    # ---- reading -----------------------------------------------------------------------
    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """Rows of version folders, or of single parts in them, with `v`, the version, and the part."""
        schema = with_audit(SCHEMAS[table])
        if table != FACT:
            schema = schema.add("part", T.IntegerType())
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)

    def read(self, table: str, parts: list[str] | None = None, placed: bool = False) -> DataFrame:
        """The table's current rows, or those of some parts (none if it was never written).

        With `placed`, each row comes with its file and its place in it, which tell equal rows apart.
        """
        schema = with_audit(SCHEMAS[table])
        where = self.stored(table) or Stored()
        wanted = [f for part, f in where.folders.items() if f and (parts is None or part in parts)]
        place = [F.col("_metadata.file_path").alias(FILE_COL), F.col("_metadata.row_index").alias(ROW_COL)] if placed else []
        found = [self.read_folders(table, wanted).select(*schema.fieldNames(), *place)] if wanted else []
        if where.base:
            base = self.spark.read.schema(schema).parquet(where.base).select(*schema.fieldNames(), *place)
            if where.folders:
                part = part_of(table)
                base = base.where(part.isNull() | ~part.isin([part_value(table, p) for p in where.folders]))
            if parts is not None:
                base = base.where(part_of(table).isin([part_value(table, p) for p in parts]))
            found.append(base)
        if not found:
            return self.spark.createDataFrame([], schema if not placed else T.StructType(
                [*schema, T.StructField(FILE_COL, T.StringType()), T.StructField(ROW_COL, T.LongType())]))
        return found[0] if len(found) == 1 else found[0].union(found[1])

    # ---- writing -----------------------------------------------------------------------
    def write(self, table: str, rows: DataFrame) -> str:
        """Store rows in a new version folder that no reader sees before it is committed."""
        folder = self.path(table, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        columns, part = with_audit(SCHEMAS[table]).fieldNames(), part_column(table)
        if table != FACT:
            rows, columns = rows.withColumn(part, part_of(table)), [*columns, part]
        (rows.select(*columns).hint("rebalance", part).write.mode("errorifexists")
         .partitionBy(part).parquet(folder))
        return folder

    def parts_in(self, table: str, folder: str) -> dict[str, str]:
        """The parts that a version folder holds, each with its own folder."""
        mark = f"/{part_column(table)}="
        names = {path.rsplit(mark, 1)[1].split("/")[0] for path in self.read_folders(table, [folder]).inputFiles()}
        return {name: f"{folder}{mark}{name}" for name in names}

    def put(self, table: str, folder: str, parts: list[str] | None = None) -> None:
        """Make a written folder the content of `parts`, some of which it may leave empty, or of the
        whole table."""
        held = self.parts_in(table, folder)
        whole = [(table, None, None)] if parts is None else []
        self.commit(whole + [(table, part, held.get(part)) for part in (held if parts is None else parts)])

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make `rows` the table's whole content."""
        self.put(table, self.write(table, rows))

    def adopt(self, table: str, folder: str) -> None:
        """Make Parquet files that are stored already the table's whole content, where they lie."""
        self.commit([(table, None, folder)])

    def upsert(self, table: str, batch: DataFrame) -> None:
        """Insert or replace the batch's keys, rewriting only the parts of the table that hold them.

        `batch` should be a stored table: it is read for its parts, for its keys and to write.
        """
        touched = [str(r[0]) for r in batch.select(part_of(table)).distinct().collect()]
        if touched:
            rows = merge(self.read(table, touched), batch.select(*with_audit(SCHEMAS[table]).fieldNames()), KEYS[table])
            self.put(table, self.write(table, rows), touched)

    def replace_fact_dates(self, rows: DataFrame, dates: list) -> None:
        """Replace the fact's rows of `dates` with `rows`; dates left without rows end empty."""
        if dates:
            self.put_fact_dates(self.write(FACT, rows), dates)

    def put_fact_dates(self, folder: str, dates: list) -> None:
        """As `replace_fact_dates`, with rows that `write` has stored."""
        if not self.exists(FACT):
            self.commit([(FACT, None, None)])
        self.put(FACT, folder, [day.isoformat() for day in dates])

    def high_water_mark(self):
        """Latest `event_date` holding fact rows, or None for an empty fact."""
        row = self.read(FACT).agg(F.max("event_date").alias("d")).first()
        return row["d"] if row else None

    # ---- setup -------------------------------------------------------------------------
    def setup(self, drop: bool = False) -> dict[str, str]:
        """Create the four tables if missing; with `drop`, empty and recreate them."""
        existed = {table: self.exists(table) for table in TABLES}
        made = [(table, None, None) for table in TABLES if drop or not existed[table]]
        if made:
            self.commit(made)
        return {table: "created" if not existed[table] else "recreated" if drop else "kept" for table in TABLES}

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the current tables as temporary views for `spark.sql`, e.g.
        `SELECT ... FROM vehicles_op_stats WHERE operating_period_id = 'op_20'`."""
        names = []
        for table in TABLES:
            self.read(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    # ---- runs --------------------------------------------------------------------------
    def log_run(self, run_id: str, finished: bool, mode: str, run_date: str, lo: date | None, hi: date | None) -> None:
        self._append("_runs", [(f"{time.time_ns():020d}", run_id, finished, mode, run_date, lo, hi)], RUNS)

    def unfinished_runs(self) -> list[tuple]:
        """Mode, run date and window of the runs that stopped part way, oldest first.

        A run that finished later makes good every earlier one whose window lies within its own.
        """
        begun: dict[str, tuple] = {}
        for _, run_id, finished, *run in self._read_log("_runs", RUNS):
            if not finished:
                begun[run_id] = tuple(run)
                continue
            lo, hi = run[2:]
            begun = {other: r for other, r in begun.items()
                     if other != run_id and not (lo is None or r[2] is not None and lo <= r[2] and r[3] <= hi)}
        return list(begun.values())

    # ---- snapshots, raw layer, quarantine ------------------------------------------------
    def snapshot(self, table: str, rows: DataFrame, run_date: str) -> DataFrame:
        """Store `rows` as the table's snapshot for `run_date`, which replaces an earlier one of that
        date, and return them as stored."""
        folder = self.path("snapshots", table, f"run_date={run_date}", f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        rows.hint("rebalance").write.mode("errorifexists").parquet(folder)
        self.commit([(f"snapshots/{table}", run_date, folder)])
        return self.spark.read.parquet(folder)

    def snapshot_fact(self, folder: str, run_date: str) -> None:
        """Let the fact's snapshot for `run_date` refer to rows that `write` has stored."""
        self.commit([(f"snapshots/{FACT}", run_date, folder)])

    def snapshot_folder(self, table: str, run_date: str) -> str | None:
        """Where the latest snapshot of `run_date` lies."""
        folders = [folder for _, name, part, folder in self.commits() if (name, part) == (f"snapshots/{table}", run_date)]
        return folders[-1] if folders else None

    def read_snapshot(self, table: str, run_date: str) -> DataFrame:
        """The rows of the snapshot of `run_date` (none without one)."""
        folder = self.snapshot_folder(table, run_date)
        if folder is None:
            return self.spark.createDataFrame([], with_audit(SCHEMAS[table]))
        if table == FACT and folder.startswith(self.path(FACT)):
            return self.read_folders(FACT, [folder]).select(*with_audit(VEHICLE_EVENTS).fieldNames())
        return self.spark.read.parquet(folder)

    def mark_date(self, table: str, day: str) -> None:
        """Keep the table's current state as its snapshot of `day`. It refers to the files that hold the
        table now, so nothing is written twice."""
        self.commit([(f"dates/{table}", day, None)])

    def marked_dates(self, table: str) -> list[tuple[str, Stored]]:
        """Each marked day in order, with where the table's rows lay then; a day marked again counts once."""
        marks = {day: version for version, name, day, _ in self.commits() if name == f"dates/{table}"}
        return [(day, self.stored(table, until=version) or Stored()) for day, version in sorted(marks.items())]

    def land_raw(self, rows: DataFrame) -> None:
        """Write raw events partitioned by event_date then source_date, replacing only the
        partitions present in `rows`."""
        (rows.hint("rebalance", "event_date", "source_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "source_date").parquet(self.path("raw")))

    def read_raw(self) -> DataFrame:
        """All landed events; none if nothing was landed yet."""
        try:
            return self.spark.read.schema(RAW_EVENTS).parquet(self.path("raw"))
        except AnalysisException:
            return self.spark.createDataFrame([], RAW_EVENTS)

    def raw_days(self, lo: str | None = None, hi: str | None = None) -> DataFrame:
        """Raw events of the event days in [lo, hi] (all days when both are missing); the
        bounds are partition filters, so other days are not read. A day with no data gives
        no rows."""
        raw = self.read_raw()
        if lo is not None:
            raw = raw.where(F.col("event_date") >= F.to_date(F.lit(lo)))
        if hi is not None:
            raw = raw.where(F.col("event_date") <= F.to_date(F.lit(hi)))
        return raw

    def quarantine(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path("quarantine"))

    def read_quarantine(self) -> DataFrame:
        """All quarantined lines."""
        schema = "source_file string, line_no bigint, line string, reason string"
        try:
            return self.spark.read.schema(schema).parquet(self.path("quarantine"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


def audit(rows: DataFrame, run_ts: datetime) -> DataFrame:
    """Add the `_last_updated_at` audit column with the run's timestamp."""
    return rows.withColumn(AUDIT_COLUMN,
                           F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
