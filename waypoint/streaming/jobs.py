"""Structured Streaming versions of landing, tagging, quality counts and distances.

Sources are file streams over the feed tables; progress lives in checkpoint folders, so a
stopped query restarts where it left off. Sinks are either Spark's file sink, which
commits each micro-batch exactly once through its own log, or `foreachBatch` writers that
replace a keyed table version per batch (idempotent when a batch is replayed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.geo import great_circle
from waypoint.functions.times import iso_to_utc
from waypoint.jobs.checks import carries_period_bounds, location_time_mismatch
from waypoint.jobs.events import all_periods
from waypoint.functions.names import is_json_file
from waypoint.jobs.ingest import RAW_COLUMNS
from waypoint.operators.intervals import tag_with_interval
from waypoint.plans.landing import dated_rows, events_and_bad_lines
from waypoint.session import new_work_dir
from waypoint.sources import tables as t
from waypoint.sources.feeds import EVENT_ORDER, FILE_COL, ROW_COL, vehicle_rows


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      files_per_batch: int = 1) -> DataFrame:
    """A stored table read as a stream of its files, oldest first, with table order.

    The table is a folder of part files or a single file of `tables_dir`; new files that appear in
    the folder, or beside the file under the same name pattern, join the stream.
    """
    static = t.read_table(spark, tables_dir, name)
    stream = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", files_per_batch)
    if any(path.endswith(f"/{name}.parquet") for path in static.inputFiles()):
        stream = stream.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir)
    else:
        stream = stream.parquet(f"{tables_dir}/{name}.parquet")
    return stream.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                         F.col("_metadata.row_index").alias(ROW_COL))


def run_to_end(query) -> None:
    """Wait until a streaming query has taken in all there is, and pass its error on."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def land_stream(lines: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Land a stream of raw lines: good events to the raw layer (partitioned by event date
    then file date), bad lines to the quarantine. Both are exactly-once file sinks."""
    rows, bad = events_and_bad_lines(dated_rows(lines.where(is_json_file("source_file"))))
    q1 = (rows.writeStream.format("parquet").partitionBy("event_date", "source_date")
          .option("checkpointLocation", f"{checkpoint}/raw").trigger(availableNow=True)
          .start(raw_path))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(availableNow=True).start(quarantine_path))
    run_to_end(q1)
    run_to_end(q2)


def stream_land_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw event lines as a stream, stop, restart, and read the raw layer back:
    no line is lost or landed twice."""
    work = new_work_dir(spark, "stream-landing")
    for _ in range(2):
        lines = read_table_stream(spark, tables_dir, t.FEED_LINES).drop(FILE_COL, ROW_COL)
        land_stream(lines, f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoints")
    return spark.read.parquet(f"{work}/raw").select(*RAW_COLUMNS)


def stream_period_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag streaming vehicle events with their operating period (periods held
    fixed); the result equals the batch tagging whatever the arrival order.

    Each micro-batch is tagged as a whole and writes its own partition, which a replay replaces."""
    work = new_work_dir(spark, "stream-tagging")
    periods = all_periods(spark, tables_dir).cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        (tag_with_interval(batch, periods).select("vehicle_id", "event", "event_at", "operating_period_id")
         .write.mode("overwrite").parquet(f"{work}/out/batch_id={batch_id}"))

    for _ in range(2):
        events = vehicle_rows(read_table_stream(spark, tables_dir, t.VEHICLE_FEED))
        run_to_end(events.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    periods.unpersist()
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def quality_counts(feed: DataFrame) -> DataFrame:
    """Running warning counts per UTC event day of a (streaming) feed."""
    day = F.to_date(iso_to_utc("at"))
    dated = feed.select(day.alias("event_date"),
                        location_time_mismatch().alias("mismatch"),
                        carries_period_bounds().alias("bounds"),
                        (~F.coalesce(F.col("on") == "vehicle", F.lit(False))).alias("ignored"))
    return dated.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("mismatch").alias("location_time_mismatches"),
        F.count_if("bounds").alias("vehicle_rows_with_bounds"),
        F.count_if("ignored").alias("ignored_entity_rows"))


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep per-day warning counts current while the vehicle feed streams in; each batch
    rewrites the day rows it changed (update mode), keyed by day."""
    work = new_work_dir(spark, "stream-quality")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(f"{work}/out"))

    feed = read_table_stream(spark, tables_dir, t.VEHICLE_FEED)
    query = (quality_counts(feed).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
             .start())
    run_to_end(query)
    return spark.read.parquet(f"{work}/out").select(
        "event_date", "rows", "location_time_mismatches", "vehicle_rows_with_bounds",
        "ignored_entity_rows")


ENDS = {"first": F.min_by, "last": F.max_by}


def endpoints(updates: DataFrame) -> DataFrame:
    """Per vehicle and period, the first and the last of the given endpoint rows in rank order."""
    return updates.groupBy("vehicle_id", "operating_period_id").agg(
        *[pick(end, f"{end}.order").alias(end) for end, pick in ENDS.items()])


def stream_vehicle_period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep vehicle-period distances current as events stream in.

    Each micro-batch writes the first and last update of the vehicle-period pairs it touched. The
    current distances combine these rows when they are read, so no state is held between batches
    and late events count however late they are. The lifecycle check needs a vehicle's whole
    history, so this live view covers every vehicle; the batch load applies the check when it
    builds the mart.
    """
    work = new_work_dir(spark, "stream-stats")
    periods = all_periods(spark, tables_dir).cache()
    position = F.struct(F.struct(*EVENT_ORDER).alias("order"), F.col("event_at").alias("at"),
                        F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = (tag_with_interval(batch, periods).where(F.col("operating_period_id").isNotNull())
                   .select("vehicle_id", "operating_period_id", *[position.alias(end) for end in ENDS]))
        (endpoints(updates).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{work}/updates"))

    events = vehicle_rows(read_table_stream(spark, tables_dir, t.VEHICLE_FEED), json_files_only=True)
    query = (events.where(F.col("event") == "update").writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    periods.unpersist()
    current = endpoints(spark.read.parquet(f"{work}/updates"))
    return current.select(
        "vehicle_id", "operating_period_id",
        *[F.col(f"{end}.{part}").alias(f"{end}_op_update_{name}") for end in ENDS
          for part, name in (("at", "at"), ("lat", "latitude"), ("lng", "longitude"))],
        great_circle("first.lat", "first.lng", "last.lat", "last.lng", "K").alias("distance_km"))
