"""Alerts for registered vehicles that fall silent, raised while their events stream in.

Two events of one day are never more than 24 hours apart, so a silence can only follow the last event
of a vehicle's day. One small row per vehicle and day, which later batches can add to in any order,
is thus enough to find every silence, however late an event comes and however busy a vehicle is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypoint.session import new_work_dir
from waypoint.sources import tables as t
from waypoint.sources.feeds import EVENT_ORDER, vehicle_rows
from waypoint.streaming.jobs import read_table_stream, run_to_end

SILENT_FOR = "INTERVAL '24' HOUR"
ALERT_COLUMNS = ["vehicle_id", "last_seen_at", "alert_at", "resumed_at"]


def _merged(days: DataFrame) -> DataFrame:
    return days.groupBy("vehicle_id", "day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.max("registration").alias("registration"))


def vehicle_days(events: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: its first and last event's time, and its last register or deregister."""
    registration = F.when(F.col("event") != "update", F.struct(*EVENT_ORDER, "event"))
    return _merged(events.where(F.col("event").isin("register", "update", "deregister")).select(
        "vehicle_id", F.to_date("event_at").alias("day"), F.col("event_at").alias("first_at"),
        F.col("event_at").alias("last_at"), registration.alias("registration")))


def silences(days: DataFrame) -> DataFrame:
    """Every silence that rows of `vehicle_days`, of one or many batches, show so far.

    A vehicle is silent if it is registered and its next event comes more than 24 hours later, or
    hasn't come although some vehicle's event is more than 24 hours later.
    """
    clock = F.lit(days.agg(F.max("last_at")).first()[0]).cast("timestamp_ntz")
    in_turn = Window.partitionBy("vehicle_id").orderBy("day")
    known = _merged(days).select(
        "vehicle_id", F.col("last_at").alias("last_seen_at"), (F.col("last_at") + F.expr(SILENT_FOR)).alias("alert_at"),
        F.lead("first_at").over(in_turn).alias("resumed_at"),
        F.last("registration.event", ignorenulls=True).over(in_turn).alias("state"))
    return (known.where((F.col("state") == "register") & (F.coalesce("resumed_at", clock) > F.col("alert_at")))
            .select(*ALERT_COLUMNS))


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts in force after a log of changes: each one's latest state, without those withdrawn."""
    latest = F.max_by(F.struct("alert_at", "resumed_at", "change"), "batch_id").alias("latest")
    return (changes.groupBy("vehicle_id", "last_seen_at").agg(latest).where("latest.change != 'withdrawn'")
            .select("vehicle_id", "last_seen_at", "latest.alert_at", "latest.resumed_at"))


def _changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """How the alerts differ: 'raised', 'resumed' (also if that time is corrected) or 'withdrawn'."""
    both = (before.withColumn("was", F.lit(True)).alias("b")
            .join(now.withColumn("is", F.lit(True)).alias("n"), ["vehicle_id", "last_seen_at"], "full"))
    change = (F.when(F.col("was").isNull(), "raised").when(F.col("is").isNull(), "withdrawn")
              .when(~F.col("b.resumed_at").eqNullSafe(F.col("n.resumed_at")), "resumed"))
    return both.select("vehicle_id", "last_seen_at", F.coalesce("n.alert_at", "b.alert_at").alias("alert_at"),
                       F.col("n.resumed_at").alias("resumed_at"), change.alias("change")).where("change is not null")


def raise_silence_alerts(events: DataFrame, folder: str) -> None:
    """Take in what is new of a stream of vehicle events, and log how each batch changes the alerts.

    `folder`/alerts gets one row per alert raised, resumed or withdrawn, by `batch_id`; consumers follow it
    or read `standing_alerts`. A batch that is run again after a stop replaces its own rows, so no alert is
    lost or repeated. Each batch reads the stored rows per vehicle and day, never earlier events.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, earlier = batch.sparkSession, F.col("batch_id") < batch_id
        vehicle_days(batch).write.mode("overwrite").parquet(f"{folder}/days/batch_id={batch_id}")
        now = silences(spark.read.parquet(f"{folder}/days").where(F.col("batch_id") <= batch_id))
        # The first batch has no log to compare with.
        before = standing_alerts(spark.read.parquet(f"{folder}/alerts").where(earlier)) if batch_id else now.where("false")
        _changes(before, now).write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")

    run_to_end(events.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
               .trigger(availableNow=True).start())


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert each time a registered vehicle is silent for more than 24 hours.

    The feed is streamed, stopped and started again; the alerts in force at the end are returned."""
    work = new_work_dir(spark, "stream-silence")
    for _ in range(2):
        raise_silence_alerts(vehicle_rows(read_table_stream(spark, tables_dir, t.VEHICLE_FEED)), work)
    return standing_alerts(spark.read.parquet(f"{work}/alerts"))
