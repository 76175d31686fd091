"""Jobs that are SQL over the modelled tables, and reports on single vehicles' movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.geo import register_distance_function
from waypoint.functions.times import seconds_between
from waypoint.jobs.events import all_vehicle_rows
from waypoint.jobs.models import batch_fact
from waypoint.sources import tables as t
from waypoint.sources.feeds import EVENT_ORDER

ORGANISATION_PERIODS = """
    SELECT v.organization_id, m.operating_period_id, p.started_at, p.ended_at,
           count(*) AS vehicles, sum(m.distance_km) AS total_km, max(m.distance_km) AS longest_km
    FROM (SELECT vehicle_id, operating_period_id, nullif(distance_km, double('NaN')) AS distance_km
          FROM {mart_op_stats}) m
    LEFT JOIN {dim_vehicles} v ON v.vehicle_id = m.vehicle_id
    LEFT JOIN {dim_operating_periods} p ON p.operating_period_id = m.operating_period_id
    GROUP BY ALL
"""

# Steps are split by vehicle, period and day; a day's first step starts at the last position of the
# vehicle's day before in that period, so no task holds a whole vehicle.
PATH_LENGTHS = """
    WITH positions AS (
        SELECT vehicle_id, operating_period_id, event_date, rank, latitude, longitude,
               NOT (isnull(latitude) OR isnull(longitude) OR isnan(latitude) OR isnan(longitude)) AS placed
        FROM {fact} WHERE event = 'update' AND operating_period_id IS NOT NULL),
    steps AS (
        SELECT *, calculate_distance(latitude, longitude,
                   lead(latitude) OVER next_in_day, lead(longitude) OVER next_in_day, 'K') AS km
        FROM positions WHERE placed
        WINDOW next_in_day AS (PARTITION BY vehicle_id, operating_period_id, event_date ORDER BY rank)),
    days AS (
        SELECT vehicle_id, operating_period_id, event_date, count(*) AS positions, coalesce(sum(km), 0) AS km,
               min_by(struct(latitude, longitude), rank) AS first, max_by(struct(latitude, longitude), rank) AS last
        FROM steps GROUP BY ALL),
    joined AS (
        SELECT *, lead(first) OVER (PARTITION BY vehicle_id, operating_period_id ORDER BY event_date) AS then
        FROM days),
    lengths AS (
        SELECT vehicle_id, operating_period_id, sum(positions) AS positions,
               sum(km + coalesce(calculate_distance(last.latitude, last.longitude, then.latitude, then.longitude, 'K'), 0)) AS path_km
        FROM joined GROUP BY ALL)
    SELECT vehicle_id, operating_period_id, coalesce(positions, 0) AS positions, path_km
    FROM (SELECT DISTINCT vehicle_id, operating_period_id FROM positions)
    LEFT JOIN lengths USING (vehicle_id, operating_period_id)
"""

SPAN_END = "2024-05-20 00:00:00"
SILENT_HOURS = 24


def stored_tables_query(spark: SparkSession, tables_dir: str, text: str) -> DataFrame:
    """Run SQL over the stored tables; `text` names them in braces, such as `{dim_vehicles}`."""
    names = (t.PERIODS, t.FACT, t.VEHICLES, t.MART)
    return spark.sql(text, **{name: t.read_table(spark, tables_dir, name) for name in names if f"{{{name}}}" in text})


def organisation_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and distance per organisation and operating period, as the tables are stored."""
    return stored_tables_query(spark, tables_dir, ORGANISATION_PERIODS)


def vehicle_period_path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distance each vehicle travelled within each period, from position to position."""
    register_distance_function(spark)
    return spark.sql(PATH_LENGTHS, fact=batch_fact(spark, tables_dir))


def silent_vehicles(spark: SparkSession, tables_dir: str, end: str = SPAN_END, hours: float = SILENT_HOURS) -> DataFrame:
    """Vehicles that are registered at `end` but sent no update for more than `hours` before it.

    One aggregation with partial results. A vehicle without updates is silent since it registered.
    """
    until = F.lit(end).cast("timestamp_ntz")
    order, event = F.struct(*EVENT_ORDER), F.col("event")
    state = F.when(event.isin("register", "deregister"), order)
    found = all_vehicle_rows(spark, tables_dir).where(F.col("event_at") < until).groupBy("vehicle_id").agg(
        F.max_by(F.struct("event", "organization_id", F.col("event_at").alias("registered_at")), state).alias("state"),
        F.max(F.when(event == "update", F.col("event_at"))).alias("last_update_at"))
    since = F.coalesce("last_update_at", "registered_at")
    silent = seconds_between(since, until) / 3600
    return (found.where("state.event = 'register'")
            .select("vehicle_id", "state.organization_id", "state.registered_at", "last_update_at")
            .withColumn("silent_hours", silent).where(F.col("silent_hours") > hours))
