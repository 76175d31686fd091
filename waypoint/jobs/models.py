"""Jobs on the modelled tables: distances, period reports and batch dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.geo import great_circle
from waypoint.jobs.events import all_periods
from waypoint.operators.merge import classify_changes
from waypoint.plans.fact import build_vehicle_events
from waypoint.plans.mart import vehicle_period_stats
from waypoint.plans.vehicles import vehicles_from_fact
from waypoint.schemas import VEHICLES, columns
from waypoint.sources import tables as t
from waypoint.sources.feeds import vehicle_rows

# Distance routine unit codes the unit report applies: kilometres, nautical miles, miles,
# and two codes that fall back to miles (lower case and NULL).
REPORTED_UNITS = ["K", "N", "M", "k", None]


def batch_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of the whole feed, built without writing (JSON files only)."""
    feed = t.read_feed_table(spark, tables_dir, t.VEHICLE_FEED)
    return build_vehicle_events(vehicle_rows(feed, json_files_only=True),
                                all_periods(spark, tables_dir)).fact


def vehicle_period_displacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each vehicle moved within each operating period: the straight-line distance
    from its first to its last update there."""
    return vehicle_period_stats(batch_fact(spark, tables_dir))


def vehicles_from_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle dimension as the whole feed alone defines it."""
    return vehicles_from_fact(batch_fact(spark, tables_dir))


def vehicles_changed_by_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each batch vehicle: 'new', 'changed' or 'same' against the stored dimension."""
    stored = t.read_table(spark, tables_dir, t.VEHICLES).select(*columns(VEHICLES))
    return classify_changes(stored, vehicles_from_batch(spark, tables_dir), ["vehicle_id"])


def great_circle_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between each stored vehicle's first and last position in km, mi and nmi."""
    dim = t.read_table(spark, tables_dir, t.VEHICLES)
    ends = ("first_location_latitude", "first_location_longitude",
            "last_location_latitude", "last_location_longitude")
    return dim.select("vehicle_id",
                      great_circle(*ends, "K").alias("distance_km"),
                      great_circle(*ends, "M").alias("distance_mi"),
                      great_circle(*ends, "N").alias("distance_nmi"))


def distance_unit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distance routine under each unit code, for every stored vehicle."""
    dim = t.read_table(spark, tables_dir, t.VEHICLES)
    units = F.array(*[F.lit(u).cast("string") for u in REPORTED_UNITS])
    per_unit = dim.select("*", F.explode(units).alias("unit"))
    return per_unit.select(
        "vehicle_id", "unit",
        great_circle("first_location_latitude", "first_location_longitude",
                     "last_location_latitude", "last_location_longitude",
                     F.col("unit")).alias("distance"))


def recompute_mart_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mart distances recomputed from their endpoints, with the difference."""
    mart = t.read_table(spark, tables_dir, t.MART)
    km = great_circle("first_op_update_latitude", "first_op_update_longitude",
                      "last_op_update_latitude", "last_op_update_longitude", "K")
    return mart.select("vehicle_id", "operating_period_id", km.alias("distance_km"),
                       F.col("distance_km").alias("stored_km")).withColumn(
        "difference_km", F.col("distance_km") - F.col("stored_km"))


def overlapping_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of periods that overlap or touch, and periods with missing or inverted bounds.

    Pairs come from an equi-join on the calendar days each period covers, so no
    nested-loop join is planned; a pair is found on the later of its two start days only.
    """
    periods = all_periods(spark, tables_dir)
    s, e = F.col("started_at"), F.col("ended_at")
    valid = periods.where(s.isNotNull() & e.isNotNull() & (s <= e))
    days = valid.select("operating_period_id", "started_at", "ended_at",
                        F.explode(F.sequence(F.to_date(s), F.to_date(e))).alias("day"))
    a, b = days.alias("a"), days.alias("b")
    pairs = a.join(b, (F.col("a.day") == F.col("b.day"))
                   & (F.col("a.operating_period_id") < F.col("b.operating_period_id"))
                   & (F.col("a.started_at") <= F.col("b.ended_at"))
                   & (F.col("b.started_at") <= F.col("a.ended_at"))
                   & (F.col("a.day") == F.to_date(F.greatest("a.started_at", "b.started_at"))))
    shared_from = F.greatest("a.started_at", "b.started_at")
    shared_to = F.least("a.ended_at", "b.ended_at")
    pair_rows = pairs.select(
        F.col("a.operating_period_id").alias("a"), F.col("b.operating_period_id").alias("b"),
        F.when(shared_from == shared_to, F.lit("touch")).otherwise(F.lit("overlap")).alias("kind"))
    bad = periods.where(s.isNull() | e.isNull() | (s > e)).select(
        F.col("operating_period_id").alias("a"), F.lit(None).cast("string").alias("b"),
        F.when(s.isNull() | e.isNull(), F.lit("open")).otherwise(F.lit("inverted")).alias("kind"))
    return pair_rows.unionByName(bad)


def vehicles_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles and update rows in each operating period."""
    fact = batch_fact(spark, tables_dir).where(F.col("operating_period_id").isNotNull())
    return fact.groupBy("operating_period_id").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_if(F.col("event") == "update").alias("updates"))


def period_coverage_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, fact rows inside an operating period and outside every one."""
    fact = batch_fact(spark, tables_dir)
    inside = F.col("operating_period_id").isNotNull()
    return fact.groupBy("event_date").agg(F.count_if(inside).alias("in_period"),
                                          F.count_if(~inside).alias("outside"))


def cross_organisation_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and period organization pairs that differ, counting tagged fact rows."""
    fact = batch_fact(spark, tables_dir).where(F.col("operating_period_id").isNotNull())
    periods = all_periods(spark, tables_dir).select(
        "operating_period_id", F.col("organization_id").alias("period_organization_id"))
    joined = fact.join(periods, "operating_period_id")
    differ = ~F.col("organization_id").eqNullSafe(F.col("period_organization_id"))
    return joined.where(differ).groupBy("organization_id", "period_organization_id").agg(
        F.count(F.lit(1)).alias("rows"))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vehicle displacement per period."""
    stats = vehicle_period_displacement(spark, tables_dir).where(F.col("distance_km").isNotNull())
    q = F.percentile_approx("distance_km", [0.5, 0.9], 10000)
    return stats.groupBy("operating_period_id").agg(
        F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "operating_period_id", "pairs", F.col("q")[0].alias("p50_km"),
        F.col("q")[1].alias("p90_km"))


