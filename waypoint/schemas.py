"""Declared schemas of the event envelope and the modelled tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("at", T.StringType()),
])

DATA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("start", T.StringType()),
    T.StructField("finish", T.StringType()),
])

# One producer event, every field nullable; times stay text until parsed.
ENVELOPE = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("on", T.StringType()),
    T.StructField("at", T.StringType()),
    T.StructField("data", DATA),
    T.StructField("organization_id", T.StringType()),
])

# A landed event: the envelope with its partition dates, its file and its place in table order.
RAW_EVENTS = T.StructType([
    *ENVELOPE.fields, T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("_part_file", T.StringType()), T.StructField("_row_index", T.LongType()),
    T.StructField("event_date", T.DateType()), T.StructField("source_date", T.DateType()),
])

TS = T.TimestampNTZType()

OPERATING_PERIODS = T.StructType([
    T.StructField("operating_period_id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("created_at", TS),
    T.StructField("started_at", TS),
    T.StructField("ended_at", TS),
])

VEHICLE_EVENTS = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("event_at", TS),
    T.StructField("organization_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("operating_period_id", T.StringType()),
    T.StructField("is_first_update", T.BooleanType()),
    T.StructField("is_last_update", T.BooleanType()),
    T.StructField("is_first_op_update", T.BooleanType()),
    T.StructField("is_last_op_update", T.BooleanType()),
    T.StructField("event_date", T.DateType()),
])

VEHICLES = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("organization_id", T.StringType()),
    T.StructField("registered_at", TS),
    T.StructField("deregistered_at", TS),
    T.StructField("first_location_update_at", TS),
    T.StructField("first_location_latitude", T.DoubleType()),
    T.StructField("first_location_longitude", T.DoubleType()),
    T.StructField("last_location_update_at", TS),
    T.StructField("last_location_latitude", T.DoubleType()),
    T.StructField("last_location_longitude", T.DoubleType()),
])

VEHICLE_OP_STATS = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("operating_period_id", T.StringType()),
    T.StructField("first_op_update_at", TS),
    T.StructField("first_op_update_latitude", T.DoubleType()),
    T.StructField("first_op_update_longitude", T.DoubleType()),
    T.StructField("last_op_update_at", TS),
    T.StructField("last_op_update_latitude", T.DoubleType()),
    T.StructField("last_op_update_longitude", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
])

AUDIT_COLUMN = "_last_updated_at"

# Keys of the keyed tables.
KEYS = {
    "operating_periods": ["operating_period_id"],
    "vehicles": ["vehicle_id"],
    "vehicles_op_stats": ["vehicle_id", "operating_period_id"],
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
