"""Typed readers for the registry and forecasting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOMS_SCHEMA = T.StructType([
    T.StructField("room_id", T.LongType()),
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("room_name", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

SENSORS_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("removed_at", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("cutoff", T.TimestampNTZType()),
    T.StructField("devices", T.ArrayType(T.StringType())),
])

SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("cutoff", T.TimestampNTZType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

SUBMITTED_FORECASTS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("device", T.StringType()),
    T.StructField("activation_predicted", T.LongType()),
])

SCORED_HOURS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("hour_slot", T.LongType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

HEARTBEATS_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("battery_percent", T.IntegerType()),
])

SCHEMAS = {
    "rooms": ROOMS_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "submitted_forecasts": SUBMITTED_FORECASTS_SCHEMA,
    "scored_hours": SCORED_HOURS_SCHEMA,
    "heartbeats": HEARTBEATS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its fixed schema.

    The activation log has its own reader,
    :func:`roomcast.sources.activations.read_activations`.
    """
    if name == "activations":
        from roomcast.sources.activations import read_activations
        return read_activations(spark, f"{base_dir}/activations.parquet")
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
