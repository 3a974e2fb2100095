"""The raw activation log: fixed-schema reading, validation and quarantine.

A log row is one sensor firing as the gateway stored it. Its ``time`` is
text and may be malformed, its ``device`` may be padded or empty. A row is
a *valid event* when its trimmed time is a real ``yyyy-MM-dd HH:mm:ss`` and
its trimmed device is non-empty; every operator downstream works on valid
events only, repeated rows counting each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.functions.text import trim_ws
from roomcast.functions.timeslots import parse_event_time

ACTIVATIONS_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("device_activated", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Rejection reasons, in the order they are tested; the first that applies wins.
REASONS = ("null_time", "bad_time", "null_device", "blank_device")
VALID = "valid"


def read_activations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw log with its explicit schema (never inferred).

    ``fmt`` is ``"parquet"`` or ``"csv"`` (a headed CSV in the same column
    order).
    """
    reader = spark.read.schema(ACTIVATIONS_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def rejection_reason(time_text: Column, device_text: Column, parsed: Column) -> Column:
    """The first rejection reason that applies to a raw row, else 'valid'."""
    return (F.when(time_text.isNull(), F.lit("null_time"))
            .when(parsed.isNull(), F.lit("bad_time"))
            .when(device_text.isNull(), F.lit("null_device"))
            .when(trim_ws(device_text) == "", F.lit("blank_device"))
            .otherwise(F.lit(VALID)))


def classify_activations(raw: DataFrame) -> DataFrame:
    """Add ``parsed_time``, ``device_trimmed`` and ``reason`` to raw log rows."""
    parsed = parse_event_time(F.col("time"))
    return (raw
            .withColumn("parsed_time", parsed)
            .withColumn("device_trimmed", trim_ws(F.col("device")))
            .withColumn("reason", rejection_reason(F.col("time"), F.col("device"),
                                                   F.col("parsed_time"))))


def valid_events(raw: DataFrame) -> DataFrame:
    """Typed valid events: ``time, device, device_activated, received_at``.

    Only built-in expressions are used, so the filter runs inside the scan's
    code-generated stage and Parquet reads only the four columns.
    """
    parsed = parse_event_time(F.col("time"))
    device = trim_ws(F.col("device"))
    return (raw
            .select(parsed.alias("time"), device.alias("device"),
                    F.col("device_activated"), F.col("received_at"))
            .where(F.col("time").isNotNull() & F.col("device").isNotNull()
                   & (F.col("device") != "")))


def ingest_activations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into typed valid rows and rejected rows.

    Returns ``(typed, quarantine)``: ``typed`` has the schema of
    :func:`valid_events`; ``quarantine`` keeps the raw columns unchanged plus
    the ``reason`` the row was rejected.
    """
    quarantine = (classify_activations(raw).where(F.col("reason") != VALID)
                  .select("time", "device", "device_activated", "received_at", "reason"))
    return valid_events(raw), quarantine


def write_ingested(spark: SparkSession, source_path: str, typed_path: str,
                   quarantine_path: str, fmt: str = "parquet") -> tuple[int, int]:
    """Read the log, write valid rows and rejected rows as two Parquet tables.

    A rerun replaces both outputs. The raw log is classified once and kept
    only for the two writes; returns the row counts written.
    """
    raw = read_activations(spark, source_path, fmt)
    classified = classify_activations(raw).persist()
    try:
        typed = (classified.where(F.col("reason") == VALID)
                 .select(F.col("parsed_time").alias("time"),
                         F.col("device_trimmed").alias("device"),
                         "device_activated", "received_at"))
        quarantine = (classified.where(F.col("reason") != VALID)
                      .select("time", "device", "device_activated", "received_at", "reason"))
        typed.write.mode("overwrite").parquet(typed_path)
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return (spark.read.parquet(typed_path).count(), spark.read.parquet(quarantine_path).count())
