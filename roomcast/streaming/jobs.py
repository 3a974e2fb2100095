"""Streaming versions of ingest, roll-up, panel maintenance and live counts.

Sources read the log's Parquet landing folder with the fixed schema, a few
files per micro-batch. Progress lives in each query's checkpoint folder, so
a restarted query resumes where it stopped; the sinks in
:mod:`roomcast.streaming.sinks` make replayed batches harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomcast.functions.timeslots import floor_hour
from roomcast.operators.panel import GridBounds, PANEL_COLUMNS, assemble_panel, by_device, hour_grid
from roomcast.sources.activations import (
    ACTIVATIONS_SCHEMA,
    classify_activations,
    valid_events,
)
from roomcast.streaming.sinks import latest_rows, read_appended, read_latest, write_batch, write_merging

# Rows stored more than this long after their event time are too late for
# the live views.
LATENESS = "24 hours"
LATE_MICROS = 24 * 3600 * 1_000_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str
    quarantine: str | None = None


def activation_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The raw log as a stream of new Parquet files under ``landing``."""
    return (spark.readStream.schema(ACTIVATIONS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _on_time(events: DataFrame) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("time"), F.col("received_at"))
    return events.where(delay <= LATE_MICROS)


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    return writer.start()


def start_ingest(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append typed valid rows to ``output`` and rejected rows, with a reason, to ``quarantine``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_activations(batch).persist()
        typed = (classified.where(F.col("reason") == "valid")
                 .select(F.col("parsed_time").alias("time"), F.col("device_trimmed").alias("device"),
                         "device_activated", "received_at"))
        rejected = (classified.where(F.col("reason") != "valid")
                    .select("time", "device", "device_activated", "received_at", "reason"))
        write_batch(typed, batch_id, paths.output)
        write_batch(rejected, batch_id, paths.quarantine)
        classified.unpersist()

    return _run(stream.writeStream.foreachBatch(each)
                .option("checkpointLocation", paths.checkpoint), available_now)


def ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(spark, paths.output)


def start_hourly_rollup(stream: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per device and wall-clock hour the first and last firing, sum and count.

    Rows stored too late are dropped by the lateness rule alone. Every batch
    appends its own partial roll-up, and :func:`hourly_rollup_table` merges
    them. So there is no state to expire, and one event dated far ahead cannot
    make the job drop the on-time rows that follow it.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        write_merging(_hourly_parts(_on_time(valid_events(batch))), batch_id, paths.output, _merged_parts)

    return _run(stream.writeStream.foreachBatch(each)
                .option("checkpointLocation", paths.checkpoint), available_now)


def _hourly_parts(events: DataFrame) -> DataFrame:
    return events.groupBy("device", floor_hour("time").alias("hour")).agg(
        F.min("time").alias("earliest_activation"), F.max("time").alias("latest_activation"),
        F.sum("device_activated").alias("total"), F.count(F.lit(1)).alias("n_events"))


def _merged_parts(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys, "device", "hour").agg(
        F.min("earliest_activation").alias("earliest_activation"),
        F.max("latest_activation").alias("latest_activation"),
        F.sum("total").alias("total"), F.sum("n_events").alias("n_events"))


def _merged_hours(parts: DataFrame, *keys: str) -> DataFrame:
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    return _merged_parts(parts, *keys).select(
        *keys, "device", "hour", "earliest_activation", "latest_activation", total.alias("total_activations"), "n_events")


def _with_slots(hours: DataFrame) -> tuple[DataFrame, GridBounds]:
    row = hours.agg(F.min("earliest_activation").alias("lo"),
                    F.max("latest_activation").alias("hi")).first()
    b = GridBounds(row["lo"], row["hi"])
    slot = (F.datediff(F.to_date("hour"), F.lit(b.origin)).cast("bigint") * 24
            + F.hour("hour")).cast("bigint")
    return hours.withColumn("hour_slot", slot), b


def hourly_rollup_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current roll-up, slots counted from the origin of the hours stored."""
    hours = _merged_hours(read_appended(spark, paths.output))
    with_slots, _ = _with_slots(hours)
    return with_slots.select("device", "hour_slot", "earliest_activation", "latest_activation",
                             "total_activations", "n_events")


def start_panel_upsert(stream: DataFrame, paths: StreamPaths,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain the occupied hours of the panel, late events merged into their hour.

    Each batch writes its partial roll-up per event date into
    ``checkpoint/partials`` (replaced on replay), then rewrites only the
    event dates it touched in ``output`` from all partials of those dates.
    A replayed batch therefore leaves the table as it was. The dense panel
    is the stored occupied hours over the grid of the data seen so far
    (:func:`panel_table`).
    """
    partials = f"{paths.checkpoint}/partials"

    def each(batch: DataFrame, batch_id: int) -> None:
        part = _hourly_parts(valid_events(batch)).withColumn("date", F.to_date("hour"))
        part = part.persist()
        dates = [r["date"] for r in part.select("date").distinct().collect()]
        if dates:
            write_batch(part, batch_id, partials, partition_by=["date"])
            spark = batch.sparkSession
            touched = _merged_hours(spark.read.parquet(partials).where(F.col("date").isin(dates)),
                                    "date")
            (touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(paths.output))
        part.unpersist()

    return _run(stream.writeStream.foreachBatch(each)
                .option("checkpointLocation", paths.checkpoint), available_now)


def panel_table(spark: SparkSession, paths: StreamPaths, day_of_week: str = "block7") -> DataFrame:
    """The dense hourly panel over the stored occupied hours."""
    hours = spark.read.parquet(paths.output).drop("date")
    occupied, b = _with_slots(hours)
    lo, hi = b.slot_range("cover")
    devices = occupied.select("device").distinct()
    rows = devices.count() * (hi - lo + 1)
    keys = hour_grid(by_device(devices, rows), lo, hi).withColumn("horizon", F.lit(False))
    return assemble_panel(by_device(occupied, rows), keys, day_of_week).select(*PANEL_COLUMNS)


def start_active_devices_per_hour(stream: DataFrame, paths: StreamPaths,
                                  available_now: bool = True) -> StreamingQuery:
    """Per event hour: events, and the devices behind them, kept per (hour, device).

    Distinct counts do not add up, so every batch appends its events per hour
    and device, and :func:`active_devices_table` counts the devices when read.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        parts = (_on_time(valid_events(batch)).groupBy(floor_hour("time").alias("hour"), "device")
                 .agg(F.count(F.lit(1)).alias("events")))
        write_merging(parts, batch_id, paths.output,
                      lambda log: log.groupBy("hour", "device").agg(F.sum("events").alias("events")))

    return _run(stream.writeStream.foreachBatch(each)
                .option("checkpointLocation", paths.checkpoint), available_now)


def active_devices_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return (read_appended(spark, paths.output).groupBy("hour")
            .agg(F.countDistinct("device").alias("devices"),
                 F.sum("events").cast("bigint").alias("events")))


def start_latest_activity(stream: DataFrame, paths: StreamPaths,
                          available_now: bool = True) -> StreamingQuery:
    """Per device: latest firing, latest storage time and running count.

    The state is one row per device, so it is bounded by the fleet and
    needs no watermark.
    """
    agg = (valid_events(stream).groupBy("device")
           .agg(F.max("time").alias("last_event"), F.max("received_at").alias("last_received"),
                F.count(F.lit(1)).alias("events")))
    return _run(agg.writeStream.outputMode("update")
                .foreachBatch(lambda b, i: write_merging(
                    b, i, paths.output, lambda log: latest_rows(log, ["device"])))
                .option("checkpointLocation", paths.checkpoint), available_now)


def latest_activity_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.output, ["device"])
