"""Health of the raw feed: rejections, duplicates and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.sources.activations import classify_activations

MICROS_PER_SECOND = 1_000_000


def invalid_activation_report(raw: DataFrame) -> DataFrame:
    """Raw rows per rejection reason (or 'valid'); the counts sum to the table."""
    return (classify_activations(raw).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def dedupe_activations(events: DataFrame) -> DataFrame:
    """One row per distinct ``(time, device, device_activated)``; NULLs group together.

    ``received_at`` is the earliest copy's, ``copies`` the rows collapsed.
    A partial aggregate collapses copies map-side before the shuffle.
    """
    return (events.groupBy("time", "device", "device_activated")
            .agg(F.min("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("copies")))


def _micros(col: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(col))


def arrival_delay_profile(events: DataFrame, block_seconds: int = 60) -> DataFrame:
    """Per device: lateness counts, worst delay and out-of-order arrivals.

    ``delay`` is whole seconds from event time to storage, rounded down. An
    event is out of order when some event of the same device with a later
    time was received strictly before it.

    The out-of-order test is a running maximum of event time in order of
    receipt. To keep a device that sends a large share of the log from
    becoming one task, receipt time is cut into blocks of ``block_seconds``:
    the running maximum inside a ``(device, block)`` partition is combined
    with the maximum over the device's earlier blocks, taken from a small
    per-block summary.
    """
    block_micros = block_seconds * MICROS_PER_SECOND
    base = events.select(
        "device", "time", "received_at",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("time"), F.col("received_at"))
                / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("delay"),
        _micros("received_at").alias("r_us"),
    ).withColumn("block", F.floor(F.col("r_us") / F.lit(block_micros)).cast("bigint"))

    blocks = base.groupBy("device", "block").agg(F.max("time").alias("block_max"))
    earlier = Window.partitionBy("device").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = blocks.select("device", "block",
                           F.max("block_max").over(earlier).alias("before_block"))

    in_block = Window.partitionBy("device", "block").orderBy("r_us").rangeBetween(
        Window.unboundedPreceding, -1)
    flagged = (base.join(prefix, ["device", "block"], "left")
               .withColumn("seen_max", F.greatest(F.max("time").over(in_block),
                                                  F.col("before_block")))
               .withColumn("ooo", F.coalesce(F.col("seen_max") > F.col("time"), F.lit(False))))
    return (flagged.groupBy("device")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("delay") > 3600).alias("late_1h"),
                 F.count_if(F.col("delay") > 86400).alias("late_24h"),
                 F.max("delay").alias("max_delay_seconds"),
                 F.count_if(F.col("ooo")).alias("out_of_order")))
