"""Sketch-based estimates that stay cheap at fleet scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.timeslots import floor_hour


def approx_active_devices_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per wall-clock hour: a HyperLogLog++ estimate of distinct devices.

    The sketch is merged map-side, so the shuffle carries one small sketch
    per hour and task instead of device lists.
    """
    return (events.groupBy(floor_hour("time").alias("hour"))
            .agg(F.approx_count_distinct("device", rsd).cast("bigint").alias("devices_estimate")))


def approx_events_per_hour_quantiles(rollup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: approximate median and 90th percentile of events per occupied hour."""
    q = F.percentile_approx("n_events", [0.5, 0.9], accuracy)
    return (rollup.groupBy("device").agg(q.alias("q"))
            .select("device", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))
