"""Forecast requests: horizon starts, requested device sets and retries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import trim_ws
from roomcast.functions.timeslots import ceil_hour, hour_slot
from roomcast.session import stored

HORIZON_HOURS = 24
#: Pairs of a request and a device that one task makes.
PAIRS_PER_TASK = 500_000


def horizon_start(requests: DataFrame) -> DataFrame:
    """Per request: the first forecast hour under the ceiling rule and the strict rule."""
    return requests.select(
        "request_id", "cutoff",
        ceil_hour("cutoff").alias("first_hour"),
        ceil_hour("cutoff", strict=True).alias("first_hour_strict"))


def normalized_device_sets(requests: DataFrame) -> DataFrame:
    """``request_id, cutoff, devices`` with entries trimmed, deduplicated and sorted.

    A NULL list stays NULL (it means every device).
    """
    clean = F.array_sort(F.array_distinct(F.transform("devices", lambda d: trim_ws(d))))
    return requests.select("request_id", "requested_at", "cutoff",
                           F.when(F.col("devices").isNotNull(), clean).alias("devices"))


def device_first_seen(events: DataFrame) -> DataFrame:
    """Per device, its earliest valid event time."""
    return events.groupBy("device").agg(F.min("time").alias("first_seen"))


def requested_devices(requests: DataFrame, events: DataFrame,
                      broadcast_limit: int = 1_000_000) -> DataFrame:
    """``request_id, cutoff, device`` for every device a request asks about.

    Listed devices are kept when they have a valid event at or before the
    cutoff; a NULL list means every such device; an empty list gives none.
    Listed entries resolve with an equi-join on device. NULL lists join every
    device seen by the cutoff, a pairing whose size is the answer itself.
    The device list has so few bytes that Spark would leave all pairs to one
    task, so it is spread by their number. The request side is broadcast when
    it has at most ``broadcast_limit`` rows (counted first), else Spark's
    nested-loop join is left to plan it.
    """
    norm = normalized_device_sets(requests)
    seen = stored(device_first_seen(events), "first-seen")
    listed = (norm.where(F.col("devices").isNotNull())
              .select("request_id", "cutoff", F.explode("devices").alias("device"))
              .join(seen, "device", "inner")
              .where(F.col("first_seen") <= F.col("cutoff"))
              .select("request_id", "cutoff", "device"))
    everyone = norm.where(F.col("devices").isNull()).select("request_id", "cutoff")
    askers = everyone.count()
    if askers <= broadcast_limit:
        everyone = F.broadcast(everyone)
    tasks = max(seen.sparkSession.sparkContext.defaultParallelism, -(-askers * seen.count() // PAIRS_PER_TASK))
    all_devices = (seen.repartition(tasks, "device").join(everyone, F.col("first_seen") <= F.col("cutoff"), "inner")
                   .select("request_id", "cutoff", "device"))
    return listed.unionByName(all_devices)


def horizon_grid(requests: DataFrame, events: DataFrame, origin: dt.date,
                 hours: int = HORIZON_HOURS) -> DataFrame:
    """Per request, requested device and each of the 24 forecast hours.

    ``hour_slot`` counts from the log's origin; ``lead_hour`` is 0..23.
    """
    wanted = requested_devices(requests, events).select("request_id", "device", ceil_hour("cutoff").alias("first"))
    starts = wanted.withColumn("first_slot", hour_slot("first", origin))
    expanded = starts.select("*", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("lead_hour"))
    return expanded.select("request_id", "device",
                           F.timestamp_add("HOUR", F.col("lead_hour"), F.col("first")).alias("time"),
                           (F.col("first_slot") + F.col("lead_hour")).alias("hour_slot"), "lead_hour")


def request_retries(requests: DataFrame) -> DataFrame:
    """Group requests asking the same question; the earliest one is the original.

    Same question: equal cutoff and equal device set (trimmed, deduplicated,
    order ignored; a NULL list equals only another NULL list). Grouping is a
    hash aggregate on ``(cutoff, device set)``; the winner is ``min_by`` of
    ``(requested_at, request_id)``, then joined back.
    """
    norm = normalized_device_sets(requests).withColumn(
        "set_key", F.when(F.col("devices").isNull(), F.lit(None)).otherwise(
            F.to_json(F.col("devices"))))
    groups = (norm.groupBy("cutoff", "set_key")
              .agg(F.min(F.struct("requested_at", "request_id")).alias("first"),
                   F.count(F.lit(1)).alias("group_size")))
    out = norm.join(groups, norm["cutoff"].eqNullSafe(groups["cutoff"])
                    & norm["set_key"].eqNullSafe(groups["set_key"]), "inner")
    first_id = F.col("first.request_id")
    return out.select(norm["request_id"], first_id.alias("first_request_id"),
                      (norm["request_id"] != first_id).alias("is_retry"), "group_size")


