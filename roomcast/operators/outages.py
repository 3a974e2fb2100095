"""Hours in which a sensor sent nothing, so that a dead sensor is not taken for an empty room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.text import trim_ws
from roomcast.functions.timeslots import ceil_hour, floor_hour


def reported_hours(heartbeats: DataFrame, firings: DataFrame) -> DataFrame:
    """``device``, ``hour`` and ``battery`` of every hour with a heartbeat or a firing.

    ``battery`` holds the last message that names a level: its time and the negated level, so
    that of two messages at once the lower level counts. ``firings`` has ``device`` and ``hour``.
    """
    device = trim_ws("device")
    battery = F.when(F.col("battery_percent").isNotNull(), F.struct("sent_at", (-F.col("battery_percent")).alias("level")))
    sent = heartbeats.select(device.alias("device"), floor_hour("sent_at").alias("hour"), battery.alias("battery"))
    fired = firings.select("device", "hour", F.lit(None).cast(sent.schema["battery"].dataType).alias("battery"))
    return sent.where("device <> ''").unionByName(fired).groupBy("device", "hour").agg(F.max("battery").alias("battery"))


def sensor_outages(heartbeats: DataFrame, firings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per registered sensor, every maximal run of hours in which it did not report.

    Only hours in which it was installed count, within the time in which any
    device reports. ``last_battery`` is the last level known before the run.
    Each hour with a report ends the run since the one before it, and the end of the sensor's
    time closes the last run, so hours without a report are never built.
    """
    reports = reported_hours(heartbeats, firings)
    period = reports.agg(F.struct(F.min("hour").alias("first"), F.max("hour").alias("last"))).scalar()
    hour = F.expr("interval 1 hour")
    spans = sensors.select(
        "device", F.greatest(ceil_hour("installed_at"), period.getField("first")).alias("since"),
        F.least(floor_hour("removed_at"), period.getField("last") + hour).alias("until")).where("since < until")
    ends = spans.select("device", F.col("until").alias("hour")).withColumn("reports", F.lit(False))
    marks = reports.withColumn("reports", F.lit(True)).unionByName(ends, allowMissingColumns=True)
    before = Window.partitionBy("device").orderBy("hour", "reports").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(F.col("reports"), F.col("hour") + hour).otherwise(F.col("hour"))).over(before)
    gaps = marks.join(spans, "device").select(
        "device", F.greatest("since", reached).alias("start_time"), F.least("hour", "until").alias("end_time"),
        (-F.max("battery").over(before)["level"]).alias("last_battery"))
    return gaps.where("start_time < end_time").select(
        "device", "start_time", "end_time",
        F.timestamp_diff("HOUR", F.col("start_time"), F.col("end_time")).alias("hours"), "last_battery")
