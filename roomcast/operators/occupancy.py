"""Occupancy reports over the hourly panel, per device, room, building and fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.timeslots import slot_to_time


def occupancy_by_hour_of_day(panel: DataFrame) -> DataFrame:
    """Per device and hour of day: panel rows, active rows and their share."""
    return (panel.groupBy("device", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.sum("is_active").cast("bigint").alias("active_hours"))
            .withColumn("rate", F.col("active_hours") / F.col("hours")))


def occupancy_by_weekday_hour(panel: DataFrame, origin: dt.date) -> DataFrame:
    """Per device, wall-clock weekday (Monday = 0) and hour: rows and mean label."""
    t = slot_to_time("hour_slot", origin)
    return (panel.select("device", F.weekday(t).cast("int").alias("weekday"),
                         "hour_of_day", "is_active")
            .groupBy("device", "weekday", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("is_active").alias("rate")))


def peak_hours_of_week(weekday_hours: DataFrame, top: int = 3) -> DataFrame:
    """Each device's ``top`` busiest hours of the week, ties to the earlier hour.

    The ranking window is per device, over at most 168 rows.
    """
    how = (F.col("weekday") * 24 + F.col("hour_of_day")).cast("int")
    ranked = weekday_hours.select("device", how.alias("how"), "rate")
    w = Window.partitionBy("device").orderBy(F.desc("rate"), F.asc("how"))
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("device", "rank", "how", "rate"))


def fleet_hourly_occupancy(panel: DataFrame, origin: dt.date) -> DataFrame:
    """Per slot: devices in the panel, devices active, and the active share."""
    return (panel.groupBy("hour_slot")
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.sum("is_active").cast("bigint").alias("active_devices"))
            .select("hour_slot", slot_to_time("hour_slot", origin).alias("time"),
                    "devices", "active_devices",
                    (F.col("active_devices") / F.col("devices")).alias("active_share")))


def occupancy_runs(panel: DataFrame) -> DataFrame:
    """Maximal runs of consecutive slots with the same state, per device.

    Gaps and islands: within a device and state, ``slot - row_number`` is
    constant along a run. Both windows and the grouping are per device.
    """
    w = Window.partitionBy("device", "is_active").orderBy("hour_slot")
    tagged = panel.select("device", "hour_slot", "is_active",
                          (F.col("hour_slot") - F.row_number().over(w)).alias("__run"))
    return (tagged.groupBy("device", "is_active", "__run")
            .agg(F.min("hour_slot").alias("start_slot"), F.max("hour_slot").alias("end_slot"))
            .select("device", "start_slot", "end_slot", F.col("is_active").alias("state"),
                    (F.col("end_slot") - F.col("start_slot") + 1).alias("hours")))


def sensor_rooms(sensors: DataFrame, rooms: DataFrame) -> DataFrame:
    """Registered devices whose room is known: ``device, room_id, building, room_type``."""
    return (sensors.where(F.col("room_id").isNotNull()).select("device", "room_id")
            .join(rooms.select("room_id", "building", "room_type"), "room_id", "inner"))


def building_daily_occupancy(panel: DataFrame, sensors: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per building and day: sensor-hours, active hours and their share.

    The panel is first reduced per device and day (local to its device
    partitions), so the join to the registry moves 24 times fewer rows.
    """
    per_day = (panel.groupBy("device", "day_num")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("is_active").alias("a")))
    joined = per_day.join(sensor_rooms(sensors, rooms), "device", "inner")
    return (joined.groupBy("building", "day_num")
            .agg(F.sum("n").cast("bigint").alias("sensor_hours"),
                 F.sum("a").cast("bigint").alias("active_hours"))
            .withColumn("share", F.col("active_hours") / F.col("sensor_hours")))


def room_hourly_occupancy(panel: DataFrame, sensors: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room and slot: sensors with a panel row, those active, and the room state."""
    joined = panel.select("device", "hour_slot", "is_active").join(
        sensor_rooms(sensors, rooms).select("device", "room_id"), "device", "inner")
    return (joined.groupBy("room_id", "hour_slot")
            .agg(F.count(F.lit(1)).alias("sensors"),
                 F.sum("is_active").cast("bigint").alias("active_sensors"))
            .withColumn("is_active", (F.col("active_sensors") > 0).cast("int")))


def room_daily_occupancy(room_hours: DataFrame) -> DataFrame:
    """Per room and day: room-hours, occupied room-hours and their share."""
    day = F.floor(F.col("hour_slot") / 24).cast("int")
    return (room_hours.groupBy("room_id", day.alias("day_num"))
            .agg(F.count(F.lit(1)).alias("room_hours"),
                 F.sum("is_active").cast("bigint").alias("active_hours"))
            .withColumn("share", F.col("active_hours") / F.col("room_hours")))


def device_silent_days(panel: DataFrame, origin: dt.date) -> DataFrame:
    """Days inside each device's active span on which it never fired.

    A day of the grid counts when the device has no occupied hour that day
    but has one on an earlier and on a later day; such gaps point at a
    sensor that stopped reporting rather than an empty room. The day totals
    and the span window are per device, on the panel's own partitioning.
    """
    days = panel.groupBy("device", "day_num").agg(F.sum("is_active").alias("active_hours"))
    span = Window.partitionBy("device")
    active_day = F.when(F.col("active_hours") > 0, F.col("day_num"))
    marked = days.select("device", "day_num", "active_hours",
                         F.min(active_day).over(span).alias("first_day"),
                         F.max(active_day).over(span).alias("last_day"))
    return (marked.where((F.col("active_hours") == 0)
                         & F.col("day_num").between(F.col("first_day"), F.col("last_day")))
            .select("device", F.date_add(F.lit(origin), F.col("day_num")).alias("date"),
                    "day_num"))


def device_daily_span(events: DataFrame) -> DataFrame:
    """Per device and date: first and last firing, rows, distinct active hours.

    Two partial aggregates (per hour, then per day) instead of a distinct
    count, so the distinct step is map-side combined.
    """
    hourly = (events.groupBy("device", F.to_date("time").alias("date"),
                             F.hour("time").alias("hour"))
              .agg(F.min("time").alias("lo"), F.max("time").alias("hi"),
                   F.count(F.lit(1)).alias("n")))
    return (hourly.groupBy("device", "date")
            .agg(F.min("lo").alias("first_event"), F.max("hi").alias("last_event"),
                 F.sum("n").cast("bigint").alias("events"),
                 F.count(F.lit(1)).alias("active_hours")))


def device_summary(rollup: DataFrame, sensors: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every device with a valid event or a registry row, with its room and volume.

    Built from the hourly roll-up (one row per occupied device-hour), so the
    raw log is not scanned again.
    """
    activity = (rollup.groupBy("device")
                .agg(F.sum("n_events").cast("bigint").alias("n_events"),
                     F.min("earliest_activation").alias("first_event"),
                     F.max("latest_activation").alias("last_event"),
                     F.count(F.lit(1)).alias("active_hours")))
    registry = (sensors.select("device", "room_id", F.lit(True).alias("registered"))
                .join(rooms.select("room_id", "building"), "room_id", "left"))
    out = activity.join(registry, "device", "full_outer")
    return out.select(
        "device",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "room_id", "building",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        "first_event", "last_event",
        F.coalesce(F.col("active_hours"), F.lit(0)).cast("bigint").alias("active_hours"))


def weekly_occupancy_outlook(tagged: DataFrame, origin: dt.date) -> DataFrame:
    """For each history device and horizon hour: how often that hour of week was occupied.

    No model: the mean and count of the device's history labels at the same
    hour of week, via a window per device and hour of week.
    """
    w = Window.partitionBy("device", "hour_of_week")
    hist_label = F.when(F.col("type") == "train", F.col("is_active"))
    out = tagged.select(
        "device", "hour_slot", "hour_of_week", "type",
        F.avg(hist_label).over(w).alias("weekly_activation_rate"),
        F.count(hist_label).over(w).alias("weeks_seen"))
    return (out.where(F.col("type") == "predict")
            .select(slot_to_time("hour_slot", origin).alias("time"), "device",
                    "hour_of_week", "weekly_activation_rate", "weeks_seen"))


def ventilation_hours(room_hours: DataFrame, origin: dt.date) -> DataFrame:
    """Per room, weekday (Monday = 0) and hour of day: hours seen, hours occupied, and whether to ventilate.

    Ventilation is off where the room was idle in more than half of the hours seen.
    """
    t = slot_to_time("hour_slot", origin)
    return (room_hours.groupBy("room_id", F.weekday(t).alias("weekday"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("is_active").alias("occupied"))
            .withColumn("on", 2 * F.col("occupied") >= F.col("hours")))


def ventilation_schedule(room_hours: DataFrame, origin: dt.date) -> DataFrame:
    """The weekly ventilation schedule: one row per room, weekday and run of consecutive hours.

    ``end_hour`` is the hour after the last one, at most 24; ``occupied_share`` is the
    share of all hours seen in the run that were occupied. Rooms that are never on have no row.
    """
    place = F.row_number().over(Window.partitionBy("room_id", "weekday").orderBy("hour"))
    runs = ventilation_hours(room_hours, origin).where("on").withColumn("run", F.col("hour") - place)
    return (runs.groupBy("room_id", "weekday", "run")
            .agg(F.min("hour").alias("start_hour"), (F.max("hour") + 1).alias("end_hour"),
                 (F.sum("occupied") / F.sum("hours")).alias("occupied_share")).drop("run"))


def ventilation_backtest(room_hours: DataFrame, origin: dt.date, first_slot: int) -> DataFrame:
    """What a schedule made before ``first_slot`` saves and misses from then on, per room.

    Hours of the week that the schedule has never seen count as off.
    """
    made = ventilation_hours(room_hours.where(F.col("hour_slot") < first_slot), origin)
    t = slot_to_time("hour_slot", origin)
    later = (room_hours.where(F.col("hour_slot") >= first_slot)
             .select("room_id", "is_active", F.weekday(t).alias("weekday"), F.hour(t).alias("hour")))
    judged = later.join(made.select("room_id", "weekday", "hour", "on"), ["room_id", "weekday", "hour"], "left")
    on, occupied = F.coalesce("on", F.lit(False)), F.col("is_active") == 1
    return (judged.groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("hours"), F.count_if(on).alias("on_hours"),
                 F.count_if(occupied).alias("occupied_hours"), F.count_if(occupied & ~on).alias("missed_hours"),
                 F.count_if(~occupied & on).alias("idle_on_hours"))
            .withColumn("saved_share", 1 - F.col("on_hours") / F.col("hours")))
