"""Reports over the activation log and its hourly panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.timeslots import hour_slot
from roomcast.operators import approx, explore, features, log_quality, occupancy, outages, panel, profiles
from roomcast.plans.log import events, log_feature_table, panel_and_bounds, raw_log, table
from roomcast.sources.activations import ingest_activations

TAGGED_CUTOFF = "2025-06-23 23:59:59"
OUTLOOK_CUTOFF = "2025-06-30 23:59:59"


def ingested_activations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid rows of the raw log (the quarantine is the second output)."""
    typed, _ = ingest_activations(raw_log(spark, base_dir))
    return typed


def activation_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.value_counts(raw_log(spark, base_dir), "device_activated")


def activation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.profile_columns(raw_log(spark, base_dir))


def invalid_rows_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.invalid_activation_report(raw_log(spark, base_dir))


def deduplicated_activations(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.dedupe_activations(events(spark, base_dir))


def arrival_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality.arrival_delay_profile(events(spark, base_dir))


def calendar_of_events(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir)
    return panel.event_calendar(ev, panel.grid_bounds(ev).origin)


def grid_bounds_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """The origin and hour grid of each grid rule, and the events each leaves out.

    The earliest and latest events are collected first (they fix the
    origin); one more aggregate counts devices and out-of-grid events per rule.
    """
    ev = events(spark, base_dir)
    b = panel.grid_bounds(ev)
    slot = hour_slot("time", b.origin)
    aggs = [F.count_distinct("device").alias("n_devices")]
    for rule in panel.GRID_RULES:
        lo, hi = b.slot_range(rule)
        aggs.append(F.count_if(~slot.between(lo, hi)).alias(f"out_{rule}"))
    counts = ev.agg(*aggs)
    parts = []
    for rule in panel.GRID_RULES:
        lo, hi = b.slot_range(rule)
        parts.append(f"'{rule}', {lo}L, {hi}L, `out_{rule}`")
    long = counts.selectExpr(
        "n_devices",
        f"stack({len(parts)}, {', '.join(parts)}) as (grid, first_slot, last_slot, events_outside)")
    n_slots = F.col("last_slot") - F.col("first_slot") + 1
    return long.select(
        "grid", F.lit(b.origin).cast("timestamp_ntz").alias("origin"),
        F.col("first_slot").cast("bigint"), F.col("last_slot").cast("bigint"),
        n_slots.cast("bigint").alias("n_slots"), F.col("n_devices").cast("bigint"),
        (n_slots * F.col("n_devices")).cast("bigint").alias("n_rows"),
        F.col("events_outside").cast("bigint"))


def rollup_of_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.hourly_log(events(spark, base_dir)).rollup()


def dense_hourly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return p


def history_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_feature_table(spark, base_dir)


def feature_warmup_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_null_profile(history_feature_table(spark, base_dir))


def train_and_predict_panel(spark: SparkSession, base_dir: str,
                            cutoff: str = TAGGED_CUTOFF) -> DataFrame:
    tagged, _ = panel.tagged_panel(events(spark, base_dir), cutoff)
    return tagged


def device_daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return features.daily_device_rates(p)


def fleet_daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return features.daily_fleet_rates(p)


def hour_of_week_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    p, b, _ = panel_and_bounds(spark, base_dir)
    _, hi = b.slot_range("cover")
    return explore.heatmap(p, "hour_of_week", "week_num", list(range(hi // 168 + 1)))


def day_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's occupancy as a matrix of hours of the day by days of the log."""
    p, b, _ = panel_and_bounds(spark, base_dir)
    _, hi = b.slot_range("cover")
    return explore.heatmap(p, "hour_of_day", "day_num", list(range(hi // 24 + 1)))


def panel_head(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """The panel's first rows by device and hour, built from the hours of the first devices alone."""
    log = panel.hourly_log(events(spark, base_dir))
    lo, hi = log.bounds.slot_range("cover")
    n_devices = -(-rows // (hi - lo + 1))
    first = explore.head(log.devices(), ["device"], n_devices)
    return explore.head(panel.panel_of_log(log.only(first, n_devices)), ["device", "hour_slot"], rows)


def panel_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return explore.sample_rows(p, ["device", "hour_slot"], 100)


def building_day_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return occupancy.building_daily_occupancy(p, table(spark, base_dir, "sensors"),
                                              table(spark, base_dir, "rooms"))


def _room_hours_and_origin(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dt.date]:
    p, b, _ = panel_and_bounds(spark, base_dir)
    return occupancy.room_hourly_occupancy(p, table(spark, base_dir, "sensors"),
                                           table(spark, base_dir, "rooms")), b.origin


def room_hour_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _room_hours_and_origin(spark, base_dir)[0]


def room_day_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of occupied room-hours per room and day."""
    return occupancy.room_daily_occupancy(room_hour_occupancy(spark, base_dir))


def ventilation_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """When to ventilate each room in the week, from how often it was occupied."""
    return occupancy.ventilation_schedule(*_room_hours_and_origin(spark, base_dir))


def ventilation_backtest(spark: SparkSession, base_dir: str, first_day: str = "2025-06-24") -> DataFrame:
    """Hours that a schedule made before ``first_day`` saves from then on, and occupied hours that it misses."""
    room_hours, origin = _room_hours_and_origin(spark, base_dir)
    return occupancy.ventilation_backtest(room_hours, origin, 24 * (dt.date.fromisoformat(first_day) - origin).days)


def sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each registered sensor sent neither a heartbeat nor a firing, and its battery before that."""
    return outages.sensor_outages(table(spark, base_dir, "heartbeats"), panel.rollup_hours(events(spark, base_dir)),
                                  table(spark, base_dir, "sensors"))


def silent_device_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a device went silent between its first and last active day."""
    p, b, _ = panel_and_bounds(spark, base_dir)
    return occupancy.device_silent_days(p, b.origin)


def fleet_hour_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    p, b, _ = panel_and_bounds(spark, base_dir)
    return occupancy.fleet_hourly_occupancy(p, b.origin)


def hour_of_day_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return occupancy.occupancy_by_hour_of_day(p)


def weekday_hour_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    p, b, _ = panel_and_bounds(spark, base_dir)
    return occupancy.occupancy_by_weekday_hour(p, b.origin)


def device_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five groups of devices with similar weeks, one for each type of room there is."""
    return profiles.group_by_profile(weekday_hour_occupancy(spark, base_dir))


def busiest_hours_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return occupancy.peak_hours_of_week(weekday_hour_occupancy(spark, base_dir))


def occupied_and_idle_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    p, _, _ = panel_and_bounds(spark, base_dir)
    return occupancy.occupancy_runs(p)


def daily_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return occupancy.device_daily_span(events(spark, base_dir))


def devices_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    rollup = panel.hourly_log(events(spark, base_dir)).rollup()
    return occupancy.device_summary(rollup, table(spark, base_dir, "sensors"),
                                    table(spark, base_dir, "rooms"))


def next_day_occupancy_outlook(spark: SparkSession, base_dir: str,
                               cutoff: str = OUTLOOK_CUTOFF) -> DataFrame:
    tagged, horizon = panel.tagged_panel(events(spark, base_dir), cutoff)
    return occupancy.weekly_occupancy_outlook(tagged, horizon.origin)


def estimated_devices_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_active_devices_per_hour(events(spark, base_dir))


def estimated_events_per_hour_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_events_per_hour_quantiles(rollup_of_hours(spark, base_dir))
