"""From valid events to the dense device x hour panel.

Shape of the plan, which is what makes it hold at fleet scale:

1. Events are rolled up per ``(device, hour_slot)`` with a map-side partial
   aggregate, so a device holding a large share of the log never lands in
   one task as raw rows; after the roll-up a device has at most one row per
   hour of the grid.
2. The roll-up is hash-partitioned by device; the grid (every device x
   every slot) is generated from the distinct devices, which arrive hashed
   by device too. The two are unioned and aggregated per key, which needs no
   further exchange because both inputs share the partitioning.
3. The panel leaves this module hash-partitioned by device, so every
   history feature window downstream reuses that one exchange.

Grid bounds (origin, first and last slot) are collected once as scalars from
a two-column aggregate and enter the plan as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.timeslots import floor_hour, hour_slot, ntz_literal, slot_calendar
from roomcast.session import stored

GRID_RULES = ("cover", "span", "midnight")

#: A task sorts its panel rows several times, so their number bounds its memory.
ROWS_PER_TASK = 250_000

PANEL_COLUMNS = [
    "device", "hour_slot", "hour_of_day", "hour_of_week", "day_num", "week_num",
    "day_of_week", "earliest_activation", "latest_activation", "total_activations",
    "is_active",
]


@dataclass(frozen=True)
class GridBounds:
    """Where the hour grid starts and ends, from the earliest and latest event.

    ``origin`` is the midnight of the earliest event's date; ``days`` is the
    number of whole days elapsed between the earliest and latest event.
    """

    first_time: dt.datetime
    last_time: dt.datetime

    @property
    def origin(self) -> dt.date:
        return self.first_time.date()

    @property
    def first_event_slot(self) -> int:
        return self.first_time.hour

    @property
    def last_event_slot(self) -> int:
        return (self.last_time.date() - self.origin).days * 24 + self.last_time.hour

    @property
    def days(self) -> int:
        return (self.last_time - self.first_time).days

    def slot_range(self, grid: str = "cover") -> tuple[int, int]:
        """Inclusive ``(first_slot, last_slot)`` of a grid rule.

        ``"span"`` covers whole elapsed days from the first event's slot and
        can end before the last event; ``"cover"`` (the default) extends it to
        the last event; ``"midnight"`` starts at slot 0 and spans the same
        number of days.
        """
        s0, s1, n = self.first_event_slot, self.last_event_slot, 24 * (self.days + 1)
        if grid == "cover":
            return s0, max(s0 + n - 1, s1)
        if grid == "span":
            return s0, s0 + n - 1
        if grid == "midnight":
            return 0, n - 1
        raise ValueError(f"unknown grid rule {grid!r}; expected one of {GRID_RULES}")

    def slot_of(self, t: dt.datetime) -> int:
        return (t.date() - self.origin).days * 24 + t.hour


def grid_bounds(events: DataFrame) -> GridBounds:
    """Collect the earliest and latest valid event time (one small aggregate)."""
    row = events.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the activation log has no valid events")
    return GridBounds(row["lo"], row["hi"])


def event_calendar(events: DataFrame, origin: dt.date) -> DataFrame:
    """Per event: date, hour, Monday-based hour of week and slot since the origin.

    This hour of week counts from Monday (weekday * 24 + hour); the panel's
    counts from the origin.
    """
    t = F.col("time")
    return events.select(
        "time", "device",
        F.to_date(t).alias("date"),
        F.hour(t).cast("int").alias("hour_of_day"),
        (F.weekday(t) * 24 + F.hour(t)).cast("int").alias("hour_of_week"),
        hour_slot(t, origin).alias("hour_slot"),
    )


def hourly_rollup(events: DataFrame, origin: dt.date) -> DataFrame:
    """One row per device and occupied slot: first and last firing, sum, count.

    ``total_activations`` sums the non-null values (0 when all are null);
    ``n_events`` counts rows, repeats and null values included.
    """
    return (events
            .select("device", hour_slot("time", origin).alias("hour_slot"),
                    "time", "device_activated")
            .groupBy("device", "hour_slot")
            .agg(F.min("time").alias("earliest_activation"),
                 F.max("time").alias("latest_activation"),
                 F.coalesce(F.sum("device_activated"), F.lit(0)).cast("bigint")
                 .alias("total_activations"),
                 F.count(F.lit(1)).alias("n_events")))


def rollup_hours(events: DataFrame) -> DataFrame:
    """Per device and wall-clock hour: first and last firing, sum, count.

    Keyed by the hour's timestamp rather than a slot, so it needs no origin
    and can be computed in the same pass that finds the origin.
    """
    return (events.groupBy("device", floor_hour("time").alias("hour"))
            .agg(F.min("time").alias("earliest_activation"),
                 F.max("time").alias("latest_activation"),
                 F.coalesce(F.sum("device_activated"), F.lit(0)).cast("bigint")
                 .alias("total_activations"),
                 F.count(F.lit(1)).alias("n_events")))


def by_device(df: DataFrame, rows: int, least: int | None = None) -> DataFrame:
    """Spread ``df`` by device over as many tasks as ``rows`` panel rows need.

    The number is explicit because Spark would choose it by the bytes it
    shuffles, which are few for rows that are yet to be expanded or compress well.
    There are at least ``least`` tasks, by default as many as the cluster runs at once.
    """
    least = least or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), "device")


@dataclass
class HourlyLog:
    """The log rolled up to occupied device-hours, with its grid bounds.

    One pass over the events produces ``hours``; it is written to the
    checkpoint folder, and the bounds, the device list and the slot roll-up
    all come from it, so the raw log is read once however many of them a job
    needs. It is at most one row per device and hour. ``n_devices`` is an
    estimate, for the size of a panel.
    """

    hours: DataFrame
    bounds: GridBounds
    n_devices: int

    def rollup(self) -> DataFrame:
        """``hourly_rollup`` over these hours: slots counted from the origin."""
        return self.hours.select(
            "device", hour_slot("hour", self.bounds.origin).alias("hour_slot"),
            "earliest_activation", "latest_activation", "total_activations", "n_events")

    def devices(self) -> DataFrame:
        return self.hours.select("device").distinct()

    def only(self, devices: DataFrame, n_devices: int) -> HourlyLog:
        """The hours of the given ``n_devices`` devices, over the grid of the whole log."""
        return HourlyLog(self.hours.join(devices, "device", "left_semi"), self.bounds, n_devices)

    def panel_rows(self) -> int:
        """About how many rows the panel of these hours has."""
        lo, hi = self.bounds.slot_range("cover")
        return self.n_devices * (hi - lo + 1)


def hourly_log(events: DataFrame, materialize: bool = True) -> HourlyLog:
    """Roll the events up to device-hours once and collect the grid bounds.

    With ``materialize`` the roll-up is stored, which cuts its lineage back to the raw
    log and lets each reader take only the columns it needs.
    """
    hours = rollup_hours(events)
    if materialize:
        hours = stored(hours, "hours")
    row = hours.agg(F.min("earliest_activation").alias("lo"),
                    F.max("latest_activation").alias("hi"),
                    F.approx_count_distinct("device").alias("devices")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the activation log has no valid events")
    return HourlyLog(hours, GridBounds(row["lo"], row["hi"]), row["devices"])


def hour_grid(devices: DataFrame, first_slot: int | Column, last_slot: int | Column) -> DataFrame:
    """Every device crossed with slots ``first_slot..last_slot`` (empty if reversed)."""
    lo = F.lit(first_slot).cast("bigint") if isinstance(first_slot, int) else first_slot
    hi = F.lit(last_slot).cast("bigint") if isinstance(last_slot, int) else last_slot
    slots = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return devices.select("device", F.explode(slots).alias("hour_slot"))


def assemble_panel(rollup: DataFrame, grid: DataFrame, day_of_week: str) -> DataFrame:
    """Gap-fill: union grid keys with occupied hours, one row per key.

    Both inputs come spread by device in the same way. Grid rows carry a
    ``horizon`` flag; horizon rows get a NULL label.
    """
    occupied = (rollup
                .select("device", "hour_slot", "earliest_activation", "latest_activation",
                        "total_activations", "n_events", F.lit(False).alias("horizon")))
    keys = grid.select("device", "hour_slot",
                       F.lit(None).cast("timestamp_ntz").alias("earliest_activation"),
                       F.lit(None).cast("timestamp_ntz").alias("latest_activation"),
                       F.lit(None).cast("bigint").alias("total_activations"),
                       F.lit(None).cast("bigint").alias("n_events"),
                       F.col("horizon"))
    merged = (keys.unionByName(occupied)
              .groupBy("device", "hour_slot")
              .agg(F.min("earliest_activation").alias("earliest_activation"),
                   F.max("latest_activation").alias("latest_activation"),
                   F.max("total_activations").alias("total_activations"),
                   F.max("n_events").alias("n_events"),
                   F.max("horizon").alias("horizon")))
    active = F.when(F.col("horizon"), F.lit(None).cast("int")).otherwise(
        F.col("n_events").isNotNull().cast("int"))
    return merged.select(
        "device", "hour_slot", *slot_calendar("hour_slot", day_of_week),
        "earliest_activation", "latest_activation", "total_activations",
        active.alias("is_active"), "horizon")


def panel_of_log(log: HourlyLog, grid: str = "cover", day_of_week: str = "block7") -> DataFrame:
    """The dense panel of a rolled-up log (see :func:`hourly_panel`)."""
    lo, hi = log.bounds.slot_range(grid)
    rollup = log.rollup()
    if grid != "cover":
        rollup = rollup.where(F.col("hour_slot").between(lo, hi))
    rows = log.panel_rows()
    keys = hour_grid(by_device(log.devices(), rows), lo, hi).withColumn("horizon", F.lit(False))
    return assemble_panel(by_device(rollup, rows), keys, day_of_week).select(*PANEL_COLUMNS)


def hourly_panel(events: DataFrame, grid: str = "cover", day_of_week: str = "block7",
                 materialize: bool = True) -> DataFrame:
    """The dense panel: one row per device with an event and slot of the grid.

    Columns are :data:`PANEL_COLUMNS`. Idle hours have NULL aggregates and
    ``is_active`` 0; an hour with any event is active whatever its value.
    """
    return panel_of_log(hourly_log(events, materialize), grid, day_of_week)


@dataclass(frozen=True)
class Horizon:
    """The forecast horizon of a cutoff, in slots of the history's origin."""

    bounds: GridBounds
    first_slot: int
    hours: int

    @property
    def origin(self) -> dt.date:
        return self.bounds.origin

    @property
    def last_slot(self) -> int:
        return self.first_slot + self.hours - 1


def first_forecast_hour(cutoff: dt.datetime, strict: bool = False) -> dt.datetime:
    """The cutoff rounded up to a whole hour (an exact hour stays unless strict)."""
    floor = cutoff.replace(minute=0, second=0, microsecond=0)
    if strict or cutoff > floor:
        return floor + dt.timedelta(hours=1)
    return floor


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def history_events(events: DataFrame, cutoff: str | dt.datetime) -> DataFrame:
    """Valid events at or before the cutoff."""
    return events.where(F.col("time") <= ntz_literal(as_datetime(cutoff)))


def tagged_panel(events: DataFrame, cutoff: str | dt.datetime, hours: int = 24,
                 strict: bool = False, grid: str = "cover",
                 day_of_week: str = "block7") -> tuple[DataFrame, Horizon]:
    """History hours tagged ``'train'`` and the next ``hours`` tagged ``'predict'``.

    History is the panel of events at or before the cutoff, cut before the
    first forecast slot ``h0``; the horizon is ``h0..h0+hours-1`` for every
    history device, with NULL aggregates and label. No key occurs twice.
    Returns the panel (with a ``type`` column) and the horizon description.
    """
    cutoff = as_datetime(cutoff)
    log = hourly_log(history_events(events, cutoff))
    bounds = log.bounds
    h0 = bounds.slot_of(first_forecast_hour(cutoff, strict))
    lo, hi = bounds.slot_range(grid)
    hi = min(hi, h0 - 1)
    rows = log.panel_rows() + log.n_devices * hours
    devices = by_device(log.devices(), rows)
    rollup = by_device(log.rollup().where(F.col("hour_slot").between(lo, hi)), rows)
    history_keys = hour_grid(devices, lo, hi).withColumn("horizon", F.lit(False))
    horizon_keys = hour_grid(devices, h0, h0 + hours - 1).withColumn("horizon", F.lit(True))
    panel = assemble_panel(rollup, history_keys.unionByName(horizon_keys), day_of_week)
    tagged = panel.select(*PANEL_COLUMNS, F.when(F.col("horizon"), F.lit("predict"))
                          .otherwise(F.lit("train")).alias("type"))
    return tagged, Horizon(bounds, h0, hours)

