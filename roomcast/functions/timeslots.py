"""Time arithmetic on zone-less timestamps.

Event times are wall-clock values with no zone, so everything here works on
``timestamp_ntz`` with date and hour arithmetic and never goes through the
session time zone. A slot is a whole hour counted from an origin, the
midnight of the earliest event's date; every day has 24 slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomcast.functions.text import trim_ws

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The only accepted shape of an event time: four-digit year, two-digit
# month, day, hour, minute and second, separated by '-', ' ' and ':'.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(col: Column | str) -> Column:
    """Parse trimmed ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Anything else -- ISO ``T``, fractional seconds, day-first dates, epoch
    numbers, impossible dates such as June 31 or hour 24 -- gives NULL rather
    than an error, so the caller can quarantine the row. A regular
    expression admits only the exact shape; the built-in string to
    ``timestamp_ntz`` cast then rejects impossible calendar values and never
    consults the session time zone.
    """
    s = trim_ws(_c(col))
    return F.when(s.rlike(EVENT_TIME_SHAPE), s.try_cast("timestamp_ntz"))


def ntz_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with microsecond precision."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def floor_hour(t: Column | str) -> Column:
    """The whole hour at or before ``t``."""
    t = _c(t)
    return F.timestamp_add("HOUR", F.hour(t), F.to_date(t).cast("timestamp_ntz"))


def ceil_hour(t: Column | str, strict: bool = False) -> Column:
    """Round up to a whole hour.

    By default a time exactly on the hour stays; ``strict=True`` gives the
    first whole hour strictly after ``t``.
    """
    t = _c(t)
    lo = floor_hour(t)
    up = F.timestamp_add("HOUR", F.lit(1), lo)
    if strict:
        return up
    return F.when(t > lo, up).otherwise(lo)


def hour_slot(t: Column | str, origin: Column | dt.date) -> Column:
    """Whole days from ``origin`` to the date of ``t``, times 24, plus the hour."""
    t = _c(t)
    o = F.lit(origin) if isinstance(origin, dt.date) else origin
    return (F.datediff(F.to_date(t), o).cast("bigint") * 24 + F.hour(t)).cast("bigint")


def slot_to_time(slot: Column | str, origin: Column | dt.date) -> Column:
    """Inverse of :func:`hour_slot`: the origin plus ``slot`` hours."""
    o = F.lit(origin) if isinstance(origin, dt.date) else origin
    return F.timestamp_add("HOUR", _c(slot), o.cast("timestamp_ntz"))


def slot_calendar(slot: Column | str, day_of_week: str = "block7") -> list[Column]:
    """Calendar fields of a slot counted from the origin.

    ``day_of_week="block7"`` divides the hour of week by 7, giving 24
    seven-hour blocks, as the original forecaster's features do;
    ``"day"`` divides by 24 and gives the day of the week since the origin.
    """
    s = _c(slot)
    how = F.pmod(s, F.lit(168))
    divisor = {"block7": 7, "day": 24}[day_of_week]
    return [
        F.pmod(s, F.lit(24)).cast("int").alias("hour_of_day"),
        how.cast("int").alias("hour_of_week"),
        F.floor(s / 24).cast("int").alias("day_num"),
        F.floor(s / 168).cast("int").alias("week_num"),
        F.floor(how / divisor).cast("int").alias("day_of_week"),
    ]


def key_hash(seed: int | str | Column, *cols: Column | str) -> Column:
    """A portable 32-bit hash of a seed and key columns, as a bigint.

    The first 8 hex digits of the md5 of ``seed:col1:col2...``. It depends on
    values only, never on partitioning, so draws made with it are stable
    across reruns and cluster sizes.
    """
    first = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    parts = [first] + [_c(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
