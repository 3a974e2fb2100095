"""Builders for small activation logs written by the tests."""

from __future__ import annotations

import datetime as dt

from roomcast.sources.activations import ACTIVATIONS_SCHEMA, valid_events


def raw_log(spark, rows):
    """Rows of ``(time_text, device, value)`` or ``(time_text, device, value, received_at)``."""
    full = []
    for r in rows:
        if len(r) == 3:
            received = dt.datetime.fromisoformat(r[0]) if r[0] and _parses(r[0]) else \
                dt.datetime(2016, 1, 1)
            full.append((r[0], r[1], r[2], received))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, ACTIVATIONS_SCHEMA)


def _parses(text: str) -> bool:
    try:
        dt.datetime.fromisoformat(text)
        return True
    except ValueError:
        return False


def events(spark, rows):
    return valid_events(raw_log(spark, rows))


def weekly_pattern_rows(days: int = 21, start: dt.date = dt.date(2016, 7, 4)):
    """device_1 fires in hours 9-16 on weekdays; device_2 in hours 0 and 23 daily; minute 15."""
    out = []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        for h in range(24):
            t = dt.datetime.combine(day, dt.time(h, 15)).isoformat(sep=" ")
            if day.weekday() < 5 and 9 <= h <= 16:
                out.append((t, "device_1", 1))
            if h in (0, 23):
                out.append((t, "device_2", 1))
    return out


def as_dict(df, key=("device", "hour_slot")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
