"""Column-level helpers: built-in Spark expressions only, no Python UDFs."""

from roomcast.functions.text import trim_ws
from roomcast.functions.timeslots import (
    ceil_hour,
    floor_hour,
    hour_slot,
    key_hash,
    ntz_literal,
    parse_event_time,
    slot_calendar,
    slot_to_time,
)

__all__ = [
    "ceil_hour", "floor_hour", "hour_slot", "key_hash", "ntz_literal",
    "parse_event_time", "slot_calendar", "slot_to_time", "trim_ws",
]
