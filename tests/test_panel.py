import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomcast.operators.panel import event_calendar, grid_bounds, hourly_panel, tagged_panel
from tests.helpers import as_dict, events

GRID_EDGES = [
    ("2016-07-01 07:50:00", "device_1", 1),
    ("2016-07-01 07:55:30", "device_1", 1),
    ("2016-07-01 09:00:00", "device_2", 0),
    ("2016-07-02 07:10:00", "device_1", 1),
]


@pytest.mark.parametrize("grid,slots,rows,active", [
    ("cover", (7, 31), 50, 3), ("span", (7, 30), 48, 2), ("midnight", (0, 23), 48, 2)])
def test_grid_rules(spark, grid, slots, rows, active):
    ev = events(spark, GRID_EDGES)
    p = hourly_panel(ev, grid=grid)
    r = p.agg(F.min("hour_slot"), F.max("hour_slot"), F.count("*"), F.sum("is_active")).first()
    assert (r[0], r[1]) == slots and r[2] == rows and r[3] == active
    assert p.select("device", "hour_slot").distinct().count() == rows


def test_panel_values_at_grid_edges(spark):
    ev = events(spark, GRID_EDGES)
    p = as_dict(hourly_panel(ev))
    assert p[("device_1", 7)]["total_activations"] == 2
    assert p[("device_2", 9)]["total_activations"] == 0 and p[("device_2", 9)]["is_active"] == 1
    assert p[("device_1", 8)]["earliest_activation"] is None and p[("device_1", 8)]["is_active"] == 0
    assert p[("device_1", 31)]["hour_of_week"] == 31 and p[("device_1", 31)]["day_of_week"] == 4
    assert as_dict(hourly_panel(ev, day_of_week="day"))[("device_1", 31)]["day_of_week"] == 1


def test_event_calendar_counts_hour_of_week_from_monday(spark):
    ev = events(spark, GRID_EDGES)
    cal = event_calendar(ev, grid_bounds(ev).origin).orderBy("time").collect()
    assert [r.hour_slot for r in cal] == [7, 7, 9, 31]
    assert [r.hour_of_week for r in cal] == [103, 103, 105, 127]


def test_invalid_rows_and_padding_are_handled(spark):
    rows = GRID_EDGES + [("2016-07-01 07:59:00 ", " device_1\t", None), ("2016-07-31 10:00:00",
                         "device_3", 1), (None, "device_3", 1), ("2016-07-01 08:00:00", "  ", 1)]
    p = as_dict(hourly_panel(events(spark, rows).where(F.col("device") != "device_3")))
    assert p[("device_1", 7)]["total_activations"] == 2
    assert p[("device_1", 7)]["latest_activation"] == dt.datetime(2016, 7, 1, 7, 59)


def test_tagged_panel_strict_rule_on_exact_hour(spark):
    ev = events(spark, [("2016-08-30 10:00:00", "device_1", 1), ("2016-08-31 14:00:00", "device_1", 1)])
    _, h = tagged_panel(ev, "2016-08-31 14:00:00")
    _, hs = tagged_panel(ev, "2016-08-31 14:00:00", strict=True)
    assert hs.first_slot == h.first_slot + 1


def test_panel_does_not_depend_on_partitioning(spark):
    from tests.helpers import weekly_pattern_rows
    ev = events(spark, weekly_pattern_rows(7))
    a = sorted(map(tuple, hourly_panel(ev).collect()))
    b = sorted(map(tuple, hourly_panel(ev.repartition(7)).collect()))
    assert a == b and len(a) == 2 * 7 * 24
