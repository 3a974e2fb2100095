import datetime as dt
import random

import pytest

from roomcast.operators.explore import heatmap
from roomcast.operators.occupancy import ventilation_backtest, ventilation_schedule
from roomcast.operators.panel import hourly_panel
from roomcast.plans.reports import dense_hourly_panel, panel_head
from tests.helpers import events, raw_log

ORIGIN = dt.date(2016, 7, 6)  # a Wednesday


@pytest.fixture(scope="module")
def room_rows():
    """Made-up hours of two rooms over three weeks, busy in the morning, with hours missing."""
    rng = random.Random(8)
    return [(room, slot, int(rng.random() < (.7 if 8 <= slot % 24 < 12 else .3)))
            for room in (1, 2) for slot in range(24 * 21) if rng.random() < .8]


@pytest.fixture(scope="module")
def room_hours(spark, room_rows):
    return spark.createDataFrame(room_rows, "room_id long, hour_slot long, is_active int")


def switched_on(rows):
    """``{(room, weekday, hour): states seen}`` of the hours with ventilation."""
    seen = {}
    for room, slot, active in rows:
        t = dt.datetime.combine(ORIGIN, dt.time()) + dt.timedelta(hours=slot)
        seen.setdefault((room, t.weekday(), t.hour), []).append(active)
    return {k: v for k, v in seen.items() if not v.count(0) > len(v) / 2}


def test_schedule_joins_consecutive_hours(room_rows, room_hours):
    on = switched_on(room_rows)
    wanted = {}
    for room, weekday, hour in on:
        if (room, weekday, hour - 1) not in on:
            end = hour
            while (room, weekday, end) in on:
                end += 1
            states = [s for h in range(hour, end) for s in on[room, weekday, h]]
            wanted[room, weekday, hour] = (end, pytest.approx(sum(states) / len(states)))
    got = {(r["room_id"], r["weekday"], r["start_hour"]): (r["end_hour"], r["occupied_share"])
           for r in ventilation_schedule(room_hours, ORIGIN).collect()}
    assert got == wanted


def test_backtest_judges_later_hours_by_the_earlier_schedule(room_rows, room_hours):
    first = 24 * 14
    on = switched_on([r for r in room_rows if r[1] < first])
    for row in ventilation_backtest(room_hours, ORIGIN, first).collect():
        later = []
        for room, slot, active in room_rows:
            t = dt.datetime.combine(ORIGIN, dt.time()) + dt.timedelta(hours=slot)
            if room == row["room_id"] and slot >= first:
                later.append(((room, t.weekday(), t.hour) in on, active))
        assert tuple(row)[1:6] == (
            len(later), sum(x for x, _ in later), sum(a for _, a in later), later.count((False, 1)), later.count((True, 0)))
        assert row["saved_share"] == pytest.approx(1 - row["on_hours"] / row["hours"])


def test_heatmap_of_hours_by_days(spark):
    # Made-up firings in two hours of two days.
    panel = hourly_panel(events(spark, [("2016-07-06 03:10:00", "a", 1), ("2016-07-07 05:00:00", "a", 1)]))
    got = {r["hour_of_day"]: (r["0"], r["1"], r["2"]) for r in heatmap(panel, "hour_of_day", "day_num", [0, 1, 2]).collect()}
    assert got[3] == (1, 0, None) and got[5] == (0, 1, None) and got[2] == (None, 0, 0)


@pytest.mark.parametrize("rows", [5, 60])
def test_panel_head_equals_the_first_rows_of_the_panel(spark, workdir, rows):
    # Made-up firings; the first devices by name fire last.
    raw_log(spark, [("2016-07-06 03:10:00", "c", 1), ("2016-07-06 05:10:00", "b", 1), ("2016-07-07 01:10:00", "a", 1)]
            ).write.parquet(f"{workdir}/activations.parquet")
    whole = sorted(dense_hourly_panel(spark, workdir).collect(), key=lambda r: (r["device"], r["hour_slot"]))
    assert panel_head(spark, workdir, rows).collect() == whole[:rows]
