import pytest
from pyspark.sql import functions as F

from roomcast.operators.features import FEATURES, daily_device_rates, feature_table
from roomcast.operators.panel import hourly_panel, tagged_panel
from tests.helpers import as_dict, events, weekly_pattern_rows


@pytest.fixture(scope="module")
def planted(spark):
    ev = events(spark, weekly_pattern_rows())
    return ev, as_dict(feature_table(hourly_panel(ev)))


def test_planted_pattern_panel_size(planted):
    _, f = planted
    assert len(f) == 1008
    assert sum(r["is_active"] for r in f.values()) == 162


def test_first_row_has_no_history(planted):
    _, f = planted
    assert all(f[("device_1", 9)][c] is None for c in FEATURES)


def test_second_day_features(planted):
    _, f = planted
    r = f[("device_1", 33)]
    assert r["is_active_last_week"] is None and r["is_active_yesterday"] == 1
    assert r["daily_activation_rate"] == 1 and r["weekly_activation_rate"] is None
    assert r["yesterdays_device_activation_rate"] == pytest.approx(8 / 24)
    assert r["last_weeks_device_activation_rate"] is None
    assert r["yesterdays_all_device_activation_rate"] == pytest.approx(10 / 48)
    assert r["last_weeks_all_device_activation_rate"] is None


@pytest.mark.parametrize("slot", [177, 345])
def test_monday_features(planted, slot):
    _, f = planted
    r = f[("device_1", slot)]
    assert r["is_active_last_week"] == 1 and r["is_active_yesterday"] == 0
    assert r["daily_activation_rate"] == pytest.approx(5 / 7)
    assert r["weekly_activation_rate"] == 1
    assert r["yesterdays_device_activation_rate"] == 0
    assert r["last_weeks_device_activation_rate"] == pytest.approx(40 / 168)
    assert r["yesterdays_all_device_activation_rate"] == pytest.approx(2 / 48)
    assert r["last_weeks_all_device_activation_rate"] == pytest.approx(54 / 336)


def test_rates_are_shares(planted):
    _, f = planted
    for r in f.values():
        for c in FEATURES:
            assert r[c] is None or 0 <= r[c] <= 1


def test_gap_between_history_and_horizon(spark, planted):
    ev, _ = planted
    tagged, h = tagged_panel(ev, "2016-08-07 23:59:59")
    assert (h.first_slot, h.last_slot) == (840, 863)
    r = as_dict(feature_table(tagged))[("device_1", 849)]
    assert r["daily_activation_rate"] == pytest.approx(5 / 7)
    assert r["weekly_activation_rate"] == 1
    others = [c for c in FEATURES if c not in ("daily_activation_rate", "weekly_activation_rate")]
    assert all(r[c] is None for c in others)


def test_changing_a_label_never_changes_earlier_features(spark, planted):
    ev, base = planted
    flipped = ev.where(~((F.col("device") == "device_1") & (F.hour("time") == 10)
                         & (F.dayofmonth("time") == 13)))
    after = as_dict(feature_table(hourly_panel(flipped)))
    changed_slot = 9 * 24 + 10
    for key, row in base.items():
        if key[1] <= changed_slot:
            assert {c: row[c] for c in FEATURES} == {c: after[key][c] for c in FEATURES}, key


def test_daily_rates_rolling_needs_seven_rows(spark, planted):
    ev, _ = planted
    d = {(r.device, r.day_num): r for r in daily_device_rates(hourly_panel(ev)).collect()}
    assert d[("device_1", 5)].rolling_7 is None
    assert d[("device_1", 6)].rolling_7 == pytest.approx(40 / 168)
    assert d[("device_2", 0)].activation_rate == pytest.approx(2 / 24)
