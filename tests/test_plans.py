"""Shape of the physical plans the scaling argument relies on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from roomcast.operators import requests
from roomcast.operators.features import device_history_features
from roomcast.operators.panel import hourly_log, panel_of_log
from tests.helpers import events, weekly_pattern_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines()
               if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line)


def test_feature_windows_reuse_the_panel_partitioning(spark):
    log = hourly_log(events(spark, weekly_pattern_rows(14)))
    panel = panel_of_log(log)
    feats = device_history_features(panel)
    assert _exchanges(_plan(feats)) == _exchanges(_plan(panel))
    assert feats.count() == panel.count()


def _largest_task(df) -> int:
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture()
def many_devices(spark):
    """Made-up firings of 60 devices over two weeks."""
    return events(spark, [(f"2016-07-{day:02} 09:15:00", f"device_{i}", 1) for i in range(60) for day in (1, 14)])


def test_requests_for_all_devices_are_spread_over_tasks(spark, many_devices, monkeypatch):
    monkeypatch.setattr(requests, "PAIRS_PER_TASK", 100)
    cutoff = dt.datetime(2016, 7, 14, 12)
    asked = spark.createDataFrame([(i, cutoff, cutoff, None) for i in range(20)],
                                  "request_id long, requested_at timestamp_ntz, cutoff timestamp_ntz, devices array<string>")
    grid = requests.horizon_grid(asked, many_devices, dt.date(2016, 7, 1))
    assert grid.count() == 20 * 60 * 24
    assert _largest_task(grid) < 20 * 60 * 24 / 4
    assert grid.agg(F.min("hour_slot"), F.max("hour_slot"), F.max("time")).first()[:] == (
        13 * 24 + 12, 14 * 24 + 11, dt.datetime(2016, 7, 15, 11))


def test_no_python_evaluation_in_core_plans(spark):
    log = hourly_log(events(spark, weekly_pattern_rows(14)))
    plan = _plan(device_history_features(panel_of_log(log)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, workdir):
    from tests.helpers import raw_log
    from roomcast.sources.activations import read_activations, valid_events
    raw_log(spark, weekly_pattern_rows(3)).write.parquet(f"{workdir}/a.parquet")
    ev = valid_events(read_activations(spark, f"{workdir}/a.parquet"))
    plan = _plan(ev.select("device").distinct())
    assert "ReadSchema: struct<time:string,device:string>" in plan
