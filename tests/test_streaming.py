import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roomcast.operators.panel import hourly_panel, hourly_rollup, grid_bounds
from roomcast.sources.activations import ACTIVATIONS_SCHEMA, ingest_activations, valid_events
from roomcast.streaming import jobs
from roomcast.streaming.sinks import read_appended, write_batch
from tests.helpers import weekly_pattern_rows

START = dt.datetime(2016, 7, 4)


def _arrivals():
    """The planted pattern plus odd rows, each with a storage time; some arrive late."""
    rows = []
    for i, (t, d, v) in enumerate(weekly_pattern_rows(10)):
        event = dt.datetime.fromisoformat(t)
        delay = dt.timedelta(seconds=5)
        if i % 17 == 0:
            delay = dt.timedelta(hours=30)          # too late for the live views
        elif i % 11 == 0:
            delay = dt.timedelta(hours=3)
        rows.append((t, d, v, event + delay))
    rows += [("2016-07-05 25:00:00", "device_1", 1, START + dt.timedelta(days=1)),
             (None, "device_2", 1, START + dt.timedelta(days=2)),
             ("2016-07-06 10:00:00", "  ", 1, START + dt.timedelta(days=2, hours=10)),
             ("2016-07-06 10:00:00", "device_1", None, START + dt.timedelta(days=2, hours=10))]
    rows.sort(key=lambda r: r[3])
    return rows


def _land(spark, folder, rows, chunks):
    """Write ``rows`` as ``chunks`` files in arrival order, stamped in that order."""
    size = -(-len(rows) // chunks)
    for k in range(chunks):
        part = rows[k * size:(k + 1) * size]
        path = f"{folder}/chunk-{k:03d}"
        spark.createDataFrame(part, ACTIVATIONS_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.utime(f"{path}/{name}", (1_600_000_000 + k, 1_600_000_000 + k))
                os.rename(f"{path}/{name}", f"{folder}/chunk-{k:03d}.parquet")


@pytest.fixture()
def landed(spark, workdir):
    rows = _arrivals()
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    return rows, landing, workdir


def _paths(workdir, name):
    return jobs.StreamPaths(f"{workdir}/{name}/out", f"{workdir}/{name}/cp", f"{workdir}/{name}/q")


def _stream(spark, landing):
    return jobs.activation_stream(spark, landing, files_per_batch=1)


def test_ingest_restart_writes_each_row_once(spark, landed):
    rows, landing, work = landed
    half = len(rows) // 2
    _land(spark, landing, rows[:half], 2)
    paths = _paths(work, "ingest")
    jobs.start_ingest(_stream(spark, landing), paths).awaitTermination()
    os.makedirs(f"{work}/more")
    _land(spark, f"{work}/more", rows[half:], 2)
    for name in sorted(os.listdir(f"{work}/more")):
        if name.endswith(".parquet"):
            os.rename(f"{work}/more/{name}", f"{landing}/late-{name}")
    jobs.start_ingest(_stream(spark, landing), paths).awaitTermination()
    typed, rejected = ingest_activations(spark.createDataFrame(rows, ACTIVATIONS_SCHEMA))
    assert sorted(map(tuple, jobs.ingested(spark, paths).collect())) == sorted(map(tuple, typed.collect()))
    q = read_appended(spark, paths.quarantine)
    assert q.count() == rejected.count() == 3


def test_replayed_batch_is_not_written_twice(spark, workdir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, 7, f"{workdir}/t")
    write_batch(df, 7, f"{workdir}/t")
    write_batch(df.limit(1), 8, f"{workdir}/t")
    assert read_appended(spark, f"{workdir}/t").count() == 3


def test_panel_upsert_equals_batch_panel(spark, landed):
    rows, landing, work = landed
    _land(spark, landing, rows, 4)
    paths = _paths(work, "panel")
    jobs.start_panel_upsert(_stream(spark, landing), paths).awaitTermination()
    jobs.start_panel_upsert(_stream(spark, landing), paths).awaitTermination()
    ev = valid_events(spark.createDataFrame(rows, ACTIVATIONS_SCHEMA))
    want = sorted(map(tuple, hourly_panel(ev).collect()))
    got = sorted(map(tuple, jobs.panel_table(spark, paths).collect()))
    assert got == want


def test_live_rollup_drops_rows_stored_a_day_late(spark, landed):
    rows, landing, work = landed
    _land(spark, landing, rows, 4)
    paths = _paths(work, "rollup")
    jobs.start_hourly_rollup(_stream(spark, landing), paths).awaitTermination()
    ev = valid_events(spark.createDataFrame(rows, ACTIVATIONS_SCHEMA))
    on_time = ev.where(F.col("received_at") <= F.col("time") + F.expr("INTERVAL 24 HOURS"))
    want = sorted(map(tuple, hourly_rollup(on_time, grid_bounds(on_time).origin).collect()))
    assert sorted(map(tuple, jobs.hourly_rollup_table(spark, paths).collect())) == want


def test_live_counts_and_latest_activity(spark, landed):
    rows, landing, work = landed
    _land(spark, landing, rows, 3)
    pa, pl = _paths(work, "active"), _paths(work, "latest")
    jobs.start_active_devices_per_hour(_stream(spark, landing), pa).awaitTermination()
    jobs.start_latest_activity(_stream(spark, landing), pl).awaitTermination()
    ev = valid_events(spark.createDataFrame(rows, ACTIVATIONS_SCHEMA))
    latest = {r.device: r for r in jobs.latest_activity_table(spark, pl).collect()}
    assert latest["device_1"].events == ev.where("device = 'device_1'").count()
    got = {r.hour: (r.devices, r.events) for r in jobs.active_devices_table(spark, pa).collect()}
    brute = {}
    for r in ev.collect():
        if r.received_at - r.time <= dt.timedelta(hours=24):
            hour = r.time.replace(minute=0, second=0, microsecond=0)
            devices, n = brute.get(hour, (set(), 0))
            brute[hour] = (devices | {r.device}, n + 1)
    assert got == {h: (len(d), n) for h, (d, n) in brute.items()}


def test_an_event_dated_far_ahead_does_not_drop_later_rows(spark, landed):
    _, landing, work = landed
    rows = _arrivals()
    rows.insert(5, ("2016-12-31 08:00:00", "device_9", 1, rows[5][3]))
    _land(spark, landing, rows, 4)
    on_time = jobs._on_time(valid_events(spark.createDataFrame(rows, ACTIVATIONS_SCHEMA))).count()
    rollup, active = _paths(work, "ahead"), _paths(work, "ahead-active")
    jobs.start_hourly_rollup(_stream(spark, landing), rollup).awaitTermination()
    jobs.start_active_devices_per_hour(_stream(spark, landing), active).awaitTermination()
    assert jobs.hourly_rollup_table(spark, rollup).agg(F.sum("n_events")).first()[0] == on_time
    assert jobs.active_devices_table(spark, active).agg(F.sum("events")).first()[0] == on_time
