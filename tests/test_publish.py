import datetime as dt

import pytest

from roomcast.sources.forecast_files import read_forecast_csv, write_forecast_csv
from roomcast.sources.publish import folder_names, publish
from roomcast.streaming.sinks import latest_rows, merge_batches, read_appended, read_latest, write_batch, write_merging

HOUR = dt.datetime(2016, 9, 1)


def forecast(spark, *states):
    rows = [(HOUR + dt.timedelta(hours=i), "device_1", s) for i, s in enumerate(states)]
    return spark.createDataFrame(rows, "time timestamp_ntz, device string, activation_predicted int")


def states(spark, path):
    return [r["activation_predicted"] for r in sorted(read_forecast_csv(spark, path).collect())]


def test_a_new_forecast_replaces_the_old_one_whole(spark, workdir):
    path = f"{workdir}/deep/out"
    for wanted in ([1, 0, 1], [0, 0]):
        write_forecast_csv(forecast(spark, *wanted), path)
        assert states(spark, path) == wanted
    kept = [n for n in folder_names(spark, f"{workdir}/deep") if n != "out"]
    assert len(kept) == 1 and states(spark, f"{workdir}/deep/{kept[0]}") == [1, 0, 1]


@pytest.mark.parametrize("bad", [(1, None), (1, 2)])
def test_a_bad_forecast_leaves_the_old_one(spark, workdir, bad):
    path = f"{workdir}/out"
    write_forecast_csv(forecast(spark, 1, 0), path)
    with pytest.raises(ValueError):
        write_forecast_csv(forecast(spark, *bad), path)
    with pytest.raises(ValueError):
        write_forecast_csv(forecast(spark, 1, 1).union(forecast(spark, 0)), path)
    assert states(spark, path) == [1, 0] and folder_names(spark, workdir) == ["out"]


def test_a_stopped_run_leaves_the_old_output(spark, workdir):
    def stopped(staging):
        spark.range(3).write.parquet(staging)
        raise KeyboardInterrupt

    publish(spark, f"{workdir}/out", lambda staging: spark.range(5).write.parquet(staging))
    with pytest.raises(KeyboardInterrupt):
        publish(spark, f"{workdir}/out", stopped)
    assert spark.read.parquet(f"{workdir}/out").count() == 5 and folder_names(spark, workdir) == ["out"]


def summed(log):
    return log.groupBy("k").sum("n").toDF("k", "n")


def totals(df):
    return {r["k"]: r["n"] for r in summed(df).collect()}


def test_merged_batches_are_read_once(spark, workdir):
    path = f"{workdir}/live"
    for batch in range(11):
        df = spark.createDataFrame([(batch % 2, 1), (7, batch)], "k long, n long")
        write_merging(df, batch, path, summed, every=4)
        write_merging(df, batch, path, summed, every=4)  # a replay after a stop
    assert totals(read_appended(spark, path)) == {0: 6, 1: 5, 7: 55}
    assert sorted(folder_names(spark, f"{path}/_merged")) == ["upto=3", "upto=7"]
    assert read_appended(spark, path).count() == 3 + 2 * 3  # merged keys, and the batches 8 to 10


def test_a_stop_while_merging_loses_nothing(spark, workdir):
    path = f"{workdir}/live"
    for batch in range(3):
        write_batch(spark.createDataFrame([(1, 1)], "k long, n long"), batch, path)

    def stopped(log):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        merge_batches(spark, path, 3, stopped)
    assert totals(read_appended(spark, path)) == {1: 3}
    merge_batches(spark, path, 3, summed)
    assert totals(read_appended(spark, path)) == {1: 3} and read_appended(spark, path).count() == 1


def test_latest_rows_outlive_merging(spark, workdir):
    path = f"{workdir}/live"
    for batch in range(6):
        df = spark.createDataFrame([(batch % 3, batch), (9, batch)] if batch != 5 else [(9, 5)], "k long, n long")
        write_merging(df, batch, path, lambda log: latest_rows(log, ["k"]), every=2)
    assert {tuple(r) for r in read_latest(spark, path, ["k"]).collect()} == {(0, 3), (1, 4), (2, 2), (9, 5)}
