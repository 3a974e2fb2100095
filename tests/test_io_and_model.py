import datetime as dt

import pytest
from roomcast.operators.panel import hourly_log
from roomcast.sources.activations import read_activations, write_ingested
from roomcast.sources.forecast_files import read_forecast_csv, write_forecast_csv
from tests.helpers import events, raw_log


def test_forecast_csv_round_trip_and_format(spark, workdir):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 9, 1, 1), "device_2", 0), (dt.datetime(2016, 9, 1, 0), "device_1", 1),
         (dt.datetime(2016, 9, 1, 0), "device_2", 1)],
        "time timestamp_ntz, device string, activation_predicted int")
    write_forecast_csv(df, f"{workdir}/out")
    write_forecast_csv(df, f"{workdir}/out")
    back = read_forecast_csv(spark, f"{workdir}/out")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = spark.read.text(f"{workdir}/out").collect()
    lines = [r.value for r in text]
    assert "time,device,activation_predicted" in lines
    assert "2016-09-01 00:00:00,device_1,1" in lines


def test_ingest_writes_typed_and_quarantine(spark, workdir):
    # Made-up log rows for the test: two valid, three malformed.
    rows = [("2016-07-01 07:50:00", "device_1", 1), (" 2016-07-01 08:00:00", "device_1 ", 1),
            ("2016-07-01T09:00:00", "device_1", 1), ("2016-07-01 10:00:00", "", 1),
            (None, "device_2", 1)]
    raw_log(spark, rows).write.parquet(f"{workdir}/log")
    for _ in range(2):
        n_typed, n_bad = write_ingested(spark, f"{workdir}/log", f"{workdir}/typed", f"{workdir}/bad")
        assert (n_typed, n_bad) == (2, 3)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{workdir}/bad").collect())
    assert reasons == ["bad_time", "blank_device", "null_time"]


def test_csv_log_reader_uses_fixed_schema(spark, workdir):
    path = f"{workdir}/log.csv"
    with open(path, "w") as fh:
        fh.write("time,device,device_activated,received_at\n2016-07-01 07:50:00,device_1,1,"
                 "2016-07-01 07:50:05\n")
    df = read_activations(spark, path, "csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "bigint", "timestamp_ntz"]
    assert df.first().device == "device_1"
