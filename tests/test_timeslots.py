import datetime as dt

from pyspark.sql import functions as F

from roomcast.functions.text import trim_ws
from roomcast.functions.timeslots import (
    ceil_hour,
    hour_slot,
    key_hash,
    ntz_literal,
    parse_event_time,
    slot_calendar,
    slot_to_time,
)


def test_parse_event_time_accepts_only_real_plain_times(spark):
    texts = ["2025-06-30 23:00:00", " 2025-06-30 23:00:00\t", "2025-06-30 23:00:00\r",
             "2025-06-31 10:00:00", "2025-06-30 24:00:00", "2025-06-30T23:00:00",
             "2025-06-30 23:00:00.123", "30/06/2025 23:00", "1746528058", "2025-06-30",
             "NaT", "#VALUE!", "", None, "2025-6-30 23:00:00", "2024-02-29 12:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    ok = dt.datetime(2025, 6, 30, 23)
    assert got[:3] == [ok, ok, ok]
    assert got[3:15] == [None] * 12
    assert got[15] == dt.datetime(2024, 2, 29, 12)


def test_trim_ws_strips_tabs_and_carriage_returns(spark):
    df = spark.createDataFrame([("\tdevice_4  ",), (" device_1\r",), ("   ",)], "d string")
    assert [r[0] for r in df.select(trim_ws("d")).collect()] == ["device_4", "device_1", ""]


def test_ceil_hour_rules(spark):
    cutoffs = ["2016-08-31 23:59:59", "2016-08-31 14:00:00", "2016-08-31 14:00:00.000001"]
    df = spark.createDataFrame([(c,) for c in cutoffs], "c string").select(
        F.col("c").cast("timestamp_ntz").alias("c"))
    rows = df.select(ceil_hour("c").alias("a"), ceil_hour("c", strict=True).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [
        (dt.datetime(2016, 9, 1), dt.datetime(2016, 9, 1)),
        (dt.datetime(2016, 8, 31, 14), dt.datetime(2016, 8, 31, 15)),
        (dt.datetime(2016, 8, 31, 15), dt.datetime(2016, 8, 31, 15)),
    ]


def test_slot_round_trip_and_calendar(spark):
    origin = dt.date(2016, 7, 1)
    df = spark.createDataFrame([(dt.datetime(2016, 7, 2, 7, 10),)], "t timestamp_ntz")
    r = df.select(hour_slot("t", origin).alias("s")).select(
        "s", slot_to_time("s", origin).alias("back"), *slot_calendar("s"),
        slot_calendar("s", "day")[-1].alias("dow_day")).first()
    assert r.s == 31 and r.back == dt.datetime(2016, 7, 2, 7)
    assert (r.hour_of_day, r.hour_of_week, r.day_num, r.week_num) == (7, 31, 1, 0)
    assert r.day_of_week == 4 and r.dow_day == 1


def test_key_hash_is_stable_across_partitionings(spark):
    df = spark.range(2000).select(F.concat(F.lit("device_"), F.col("id") % 7).alias("device"),
                                  F.col("id").alias("hour_slot"))
    a = {tuple(r) for r in df.repartition(3).select("hour_slot", key_hash(1, "device", "hour_slot"))
         .collect()}
    b = {tuple(r) for r in df.repartition(11).select("hour_slot", key_hash(1, "device", "hour_slot"))
         .collect()}
    assert a == b
    values = [v for _, v in a]
    assert min(values) >= 0 and max(values) < 2 ** 32


def test_ntz_literal_keeps_microseconds(spark):
    r = spark.range(1).select(ntz_literal("2016-08-31 14:00:00.000001").alias("t")).first()
    assert r.t == dt.datetime(2016, 8, 31, 14, 0, 0, 1)
