import datetime as dt

from roomcast.operators.submissions import (
    accepted_forecasts,
    forecast_json,
    rejected_forecast_rows,
    validate_submissions,
)
from roomcast.plans.scoring import submission_checks

T0 = dt.datetime(2025, 6, 1, 0, 0)


def _tables(spark):
    # Made-up submissions and forecast rows for the test, each exercising one rule.
    subs = spark.createDataFrame(
        [(1, " teamé ", "forest", dt.datetime(2025, 5, 31, 23, 59, 59), T0),
         (2, "b", None, dt.datetime(2025, 5, 31, 23, 0), T0),
         (3, "c", "random", dt.datetime(2025, 5, 31, 23, 59, 59), T0)],
        "submission_id bigint, team string, method string, cutoff timestamp_ntz, "
        "submitted_at timestamp_ntz")
    def h(n):
        return T0 + dt.timedelta(hours=n)

    rows = [
        (1, h(0), "device_1", 1), (1, h(0), "device_1", 1),       # exact repeat
        (1, h(1), " device_1", 0),                                # padded device
        (1, h(2), "device_1", 1), (1, h(2), "device_1", 0),       # conflict
        (1, h(3), "device_1", 2), (1, h(4), "device_1", None),    # bad values
        (1, h(5) + dt.timedelta(minutes=30), "device_1", 1),      # off the hour
        (1, h(24), "device_1", 1),                                # outside the 24 hours
        (2, T0 - dt.timedelta(hours=1), "device_2", 0),           # exact hour cutoff stays
        (9, h(0), "device_1", 1),                                 # unknown submission
    ]
    fc = spark.createDataFrame(rows, "submission_id bigint, time timestamp_ntz, device string, "
                                     "activation_predicted bigint")
    return subs, fc


def test_validation_counts(spark):
    subs, fc = _tables(spark)
    v = {r.submission_id: r for r in validate_submissions(subs, fc).collect()}
    r = v[1]
    assert (r.rows, r.accepted_keys, r.repeat_rows, r.conflict_keys) == (9, 2, 1, 1)
    assert (r.bad_value_rows, r.bad_time_rows, r.missing_keys) == (2, 2, 22)
    assert (v[2].rows, v[2].accepted_keys) == (1, 1)
    assert (v[3].rows, v[3].accepted_keys, v[3].missing_keys) == (0, 0, 0)


def test_accepted_rows_and_quarantine(spark):
    subs, fc = _tables(spark)
    acc = {(r.submission_id, r.time, r.device): r.activation_predicted
           for r in accepted_forecasts(subs, fc).collect()}
    assert acc == {(1, T0, "device_1"): 1, (1, T0 + dt.timedelta(hours=1), "device_1"): 0,
                   (2, T0 - dt.timedelta(hours=1), "device_2"): 0}
    reasons = sorted(r.reason for r in rejected_forecast_rows(subs, fc).collect())
    assert reasons == ["bad_time", "bad_time", "bad_value", "bad_value", "conflict", "conflict"]


def test_forecast_json_document(spark):
    subs, fc = _tables(spark)
    doc = {(r.submission_id, r.device): r for r in forecast_json(accepted_forecasts(subs, fc)).collect()}
    assert doc[(1, "device_1")].forecast == (
        '[{"time":"2025-06-01 00:00:00","activation_predicted":1},'
        '{"time":"2025-06-01 01:00:00","activation_predicted":0}]')
    assert doc[(1, "device_1")].hours == 2


def test_quarantine_table_is_replaced_whole(spark, workdir):
    subs, fc = _tables(spark)
    subs.write.parquet(f"{workdir}/submissions.parquet")
    fc.write.parquet(f"{workdir}/submitted_forecasts.parquet")
    wanted = sorted(map(tuple, rejected_forecast_rows(subs, fc).collect()), key=repr)
    for _ in range(2):
        submission_checks(spark, workdir, f"{workdir}/quarantine")
        assert sorted(map(tuple, spark.read.parquet(f"{workdir}/quarantine").collect()), key=repr) == wanted
