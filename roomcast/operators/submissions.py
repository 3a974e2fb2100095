"""Submitted forecasts: validation against the file format, scoring and exports.

A submission answers one cutoff with rows ``time, device,
activation_predicted``. A row is accepted when its value is 0 or 1 and its
time is a whole hour among the 24 from the cutoff rounded up to the hour;
exact repeats count once and a key whose rows disagree is rejected whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import trim_ws
from roomcast.functions.timeslots import ceil_hour, floor_hour, hour_slot
from roomcast.operators.occupancy import sensor_rooms
from roomcast.operators.ranking import global_row_number

HORIZON_HOURS = 24
KEY = ["submission_id", "time", "device"]


def classify_forecast_rows(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """Submitted rows of known submissions with trimmed device and check flags."""
    subs = submissions.select("submission_id", ceil_hour("cutoff").alias("first_hour"))
    r = rows.join(subs, "submission_id", "inner")
    last = F.timestamp_add("HOUR", F.lit(HORIZON_HOURS - 1), F.col("first_hour"))
    pred = F.col("activation_predicted")
    return r.select(
        "submission_id", "time", trim_ws("device").alias("device"),
        F.col("device").alias("raw_device"), "activation_predicted", "first_hour",
        (pred.isNull() | ~pred.isin(0, 1)).alias("bad_value"),
        (~((F.col("time") == floor_hour("time"))
           & F.col("time").between(F.col("first_hour"), last))).alias("bad_time"))


def _key_stats(classified: DataFrame) -> DataFrame:
    ok = classified.where(~F.col("bad_value") & ~F.col("bad_time"))
    return (ok.groupBy(*KEY)
            .agg(F.min("activation_predicted").alias("lo"),
                 F.max("activation_predicted").alias("hi"),
                 F.count(F.lit(1)).alias("copies"),
                 F.first("first_hour").alias("first_hour"))
            .withColumn("conflict", F.col("lo") != F.col("hi")))


def accepted_forecasts(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per accepted key: ``submission_id, time, device, activation_predicted``."""
    stats = _key_stats(classify_forecast_rows(submissions, rows))
    return (stats.where(~F.col("conflict"))
            .select(*KEY, F.col("lo").cast("int").alias("activation_predicted"),
                    "first_hour", "copies"))


def rejected_forecast_rows(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """Rejected rows, unchanged, with the first reason: bad_value, bad_time, conflict."""
    classified = classify_forecast_rows(submissions, rows)
    conflicts = (_key_stats(classified).where(F.col("conflict"))
                 .select(*KEY, F.lit(True).alias("in_conflict")))
    flagged = classified.join(conflicts, KEY, "left")
    reason = (F.when(F.col("bad_value"), F.lit("bad_value"))
              .when(F.col("bad_time"), F.lit("bad_time"))
              .when(F.col("in_conflict"), F.lit("conflict")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("submission_id", "time", F.col("raw_device").alias("device"),
                    "activation_predicted", "reason"))


def validate_submissions(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """Per submission: rows, accepted keys, repeats, conflicts and rejections."""
    classified = classify_forecast_rows(submissions, rows)
    per_row = classified.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad_value").alias("bad_value_rows"),
        F.count_if("bad_time").alias("bad_time_rows"),
        F.count_distinct("device").alias("devices"))
    per_key = _key_stats(classified).groupBy("submission_id").agg(
        F.count_if(~F.col("conflict")).alias("accepted_keys"),
        F.sum(F.when(~F.col("conflict"), F.col("copies") - 1)).alias("repeat_rows"),
        F.count_if("conflict").alias("conflict_keys"))
    out = (submissions.select("submission_id")
           .join(per_row, "submission_id", "left")
           .join(per_key, "submission_id", "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "submission_id", z("rows").alias("rows"), z("accepted_keys").alias("accepted_keys"),
        z("repeat_rows").alias("repeat_rows"), z("conflict_keys").alias("conflict_keys"),
        z("bad_value_rows").alias("bad_value_rows"), z("bad_time_rows").alias("bad_time_rows"),
        (z("devices") * HORIZON_HOURS - z("accepted_keys")).alias("missing_keys"))


def observed_states(predictions: DataFrame, rollup: DataFrame, devices: DataFrame,
                    origin: dt.date, first_slot: int, last_slot: int) -> DataFrame:
    """Attach the observed panel state to rows keyed by ``device`` and ``time``.

    The dense panel is never built: a panel row exists when the device is in
    the panel and the slot is inside the grid, and it is active exactly when
    the roll-up has that device-hour. Adds ``hour_slot``, ``in_panel`` and
    ``observed`` (NULL outside the panel).
    """
    p = predictions.withColumn("hour_slot", hour_slot("time", origin))
    known = devices.select("device", F.lit(True).alias("__known"))
    hit = rollup.select("device", "hour_slot", F.lit(1).alias("__hit"))
    joined = p.join(known, "device", "left").join(hit, ["device", "hour_slot"], "left")
    in_panel = (F.col("__known").isNotNull()
                & F.col("hour_slot").between(first_slot, last_slot))
    return (joined.withColumn("in_panel", in_panel)
            .withColumn("observed", F.when(in_panel, F.coalesce(F.col("__hit"), F.lit(0))))
            .drop("__known", "__hit"))


def score_counts(scored: DataFrame, group: list[str], predicted: str = "activation_predicted",
                 observed: str = "observed") -> DataFrame:
    """Confusion counts and accuracy of scored rows per group."""
    p, o = F.col(predicted), F.col(observed)
    s = o.isNotNull()
    return (scored.groupBy(*group).agg(
        F.count_if(s).alias("n_scored"),
        F.count_if(~s).alias("n_unscored"),
        F.count_if(s & (p == 1) & (o == 1)).alias("tp"),
        F.count_if(s & (p == 1) & (o == 0)).alias("fp"),
        F.count_if(s & (p == 0) & (o == 1)).alias("fn"),
        F.count_if(s & (p == 0) & (o == 0)).alias("tn"))
        .withColumn("accuracy", F.try_divide(F.col("tp") + F.col("tn"), F.col("n_scored"))))


def score_forecast(submissions: DataFrame, scored: DataFrame) -> DataFrame:
    """Per submission: confusion counts against observed occupancy; zeros when empty."""
    counts = score_counts(scored, ["submission_id"])
    out = submissions.select("submission_id").join(counts, "submission_id", "left")
    cols = ["n_scored", "n_unscored", "tp", "fp", "fn", "tn"]
    return out.select("submission_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
                      "accuracy")


def forecast_accuracy_by_lead_hour(submissions: DataFrame, scored: DataFrame) -> DataFrame:
    """Per declared method and lead hour: scored rows and accuracy."""
    lead = F.timestamp_diff("HOUR", F.col("first_hour"), F.col("time")).cast("int")
    s = (scored.where(F.col("observed").isNotNull())
         .join(submissions.select("submission_id", "method"), "submission_id", "inner")
         .withColumn("lead_hour", lead))
    return (s.groupBy("method", "lead_hour")
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.avg((F.col("activation_predicted") == F.col("observed")).cast("int"))
                 .alias("accuracy")))


def submission_leaderboard(submissions: DataFrame, scores: DataFrame) -> DataFrame:
    """Scored submissions ranked by accuracy, then rows scored, then id."""
    s = (scores.where(F.col("n_scored") > 0)
         .join(submissions.select("submission_id", trim_ws("team").alias("team")),
               "submission_id", "inner"))
    order = [F.desc("accuracy"), F.desc("n_scored"), F.asc("submission_id")]
    return global_row_number(s, order).select("rank", "submission_id", "team", "accuracy",
                                              "n_scored")


def accuracy_by_room_type(scored: DataFrame, sensors: DataFrame, rooms: DataFrame) -> DataFrame:
    """Scored accuracy and positive share per room type (NULL: no known room)."""
    s = scored.where(F.col("observed").isNotNull()).join(
        sensor_rooms(sensors, rooms).select("device", "room_type"), "device", "left")
    return (s.groupBy("room_type")
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.avg((F.col("activation_predicted") == F.col("observed")).cast("int"))
                 .alias("accuracy"),
                 F.avg("observed").alias("positive_share")))


def forecast_json(accepted: DataFrame) -> DataFrame:
    """One JSON document per submission and device: the accepted hours in time order.

    A group holds at most the 24 accepted hours of one submission and
    device, so collecting it is bounded.
    """
    item = F.struct(F.substring(F.col("time").cast("string"), 1, 19).alias("time"),
                    F.col("activation_predicted").cast("int").alias("activation_predicted"))
    return (accepted.groupBy("submission_id", "device")
            .agg(F.array_sort(F.collect_list(item)).alias("items"))
            .select("submission_id", "device", F.to_json("items").alias("forecast"),
                    F.size("items").cast("int").alias("hours")))
