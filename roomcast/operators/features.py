"""History features of the hourly panel.

Every feature looks only at strictly earlier slots of the same device (or of
the fleet), so changing a label never changes a feature at that or an
earlier slot. All per-device features are window functions partitioned by
device, or by device and a calendar field; Spark satisfies every one of them
with the single hash-by-device exchange the panel already carries, and no
self-join is needed. The fleet's daily series has one row per day of the
grid, a bound that does not grow with the log's volume, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = [
    "is_active_last_week",
    "is_active_yesterday",
    "daily_activation_rate",
    "weekly_activation_rate",
    "yesterdays_device_activation_rate",
    "last_weeks_device_activation_rate",
    "yesterdays_all_device_activation_rate",
    "last_weeks_all_device_activation_rate",
]

# The fleet's daily series has one row per calendar day of the grid; below
# this many days it is broadcast to every task (a century is ~36,500 rows).
FLEET_BROADCAST_MAX_DAYS = 100_000

ROLLING_ROWS = 7


def _rolling(rate: Column, window) -> Column:
    """Mean of the last seven rates of a frame, NULL unless all seven exist."""
    return F.when(F.count(rate).over(window) == ROLLING_ROWS, F.avg(rate).over(window))


def device_history_features(panel: DataFrame) -> DataFrame:
    """Add the six per-device features to a panel.

    ``is_active_last_week`` / ``is_active_yesterday`` read the row at slot
    -168 / -24 through a one-row range frame, so a missing row (a gap
    between history and horizon) gives NULL rather than the previous row.
    The expanding means skip the current row. The daily-rate pair reads the
    previous calendar day through a range frame on ``day_num``; the rolling
    mean uses one marker row per device-day holding that day's rate, so the
    mean is unweighted over days.
    """
    by_slot = Window.partitionBy("device").orderBy("hour_slot")
    by_hod = (Window.partitionBy("device", "hour_of_day").orderBy("hour_slot")
              .rowsBetween(Window.unboundedPreceding, -1))
    by_how = (Window.partitionBy("device", "hour_of_week").orderBy("hour_slot")
              .rowsBetween(Window.unboundedPreceding, -1))
    by_day = Window.partitionBy("device").orderBy("day_num")
    one_day = Window.partitionBy("device", "day_num")

    first_of_day = F.col("hour_slot") == F.min("hour_slot").over(one_day)
    staged = panel.select(
        "*",
        F.max("is_active").over(by_slot.rangeBetween(-168, -168)).alias("is_active_last_week"),
        F.max("is_active").over(by_slot.rangeBetween(-24, -24)).alias("is_active_yesterday"),
        F.avg("is_active").over(by_hod).alias("daily_activation_rate"),
        F.avg("is_active").over(by_how).alias("weekly_activation_rate"),
        F.avg("is_active").over(by_day.rangeBetween(-1, -1))
        .alias("yesterdays_device_activation_rate"),
        F.when(first_of_day, F.avg("is_active").over(one_day)).alias("_day_rate"),
    )
    last_week = _rolling(F.col("_day_rate"), by_day.rangeBetween(-ROLLING_ROWS, -1))
    return staged.withColumn("last_weeks_device_activation_rate", last_week).drop("_day_rate")


def daily_device_rates(panel: DataFrame) -> DataFrame:
    """Per device and day: mean ``is_active`` and its seven-row rolling mean.

    A partial first or last day divides by the hours it has. The grouping
    is by device and day, which the panel's device partitioning satisfies.
    """
    daily = panel.groupBy("device", "day_num").agg(F.avg("is_active").alias("activation_rate"))
    w = Window.partitionBy("device").orderBy("day_num").rowsBetween(-(ROLLING_ROWS - 1), 0)
    return daily.select("device", "day_num", "activation_rate",
                        _rolling(F.col("activation_rate"), w).alias("rolling_7"))


def daily_fleet_rates(panel: DataFrame) -> DataFrame:
    """Per day: mean ``is_active`` over all devices, and its rolling mean.

    The rolling window has no partition key; it runs over the daily series,
    one row per day, after a partial aggregate has shrunk the panel to it.
    """
    daily = panel.groupBy("day_num").agg(F.avg("is_active").alias("activation_rate"))
    w = Window.orderBy("day_num").rowsBetween(-(ROLLING_ROWS - 1), 0)
    return daily.select("day_num", "activation_rate",
                        _rolling(F.col("activation_rate"), w).alias("rolling_7"))


def feature_table(panel: DataFrame, span_days: int | None = None) -> DataFrame:
    """The panel plus all eight history features.

    ``span_days`` (the grid's length in days, when known) decides whether
    the fleet's daily series is broadcast; unknown spans are assumed to be
    within :data:`FLEET_BROADCAST_MAX_DAYS`, since a day series has one row
    per calendar day regardless of fleet size.
    """
    per_device = device_history_features(panel)
    fleet = daily_fleet_rates(panel).select(
        (F.col("day_num") + 1).alias("day_num"),
        F.col("activation_rate").alias("yesterdays_all_device_activation_rate"),
        F.col("rolling_7").alias("last_weeks_all_device_activation_rate"))
    if span_days is None or span_days <= FLEET_BROADCAST_MAX_DAYS:
        fleet = F.broadcast(fleet)
    out = per_device.join(fleet, "day_num", "left")
    return out.select(*panel.columns, *FEATURES)


def feature_null_profile(features: DataFrame) -> DataFrame:
    """Per feature: NULL count, row count and the first slot after the warm-up.

    ``first_full_slot`` is the smallest slot from which no later row of that
    feature is NULL: one more than the largest slot holding a NULL, taken
    when that slot is below the largest slot of all (else NULL).
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.max("hour_slot").alias("max_slot"),
            F.min("hour_slot").alias("min_slot")]
    for f in FEATURES:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"))
        aggs.append(F.max(F.when(F.col(f).isNull(), F.col("hour_slot"))).alias(f"{f}__last_null"))
    wide = features.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__nulls`, `{f}__last_null`" for f in FEATURES)
    long = wide.selectExpr("rows", "max_slot", "min_slot",
                           f"stack({len(FEATURES)}, {stack}) as (feature, nulls, last_null)")
    first_full = (F.when(F.col("last_null").isNull(), F.col("min_slot"))
                  .when(F.col("last_null") < F.col("max_slot"), F.col("last_null") + 1))
    return long.select("feature", F.col("nulls").cast("bigint").alias("nulls"),
                       F.col("rows").cast("bigint").alias("rows"),
                       first_full.cast("bigint").alias("first_full_slot"))
