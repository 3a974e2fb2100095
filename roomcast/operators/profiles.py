"""Groups of devices whose rooms are occupied at the same hours of the week."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.session import stored

HOURS = 7 * 24


def weekly_profiles(weekday_hours: DataFrame) -> DataFrame:
    """``device, profile``: the occupied share of each hour of the week, Monday first, 0 where none was seen."""
    hour = (F.col("weekday") * 24 + F.col("hour_of_day")).cast("int")
    return (weekday_hours.groupBy("device")
            .agg(F.map_from_entries(F.collect_list(F.struct(hour, "rate"))).alias("seen"))
            .select("device", F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(
                F.try_element_at("seen", h), F.lit(0.0))).alias("profile")))


def _distance(profile: Column, pattern: Column) -> Column:
    squares = F.zip_with(profile, pattern, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(profile: Column, patterns: list[list[float]]) -> Column:
    """The number of the nearest pattern; ties go to the first."""
    distances = F.array(*[_distance(profile, F.lit(p)) for p in patterns])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def group_by_profile(weekday_hours: DataFrame, groups: int = 5, attempts: int = 5) -> DataFrame:
    """Divide the devices into ``groups`` by k-means over their weekly profiles.

    Returns ``device``, ``group_id`` (from 0), ``group_size`` and ``distance``, from the
    device's profile to the mean of its group. There are fewer groups if fewer profiles differ.
    Only the patterns reach the driver, one for each group. A start that leaves a
    group empty is followed by another, up to ``attempts`` in all.
    """
    profiles = stored(weekly_profiles(weekday_hours), "profiles")
    patterns = [r["profile"] for r in profiles.select("profile").distinct().limit(groups).collect()]
    if not patterns:
        return profiles.select("device", F.lit(0).alias("group_id"), F.lit(0).cast("long").alias("group_size"),
                               F.lit(0.0).alias("distance"))
    rows = profiles.select(array_to_vector("profile").alias("features"))
    for seed in range(attempts if len(patterns) == groups else 0):
        model = KMeans(k=groups, seed=seed, maxIter=200, tol=1e-9).fit(rows)
        patterns = [center.tolist() for center in model.clusterCenters()]
        nearest = profiles.select(_nearest(F.col("profile"), patterns).alias("group_id"))
        if nearest.distinct().count() == groups:
            break
    grouped = profiles.withColumn("group_id", _nearest(F.col("profile"), patterns))
    means = (grouped.select("group_id", F.posexplode("profile").alias("hour", "rate"))
             .groupBy("group_id", "hour").agg(F.avg("rate").alias("rate"), F.count(F.lit(1)).alias("group_size"))
             .groupBy("group_id", "group_size")
             .agg(F.sort_array(F.collect_list(F.struct("hour", "rate")))["rate"].alias("pattern")))
    return grouped.join(F.broadcast(means), "group_id").select(
        "device", "group_id", "group_size", _distance(F.col("profile"), F.col("pattern")).alias("distance"))
