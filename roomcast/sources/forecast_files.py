"""The forecast file format: a headed CSV ``time,device,activation_predicted``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.sources.publish import publish

FORECAST_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("device", T.StringType()),
    T.StructField("activation_predicted", T.IntegerType()),
])

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def check_forecast(forecast: DataFrame) -> None:
    """Raise a ValueError unless every device and hour has one answer, and that is 0 or 1."""
    bad = forecast.where(F.col("time").isNull() | F.col("device").isNull()
                         | ~F.coalesce(F.col("activation_predicted").isin(0, 1), F.lit(False)))
    if not bad.isEmpty():
        raise ValueError(f"not a forecast row: {bad.first()}")
    repeated = forecast.groupBy("time", "device").count().where("count > 1")
    if not repeated.isEmpty():
        raise ValueError(f"answered more than once: {repeated.first()}")


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write a forecast as headed CSV ordered by time, then device.

    The global sort is a range-partitioned shuffle, so part files are in
    order and each is sorted. The files are checked before they take the place of an earlier
    output (see :func:`~roomcast.sources.publish.publish`); a run that fails leaves that as it was.
    """
    spark = forecast.sparkSession
    rows = forecast.select("time", "device", F.col("activation_predicted").cast("int")).orderBy("time", "device")
    publish(spark, path,
            lambda staging: rows.write.option("header", True).option("timestampNTZFormat", TIME_FORMAT).csv(staging),
            lambda staging: check_forecast(read_forecast_csv(spark, staging)))


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast CSV written by :func:`write_forecast_csv`."""
    return (spark.read.schema(FORECAST_SCHEMA).option("header", True)
            .option("timestampNTZFormat", TIME_FORMAT).csv(path))
