"""Jobs over forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators import panel, requests
from roomcast.plans.log import events, table


def request_horizon_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.horizon_start(table(spark, base_dir, "forecast_requests"))


def request_horizon_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events(spark, base_dir)
    origin = panel.grid_bounds(ev).origin
    return requests.horizon_grid(table(spark, base_dir, "forecast_requests"), ev, origin)


def repeated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_retries(table(spark, base_dir, "forecast_requests"))
