"""Shared loading of the activation log for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.operators.features import feature_table
from roomcast.operators.panel import GridBounds, by_device, hourly_log, panel_of_log
from roomcast.session import stored
from roomcast.sources.activations import read_activations, valid_events
from roomcast.sources.tables import read_table


def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_activations(spark, f"{base_dir.rstrip('/')}/activations.parquet")


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, typed events of the log under ``base_dir``."""
    return valid_events(raw_log(spark, base_dir))


def panel_and_bounds(spark: SparkSession, base_dir: str,
                     grid: str = "cover") -> tuple[DataFrame, GridBounds, DataFrame]:
    """``(panel, bounds, events)`` for the whole log."""
    ev = events(spark, base_dir)
    log = hourly_log(ev)
    return panel_of_log(log, grid=grid), log.bounds, ev


def log_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel of the whole log with all eight history features.

    The panel feeds two branches (the per-device windows and the fleet's
    daily series), so it is written once to the checkpoint folder instead of
    being rebuilt from the raw log for each; it is several times smaller
    than the log it comes from.
    """
    log = hourly_log(events(spark, base_dir))
    lo, hi = log.bounds.slot_range("cover")
    panel = by_device(stored(panel_of_log(log), "panel"), log.panel_rows())
    return feature_table(panel, span_days=(hi - lo) // 24 + 1)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
