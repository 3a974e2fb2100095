"""Readers and writers: the activation log, registry tables and forecast files."""

from roomcast.sources.activations import (
    ACTIVATIONS_SCHEMA,
    classify_activations,
    ingest_activations,
    read_activations,
    valid_events,
    write_ingested,
)
from roomcast.sources.forecast_files import read_forecast_csv, write_forecast_csv
from roomcast.sources.tables import read_table

__all__ = [
    "ACTIVATIONS_SCHEMA", "classify_activations", "ingest_activations",
    "read_activations", "read_forecast_csv", "read_table", "valid_events",
    "write_forecast_csv", "write_ingested",
]
