"""The tables that the corpus operators read and write."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomcast.session import stored

__all__ = ["read_documents", "small_batches", "stored"]

BATCH_ROWS = 1000


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of ``<base_dir>/documents.parquet``, or all of them."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of :data:`BATCH_ROWS` at most, which bounds what a task works out at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)
