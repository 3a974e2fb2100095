"""Idempotent batch sinks for ``foreachBatch``.

Every micro-batch is written into its own ``batch_id`` partition with
dynamic partition overwrite. When a query restarts and replays a batch that
was already written, the replay replaces that partition instead of adding
rows, so each input row is written once. Keyed tables are stored as a
change log of such partitions and read back as the latest row per key.

Live tables are merged now and then: all batches up to one become a single
folder under ``_merged``, and readers take the newest such folder and the
batches after it. So reading costs the same after a million batches as after ten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.sources.publish import folder_names, publish

BATCH = "batch_id"
MERGE_EVERY = 20


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into ``path/batch_id=<n>``, replacing an earlier attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), BATCH).parquet(path))


def _numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in folder_names(spark, path) if name.startswith(f"{key}="))


def _log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest merged rows and those of later batches, up to ``before``."""
    merged = _numbers(spark, f"{path}/_merged", "upto")
    newer = [n for n in _numbers(spark, path, BATCH)
             if (not merged or n > merged[-1]) and (before is None or n < before)]
    parts = [spark.read.parquet(f"{path}/_merged/upto={merged[-1]}")] if merged else []
    if newer or not merged:
        folders = [f"{path}/{BATCH}={n}" for n in newer] or [path]
        parts.append(spark.read.option("basePath", path).parquet(*folders).withColumn(BATCH, F.col(BATCH).cast("long")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_batches(spark: SparkSession, path: str, before: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge all batches before ``before`` into one folder.

    Call it while batch ``before`` runs: all earlier ones are committed by then and are never
    replayed. The folder appears whole or not at all, and the batches stay where
    they are, so a stop at any point loses nothing.
    """
    ready = [n for n in _numbers(spark, path, BATCH) if n < before]
    if ready and ready[-1] not in _numbers(spark, f"{path}/_merged", "upto"):
        rows = merge(_log(spark, path, before)).withColumn(BATCH, F.lit(ready[-1]).cast("long"))
        publish(spark, f"{path}/_merged/upto={ready[-1]}", lambda staging: rows.write.parquet(staging))


def write_merging(df: DataFrame, batch_id: int, path: str, merge: Callable[[DataFrame], DataFrame],
                  every: int = MERGE_EVERY) -> None:
    """:func:`write_batch`, and before every ``every``-th batch a merge of the earlier ones.

    ``merge`` gets rows with their ``batch_id`` and returns fewer rows of the
    same columns without it, which mean the same to the table's readers.
    """
    if batch_id and batch_id % every == 0:
        merge_batches(df.sparkSession, path, batch_id, merge)
    write_batch(df, batch_id, path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows appended by the batches, without the batch column."""
    return _log(spark, path).drop(BATCH)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of every key from its newest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return log.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n", BATCH)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key in a change log written by :func:`write_batch`."""
    return latest_rows(_log(spark, path), keys)
