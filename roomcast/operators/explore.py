"""Profiling and inspection: value counts, column profile, pivots, head, sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.timeslots import key_hash


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``, most frequent first."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(column)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type, non-null count, row count.

    One pass: a single aggregate of ``count(col)`` per column, unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', `__nn{i}`" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) as (position, column_name, type, non_null)", "__rows"
    ).select(F.col("position").cast("int"), "column_name", "type",
             F.col("non_null").cast("bigint"), F.col("__rows").cast("bigint").alias("rows"))


def heatmap(panel: DataFrame, row_field: str, column_field: str, column_values: list[int],
            value: str = "is_active") -> DataFrame:
    """Pivot ``value`` per device into a ``row_field`` x ``column_field`` matrix.

    The pivot values are passed in, so Spark needs no extra job to find
    them; the grouping is by device first, which the panel's partitioning
    already satisfies.
    """
    return (panel.groupBy("device", row_field)
            .pivot(column_field, column_values)
            .agg(F.max(value)))


def head(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order``: a distributed top-k, never a full sort."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, keys: list[str], n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct rows chosen at random (all rows if fewer).

    Rows are ranked by a hash of the seed and their key, and the lowest
    ``n`` are kept with a distributed top-k. The draw depends on values only,
    so it is the same for any partitioning.
    """
    ranked = df.withColumn("__draw", key_hash(seed, *keys))
    return ranked.orderBy("__draw", *keys).limit(n).drop("__draw")
