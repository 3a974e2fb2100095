"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("activations", "rooms", "sensors", "forecast_requests", "submissions",
          "submitted_forecasts", "scored_hours")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple):
    return tuple((x is None, "" if x is None else repr(float(x)) if isinstance(x, (int, float))
                  and not isinstance(x, bool) else repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
            and not isinstance(x, bool) and not isinstance(y, bool):
        return abs(float(x) - float(y)) <= 1e-7 * max(1.0, abs(float(y)))
    return x == y


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    """Spark and DuckDB return the same multiset of rows under the same columns."""
    got = normalized(tuple(r) for r in spark_df.collect())
    cols, want = duckdb_rows(base_dir, sql)
    want = normalized(want)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for a, b in zip(got, want):
        assert all(_close(x, y) for x, y in zip(a, b)), f"first difference: spark={a} duckdb={b}"
