"""Helpers for comparing Spark results with DuckDB and with hand-made
expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from velotrip.schema import RENTAL_SCHEMA

TABLES = ("rentals", "stations", "dock_status", "rental_csv", "rental_feed")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_over_frame(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each given Spark frame written as Parquet and viewed
    under its name."""
    con = duckdb.connect()
    for name, df in frames.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _order_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_order_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted_rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted_rows(con.execute(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for a, b in zip(actual, expected):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def rentals_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A rentals frame from tuples whose timestamps are text."""
    typed = [r[:4] + (ts(r[4]), ts(r[5])) + r[6:] for r in rows]
    return spark.createDataFrame(typed, RENTAL_SCHEMA)
