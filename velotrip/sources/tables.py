"""Parquet tables of trips, stations and the live feed.

Tables are read with Spark's Parquet source, so filters on plain columns
reach the scan (``PushedFilters``) and only the columns an analysis uses
are read (``ReadSchema``).  Columns are selected and cast to the declared
types so every analysis sees the same typed frame whatever the file's
physical types are; Catalyst removes casts that change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrip.schema import DOCK_STATUS_SCHEMA, FEED_SCHEMA, RENTAL_SCHEMA, STATION_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``rentals`` table with the ten typed rental columns."""
    return conform(spark.read.parquet(table_path(tables_dir, "rentals")), RENTAL_SCHEMA)


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station register."""
    return conform(spark.read.parquet(table_path(tables_dir, "stations")), STATION_SCHEMA)


def read_dock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of the docks."""
    return conform(spark.read.parquet(table_path(tables_dir, "dock_status")), DOCK_STATUS_SCHEMA)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live feed as a bounded table (``feed_seq``, ``received_at`` and
    the ten rental columns)."""
    return conform(spark.read.parquet(table_path(tables_dir, "rental_feed")), FEED_SCHEMA)


def read_export_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export-file lines already held as a table (``file_name``,
    ``line_no``, ``line``)."""
    df = spark.read.parquet(table_path(tables_dir, "rental_csv"))
    return df.select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("line").cast("string"),
    )
