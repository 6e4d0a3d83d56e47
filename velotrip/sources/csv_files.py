"""Rentals from CSV files that share one column order, with Spark's CSV reader.

The plain loader for one export layout: a header line, comma separated
fields, ``yyyy-MM-dd HH:mm:ss`` timestamps without zone.  Two
modes:

* declared schema (default): no inference pass over the data; a bad cell
  becomes NULL.  ``enforceSchema=false`` makes Spark check each file's
  header against the declared names, so a file with reordered columns is
  an error instead of silently swapped values.  Use
  ``velotrip.sources.export_lines`` for folders whose files differ in
  column order.
* ``infer_schema=True``: Spark infers types with a full distributed pass,
  for exploring unknown files; one bad cell then turns its column into a
  string.

Spaces around values are kept (the CSV reader's defaults for reading).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velotrip.schema import RENTAL_SCHEMA, TIMESTAMP_FORMAT


def _reader(spark: SparkSession, mode: str):
    return (
        spark.read.option("header", "true")
        .option("mode", mode)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_rentals_csv(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read rental CSV files (one column order) into a DataFrame."""
    reader = _reader(spark, mode)
    if infer_schema:
        return (
            reader.option("inferSchema", "true")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("preferDate", "false")
            .csv(path)
        )
    return reader.schema(RENTAL_SCHEMA).option("enforceSchema", "false").csv(path)


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str, bool]]:
    """(ordinal from 1, column name, type name, nullable) per field."""
    return [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields)
    ]


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Column types Spark infers for the CSV files at ``path`` (a distributed
    pass over all their rows), one row per column."""
    schema = read_rentals_csv(spark, path, infer_schema=True).schema
    return spark.createDataFrame(
        schema_rows(schema),
        "ordinal int, column_name string, data_type string, nullable boolean",
    )
