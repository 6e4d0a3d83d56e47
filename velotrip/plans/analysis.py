"""The whole analysis run over a folder of trip export files.

Steps: read every export file with its own header, report the schema
read, preview five rows, count the rows, register the rows under a SQL name
and answer all the analyses in one report table.  The files are parsed once,
into a table of typed rows that all steps read.  Schema, preview and count are
logged as the run goes on; the report is a DataFrame for the caller to write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrip.functions import count_rows
from velotrip.operators import hours, riders, stations, trips
from velotrip.plans.report import rental_report
from velotrip.plans.sql import RENTALS_VIEW, register
from velotrip.session import stored
from velotrip.sources.export_lines import parse_export_lines, read_export_files
from velotrip.sources.store import load_rentals, write_rentals

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisRun:
    """What one analysis run produces."""

    schema: T.StructType
    preview: DataFrame
    total: DataFrame
    view: str
    report: DataFrame


def load_export_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Typed rentals from every export file under ``root``, each file read
    with its own header."""
    files = read_export_files(spark, root, glob)
    return parse_export_lines(files.lines, files.headers)


def run_analysis(
    spark: SparkSession, root: str, view: str = RENTALS_VIEW, glob: str = "*.csv"
) -> AnalysisRun:
    """Load the export files under ``root`` and answer every analysis."""
    rentals = stored(load_export_files(spark, root, glob), "analysed-rentals")
    log.info("rentals schema:\n%s", rentals.schema.treeString())
    register(rentals, view)
    named = spark.table(view)
    preview = stored(trips.preview(named, 5, "rental_id"), "preview")
    for row in preview.collect():
        log.info("rental: %s", row.asDict())
    total = stored(trips.total_rentals(named), "total")
    log.info("rentals read: %d", total.first()[0])
    return AnalysisRun(schema=rentals.schema, preview=preview, total=total, view=view, report=rental_report(named))


def save_analysis(
    spark: SparkSession, root: str, results_uri: str, station: str = "Station A", minutes: int = 30, glob: str = "*.csv"
) -> DataFrame:
    """Load the export files under ``root`` and save every result of the analysis.

    Each result is a Parquet table of its own, ``<results_uri>/<result>``: the
    schema read, a preview of five rows, the row count and all twelve
    analyses, the row-level ones in full.  An existing table is an error.
    Returns ``result`` and ``row_count``, counted in the saved tables.

    The files are parsed once; all results read the typed rows.
    """
    rentals = stored(load_export_files(spark, root, glob), "analysed-rentals")
    columns = [(f.name, f.dataType.simpleString()) for f in rentals.schema]
    results = {
        "schema": spark.createDataFrame(columns, "name string, type string").coalesce(1),
        "preview": trips.preview(rentals),
        "total_rentals": trips.total_rentals(rentals),
        "long_rentals": trips.long_rentals(rentals, minutes),
        "rentals_from_station": trips.rentals_from_station(rentals, station),
        "total_revenue": trips.total_revenue(rentals),
        "rentals_per_station": stations.rentals_per_station(rentals),
        "avg_duration_per_station": stations.avg_duration_per_station(rentals),
        "top_station": stations.top_stations(rentals),
        "rental_hours": hours.rental_hours(rentals),
        "rentals_per_hour": hours.rentals_per_hour(rentals),
        "top_morning_station": stations.top_stations_in_hours(rentals),
        "average_age": riders.average_age(rentals),
        "rentals_by_gender": riders.rentals_by_gender(rentals),
        "rentals_by_age_group": riders.rentals_by_age_group(rentals),
    }
    counts = []
    for name, result in results.items():
        uri = f"{results_uri.rstrip('/')}/{name}"
        result.write.parquet(uri)
        saved = spark.read.schema(result.schema).parquet(uri)
        counts.append(saved.agg(F.lit(name).alias("result"), count_rows("row_count")))
    return reduce(DataFrame.union, counts)


def load_exports_to_store(
    spark: SparkSession, root: str, store_uri: str, glob: str = "*.csv"
) -> DataFrame:
    """Load the export files under ``root`` into a new date-partitioned
    Parquet store at ``store_uri`` (refusing an existing one) and return
    the rows read back from it."""
    write_rentals(load_export_files(spark, root, glob), store_uri, mode="errorifexists")
    return load_rentals(spark, store_uri)
