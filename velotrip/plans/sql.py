"""Rentals under a SQL name, answered with parameterized SQL.

Parameters are bound by Spark's SQL parser (named ``:markers``), never
spliced into the text, so a station name holding a quote cannot change the
query.  The view is a named logical plan: it stores no data and Catalyst
inlines it, so a filter in the SQL still reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

# Default SQL name of the rentals view.
RENTALS_VIEW = "bike_rentals_view"

# Long rentals from one station, with both values as named parameters.
STATION_LONG_RENTALS_SQL = (
    f"SELECT * FROM {RENTALS_VIEW} "
    "WHERE start_station = :station AND duration_minutes > :minutes"
)


def register(df: DataFrame, view: str = RENTALS_VIEW) -> str:
    """Register ``df`` as a session temporary view; return its name."""
    df.createOrReplaceTempView(view)
    return view


def query(
    df: DataFrame,
    sql: str,
    view: str = RENTALS_VIEW,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``df`` under ``view`` and run ``sql`` with bound ``args``."""
    register(df, view)
    return df.sparkSession.sql(sql, args=dict(args) if args else None)


def station_long_rentals(
    df: DataFrame, station: str = "Station A", minutes: int = 30, view: str = RENTALS_VIEW
) -> DataFrame:
    """Rentals from ``station`` (exact text) longer than ``minutes``, through
    the SQL view with both values passed as parameters."""
    sql = STATION_LONG_RENTALS_SQL.replace(RENTALS_VIEW, view)
    return query(df, sql, view, {"station": station, "minutes": minutes})


STATION_LONG_RENTALS_EXPECTED_SQL = """
SELECT * FROM rentals
WHERE start_station = 'Central Station Plaza' AND duration_minutes > 30
"""
