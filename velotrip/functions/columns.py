"""Shared column expressions.

Notes on the choices made here:

* Hours and dates are taken from ``timestamp_ntz`` values, so they are the
  wall-clock values written in the data; no session time zone or daylight
  saving shift applies.
* Revenue is summed as ``decimal(18,4)``: each price is rounded to four
  places and the sum is exact, so the result does not change with row
  order or partitioning the way a floating-point sum does.
* Rankings never rely on Spark's default ordering of NULLs (first when
  ascending); every tie-break spells out "name ascending, NULL last".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotrip.schema import AGE_BANDS, OTHER_AGE_BAND


def count_rows(alias: str = "rentals") -> Column:
    """COUNT(*): every row, repeats and all-NULL rows included."""
    return F.count(F.lit(1)).alias(alias)


def exact_revenue(price: str | Column = "price") -> Column:
    """Exact sum of non-NULL prices, each rounded to 4 decimals, as a double.

    NULL when no price is non-NULL (SQL semantics; never coalesced to 0).
    """
    col = F.col(price) if isinstance(price, str) else price
    return F.sum(col.cast("decimal(18,4)")).cast("double")


def start_hour(ts: str = "start_time") -> Column:
    """Hour of day 0-23 of a wall-clock timestamp, NULL for NULL."""
    return F.hour(F.col(ts))


def start_date(ts: str = "start_time") -> Column:
    """Calendar date of a wall-clock timestamp, NULL for NULL."""
    return F.to_date(F.col(ts))


def weekday_of(ts: str = "start_time") -> Column:
    """ISO weekday of a wall-clock timestamp: 1 for Monday to 7 for Sunday."""
    return (F.weekday(F.col(ts)) + F.lit(1)).cast("int")


def age_band(
    age: str = "age",
    bands: Sequence[tuple[int, int, str]] = AGE_BANDS,
    other: str = OTHER_AGE_BAND,
) -> Column:
    """Label an age with the first inclusive band that holds it.

    Every age outside the bands -- under-18s, outliers and NULL -- gets
    ``other``.
    """
    col = F.col(age)
    expr = None
    for low, high, label in bands:
        cond = col.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(other)
    return expr.otherwise(F.lit(other))


def name_order(name: str) -> Column:
    """Ascending by code point with NULL after every name."""
    return F.col(name).asc_nulls_last()


def most_first(count: str, name: str) -> list[Column]:
    """The ordering used by every "busiest" result: count descending,
    then name ascending by code point, NULL last."""
    return [F.col(count).desc(), name_order(name)]
