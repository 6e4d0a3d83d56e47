"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from velotrip.functions.columns import (
    age_band,
    count_rows,
    exact_revenue,
    most_first,
    name_order,
    start_date,
    start_hour,
    weekday_of,
)

__all__ = [
    "age_band",
    "count_rows",
    "exact_revenue",
    "most_first",
    "name_order",
    "start_date",
    "start_hour",
    "weekday_of",
]
