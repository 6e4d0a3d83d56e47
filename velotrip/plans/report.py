"""All aggregate analyses of the rentals in one long table.

Columns are ``section`` (the analysis), ``item`` (its group as text, NULL
for a global value) and ``value`` (a double).  Sections: total_rentals,
total_revenue, average_age, rentals_per_station, avg_duration_per_station,
rentals_per_hour, rentals_by_gender, rentals_by_age_group, top_station and
top_morning_station.

``rental_report`` reads the trips once.  One aggregation over grouping sets
-- start station, hour, gender, age band, start station of morning trips,
and everything -- computes rows, duration sum/count, exact revenue and age
sum/count for every key.  Partial aggregation collapses the
expansion inside each task, so the only exchange carries a few hundred rows
per task whatever the input size.  Every section, including the two
rankings, is then derived from that small aggregate.  The three global rows
exist even on empty input, because one zero-weight row for the global key
joins the trips before the aggregation.

``rental_report_by_sections`` builds the same table as a union of the
individual analyses; it reads the input once per section and serves as the
plain baseline the one-scan form is tested against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions import age_band, most_first, start_hour
from velotrip.operators import hours, riders, stations, trips
from velotrip.schema import AGE_BANDS, OTHER_AGE_BAND

REPORT_SECTIONS = (
    "total_rentals",
    "total_revenue",
    "average_age",
    "rentals_per_station",
    "avg_duration_per_station",
    "rentals_per_hour",
    "rentals_by_gender",
    "rentals_by_age_group",
    "top_station",
    "top_morning_station",
)


def _row(section: str, item, value) -> F.Column:
    return F.struct(
        F.lit(section).alias("section"),
        (item if item is not None else F.lit(None)).cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


# grouping_id() of each grouping set over (station, hour, gender, band,
# morning): a bit is set for every column the set does not group by.
_SET_KINDS = {
    0b01111: "station",
    0b10111: "hour",
    0b11011: "gender",
    0b11101: "band",
    0b01110: "morning",
    0b11111: "all",
}


def key_measures(
    df: DataFrame,
    bands=AGE_BANDS,
    other: str = OTHER_AGE_BAND,
    first_hour: int = 7,
    last_hour: int = 12,
) -> DataFrame:
    """One row per (kind, item) with rows, duration sum/count, exact
    revenue and age sum/count, from a single scan of ``df``.

    The grouping sets (station; hour; gender; age band; morning and
    station; everything) are computed by one aggregation over an expand
    that stays inside whole-stage code generation.  The global key
    ('all', NULL) is always present: one extra row of weight zero joins the
    trips before the aggregation, so even empty input yields it (with 0
    rows and NULL sums); the zero-row groups it adds elsewhere are dropped.
    """
    hour = start_hour()
    keyed = df.select(
        F.col("start_station").alias("station"),
        hour.alias("hour"),
        F.col("gender"),
        age_band("age", bands, other).alias("band"),
        F.when(hour.between(first_hour, last_hour), F.lit(True)).alias("morning"),
        F.lit(1).alias("weight"),
        F.col("duration_minutes").cast("bigint").alias("duration"),
        F.col("price").cast("decimal(18,4)").alias("price"),
        F.col("age").cast("bigint").alias("age"),
    )
    always = df.sparkSession.range(1).select(
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("station", "string"), ("hour", "int"), ("gender", "string"), ("band", "string"),
            ("morning", "boolean"),
        )],
        F.lit(0).alias("weight"),
        F.lit(None).cast("bigint").alias("duration"),
        F.lit(None).cast("decimal(18,4)").alias("price"),
        F.lit(None).cast("bigint").alias("age"),
    )
    keys = ["station", "hour", "gender", "band", "morning"]
    grouped = (
        keyed.unionByName(always)
        .groupingSets(
            [["station"], ["hour"], ["gender"], ["band"], ["morning", "station"], []], *keys
        )
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("weight").cast("bigint").alias("rows"),
            F.sum("duration").alias("dur_sum"),
            F.count("duration").alias("dur_n"),
            F.sum("price").alias("revenue"),
            F.sum("age").alias("age_sum"),
            F.count("age").alias("age_n"),
        )
    )
    kind = None
    for gid, name in _SET_KINDS.items():
        cond = F.col("gid") == gid
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    item = (
        F.when(F.col("kind").isin("station", "morning"), F.col("station"))
        .when(F.col("kind") == "hour", F.col("hour").cast("string"))
        .when(F.col("kind") == "gender", F.col("gender"))
        .when(F.col("kind") == "band", F.col("band"))
    )
    return (
        grouped.withColumn("kind", kind)
        .where(
            (F.col("kind") == "all")
            | ((F.col("rows") > 0) & ((F.col("kind") != "morning") | F.col("morning")))
        )
        .select(
            "kind",
            item.alias("item"),
            "rows",
            "dur_sum",
            "dur_n",
            "revenue",
            "age_sum",
            "age_n",
        )
    )


def rental_report(
    df: DataFrame,
    bands=AGE_BANDS,
    other: str = OTHER_AGE_BAND,
    first_hour: int = 7,
    last_hour: int = 12,
) -> DataFrame:
    """The report in one scan of ``df`` (see the module docstring)."""
    measures = key_measures(df, bands, other, first_hour, last_hour)
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(*most_first("rows", "item"))
    )
    kind, item, rows = F.col("kind"), F.col("item"), F.col("rows")
    top = (F.col("rank") == 1) & (rows > 0)
    candidates = F.array(
        F.when(kind == "all", _row("total_rentals", None, rows)),
        F.when(kind == "all", _row("total_revenue", None, F.col("revenue"))),
        F.when(kind == "all", _row("average_age", None, _ratio("age_sum", "age_n"))),
        F.when(kind == "station", _row("rentals_per_station", item, rows)),
        F.when(kind == "station", _row("avg_duration_per_station", item, _ratio("dur_sum", "dur_n"))),
        F.when(kind == "hour", _row("rentals_per_hour", item, rows)),
        F.when(kind == "gender", _row("rentals_by_gender", item, rows)),
        F.when(kind == "band", _row("rentals_by_age_group", item, rows)),
        F.when((kind == "station") & top, _row("top_station", item, rows)),
        F.when((kind == "morning") & top, _row("top_morning_station", item, rows)),
    )
    return measures.withColumn("rank", rank).select(
        F.inline(F.filter(candidates, lambda r: r.isNotNull()))
    )


def rental_report_by_sections(df: DataFrame) -> DataFrame:
    """The same report as a plain union of the individual analyses."""

    def shape(frame: DataFrame, section: str, item, value: str) -> DataFrame:
        return frame.select(
            F.lit(section).alias("section"),
            (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        shape(trips.total_rentals(df), "total_rentals", None, "total_rentals"),
        shape(trips.total_revenue(df), "total_revenue", None, "total_revenue"),
        shape(riders.average_age(df), "average_age", None, "average_age"),
        shape(stations.rentals_per_station(df), "rentals_per_station", "start_station", "rentals"),
        shape(
            stations.avg_duration_per_station(df),
            "avg_duration_per_station",
            "start_station",
            "avg_duration",
        ),
        shape(hours.rentals_per_hour(df), "rentals_per_hour", "hour", "rentals"),
        shape(riders.rentals_by_gender(df), "rentals_by_gender", "gender", "total_users"),
        shape(riders.rentals_by_age_group(df), "rentals_by_age_group", "age_group", "rentals"),
        shape(stations.top_stations(df), "top_station", "start_station", "rentals"),
        shape(stations.top_stations_in_hours(df), "top_morning_station", "start_station", "rentals"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _exact(value: str) -> str:
    return f"CAST({value} AS DOUBLE)"


RENTAL_REPORT_SQL = f"""
SELECT 'total_rentals' AS section, CAST(NULL AS VARCHAR) AS item, {_exact('COUNT(*)')} AS value
FROM rentals
UNION ALL SELECT 'total_revenue', NULL, {_exact('SUM(CAST(price AS DECIMAL(18,4)))')} FROM rentals
UNION ALL SELECT 'average_age', NULL, AVG(age) FROM rentals
UNION ALL SELECT 'rentals_per_station', start_station, {_exact('COUNT(*)')} FROM rentals
  GROUP BY start_station
UNION ALL SELECT 'avg_duration_per_station', start_station, AVG(duration_minutes) FROM rentals
  GROUP BY start_station
UNION ALL SELECT 'rentals_per_hour', CAST(hour(start_time) AS VARCHAR), {_exact('COUNT(*)')}
  FROM rentals GROUP BY hour(start_time)
UNION ALL SELECT 'rentals_by_gender', gender, {_exact('COUNT(*)')} FROM rentals GROUP BY gender
UNION ALL SELECT 'rentals_by_age_group', g, {_exact('COUNT(*)')} FROM (
  SELECT CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
              WHEN age BETWEEN 41 AND 50 THEN '41-50' ELSE '51+' END AS g FROM rentals) GROUP BY g
UNION ALL SELECT * FROM (
  SELECT 'top_station', start_station, {_exact('COUNT(*)')} AS v FROM rentals GROUP BY start_station
  ORDER BY v DESC, start_station ASC NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'top_morning_station', start_station, {_exact('COUNT(*)')} AS v FROM rentals
  WHERE hour(start_time) BETWEEN 7 AND 12 GROUP BY start_station
  ORDER BY v DESC, start_station ASC NULLS LAST LIMIT 1)
"""
