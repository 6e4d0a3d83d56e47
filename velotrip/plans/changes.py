"""When a station's share of the city's rentals changed for good."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.functions import start_date
from velotrip.operators.stations import name_key
from velotrip.session import stored


def periods(own: np.ndarray, city: np.ndarray, price: float) -> list[tuple[int, int]]:
    """First day and day after the last of each period of a daily series.

    A period costs how badly one share explains it, -2 Y ln(Y / C) for Y of the
    city's C rentals, plus ``price``.  The cut with the least sum is found from
    the best cuts of all shorter series.
    """
    own, city = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (own, city))
    least, since = np.zeros(len(own)), np.zeros(len(own), int)
    for end in range(1, len(own)):
        ours, all_ = own[end] - own[:end], city[end] - city[:end]
        cost = np.zeros(end)
        some = ours > 0
        cost[some] = -2 * ours[some] * np.log(ours[some] / all_[some])
        total = least[:end] + cost + price
        since[end] = total.argmin()
        least[end] = total[since[end]]
    found, end = [], len(own) - 1
    while end > 0:
        found.append((int(since[end]), end))
        end = since[end]
    return found[::-1]


def demand_changes(rentals: DataFrame, register: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Each station's days, cut where its share of all rentals changed.

    Season, weather and weekday move the whole city and so no share.  A cut has
    to explain the days better by ``strictness`` times the logarithm of their
    number.  Returns ``station_id``, ``period_start``, ``period_end``,
    ``rentals`` and ``share`` for each period; a steady station has one.

    Copies of a rental count once, rentals without a start time not at all.
    Names match whatever their case and outer spaces.  A station is one row of
    at most one number a day when it is cut.
    """
    timed = rentals.where("start_time IS NOT NULL").select("rental_id", name_key("start_station").alias("key"), start_date().alias("date"))
    daily = stored(timed.dropDuplicates(["rental_id"]).groupBy("key", "date").agg(F.count("*").alias("n")), "daily-rentals")
    totals = {row.date: row.n for row in daily.groupBy("date").agg(F.sum("n").alias("n")).collect()}  # a row for each date
    first = min(totals, default=None)
    days = (max(totals) - first).days + 1 if totals else 0
    city = np.array([totals.get(first + dt.timedelta(days=i), 0) for i in range(days)])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for station, found in zip(frame["station_id"], frame["counts"]):
                own = np.zeros(days, np.int64)
                for count in found:
                    own[count["day"]] = count["n"]
                for start, end in periods(own, city, strictness * np.log(days)) if days else ():
                    ours, all_ = int(own[start:end].sum()), int(city[start:end].sum())
                    begun, last = (first + dt.timedelta(days=int(day)) for day in (start, end - 1))
                    rows.append((station, begun, last, ours, ours / all_ if all_ else None))
            yield pd.DataFrame(rows, columns=["station_id", "period_start", "period_end", "rentals", "share"])

    counts = daily.where("key IS NOT NULL").groupBy("key").agg(
        F.collect_list(F.struct(F.date_diff("date", F.lit(first).cast("date")).alias("day"), "n")).alias("counts")
    )
    stations = register.select("station_id", name_key("station_name").alias("key"))
    series = stations.join(counts, "key", "left").select(
        "station_id", F.coalesce("counts", F.array().cast(counts.schema["counts"].dataType)).alias("counts")
    )
    return series.repartition("station_id").mapInPandas(
        cut, "station_id long, period_start date, period_end date, rentals long, share double"
    )
