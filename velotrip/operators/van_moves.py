"""Plans for the vans that move bikes at night."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.operators.dock_lookup import EARTH_RADIUS_KM, usable_readings
from velotrip.session import bounded_broadcast

# The hour at which the vans set out.
START_HOUR = 3

MOVES = "move_date date, from_station_id long, to_station_id long, bikes long, distance_km double"


def least_moves(costs: np.ndarray, given: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """How much each row sends to each column, at least total cost.

    Row i sends all of ``given[i]``, column j gets at most ``taken[j]``, and the
    columns have room for all.  Every row in turn sends along the cheapest path,
    which may take back what earlier rows sent.  Prices on rows and columns keep
    all remaining costs positive, so each path is found by going to the nearest
    column first.
    """
    n_rows, n_columns = costs.shape
    sent = np.zeros(costs.shape, np.int64)
    room = taken.copy()
    row_prices, column_prices = costs.min(axis=1) if n_columns else np.zeros(n_rows), np.zeros(n_columns)
    for start in range(n_rows):
        left = given[start]
        while left:
            rows, row_distances = [start], [0.0]
            seen = np.zeros(n_columns, bool)
            distances = costs[start] - row_prices[start] - column_prices
            sender = np.full(n_columns, start)
            used = np.zeros(n_rows, bool)
            used[start] = True
            came_by = {}
            while True:
                column = int(np.where(seen, np.inf, distances).argmin())
                if room[column]:
                    break
                seen[column] = True
                others = np.flatnonzero((sent[:, column] > 0) & ~used)
                if len(others):
                    used[others] = True
                    came_by.update(dict.fromkeys(others.tolist(), column))
                    rows.extend(others.tolist())
                    row_distances.extend([distances[column]] * len(others))
                    further = distances[column] + costs[others] - row_prices[others, None] - column_prices
                    nearest = further.argmin(axis=0)
                    shorter = further[nearest, np.arange(n_columns)]
                    better = ~seen & (shorter < distances)
                    distances[better], sender[better] = shorter[better], others[nearest[better]]
            row_prices[rows] += distances[column] - np.array(row_distances)
            column_prices[seen] -= distances[column] - distances[seen]

            path, end = [], column
            while True:
                row = int(sender[end])
                back = came_by.get(row)
                path.append((row, end, back))
                if back is None:
                    break
                end = back
            amount = min(left, room[column], *(sent[row, back] for row, _, back in path if back is not None))
            for row, end, back in path:
                sent[row, end] += amount
                if back is not None:
                    sent[row, back] -= amount
            room[column] -= amount
            left -= amount
    return sent


def plan_night(stocks: pd.DataFrame) -> pd.DataFrame:
    """The moves of one night from the stock of every station."""
    spare = (stocks["bikes"] - stocks["capacity"] // 2).to_numpy()
    givers, takers = stocks[spare > 0], stocks[spare < 0]
    points = []
    for side in (givers, takers):
        north, east = np.radians(side["latitude"].to_numpy(float)), np.radians(side["longitude"].to_numpy(float))
        points.append((north[:, None], east[:, None]))
    (north, east), (other_north, other_east) = points[0], (x.T for x in points[1])
    half = np.sin((other_north - north) / 2) ** 2 + np.cos(north) * np.cos(other_north) * np.sin((other_east - east) / 2) ** 2
    distances = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half)))
    given, taken = spare[spare > 0].astype(np.int64), -spare[spare < 0].astype(np.int64)
    # The side with fewer bikes gives or gets all of them.
    if given.sum() <= taken.sum():
        moved = least_moves(distances, given, taken)
    else:
        moved = least_moves(distances.T, taken, given).T
    giver, taker = np.nonzero(moved)
    return pd.DataFrame(
        {
            "move_date": stocks["move_date"].iloc[0],
            "from_station_id": givers["station_id"].to_numpy()[giver],
            "to_station_id": takers["station_id"].to_numpy()[taker],
            "bikes": moved[giver, taker],
            "distance_km": distances[giver, taker],
        }
    )


def nightly_moves(readings: DataFrame, register: DataFrame, start_hour: int = START_HOUR) -> DataFrame:
    """Per date, the bikes to move so that stations start the day half full.

    A station's stock is its last usable reading before ``start_hour``.  Bikes
    above half its capacity (rounded down) are spare, bikes short of it missing.
    As many as possible are moved, over the least total distance.  Returns
    ``move_date``, ``from_station_id``, ``to_station_id``, ``bikes`` and
    ``distance_km`` (great-circle).

    Each night is planned by itself and has one row per station, so nights are
    what the cluster shares out.
    """
    used = usable_readings(readings, register)
    last = used.agg(F.max(F.to_date("reported_at"))).first()[0] or dt.date(1970, 1, 1)
    shift = F.make_dt_interval(hours=F.lit(start_hour))
    own = Window.partitionBy("station_id").orderBy("reported_at")
    # A reading holds for the nights between it and the station's next one.
    first_night = F.date_add(F.to_date(F.col("reported_at") - shift), 1)
    last_night = F.least(F.coalesce(F.to_date(F.lead("reported_at").over(own) - shift), F.lit(last)), F.lit(last))
    stocks = (
        used.withColumns({"first_night": first_night, "last_night": last_night})
        .where("first_night <= last_night")
        .select("station_id", "bikes", F.explode(F.sequence("first_night", "last_night")).alias("move_date"))
        .join(bounded_broadcast(register.select("station_id", "capacity", "latitude", "longitude")), "station_id")
    )
    # Nights are few bytes and much work: a fixed number of parts keeps them apart.
    spark = readings.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return stocks.repartition(parts, "move_date").groupBy("move_date").applyInPandas(plan_night, MOVES)
