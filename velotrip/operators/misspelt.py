"""The registered station that an unknown name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.operators.stations import name_key, unknown_stations
from velotrip.session import bounded_broadcast, stored


def _one_shorter(name: Column) -> Column:
    """``name`` without each one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1)))
    return F.transform(places, lambda at: F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1)))


def shortened(name: str) -> Column:
    """``name`` and all that is left of it without one or two characters.

    Names at most two edits apart have one of these in common: what is deleted
    or replaced on either side goes.
    """
    one = _one_shorter(F.col(name))
    return F.array_distinct(F.concat(F.array(F.col(name)), one, F.flatten(F.transform(one, _one_shorter))))


def suggest_names(names: DataFrame, register: DataFrame) -> DataFrame:
    """For each of ``names`` (``station_name``), the registered one with the
    fewest edits.

    An edit inserts, deletes or replaces one character; case and outer spaces
    don't count.  Returns ``station_name``, ``suggested_name`` (the first by code
    point of equally close ones) and ``edits``.

    Slips of the pen are found in an index of shortened names.  Only names that
    are further off are compared with the whole register.
    """
    asked = stored(names.select("station_name", name_key("station_name").alias("key")).distinct(), "unknown-names")
    known = register.select(F.col("station_name").alias("suggested_name"), name_key("station_name").alias("known")).distinct()
    best = F.min(F.struct(F.levenshtein("key", "known").alias("edits"), "suggested_name")).alias("best")

    index = known.select("suggested_name", "known", F.explode(shortened("known")).alias("short"))
    close = asked.select("station_name", "key", F.explode(shortened("key")).alias("short")).join(index, "short")
    close = stored(close.groupBy("station_name").agg(best).where("best.edits <= 2"), "close-names")
    # Every name is a query against a register of known size.
    far = asked.join(close, "station_name", "left_anti").join(bounded_broadcast(known), F.lit(True)).groupBy("station_name").agg(best)
    return close.union(far).select("station_name", "best.suggested_name", "best.edits")


def misspelt_station_names(rentals: DataFrame, register: DataFrame) -> DataFrame:
    """Suggestions for the names in trips that match no registered station."""
    return suggest_names(unknown_stations(rentals, register), register)

