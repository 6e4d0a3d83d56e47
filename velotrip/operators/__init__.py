"""The analyses: lazy ``DataFrame -> DataFrame`` functions over rentals.

They compose with ``DataFrame.transform``, for example::

    from velotrip.operators import trips, stations
    df.transform(trips.long_rentals).transform(stations.rentals_per_station)
"""

from velotrip.operators import docks, fleet, hours, riders, stations, trips

__all__ = ["docks", "fleet", "hours", "riders", "stations", "trips"]
