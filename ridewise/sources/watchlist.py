"""The semi-join that applies the station watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist_trips(trips: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trips whose start station equals a listed name exactly; listing twice changes nothing.

    Spark broadcasts the list where it is small enough and else shuffles both sides.
    """
    listed = watchlist.select(F.col("station_name").alias("_listed")).distinct()
    return trips.join(listed, trips["start_station"] == listed["_listed"], "left_semi")
