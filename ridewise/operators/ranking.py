"""Sorts, limits and top-k.

Ties are broken by key ascending with nulls last, so every ranking is
deterministic.  ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``:
each partition keeps its own k best rows and only those reach the final
task, so the result stays bounded by k however large the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.operators import aggregates as A
from ridewise.schema import TRIP_COLUMNS


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    # Only k rows remain, so numbering them in one window is bounded.
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *[c for c in best.columns])


def _ranked_counts(counts: DataFrame, key: str, k: int, count: str = "trips") -> DataFrame:
    return top_k(counts, [F.col(count).desc(), F.col(key).asc_nulls_last()], k)


def busiest_weekday(df: DataFrame) -> DataFrame:
    counts = A.trips_by_weekday(df)
    return (counts.orderBy(F.col("trips").desc(), F.col("weekday").asc_nulls_last()).limit(1)
            .select("weekday", "trips"))


def top_start_stations(df: DataFrame, k: int = 10) -> DataFrame:
    return _ranked_counts(A.trips_by_start_station(df), "start_station", k)


def top_end_stations(df: DataFrame, k: int = 10) -> DataFrame:
    return _ranked_counts(A.trips_by_end_station(df), "end_station", k)


def most_used_bikes(df: DataFrame, k: int = 5) -> DataFrame:
    return _ranked_counts(A.trips_by_bike(df), "bike_number", k)


def _route_order(value: str, descending: bool) -> list[Column]:
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in A.ROUTE_KEYS]


def longest_ride_records(df: DataFrame, k: int = 10) -> DataFrame:
    """Bike-route groups ranked by their longest ride over all groups."""
    return top_k(A.bike_route_max(df), _route_order("max_duration", True), k)


def shortest_ride_records(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(A.bike_route_min(df), _route_order("min_duration", False), k)


def earliest_trips(df: DataFrame, k: int = 5) -> DataFrame:
    """The first trips by start date, ties by the other columns; repeats are separate rows."""
    order = [F.col(c).asc_nulls_last() for c in TRIP_COLUMNS if c == "start_date"]
    order += [F.col(c).asc_nulls_last() for c in TRIP_COLUMNS if c != "start_date"]
    return top_k(df.select(*TRIP_COLUMNS), order, k)
