"""Projections, filters and predicates.

Comparisons use SQL null logic: a null station, bike, date or duration never
matches.  Names compare exactly, so case, blanks and Unicode form count.
Every predicate is a native expression, so Spark pushes it into the Parquet
scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Moment = dt.datetime | dt.date | str


def as_timestamp(value: Moment) -> Column:
    """A typed timestamp literal; a bare date means midnight of that day.

    A value without a zone is UTC, whatever the zone of the session or machine.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.isoformat()).cast("timestamp")


def in_period(col: str, start: Moment, end: Moment) -> Column:
    """Closed range on a timestamp column: both bounds are included."""
    return F.col(col).between(as_timestamp(start), as_timestamp(end))


def trips_from_station(df: DataFrame, station: str) -> DataFrame:
    return df.where(F.col("start_station") == F.lit(station))


def trips_of_bike(df: DataFrame, bike: str) -> DataFrame:
    return df.where(F.col("bike_number") == F.lit(bike))


def station_trips_in_period(df: DataFrame, station: str, start: Moment, end: Moment) -> DataFrame:
    return trips_from_station(df, station).where(in_period("start_date", start, end))


def bike_trips_in_period(df: DataFrame, bike: str, start: Moment, end: Moment) -> DataFrame:
    return trips_of_bike(df, bike).where(in_period("start_date", start, end))


def long_trips_other_stations(df: DataFrame, station: str, threshold: int = 2600) -> DataFrame:
    """Trips longer than ``threshold`` (strictly) that start anywhere but ``station``."""
    return df.where((F.col("start_station") != F.lit(station)) & (F.col("duration") > F.lit(threshold)))


def long_trips_other_bikes(df: DataFrame, bike: str, threshold: int = 2600) -> DataFrame:
    return df.where((F.col("bike_number") != F.lit(bike)) & (F.col("duration") > F.lit(threshold)))


def long_trips_after(df: DataFrame, after: Moment, threshold: int = 2700) -> DataFrame:
    """Trips starting strictly after ``after`` and lasting strictly longer than ``threshold``."""
    return df.where((F.col("start_date") > as_timestamp(after)) & (F.col("duration") > F.lit(threshold)))


def duration_band_condition(lo: int = 500, hi: int = 2500) -> Column:
    return F.col("duration").between(F.lit(lo), F.lit(hi))


def duration_band(df: DataFrame, lo: int = 500, hi: int = 2500) -> DataFrame:
    """Keep the closed duration band; the training filter, for tables and streams."""
    return df.where(duration_band_condition(lo, hi))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique, not necessarily consecutive, 64-bit ``row_id``."""
    return df.withColumn("row_id", F.monotonically_increasing_id())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows holding a null in any column; empty strings are values."""
    return df.dropna(how="any")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls equal nulls."""
    return df.dropDuplicates()
