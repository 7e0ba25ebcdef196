"""Sliding-window jobs over the start times of the trip table.

These are the batch forms of the live station monitors: the same operators
run over ``trip_history`` with the trip's start as the clock.  Lengths and
slides are Spark interval strings; the DuckDB statements beside the jobs are
written for the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators import windows as W
from ridewise.plans.trip_sql import TRIP_SELECT
from ridewise.sources.tables import read_trip_history, read_watchlist
from ridewise.sources.watchlist import watchlist_trips


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_history(spark, data_dir)


def _windowed(length_s: int, slide_s: int, select: str = "*") -> str:
    """A DuckDB CTE ``w`` of (row, window start ``ws``, window end ``we``)."""
    n = length_s // slide_s
    slide_us = f"{slide_s} * 1000000::BIGINT"
    return f"""WITH t AS (SELECT {TRIP_SELECT} FROM trip_history),
w AS (
  SELECT {select},
    make_timestamp((epoch_us(start_date) // ({slide_us}) - r.i) * {slide_us}) AS ws,
    make_timestamp((epoch_us(start_date) // ({slide_us}) - r.i) * {slide_us} + {length_s} * 1000000::BIGINT) AS we
  FROM t, range({n}) r(i)
  WHERE start_date IS NOT NULL
)"""


def trip_windows(spark: SparkSession, data_dir: str, length: str = "60 seconds",
                 slide: str = "20 seconds") -> DataFrame:
    return W.trip_windows(_trips(spark, data_dir), "start_date", length, slide)


TRIP_WINDOWS_SQL = _windowed(60, 20, "t.*") + """
SELECT duration, start_date, end_date, start_station_number, start_station, end_station_number,
  end_station, bike_number, member_type, ws AS window_start, we AS window_end FROM w
"""


def station_window_stats(spark: SparkSession, data_dir: str, length: str = "60 seconds",
                         slide: str = "20 seconds") -> DataFrame:
    return W.station_window_stats(_trips(spark, data_dir), "start_date", length, slide)


STATION_WINDOW_STATS_SQL = _windowed(60, 20, "t.*") + """
SELECT start_station, ws AS start_date, we AS end_date, avg(duration) AS avg_duration,
  avg(duration) AS mean_duration, min(duration) AS min_duration, max(duration) AS max_duration,
  count(*) AS start_station_count
FROM w WHERE start_station IS NOT NULL GROUP BY start_station, ws, we
"""


def station_window_counts(spark: SparkSession, data_dir: str, length: str = "60 seconds",
                          slide: str = "20 seconds") -> DataFrame:
    return W.station_window_counts(_trips(spark, data_dir), "start_date", length, slide)


STATION_WINDOW_COUNTS_SQL = _windowed(60, 20, "t.*") + """
SELECT start_station, ws AS start_date, we AS end_date, count(*) AS popularity_count
FROM w GROUP BY start_station, ws, we
"""


def top_station_windows(spark: SparkSession, data_dir: str, length: str = "60 seconds",
                        slide: str = "20 seconds", n: int = 10) -> DataFrame:
    return W.top_station_windows(_trips(spark, data_dir), "start_date", length, slide, n)


TOP_STATION_WINDOWS_SQL = _windowed(60, 20, "t.*") + """,
c AS (SELECT start_station, ws, we, count(*) AS popularity_count FROM w GROUP BY start_station, ws, we),
r AS (SELECT *, row_number() OVER (ORDER BY popularity_count DESC, start_station ASC NULLS LAST,
  ws ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, start_station, popularity_count, ws AS start_date, we AS end_date
FROM r WHERE rank <= 10
"""


def watchlist_window_stats(spark: SparkSession, data_dir: str, length: str = "20 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    listed = watchlist_trips(_trips(spark, data_dir), read_watchlist(spark, data_dir))
    return W.watchlist_window_stats(listed, "start_date", length, slide, count_type="int")


WATCHLIST_WINDOW_STATS_SQL = _windowed(20, 10, "t.*") + """
SELECT start_station_number, ws AS window_start, we AS window_end,
  first(start_station ORDER BY start_date DESC, start_station DESC) AS start_station,
  avg(duration)::DOUBLE AS avg_duration, min(duration)::DOUBLE AS min_duration,
  max(duration)::DOUBLE AS max_duration, sum(duration)::DOUBLE AS total_duration,
  CAST(count(*) AS INTEGER) AS count
FROM w
WHERE start_station IN (SELECT station_name FROM station_watchlist)
  AND duration IS NOT NULL AND start_station_number IS NOT NULL
GROUP BY start_station_number, ws, we
"""


def window_leaderboard(spark: SparkSession, data_dir: str, n: int = 5, length: str = "20 seconds",
                       slide: str = "10 seconds") -> DataFrame:
    return W.window_leaderboard(_trips(spark, data_dir), n, "start_date", length, slide)


WINDOW_LEADERBOARD_SQL = _windowed(20, 10, "t.*") + """,
c AS (SELECT ws, we, start_station, count(*) AS trips FROM w GROUP BY ws, we, start_station),
r AS (SELECT *, row_number() OVER (PARTITION BY ws, we ORDER BY trips DESC, start_station ASC NULLS LAST)
  AS rn FROM c)
SELECT ws AS window_start, we AS window_end, list(start_station ORDER BY rn) AS stations,
  list(CAST(trips AS INTEGER) ORDER BY rn) AS counts
FROM r WHERE rn <= 5 GROUP BY ws, we
"""


def window_labels(spark: SparkSession, data_dir: str, length: str = "20 seconds",
                  slide: str = "10 seconds") -> DataFrame:
    return W.window_labels(_trips(spark, data_dir), "start_date", length, slide)


def _label_sql(c: str) -> str:
    return (f"CASE WHEN second({c}) = 0 THEN strftime({c}, '%Y-%m-%dT%H:%M') "
            f"ELSE strftime({c}, '%Y-%m-%dT%H:%M:%S') END")


WINDOW_LABELS_SQL = _windowed(20, 10, "t.*") + f"""
SELECT DISTINCT ws AS window_start, we AS window_end, {_label_sql("ws")} AS start_label,
  {_label_sql("we")} AS end_label
FROM w
"""
