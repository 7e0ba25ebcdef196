"""Batch report jobs over the trip table of a data folder.

The jobs answer the questions of the trip report: filters by station, bike
and period; duration statistics; popularity rankings; and data-quality
profiles.  Each reads ``trip_history`` from ``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators import aggregates as A
from ridewise.operators import filters as FP
from ridewise.operators import quality as Q
from ridewise.operators import ranking as R
from ridewise.plans.trip_sql import TRIP_ORDER, TRIP_SELECT
from ridewise.sources.tables import read_trip_history, read_watchlist
from ridewise.sources.watchlist import watchlist_trips as _watchlist_trips

# Parameters of the standard report: the busiest dock, one bike, one month.
REPORT_STATION = "Larkin Sq & Central Station Plaza"
REPORT_BIKE = "W20297"
PERIOD_START = dt.date(2016, 2, 1)
PERIOD_END = dt.date(2016, 2, 29)
LONG_TRIP_THRESHOLD = 2600
LONG_AFTER = dt.datetime(2016, 6, 1)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_history(spark, data_dir)


# ---------------------------------------------------------------- filters

def trips_from_station(spark: SparkSession, data_dir: str, station: str = REPORT_STATION) -> DataFrame:
    return FP.trips_from_station(_trips(spark, data_dir), station)


TRIPS_FROM_STATION_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE start_station = '{REPORT_STATION}'
"""


def trips_of_bike(spark: SparkSession, data_dir: str, bike: str = REPORT_BIKE) -> DataFrame:
    return FP.trips_of_bike(_trips(spark, data_dir), bike)


TRIPS_OF_BIKE_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history WHERE bike_number = '{REPORT_BIKE}'
"""


def station_trips_in_period(spark: SparkSession, data_dir: str, station: str = REPORT_STATION,
                            start: FP.Moment = PERIOD_START, end: FP.Moment = PERIOD_END) -> DataFrame:
    return FP.station_trips_in_period(_trips(spark, data_dir), station, start, end)


STATION_TRIPS_IN_PERIOD_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE start_station = '{REPORT_STATION}'
  AND start_date AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '{PERIOD_START} 00:00:00' AND TIMESTAMP '{PERIOD_END} 00:00:00'
"""


def bike_trips_in_period(spark: SparkSession, data_dir: str, bike: str = REPORT_BIKE,
                         start: FP.Moment = PERIOD_START, end: FP.Moment = PERIOD_END) -> DataFrame:
    return FP.bike_trips_in_period(_trips(spark, data_dir), bike, start, end)


BIKE_TRIPS_IN_PERIOD_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE bike_number = '{REPORT_BIKE}'
  AND start_date AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '{PERIOD_START} 00:00:00' AND TIMESTAMP '{PERIOD_END} 00:00:00'
"""


def long_trips_other_stations(spark: SparkSession, data_dir: str, station: str = REPORT_STATION,
                              threshold: int = LONG_TRIP_THRESHOLD) -> DataFrame:
    return FP.long_trips_other_stations(_trips(spark, data_dir), station, threshold)


LONG_TRIPS_OTHER_STATIONS_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE start_station <> '{REPORT_STATION}' AND duration > {LONG_TRIP_THRESHOLD}
"""


def long_trips_other_bikes(spark: SparkSession, data_dir: str, bike: str = REPORT_BIKE,
                           threshold: int = LONG_TRIP_THRESHOLD) -> DataFrame:
    return FP.long_trips_other_bikes(_trips(spark, data_dir), bike, threshold)


LONG_TRIPS_OTHER_BIKES_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE bike_number <> '{REPORT_BIKE}' AND duration > {LONG_TRIP_THRESHOLD}
"""


def long_trips_after(spark: SparkSession, data_dir: str, after: FP.Moment = LONG_AFTER,
                     threshold: int = 2700) -> DataFrame:
    return FP.long_trips_after(_trips(spark, data_dir), after, threshold)


LONG_TRIPS_AFTER_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE start_date AT TIME ZONE 'UTC' > TIMESTAMP '{LONG_AFTER}' AND duration > 2700
"""


def trips_in_duration_band(spark: SparkSession, data_dir: str, lo: int = 500, hi: int = 2500) -> DataFrame:
    return FP.duration_band(_trips(spark, data_dir), lo, hi)


TRIPS_IN_DURATION_BAND_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history WHERE duration BETWEEN 500 AND 2500
"""


def watchlist_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _watchlist_trips(_trips(spark, data_dir), read_watchlist(spark, data_dir))


WATCHLIST_TRIPS_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE start_station IN (SELECT station_name FROM station_watchlist)
"""


def trips_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.with_row_id(_trips(spark, data_dir))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.drop_incomplete(_trips(spark, data_dir))


COMPLETE_TRIPS_SQL = f"""
SELECT {TRIP_SELECT} FROM trip_history
WHERE duration IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND start_station_number IS NOT NULL AND start_station IS NOT NULL
  AND end_station_number IS NOT NULL AND end_station IS NOT NULL
  AND bike_number IS NOT NULL AND member_type IS NOT NULL
"""


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return FP.drop_duplicates(_trips(spark, data_dir))


DISTINCT_TRIPS_SQL = f"""
SELECT DISTINCT {TRIP_SELECT} FROM trip_history
"""


def trips_with_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    from ridewise.functions.dates import weekday_name
    df = _trips(spark, data_dir)
    return df.select(*df.columns, weekday_name("start_date").alias("start_day"),
                     weekday_name("end_date").alias("end_day"))


TRIPS_WITH_WEEKDAYS_SQL = f"""
SELECT {TRIP_SELECT},
  strftime(start_date AT TIME ZONE 'UTC', '%A') AS start_day,
  strftime(end_date AT TIME ZONE 'UTC', '%A') AS end_day
FROM trip_history
"""


# ---------------------------------------------------------------- aggregates

def trip_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.table_shape(_trips(spark, data_dir))


TRIP_TABLE_SHAPE_SQL = """
SELECT count(*) AS rows, CAST(9 AS INTEGER) AS columns FROM trip_history
"""


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duration_stats(_trips(spark, data_dir))


DURATION_STATS_SQL = """
SELECT min(duration) AS min_duration, max(duration) AS max_duration,
  avg(duration) AS mean_duration, stddev_samp(duration) AS stddev_duration
FROM trip_history
"""


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_by_weekday(_trips(spark, data_dir))


TRIPS_BY_WEEKDAY_SQL = """
SELECT strftime(start_date AT TIME ZONE 'UTC', '%A') AS weekday, count(*) AS trips
FROM trip_history GROUP BY 1
"""


def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.busiest_weekday(_trips(spark, data_dir))


BUSIEST_WEEKDAY_SQL = f"""
SELECT weekday, trips FROM ({TRIPS_BY_WEEKDAY_SQL})
ORDER BY trips DESC, weekday ASC NULLS LAST LIMIT 1
"""


def start_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_by_start_station(_trips(spark, data_dir))


START_STATION_RANKING_SQL = """
SELECT start_station, count(*) AS trips FROM trip_history GROUP BY 1
"""


def top_start_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_start_stations(_trips(spark, data_dir), k)


TOP_START_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station ASC NULLS LAST) AS INTEGER) AS rank,
  start_station, trips
FROM ({START_STATION_RANKING_SQL})
ORDER BY trips DESC, start_station ASC NULLS LAST LIMIT 10
"""


def trips_by_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_by_end_station(_trips(spark, data_dir))


TRIPS_BY_END_STATION_SQL = """
SELECT end_station, count(*) AS trips FROM trip_history GROUP BY 1
"""


def top_end_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_end_stations(_trips(spark, data_dir), k)


TOP_END_STATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, end_station ASC NULLS LAST) AS INTEGER) AS rank,
  end_station, trips
FROM ({TRIPS_BY_END_STATION_SQL})
ORDER BY trips DESC, end_station ASC NULLS LAST LIMIT 10
"""


def trips_by_member_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_by_member_type(_trips(spark, data_dir))


TRIPS_BY_MEMBER_TYPE_SQL = """
SELECT member_type, count(*) AS trips FROM trip_history GROUP BY 1
"""


def trips_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trips_by_bike(_trips(spark, data_dir))


TRIPS_BY_BIKE_SQL = """
SELECT bike_number, count(*) AS trips FROM trip_history GROUP BY 1
"""


def most_used_bikes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return R.most_used_bikes(_trips(spark, data_dir), k)


MOST_USED_BIKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, bike_number ASC NULLS LAST) AS INTEGER) AS rank,
  bike_number, trips
FROM ({TRIPS_BY_BIKE_SQL})
ORDER BY trips DESC, bike_number ASC NULLS LAST LIMIT 5
"""


def hourly_ride_profile(spark: SparkSession, data_dir: str, divisor: float = 24) -> DataFrame:
    return A.hourly_ride_profile(_trips(spark, data_dir), divisor)


HOURLY_RIDE_PROFILE_SQL = """
SELECT CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  round(count(*) / 24.0, 2) AS avg_rides
FROM trip_history GROUP BY 1
"""


def avg_duration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_duration_by_station(_trips(spark, data_dir))


AVG_DURATION_BY_STATION_SQL = """
SELECT start_station, avg(duration) AS avg_duration FROM trip_history GROUP BY 1
"""


def bike_route_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bike_route_max(_trips(spark, data_dir))


BIKE_ROUTE_MAX_SQL = """
SELECT bike_number, start_station, end_station, max(duration) AS max_duration
FROM trip_history GROUP BY 1, 2, 3
"""


def bike_route_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bike_route_min(_trips(spark, data_dir))


BIKE_ROUTE_MIN_SQL = """
SELECT bike_number, start_station, end_station, min(duration) AS min_duration
FROM trip_history GROUP BY 1, 2, 3
"""


def longest_ride_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.longest_ride_records(_trips(spark, data_dir), k)


_LONGEST_ORDER = ("max_duration DESC NULLS LAST, bike_number ASC NULLS LAST, "
                  "start_station ASC NULLS LAST, end_station ASC NULLS LAST")
LONGEST_RIDE_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_LONGEST_ORDER}) AS INTEGER) AS rank,
  bike_number, start_station, end_station, max_duration
FROM ({BIKE_ROUTE_MAX_SQL}) ORDER BY {_LONGEST_ORDER} LIMIT 10
"""


def shortest_ride_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.shortest_ride_records(_trips(spark, data_dir), k)


_SHORTEST_ORDER = ("min_duration ASC NULLS LAST, bike_number ASC NULLS LAST, "
                   "start_station ASC NULLS LAST, end_station ASC NULLS LAST")
SHORTEST_RIDE_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_SHORTEST_ORDER}) AS INTEGER) AS rank,
  bike_number, start_station, end_station, min_duration
FROM ({BIKE_ROUTE_MIN_SQL}) ORDER BY {_SHORTEST_ORDER} LIMIT 10
"""


def earliest_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return R.earliest_trips(_trips(spark, data_dir), k)


EARLIEST_TRIPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {TRIP_ORDER}) AS INTEGER) AS rank, {TRIP_SELECT}
FROM trip_history ORDER BY {TRIP_ORDER} LIMIT 5
"""


def duration_stats_by_member_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duration_stats_by_member_type(_trips(spark, data_dir))


DURATION_STATS_BY_MEMBER_TYPE_SQL = """
SELECT member_type, count(*) AS trips, min(duration) AS min_duration, max(duration) AS max_duration,
  avg(duration) AS mean_duration, stddev_samp(duration) AS stddev_duration
FROM trip_history GROUP BY 1
"""


def station_period_summary(spark: SparkSession, data_dir: str, station: str = REPORT_STATION,
                           start: FP.Moment = PERIOD_START, end: FP.Moment = PERIOD_END,
                           threshold: int | None = LONG_TRIP_THRESHOLD) -> DataFrame:
    return A.station_period_summary(_trips(spark, data_dir), station, start, end, threshold)


STATION_PERIOD_SUMMARY_SQL = f"""
SELECT count(*) AS trips, min(duration) AS min_duration, max(duration) AS max_duration,
  avg(duration) AS mean_duration, stddev_samp(duration) AS stddev_duration
FROM trip_history
WHERE start_station = '{REPORT_STATION}'
  AND start_date AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '{PERIOD_START} 00:00:00' AND TIMESTAMP '{PERIOD_END} 00:00:00'
  AND duration > {LONG_TRIP_THRESHOLD}
"""


def station_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_duration_summary(_trips(spark, data_dir))


STATION_DURATION_SUMMARY_SQL = """
SELECT start_station_number,
  arg_max(start_station, (start_station IS NOT NULL, start_date IS NOT NULL,
                          coalesce(start_date, TIMESTAMPTZ '1970-01-01 00:00:00+00'), start_station)) AS start_station,
  avg(duration) AS avg_duration, CAST(min(duration) AS DOUBLE) AS min_duration,
  CAST(max(duration) AS DOUBLE) AS max_duration, CAST(sum(duration) AS DOUBLE) AS total_duration,
  count(*) AS count
FROM trip_history
WHERE start_station_number IS NOT NULL AND duration IS NOT NULL
GROUP BY 1
"""


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duration_quantiles_approx(_trips(spark, data_dir))


# ---------------------------------------------------------------- profiling

def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_counts(_trips(spark, data_dir))


_COLS = ["duration", "start_date", "end_date", "start_station_number", "start_station",
         "end_station_number", "end_station", "bike_number", "member_type"]
_TEXT = ["start_station", "end_station", "bike_number", "member_type"]


def _missing_sql(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    return f"({c} IS NULL OR {t} = '' OR contains({t}, 'None') OR contains({t}, 'NULL'))"


NULL_COUNTS_SQL = "SELECT " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _COLS) + \
    " FROM trip_history"

MISSING_LIKE_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS {c}" for c in _COLS) + " FROM trip_history"


def missing_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_like_counts(_trips(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_profile(_trips(spark, data_dir))


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{'categorical' if c in _TEXT else 'numeric'}' AS kind, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing_like "
    f"FROM trip_history" for c in _COLS)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_row_count(_trips(spark, data_dir))


DUPLICATE_ROW_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM trip_history GROUP BY {", ".join(_COLS)})
"""


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.describe_table(_trips(spark, data_dir))


def _describe_sql(c: str) -> str:
    if c in _TEXT:
        return (f"SELECT '{c}' AS column, count({c}) AS count, CAST(NULL AS DOUBLE) AS mean, "
                f"CAST(NULL AS DOUBLE) AS stddev, min({c}) AS min, max({c}) AS max FROM trip_history")
    return (f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
            f"CAST(min({c}) AS VARCHAR) AS min, CAST(max({c}) AS VARCHAR) AS max FROM trip_history")


DESCRIBE_TRIPS_SQL = "\nUNION ALL\n".join(_describe_sql(c) for c in _COLS if c not in ("start_date", "end_date"))


def station_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.station_key_check(_trips(spark, data_dir))


STATION_KEY_CHECK_SQL = """
SELECT 'start' AS side, count(DISTINCT start_station) AS names, count(DISTINCT start_station_number) AS numbers,
  count(DISTINCT start_station) = count(DISTINCT start_station_number) AS same FROM trip_history
UNION ALL
SELECT 'end', count(DISTINCT end_station), count(DISTINCT end_station_number),
  count(DISTINCT end_station) = count(DISTINCT end_station_number) FROM trip_history
"""


def station_key_check_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.station_key_check(_trips(spark, data_dir), approximate=True)


def extreme_duration_count(spark: SparkSession, data_dir: str, limit: int = 50000) -> DataFrame:
    return Q.extreme_duration_count(_trips(spark, data_dir), limit)


EXTREME_DURATION_COUNT_SQL = """
SELECT count(*) FILTER (WHERE duration > 50000) AS above, count(*) AS total FROM trip_history
"""


def sigma_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    return Q.sigma_outliers(_trips(spark, data_dir), k)


SIGMA_OUTLIERS_SQL = f"""
WITH s AS (SELECT avg(duration) AS m, stddev_samp(duration) AS sd FROM trip_history)
SELECT {TRIP_SELECT} FROM trip_history, s
WHERE duration < s.m - 3 * s.sd OR duration > s.m + 3 * s.sd
"""


def duration_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duration_outlier_summary(_trips(spark, data_dir))


DURATION_OUTLIER_SUMMARY_SQL = """
WITH s AS (SELECT avg(duration) AS m, stddev_samp(duration) AS sd FROM trip_history)
SELECT count(*) AS total, count(*) FILTER (WHERE duration > 50000) AS above_limit,
  count(*) FILTER (WHERE duration < s.m - 3 * s.sd OR duration > s.m + 3 * s.sd) AS sigma_outliers,
  count(*) FILTER (WHERE duration BETWEEN 500 AND 2500) AS in_band
FROM trip_history, s
"""


# ------------------------------------------------------- planning reports

def hourly_ride_profile_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_ride_profile_by_weekday(_trips(spark, data_dir))


HOURLY_RIDE_PROFILE_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(start_date AT TIME ZONE 'UTC') + 1 AS INTEGER) AS weekday_number,
  strftime(start_date AT TIME ZONE 'UTC', '%A') AS weekday,
  CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS trips
FROM trip_history WHERE start_date IS NOT NULL GROUP BY 1, 2, 3
"""


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_flow_balance(_trips(spark, data_dir))


STATION_FLOW_BALANCE_SQL = """
WITH e AS (
  SELECT start_station AS station, CAST(start_date AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS d, 0 AS a
  FROM trip_history
  UNION ALL
  SELECT end_station, CAST(end_date AT TIME ZONE 'UTC' AS DATE), 0, 1 FROM trip_history
)
SELECT station, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
  CAST(sum(d) - sum(a) AS BIGINT) AS net_departures
FROM e WHERE station IS NOT NULL AND day IS NOT NULL GROUP BY station, day
"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.route_duration_percentiles(_trips(spark, data_dir))


def station_dock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.station_dock_shortfall(_trips(spark, data_dir))


STATION_DOCK_SHORTFALL_SQL = """
WITH e AS (
  SELECT start_station_number AS n, start_date AS t, 1 AS d, 0 AS a FROM trip_history
  UNION ALL SELECT end_station_number, end_date, 0, 1 FROM trip_history
),
k AS (SELECT n, hour(t AT TIME ZONE 'UTC') AS h, sum(d) AS d, sum(a) AS a FROM e
      WHERE n IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2),
g AS (SELECT n, h FROM (SELECT DISTINCT n FROM k), range(24) r(h))
SELECT g.n AS station_number, g.h::INTEGER AS hour, coalesce(d, 0)::BIGINT AS departures,
  coalesce(a, 0)::BIGINT AS arrivals,
  sum(coalesce(d, 0) - coalesce(a, 0)) OVER (PARTITION BY g.n ORDER BY g.h)::BIGINT AS running_net
FROM g LEFT JOIN k ON g.n = k.n AND g.h = k.h
"""


def member_type_route_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.member_type_route_mix(_trips(spark, data_dir))


MEMBER_TYPE_ROUTE_MIX_SQL = """
SELECT start_station, end_station, member_type, count(*) AS trips,
  sum(count(*)) OVER (PARTITION BY start_station, end_station)::BIGINT AS route_trips,
  count(*) / sum(count(*)) OVER (PARTITION BY start_station, end_station)::DOUBLE AS share
FROM trip_history GROUP BY 1, 2, 3
"""
