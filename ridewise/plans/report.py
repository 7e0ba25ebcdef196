"""The batch trip report for one start station or one bike.

The trips are scanned once, into sums per weekday, start hour and start station.
That small table is written, and the report row and three Parquet result tables
(the weekday ranking, the ten busiest start stations and the hourly profile) are
derived from it.

Run from the command line over a folder of trip CSV files::

    python -m ridewise.plans.report --trips PATH --station NAME --out PATH
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.arrays import rounded_ratio
from ridewise.functions.dates import utc_time, weekday_name
from ridewise.operators import ranking as R
from ridewise.operators.filters import Moment, in_period
from ridewise.plans.batch import LONG_TRIP_THRESHOLD, PERIOD_END, PERIOD_START, REPORT_BIKE, REPORT_STATION
from ridewise.schema import TRIP_COLUMNS
from ridewise.session import build_session, run_dir
from ridewise.sources.csv_files import read_trip_csv
from ridewise.sources.tables import read_trip_history

# grouping_id() of the three grouping sets over (weekday, start_station).
_ALL, _BY_WEEKDAY, _BY_STATION = 3, 1, 2


def _busiest(value: str, gid: int) -> Column:
    """The value with the most rows among one grouping set's rows; ties go to
    the smallest value, null last."""
    order = F.struct((-F.col("_n")).alias("n"), F.col(value).isNull().alias("is_null"),
                     F.col(value).alias("v"))
    return F.min_by(F.col(value), F.when(F.col("_gid") == gid, order))


def trip_sums(trips: DataFrame, key: str, value: str, start: Moment, end: Moment, threshold: int) -> DataFrame:
    """Counts and duration sums per weekday, start hour and start station; the last three
    counts tell the trips with ``key == value`` from others."""
    d = F.col("duration")
    matches = F.col(key) == F.lit(value)
    exact = d.cast("decimal(12,0)")
    return trips.groupBy(weekday_name("start_date").alias("weekday"), utc_time("start_date")[0].alias("hour"),
                         "start_station").agg(
        F.count(F.lit(1)).alias("trips"), F.count(d).alias("durations"), F.sum(d).alias("total"),
        F.sum(exact * exact).alias("squares"), F.min(d).alias("low"), F.max(d).alias("high"),
        F.count_if(matches).alias("key_rows"),
        F.count_if(matches & in_period("start_date", start, end)).alias("period_rows"),
        F.count_if((F.col(key) != F.lit(value)) & (d > F.lit(threshold))).alias("long_other_rows"))


def trip_report(sums: DataFrame, key_rows: str = "station_rows") -> DataFrame:
    """The one-row report over the result of ``trip_sums``."""
    counts = ["trips", "durations", "total", "squares", "key_rows", "period_rows", "long_other_rows"]
    sets = sums.groupingSets([[], ["weekday"], ["start_station"]], "weekday", "start_station").agg(
        F.grouping_id().alias("_gid"), F.sum("trips").alias("_n"), F.min("low").alias("low"),
        F.max("high").alias("high"), *[F.sum(c).alias(c) for c in counts])

    def whole(c: str) -> Column:
        return F.max(F.when(F.col("_gid") == _ALL, F.col(c)))

    def count(c: str) -> Column:
        return F.coalesce(whole(c), F.lit(0).cast("long"))

    mean = F.try_divide(whole("total"), whole("durations"))
    spread = F.greatest(whole("squares").cast("double") - mean * whole("total"), F.lit(0.0))
    weekdays = sets.where((F.col("_gid") != _BY_WEEKDAY) | F.col("weekday").isNotNull())
    return weekdays.agg(
        count("trips").alias("rows"),
        F.lit(len(TRIP_COLUMNS)).cast("int").alias("columns"),
        whole("low").alias("min_duration"), whole("high").alias("max_duration"), mean.alias("mean_duration"),
        F.sqrt(F.try_divide(spread, whole("durations") - 1)).alias("stddev_duration"),
        count("key_rows").alias(key_rows), count("period_rows").alias("period_rows"),
        count("long_other_rows").alias("long_other_rows"),
        _busiest("weekday", _BY_WEEKDAY).alias("busiest_weekday"),
        _busiest("start_station", _BY_STATION).alias("busiest_start_station"))


def write_result_tables(sums: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the weekday ranking, top ten start stations and hourly profile."""
    def by(key: str) -> DataFrame:
        return sums.groupBy(key).agg(F.sum("trips").alias("trips"))

    most = F.col("trips").desc()
    tables = {
        "weekday_ranking": by("weekday").orderBy(most, F.col("weekday").asc_nulls_last()),
        "top_start_stations": R.top_k(by("start_station"), [most, F.col("start_station").asc_nulls_last()], 10),
        "hourly_profile": by("hour").select(
            "hour", rounded_ratio(F.col("trips"), 24).cast("double").alias("avg_rides")).orderBy("hour"),
    }
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def _run(spark: SparkSession, trips: DataFrame, key: str, value: str, start: Moment, end: Moment,
         threshold: int, key_rows: str, out_dir: str | None) -> DataFrame:
    sums = trip_sums(trips, key, value, start, end, threshold)
    path = f"{run_dir(spark, 'trip-sums')}/rows"
    sums.write.parquet(path)
    sums = spark.read.schema(sums.schema).parquet(path)
    write_result_tables(sums, out_dir or run_dir(spark, "trip-report"))
    return trip_report(sums, key_rows)


def station_trip_report(spark: SparkSession, data_dir: str, station: str = REPORT_STATION,
                        start: Moment = PERIOD_START, end: Moment = PERIOD_END,
                        threshold: int = LONG_TRIP_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """The report for one start station over the trip table of ``data_dir``."""
    return _run(spark, read_trip_history(spark, data_dir), "start_station", station, start, end,
                threshold, "station_rows", out_dir)


def bike_trip_report(spark: SparkSession, data_dir: str, bike: str = REPORT_BIKE,
                     start: Moment = PERIOD_START, end: Moment = PERIOD_END,
                     threshold: int = LONG_TRIP_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """The report for one bike over the trip table of ``data_dir``."""
    return _run(spark, read_trip_history(spark, data_dir), "bike_number", bike, start, end,
                threshold, "bike_rows", out_dir)


def report_from_files(spark: SparkSession, trip_files: str, *, station: str | None = None,
                      bike: str | None = None, start: Moment = PERIOD_START, end: Moment = PERIOD_END,
                      threshold: int = LONG_TRIP_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """The report over headed trip CSV files, keyed on a station or a bike."""
    if (station is None) == (bike is None):
        raise ValueError("give exactly one of station and bike")
    trips = read_trip_csv(spark, trip_files)
    if station is not None:
        return _run(spark, trips, "start_station", station, start, end, threshold, "station_rows", out_dir)
    return _run(spark, trips, "bike_number", bike, start, end, threshold, "bike_rows", out_dir)


def _report_sql(key: str, value: str, key_rows: str) -> str:
    return f"""
WITH t AS (SELECT *, start_date AT TIME ZONE 'UTC' AS s FROM trip_history),
wd AS (SELECT strftime(s, '%A') AS weekday, count(*) AS n FROM t WHERE s IS NOT NULL GROUP BY 1),
st AS (SELECT start_station, count(*) AS n FROM t GROUP BY 1)
SELECT count(*) AS rows, 9 AS columns, min(duration) AS min_duration, max(duration) AS max_duration,
  avg(duration) AS mean_duration, stddev_samp(duration) AS stddev_duration,
  count(*) FILTER (WHERE {key} = '{value}') AS {key_rows},
  count(*) FILTER (WHERE {key} = '{value}'
    AND s BETWEEN TIMESTAMP '{PERIOD_START} 00:00:00' AND TIMESTAMP '{PERIOD_END} 00:00:00') AS period_rows,
  count(*) FILTER (WHERE {key} <> '{value}' AND duration > {LONG_TRIP_THRESHOLD}) AS long_other_rows,
  (SELECT weekday FROM wd ORDER BY n DESC, weekday ASC NULLS LAST LIMIT 1) AS busiest_weekday,
  (SELECT start_station FROM st ORDER BY n DESC, start_station ASC NULLS LAST LIMIT 1) AS busiest_start_station
FROM t
"""


STATION_TRIP_REPORT_SQL = _report_sql("start_station", REPORT_STATION, "station_rows")
BIKE_TRIP_REPORT_SQL = _report_sql("bike_number", REPORT_BIKE, "bike_rows")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Batch trip report over headed trip CSV files.")
    parser.add_argument("--trips", required=True, help="file or folder of trip CSV files")
    key = parser.add_mutually_exclusive_group(required=True)
    key.add_argument("--station", help="start station name")
    key.add_argument("--bike", help="bike label")
    parser.add_argument("--start", default=str(PERIOD_START), help="period start, inclusive")
    parser.add_argument("--end", default=str(PERIOD_END), help="period end, inclusive")
    parser.add_argument("--threshold", type=int, default=LONG_TRIP_THRESHOLD)
    parser.add_argument("--out", required=True, help="folder for the result tables")
    args = parser.parse_args(argv)
    spark = build_session("trip-report")
    row = report_from_files(spark, args.trips, station=args.station, bike=args.bike,
                            start=dt.datetime.fromisoformat(args.start), end=dt.datetime.fromisoformat(args.end),
                            threshold=args.threshold, out_dir=args.out)
    row.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/report")
    row.show(truncate=False)


if __name__ == "__main__":
    main()
