"""Trip CSV export.

The trip table is written as a headed CSV dataset in the layout of the
published quarterly files, one part file per task, so the write scales with
the cluster and no single task sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.session import run_dir
from ridewise.sources.csv_files import read_exported_csv, write_trip_csv
from ridewise.sources.tables import read_trip_history


def export_trips_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the trip table as headed CSV under ``path`` (a new folder of the
    shared working folder by default), replacing any earlier dataset there,
    and return the files read back as text."""
    target = path or run_dir(spark, "trip-csv")
    write_trip_csv(read_trip_history(spark, data_dir), target)
    return read_exported_csv(spark, target)


EXPORT_TRIPS_CSV_SQL = """
SELECT CAST(duration AS VARCHAR) AS duration,
  strftime(start_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS start_date,
  strftime(end_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS end_date,
  CAST(start_station_number AS VARCHAR) AS start_station_number, start_station,
  CAST(end_station_number AS VARCHAR) AS end_station_number, end_station, bike_number, member_type
FROM trip_history
"""
