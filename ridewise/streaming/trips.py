"""Live trips and bikes, each kept once whatever the sender replays or sends again.

Both tables are streaming aggregations that keep their rows in the state store for good,
so it doesn't matter how far apart two sends lie or in which order records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.messages import decode_strict
from ridewise.plans.fleet import upper_label
from ridewise.plans.messages import DECODE_MESSAGES_STRICT_SQL
from ridewise.schema import TRIP_COLUMNS
from ridewise.streaming.results import NAMESPACE, LiveTable
from ridewise.streaming.runner import emit_updates, job_dir, run_to_end, start
from ridewise.streaming.topic import topic_records


def unique_trips_query(records: DataFrame, folder: str, trigger: dict | None = None,
                       name: str = f"{NAMESPACE}.unique_trips"):
    """Start keeping each strictly decoded trip once, with its sends."""
    trips = decode_strict(records).groupBy(*TRIP_COLUMNS).agg(
        F.min("timestamp"), F.max("timestamp"), F.count(F.lit(1)))
    query = start(emit_updates(trips).format("noop"), f"{folder}/checkpoint", trigger)
    return query, LiveTable(name, f"{folder}/checkpoint", "SELECT key.*, value.min AS first_sent, "
                            "value.max AS last_sent, value.count AS sends FROM {state}")


def unique_live_trips(spark: SparkSession, data_dir: str, output: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Each trip of the live topic once, with when it was first and last sent and how often."""
    folder = output or job_dir(spark, data_dir, "unique-trips")
    query, table = unique_trips_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger), folder)
    run_to_end(query)
    return table.latest(spark)


def bike_locations_query(records: DataFrame, folder: str, trigger: dict | None = None,
                         name: str = f"{NAMESPACE}.bike_locations"):
    """Start keeping the dock where each bike's latest trip ended."""
    ends = decode_strict(records).dropna(subset=["bike_number", "end_date", "end_station_number"])
    latest = ends.withColumn("bike_number", upper_label("bike_number")).groupBy("bike_number").agg(
        F.max(F.struct("end_date", "start_date", "end_station_number", "end_station")))
    query = start(emit_updates(latest).format("noop"), f"{folder}/checkpoint", trigger)
    return query, LiveTable(name, f"{folder}/checkpoint", "SELECT key.bike_number, "
                            "value.max.end_station_number AS station_number, value.max.end_station AS station_name, "
                            "value.max.end_date AS since FROM {state}")


def bike_locations(spark: SparkSession, data_dir: str, output: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Where each bike was last returned, and since when it has stood there."""
    folder = output or job_dir(spark, data_dir, "bike-locations")
    query, table = bike_locations_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger), folder)
    run_to_end(query)
    return table.latest(spark)


UNIQUE_LIVE_TRIPS_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}, min(timestamp) AS first_sent, max(timestamp) AS last_sent, count(*) AS sends
FROM ({DECODE_MESSAGES_STRICT_SQL}) GROUP BY {', '.join(TRIP_COLUMNS)}
"""

BIKE_LOCATIONS_SQL = f"""
WITH t AS (
  SELECT *, translate(bike_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bike
  FROM ({DECODE_MESSAGES_STRICT_SQL})
  WHERE bike_number IS NOT NULL AND end_date IS NOT NULL AND end_station_number IS NOT NULL)
SELECT bike AS bike_number, end_station_number AS station_number, end_station AS station_name, end_date AS since
FROM t QUALIFY row_number() OVER (PARTITION BY bike ORDER BY end_date DESC, start_date DESC NULLS LAST,
  end_station_number DESC, end_station DESC NULLS LAST) = 1
"""
