"""Parquet tables of a trip data folder.

A data folder holds ``trip_history.parquet`` (one row per trip file line),
``trip_messages.parquet`` (Kafka-shaped records of the trip topics) and
``station_watchlist.parquet``.  Readers select the typed columns by name so
that Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.schema import LIVE_TOPIC, MESSAGE_SCHEMA, TRIP_FIELDS, WATCHLIST_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def typed_trips(df: DataFrame) -> DataFrame:
    """Cast a trip-shaped frame to the nine typed trip columns, in order."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t, _ in TRIP_FIELDS])


def read_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table: nine typed columns, one row per trip file line."""
    return typed_trips(spark.read.parquet(table_path(data_dir, "trip_history")))


def read_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the trip topics as stored."""
    df = spark.read.parquet(table_path(data_dir, "trip_messages"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA])


def live_messages(messages: DataFrame, topic: str = LIVE_TOPIC) -> DataFrame:
    """Records of one topic; the consumers read only the live topic."""
    return messages.where(F.col("topic") == topic)


def read_live_messages(spark: SparkSession, data_dir: str, topic: str = LIVE_TOPIC) -> DataFrame:
    return live_messages(read_trip_messages(spark, data_dir), topic)


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "station_watchlist"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WATCHLIST_SCHEMA])
