"""The trip record: column names, Spark types and the original CSV headers."""

from __future__ import annotations

from pyspark.sql import types as T

# Table column name, Spark type and the header of the quarterly trip files.
TRIP_FIELDS = [
    ("duration", T.IntegerType(), "Duration"),
    ("start_date", T.TimestampType(), "Start date"),
    ("end_date", T.TimestampType(), "End date"),
    ("start_station_number", T.IntegerType(), "Start station number"),
    ("start_station", T.StringType(), "Start station"),
    ("end_station_number", T.IntegerType(), "End station number"),
    ("end_station", T.StringType(), "End station"),
    ("bike_number", T.StringType(), "Bike number"),
    ("member_type", T.StringType(), "Member type"),
]

TRIP_COLUMNS = [name for name, _, _ in TRIP_FIELDS]
TRIP_HEADERS = [header for _, _, header in TRIP_FIELDS]
HEADER_TO_COLUMN = {header: name for name, _, header in TRIP_FIELDS}
COLUMN_TO_HEADER = {name: header for name, _, header in TRIP_FIELDS}

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in TRIP_FIELDS])

# Columns whose JSON value is a number in a trip message.
NUMBER_COLUMNS = ["duration", "start_station_number", "end_station_number"]
DATE_COLUMNS = ["start_date", "end_date"]
TEXT_COLUMNS = ["start_station", "end_station", "bike_number", "member_type"]

# Text layout of dates in trip files and messages.
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Kafka-shaped record of a trip topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), True),
    T.StructField("station_name", T.StringType(), True),
])

LIVE_TOPIC = "trips-live"
MIRROR_TOPIC = "trips-mirror"
TRIP_TOPICS = (LIVE_TOPIC, MIRROR_TOPIC)
