"""Replaying trip history onto the trip topics.

Every history trip becomes one JSON message per topic in a single pass: the
topics are exploded from a literal list beside each row, so the job is a
projection with no shuffle and no join, and each task encodes and sends its
own rows.  Messages go to Kafka when bootstrap servers are given; otherwise
they are appended as Kafka-shaped records to a topic folder that the
streaming jobs can replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.messages import encode_trip_json
from ridewise.schema import MESSAGE_SCHEMA, TRIP_TOPICS
from ridewise.session import run_dir
from ridewise.sources.tables import read_trip_history


def trip_messages(trips: DataFrame, topics=TRIP_TOPICS, sent_at: dt.datetime | None = None) -> DataFrame:
    """One ``(topic, value)`` row per trip and topic; repeated trips are sent again."""
    if not topics:
        raise ValueError("name at least one topic")
    sent = F.lit(sent_at).cast("timestamp") if sent_at is not None else F.current_timestamp()
    return trips.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                        encode_trip_json(sent).alias("value"), sent.alias("sent_at"))


def as_records(messages: DataFrame, first_offset: int = 0) -> DataFrame:
    """Messages as topic records: the writing task is the partition, a per-task
    increasing id from ``first_offset`` on the offset and the send time the record time."""
    return messages.select(
        "topic", F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.col("sent_at").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def _next_offset(spark: SparkSession, target: str) -> int:
    """The first offset that no record in ``target`` has."""
    try:
        stored = spark.read.schema(MESSAGE_SCHEMA).parquet(target)
    except AnalysisException:  # nothing sent yet
        return 0
    last = stored.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_trip_messages(spark: SparkSession, data_dir: str, topics=TRIP_TOPICS,
                          sent_at: dt.datetime | None = None, output: str | None = None,
                          servers: str | None = None) -> DataFrame:
    """Send every history trip as a JSON message to each topic and return the
    sent ``(topic, value)`` pairs.

    With ``servers`` the messages go to Kafka (Spark's Kafka connector must be
    on the classpath) and the pairs are recomputed for the result; otherwise
    they are written to ``output`` (a new folder below the shared folder by
    default) and read back from there.
    """
    sent_at = sent_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    messages = trip_messages(read_trip_history(spark, data_dir), topics, sent_at)
    if servers:
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).save())
        return messages.select("topic", "value")
    target = output or run_dir(spark, "trip-topics")
    as_records(messages, _next_offset(spark, target)).write.mode("append").parquet(target)
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(target)
    return stored.select("topic", F.col("value").cast("string").alias("value"))
