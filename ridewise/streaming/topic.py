"""Record streams of the trip topics.

Production reads the topic from Kafka; a folder (or single file) of stored
Kafka-shaped records replays it through Spark's file source, which tracks
the files it has read in the query's checkpoint, so a restart neither skips
nor re-reads records.  Both give the same columns as the stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.schema import LIVE_TOPIC, MESSAGE_SCHEMA
from ridewise.sources.tables import live_messages, table_path


def _as_glob(path: str) -> str:
    """The path as a one-match glob, so the file source accepts a single file too."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA])


def replay_stream(spark: SparkSession, path: str, topic: str = LIVE_TOPIC,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stored records of one topic as a stream, from the first file on.

    ``files_per_trigger`` bounds how many record files one micro-batch takes.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return live_messages(_typed(reader.parquet(_as_glob(path))), topic)


def topic_records(spark: SparkSession, data_dir: str, topic: str = LIVE_TOPIC,
                  files_per_trigger: int | None = None) -> DataFrame:
    """The ``trip_messages`` records of a data folder replayed as a stream."""
    return replay_stream(spark, table_path(data_dir, "trip_messages"), topic, files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topic: str = LIVE_TOPIC,
                 starting_offsets: str = "earliest", group_prefix: str | None = None,
                 records_per_trigger: int = 50_000_000) -> DataFrame:
    """A Kafka topic as a stream of records, from ``starting_offsets`` on.

    ``records_per_trigger`` bounds one micro-batch; what exceeds it waits for the next.
    Needs Spark's Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", records_per_trigger))
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    return _typed(reader.load().withColumnRenamed("timestampType", "timestamp_type"))
