"""Continuous ingestion of the live topic into a trips table.

Strictly decoded records are appended with Spark's file sink: the sink
commits each micro-batch's files to its metadata log only once, and the
query checkpoint records which topic records each batch took, so a query
stopped at any point and started again writes every kept record exactly once.
Readers of the table go through the metadata log and never see files of a
batch that did not commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.functions.messages import decode_strict
from ridewise.plans.messages import DECODE_MESSAGES_STRICT_SQL
from ridewise.streaming.runner import job_dir, run_to_end, start
from ridewise.streaming.topic import topic_records


def ingest_query(records: DataFrame, folder: str, trigger: dict | None = None):
    """Start appending the strictly decoded ``records`` to ``folder/table``."""
    decoded = decode_strict(records)
    writer = decoded.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/table")
    return start(writer, f"{folder}/checkpoint", trigger), decoded.schema


def ingest_trip_messages(spark: SparkSession, data_dir: str, output: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Append every strictly decoded live record, with its partition, offset and
    record timestamp, to the trips table (created if absent) and read it back."""
    folder = output or job_dir(spark, data_dir, "trip-ingest")
    query, schema = ingest_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger), folder)
    run_to_end(query)
    return spark.read.schema(schema).parquet(f"{folder}/table")


# The trips table ends with exactly the strictly decoded live records.
INGEST_TRIP_MESSAGES_SQL = DECODE_MESSAGES_STRICT_SQL
