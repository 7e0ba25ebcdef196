"""Starting streaming queries and the folders they keep their state in."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridewise.session import shared_dir


def job_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder per job and data folder below the shared folder.

    Stable, so that running a job again resumes from its checkpoint instead
    of reprocessing the topic.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/{name}-{digest}"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; by default it processes what is
    available now and stops (``trigger={"processingTime": "10 seconds"}`` keeps
    it running)."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended; the first that fails stops the others and raises."""
    try:
        while not all([q.awaitTermination(1) for q in queries]):
            pass
    finally:
        for q in queries:
            q.stop()


def with_arrival_time(stream: DataFrame, column: str = "processed_at") -> DataFrame:
    """Stamp each record with the wall-clock time of the micro-batch that
    processes it, for windows of processing time."""
    return stream.withColumn(column, F.current_timestamp())


def with_lateness(stream: DataFrame, time_col: str, delay: str | None = "1 minute") -> DataFrame:
    """Bound lateness on ``time_col``: records more than ``delay`` behind the
    newest one seen are dropped and state of older windows is freed.
    ``None`` keeps every record (and all state)."""
    return stream.withWatermark(time_col, delay) if delay else stream


def emit_updates(stream: DataFrame) -> DataStreamWriter:
    """Emit each group whose aggregate changed in a micro-batch."""
    return stream.writeStream.outputMode("update")


def emit_snapshot(stream: DataFrame) -> DataStreamWriter:
    """Emit the whole aggregate after every micro-batch; only for results of
    bounded size, since the snapshot is rewritten each time."""
    return stream.writeStream.outputMode("complete")


def emit_final(stream: DataFrame) -> DataStreamWriter:
    """Emit each window once, when the watermark passes its end."""
    return stream.writeStream.outputMode("append")


def console_sink(writer: DataStreamWriter, truncate: bool = False, rows: int = 20) -> DataStreamWriter:
    """Print each micro-batch on the console of the Spark driver, for watching a
    job by hand; the rows printed per batch are bounded by ``rows``."""
    return writer.format("console").option("truncate", str(truncate).lower()).option("numRows", rows)
