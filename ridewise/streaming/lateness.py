"""Telling late records from timely ones, record by record.

A record is late if an earlier record of its partition, one with a lower offset, has a
time more than the allowed delay after its own.  Spark's watermark moves only between
micro-batches, so what it drops depends on their size.  Here each batch compares its
records with the newest time before them, and hands the newest time of every partition
on to the next batch.  So the outcome is the same however the topic is cut into batches,
as long as these take the records of a partition in the order of their offsets.

The newest time is found block by block, so a busy partition is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.messages import decode_permissive
from ridewise.plans.messages import DECODE_MESSAGES_PERMISSIVE_SQL
from ridewise.streaming.runner import job_dir, run_to_end, start
from ridewise.streaming.topic import topic_records

#: Offsets of one partition that are compared in one task.
BLOCK = 100_000
NEWEST = "newest_timestamp"


def with_newest_before(records: DataFrame, carried: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """Adds the latest ``timestamp`` at lower offsets of the same partition, null if none.

    ``carried`` has the newest time of each partition before these records.
    """
    blocked = records.withColumn("_block", F.floor(F.col("offset") / block))
    by_offset = Window.partitionBy("partition", "_block").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1)
    by_block = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("partition", "_block").agg(F.max("timestamp").alias("_newest")).withColumn(
        "_before", F.max("_newest").over(by_block)).drop("_newest")
    if carried is not None:
        blocks = blocks.join(carried, "partition", "left").select(
            "partition", "_block", F.greatest("_before", NEWEST).alias("_before"))
    return blocked.join(blocks, ["partition", "_block"]).withColumn(
        NEWEST, F.greatest("_before", F.max("timestamp").over(by_offset))).select(*records.columns, NEWEST)


def _table(records: DataFrame) -> T.StructType:
    return T.StructType([*records.schema.fields, T.StructField(NEWEST, T.TimestampType()),
                         T.StructField("late", T.BooleanType())])


def split_by_lateness(records: DataFrame, folder: str, lateness: str = "1 minute", trigger: dict | None = None):
    """Start adding the decoded ``records`` to ``folder/records``, with the newest time
    before each and whether it is ``late``; returns the query and the table's schema.

    A batch that is run again replaces what it wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = None
        if batch_id:
            carried = spark.read.schema(f"partition int, {NEWEST} timestamp").parquet(f"{folder}/newest/{batch_id - 1}")
        late = F.coalesce(F.col("timestamp") < F.col(NEWEST) - F.expr(f"INTERVAL {lateness}"), F.lit(False))
        path = f"{folder}/records/batch={batch_id}"
        with_newest_before(batch, carried).withColumn("late", late).write.mode("overwrite").parquet(path)
        newest = spark.read.schema(_table(records)).parquet(path).select("partition", F.col("timestamp").alias(NEWEST))
        if carried is not None:
            newest = newest.unionByName(carried)
        newest.groupBy("partition").agg(F.max(NEWEST).alias(NEWEST)).write.mode("overwrite").parquet(
            f"{folder}/newest/{batch_id}")

    return start(records.writeStream.foreachBatch(write), f"{folder}/checkpoint", trigger), _table(records)


def late_live_records(spark: SparkSession, data_dir: str, output: str | None = None,
                      lateness: str = "1 minute", files_per_trigger: int | None = None) -> DataFrame:
    """Live records that arrive more than ``lateness`` after a newer one of their partition,
    to correct window results that were closed without them."""
    folder = output or job_dir(spark, data_dir, f"lateness-{lateness.replace(' ', '-')}")
    records = decode_permissive(topic_records(spark, data_dir, files_per_trigger=files_per_trigger))
    query, schema = split_by_lateness(records, folder, lateness)
    run_to_end(query)
    delay = (F.unix_micros(NEWEST) - F.unix_micros("timestamp")) / 1_000_000
    return spark.read.schema(schema).parquet(f"{folder}/records").where("late").select(
        "partition", "offset", "timestamp", NEWEST, delay.alias("delay_seconds"), "start_station", "duration")


LATE_LIVE_RECORDS_SQL = f"""
WITH t AS (
  SELECT partition, "offset", timestamp, start_station, duration, max(timestamp) OVER (
    PARTITION BY partition ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_timestamp
  FROM ({DECODE_MESSAGES_PERMISSIVE_SQL}))
SELECT partition, "offset", timestamp, newest_timestamp,
  (epoch_us(newest_timestamp) - epoch_us(timestamp)) / 1000000 AS delay_seconds, start_station, duration
FROM t WHERE timestamp < newest_timestamp - INTERVAL 1 MINUTE
"""
