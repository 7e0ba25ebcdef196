"""Live trip scoring: the saved duration model applied to the live topic.

The category indexes and the forest saved by ``train_duration_model`` are
loaded once when a query starts; both are Spark ML transformers, so scoring
is a projection inside each micro-batch with no shuffle.  Points are appended
to a Parquet time-series store through the file sink, whose metadata log and
the query checkpoint keep every point written exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.dates import utc_text
from ridewise.functions.messages import decode_permissive
from ridewise.operators import features as FE
from ridewise.plans.model import saved_duration_model
from ridewise.streaming.results import NAMESPACE, LiveTable
from ridewise.streaming.runner import emit_updates, job_dir, run_to_end, start
from ridewise.streaming.topic import topic_records

# Names the time-series store gives the two point series.
PREDICTION_MEASUREMENT = "durationPrediction"
TRIP_MEASUREMENT = "tabela"


def kept_records(decoded: DataFrame) -> DataFrame:
    """Decoded records the model scores: duration in the training band and a start date."""
    return FE.training_rows(decoded)


def score_records(stages, forest, decoded: DataFrame) -> DataFrame:
    """Add the category indexes and the forest's ``prediction`` to kept records."""
    rows = kept_records(decoded).select(
        "partition", "offset", "timestamp", "start_date", *FE.time_part_columns(), *FE.CATEGORIES,
        F.col(FE.LABEL).cast("int").alias(FE.LABEL))
    return forest.transform(stages.transform(rows))


def prediction_points(scored: DataFrame) -> DataFrame:
    """Points of the prediction series: indexes as decimal text, record time."""
    return scored.select(
        "partition", "offset", F.lit(PREDICTION_MEASUREMENT).alias("measurement"),
        F.lit(PREDICTION_MEASUREMENT).alias("measure"), F.col("timestamp").alias("time"),
        F.translate(utc_text("start_date"), " ", "T").alias("start_datetime"),
        *[F.col(f"{c}_index").cast("string").alias(c) for c in FE.CATEGORIES],
        F.col(FE.LABEL).alias("duration"), F.col("prediction").cast("int").alias("prediction"))


def trip_points_of(scored: DataFrame) -> DataFrame:
    """Points of the trip series: stamped with the trip's start, raw fields."""
    return scored.select(
        "partition", "offset", F.lit(TRIP_MEASUREMENT).alias("measurement"), F.col("start_date").alias("time"),
        F.unix_seconds("start_date").alias("start_epoch"), "start_station", "end_station", "bike_number",
        "member_type", F.col(FE.LABEL).alias("duration"), F.col("prediction").cast("int").alias("prediction"))


def points_query(spark: SparkSession, data_dir: str, records: DataFrame, folder: str, shape,
                 trigger: dict | None = None, model_folder: str | None = None):
    """Start scoring ``records`` with the saved models into ``folder/points``."""
    stages, forest = saved_duration_model(spark, data_dir, model_folder)
    points = shape(score_records(stages, forest, decode_permissive(records)))
    writer = points.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/points")
    return start(writer, f"{folder}/checkpoint", trigger), points.schema


def _run_points(spark: SparkSession, data_dir: str, name: str, shape, output: str | None,
                files_per_trigger: int | None) -> DataFrame:
    folder = output or job_dir(spark, data_dir, name)
    query, schema = points_query(spark, data_dir, topic_records(spark, data_dir, files_per_trigger=files_per_trigger),
                                 folder, shape)
    run_to_end(query)
    return spark.read.schema(schema).parquet(f"{folder}/points")


def score_trip_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Score every kept live record and append one prediction point per record."""
    return _run_points(spark, data_dir, "prediction-points", prediction_points, output, files_per_trigger)


def trip_points(spark: SparkSession, data_dir: str, output: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Score every kept live record and append one trip point per record,
    stamped with the trip's own start."""
    return _run_points(spark, data_dir, "trip-points", trip_points_of, output, files_per_trigger)


def prediction_series(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Actual and predicted duration of every prediction point, by record time,
    ungrouped, as a dashboard plots them."""
    points = score_trip_stream(spark, data_dir, output)
    return points.select("partition", "offset", "time", "duration", "prediction").orderBy("time", "partition",
                                                                                          "offset")


def prediction_errors_query(spark: SparkSession, data_dir: str, records: DataFrame, folder: str,
                            trigger: dict | None = None, model_folder: str | None = None,
                            name: str = f"{NAMESPACE}.prediction_errors"):
    """Start the errors of the deployed model per hour of record time.

    The state holds sums of whole numbers, which add up to the same table however the
    topic is cut into batches.  For a live topic take ``kafka_stream`` from the latest
    offsets, a group prefix and a ``trigger``.
    """
    stages, forest = saved_duration_model(spark, data_dir, model_folder)
    points = prediction_points(score_records(stages, forest, decode_permissive(records)))
    error = (F.col("prediction") - F.col("duration")).cast("long")
    sums = points.groupBy(F.window("time", "1 hour")).agg(
        F.count(F.lit(1)), F.sum("duration"), F.sum("prediction"), F.sum(F.abs(error)), F.sum(error * error))
    query = start(emit_updates(sums).format("noop"), f"{folder}/checkpoint", trigger)
    return query, LiveTable(name, f"{folder}/checkpoint", """
SELECT hour.start AS window_start, hour.end AS window_end, v.trips, v.actual / v.trips AS mean_duration,
  v.predicted / v.trips AS mean_prediction, (v.predicted - v.actual) / v.trips AS bias,
  v.absolute / v.trips AS mae, sqrt(v.squared / v.trips) AS rmse
FROM (SELECT key.window AS hour, CAST(value AS STRUCT<trips: BIGINT, actual: BIGINT, predicted: BIGINT, absolute: BIGINT,
                                            squared: BIGINT>) AS v FROM {state})
""")


def live_prediction_errors(spark: SparkSession, data_dir: str, output: str | None = None,
                           files_per_trigger: int | None = None, model_folder: str | None = None) -> DataFrame:
    """Per hour of the live topic, how far predicted durations lie from the actual ones."""
    folder = output or job_dir(spark, data_dir, "prediction-errors")
    records = topic_records(spark, data_dir, files_per_trigger=files_per_trigger)
    query, table = prediction_errors_query(spark, data_dir, records, folder, model_folder=model_folder)
    run_to_end(query)
    return table.latest(spark)
