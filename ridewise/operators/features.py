"""Training rows and features of the trip-duration model.

A training row is a trip with a duration in the 500 to 2500 s band and a
start time.  Its ten features are the six parts of the start time and the
frequency indexes of four category columns.  The indexes are counted with one
distributed aggregate (most frequent value first, ties in ascending code-point
order), kept as a table and applied with left joins, in which null and unseen
values take the next free index.  They apply unchanged to tables and to streams.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.dates import utc_day, utc_time
from ridewise.operators.filters import duration_band_condition

# Training band of trip durations in seconds, both ends included.
BAND_LOW, BAND_HIGH = 500, 2500

TIME_PARTS = ["start_year", "start_month", "start_day", "start_hour", "start_minute", "start_second"]
CATEGORIES = ["start_station", "end_station", "member_type", "bike_number"]
INDEXED = [f"{c}_index" for c in CATEGORIES]
FEATURE_COLUMNS = TIME_PARTS + INDEXED
LABEL = "duration"


def time_part_columns(ts: str = "start_date") -> list[Column]:
    """Year, month, day of month, hour, minute and second of a UTC timestamp."""
    day = utc_day(ts)
    parts = [F.year(day), F.month(day), F.dayofmonth(day), *utc_time(ts)]
    return [p.cast("int").alias(n) for p, n in zip(parts, TIME_PARTS)]


def training_rows(trips: DataFrame) -> DataFrame:
    """Trips in the duration band with a start time; repeats kept."""
    return trips.where(duration_band_condition(BAND_LOW, BAND_HIGH) & F.col("start_date").isNotNull())


def model_features(trips: DataFrame) -> DataFrame:
    """Training rows as six start-time parts, the raw categories and the label."""
    return training_rows(trips).select(*time_part_columns(), *CATEGORIES, F.col(LABEL).cast("int"))


def category_indexes(rows: DataFrame) -> DataFrame:
    """Per category column and value, its frequency index and count.

    Counting is one aggregate over the four columns stacked; the ranking
    window is partitioned by column, and a column holds one row per distinct
    value (a few thousand bikes or docks), so no task sees the trips.
    """
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORIES])).alias("e"))
    counts = (stacked.where(F.col("e.value").isNotNull())
              .groupBy(F.col("e.feature").alias("feature"), F.col("e.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("trips")))
    order = Window.partitionBy("feature").orderBy(F.col("trips").desc(), F.col("value").asc())
    return counts.select("feature", "value", (F.row_number().over(order) - 1).cast("int").alias("index"),
                         "trips")


def feature_vectors(stages: CategoryIndexes, rows: DataFrame) -> DataFrame:
    """The ten features as a vector column ``features`` beside the label."""
    return stages.transform(rows).select("features", LABEL)


def as_arrays(df: DataFrame, vector: str = "features", name: str | None = None) -> DataFrame:
    """Replace a vector column by an ``array<double>`` column."""
    cols = [vector_to_array(F.col(c)).alias(name or c) if c == vector else F.col(c) for c in df.columns]
    return df.select(*cols)


class CategoryIndexes:
    """Fitted category indexes: a table of (feature, value, index).

    The values never reach the driver, which reads only their number per column.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        counts = table.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()
        self.free = {row["feature"]: row["n"] for row in counts}

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add an index per category column, and all ten features as a vector.

        The indexes carry no category metadata, so trees split them as numbers and
        need no bin per value.
        """
        for c in CATEGORIES:
            listed = self.table.where(F.col("feature") == c).select(
                F.col("value").alias("_value"), F.col("index").cast("double").alias("_index"))
            rows = (rows.join(listed, rows[c] == listed["_value"], "left")
                    .withColumn(f"{c}_index", F.coalesce("_index", F.lit(float(self.free.get(c, 0)))))
                    .drop("_value", "_index"))
        assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
        return assembler.transform(rows)

    @staticmethod
    def load(spark: SparkSession, path: str) -> CategoryIndexes:
        return CategoryIndexes(spark.read.parquet(path))


def fit_feature_stages(rows: DataFrame, path: str) -> CategoryIndexes:
    """Fit the category indexes on ``rows`` (output of ``model_features``) into a new
    table at ``path``."""
    category_indexes(rows).select("feature", "value", "index").write.parquet(path)
    return CategoryIndexes.load(rows.sparkSession, path)
