"""A lasting trip table that grows with each delivery of trip files.

Complete trips and incomplete rows are kept apart, each once.  A delivery only adds rows
that aren't there yet, so delivering a file again, in another order or after a stop in the
middle changes nothing.  Rows are filed by the month they start in, and a delivery is
compared with its own months alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.dates import utc_day
from ridewise.schema import TRIP_COLUMNS, TRIP_SCHEMA

#: Month of rows without a start.
UNDATED = "none"
_STORED = T.StructType([*TRIP_SCHEMA.fields, T.StructField("month", T.StringType())])


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_STORED).parquet(path)
    except AnalysisException:  # nothing delivered yet
        return spark.createDataFrame([], _STORED)


def _month() -> Column:
    return F.coalesce(F.substring(utc_day("start_date").cast("string"), 1, 7), F.lit(UNDATED))


def new_rows(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Each of ``trips`` that isn't ``stored``, once.

    Grouping both together drops repeats and finds stored rows in a single shuffle.
    """
    both = trips.select(*TRIP_COLUMNS, F.lit(False).alias("known")).union(
        stored.select(*TRIP_COLUMNS, F.lit(True).alias("known")))
    return both.groupBy(*TRIP_COLUMNS).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")


def add_delivery(trips: DataFrame, store: str) -> None:
    """Add what is new in ``trips`` to ``store/trips`` and ``store/incomplete``."""
    spark = trips.sparkSession
    months = [r[0] for r in trips.select(_month()).distinct().collect()]  # as many as months are covered
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in TRIP_COLUMNS])
    for path, wanted in ((f"{store}/trips", complete), (f"{store}/incomplete", ~complete)):
        added = new_rows(trips.where(wanted), _stored(spark, path).where(F.col("month").isin(months)))
        added.withColumn("month", _month()).write.mode("append").partitionBy("month").parquet(path)


def stored_trips(spark: SparkSession, store: str) -> DataFrame:
    """Every delivered row once; ``accepted`` ones are complete."""
    return _stored(spark, f"{store}/trips").select(*TRIP_COLUMNS, F.lit(True).alias("accepted")).unionByName(
        _stored(spark, f"{store}/incomplete").select(*TRIP_COLUMNS, F.lit(False).alias("accepted")))
