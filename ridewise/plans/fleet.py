"""Where bikes and docks are: moves without a ride, and the names docks have carried."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.dates import utc_day
from ridewise.session import ship_package
from ridewise.sources.tables import read_trip_history

_TRIP_ORDER = ["start_date", "end_date", "start_station_number", "end_station_number"]


def upper_label(column: str) -> Column:
    """A bike label with the letters a to z in upper case."""
    return F.translate(column, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def relocations(trips: DataFrame) -> DataFrame:
    """Moves between two docks without a ride: a bike's next trip starts at another dock
    than its last one ended.

    Trips are put in order per bike and day, and days are joined by their first trips, so
    the trips of one bike are never in one task together.
    """
    rows = trips.dropna(subset=["bike_number", "start_date"]).withColumn(
        "bike_number", upper_label("bike_number")).distinct().withColumn("day", utc_day("start_date"))
    in_order = Window.partitionBy("bike_number", "day").orderBy(*[F.col(c).asc_nulls_last() for c in _TRIP_ORDER])
    ordered = rows.select(
        "bike_number", "day", F.col("end_station_number").alias("from_station_number"),
        F.row_number().over(in_order).alias("place"), F.lead(F.lit(True)).over(in_order).alias("followed"),
        F.lead("start_station_number").over(in_order).alias("to_station_number"),
        F.col("start_station_number").alias("start"))
    # After a day's last trip comes the first one of the bike's next day.  Both parts read the
    # same columns under the same conditions, so Spark shuffles the trips once for both.
    ends = ordered.where("place = 1 OR followed IS NULL").withColumn("to_station_number", F.lead("start").over(
        Window.partitionBy("bike_number").orderBy("day", "place")))
    moves = ordered.where("followed").union(ends.where("followed IS NULL").select(ordered.columns)).where(
        "from_station_number <> to_station_number")
    # Once per bike first, so counting distinct bikes needs no second copy of the moves.
    return (moves.groupBy("from_station_number", "to_station_number", "bike_number")
            .agg(F.count(F.lit(1)).alias("moves")).groupBy("from_station_number", "to_station_number")
            .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("bikes")))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return relocations(read_trip_history(spark, data_dir))


BIKE_RELOCATIONS_SQL = """
WITH t AS (
  SELECT DISTINCT * REPLACE (translate(bike_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    AS bike_number)
  FROM trip_history WHERE bike_number IS NOT NULL AND start_date IS NOT NULL),
m AS (
  SELECT bike_number, end_station_number AS f, lead(start_station_number) OVER (
    PARTITION BY bike_number ORDER BY start_date, end_date NULLS LAST, start_station_number NULLS LAST,
      end_station_number NULLS LAST) AS t
  FROM t)
SELECT f AS from_station_number, t AS to_station_number, count(*) AS moves, count(DISTINCT bike_number) AS bikes
FROM m WHERE f <> t GROUP BY f, t
"""


@F.pandas_udf(T.StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip(" ").lower())


def directory(trips: DataFrame) -> DataFrame:
    """Every name that each station number has carried, when, and which is current.

    Spellings that differ in case, outer spaces or Unicode composition are one name.  Uses
    are counted per spelling first, and only distinct spellings are normalised.
    """
    sides = F.array(*[F.struct(F.col(f"{side}_station_number").alias("station_number"),
                               F.col(f"{side}_station").alias("spelling"), F.col(f"{side}_date").alias("time"))
                      for side in ("start", "end")])
    spellings = (trips.select(F.explode(sides).alias("use")).select("use.*")
                 .dropna(subset=["station_number", "spelling"]).groupBy("station_number", "spelling")
                 .agg(F.count(F.lit(1)).alias("uses"), F.min("time").alias("first_seen"),
                      F.max("time").alias("last_seen")))
    names = spellings.select("spelling").distinct().withColumn("name", _plain_name("spelling"))
    most_used = F.struct(F.col("uses"), F.col("spelling"))
    per_name = (spellings.join(names, "spelling").groupBy("station_number", "name").agg(
        F.array_sort(F.collect_list(most_used), lambda a, b: F.when(a["uses"] != b["uses"], F.signum(
            b["uses"] - a["uses"]).cast("int")).when(a["spelling"] < b["spelling"], -1).otherwise(1))[0]["spelling"]
        .alias("station_name"), F.sum("uses").alias("uses"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen")))
    newest_first = Window.partitionBy("station_number").orderBy(
        F.col("last_seen").desc_nulls_last(), F.col("uses").desc(), "station_name")
    return per_name.select(
        "station_number", "station_name", "uses", "first_seen", "last_seen",
        (F.row_number().over(newest_first) == 1).alias("is_current"),
        F.count(F.lit(1)).over(Window.partitionBy("name")).alias("numbers_with_name"))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return directory(read_trip_history(spark, data_dir))


STATION_DIRECTORY_SQL = """
WITH u AS (
  SELECT start_station_number AS n, start_station AS s, start_date AT TIME ZONE 'UTC' AS t FROM trip_history
  UNION ALL
  SELECT end_station_number, end_station, end_date AT TIME ZONE 'UTC' FROM trip_history),
p AS (
  SELECT n, s, lower(trim(nfc_normalize(s), ' ')) AS name, count(*) AS uses, min(t) AS lo, max(t) AS hi
  FROM u WHERE n IS NOT NULL AND s IS NOT NULL GROUP BY n, s),
g AS (
  SELECT n, name, first(s ORDER BY uses DESC, s) AS station_name, CAST(sum(uses) AS BIGINT) AS uses,
    min(lo) AS first_seen, max(hi) AS last_seen
  FROM p GROUP BY n, name)
SELECT n AS station_number, station_name, uses, first_seen, last_seen,
  row_number() OVER (PARTITION BY n ORDER BY last_seen DESC NULLS LAST, uses DESC, station_name) = 1 AS is_current,
  count(*) OVER (PARTITION BY name) AS numbers_with_name
FROM g
"""
