"""Trip points exported as text, with day-first times, read into the typed time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions.dates import parse_day_first

MEASUREMENT = "tabela"
_WHOLE = {"start_epoch": ("start_date", "bigint"), "start_station_number": ("start_station_number", "int"),
          "end_station_number": ("end_station_number", "int"), "duration": ("duration", "int")}


def _whole(text: str, kind: str) -> Column:
    return F.when(F.col(text).rlike(r"^[+-]?[0-9]+$"), F.col(text).try_cast(kind))


def typed_points(rows: DataFrame) -> DataFrame:
    """``rows`` with their typed ``point``, null where the stamp or a number can't be read."""
    numbers = {name: _whole(text, kind) for name, (text, kind) in _WHOLE.items()}
    time = parse_day_first("stamp")
    readable = time.isNotNull()
    for number in numbers.values():
        readable &= number.isNotNull()
    point = F.struct(
        "partition", "offset", F.lit(MEASUREMENT).alias("measurement"), time.alias("time"),
        numbers["start_epoch"].alias("start_epoch"), numbers["start_station_number"].alias("start_station_number"),
        "start_station", numbers["end_station_number"].alias("end_station_number"), "end_station", "bike_number",
        "member_type", numbers["duration"].alias("duration"))
    return rows.withColumn("point", F.when(readable, point))


def import_points(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write text rows below ``folder`` in one pass, and return the typed points and the
    text rows that are set aside.  An earlier import there is replaced."""
    sorted_out = typed_points(rows).withColumn("readable", F.col("point").isNotNull())
    sorted_out.write.mode("overwrite").partitionBy("readable").parquet(folder)
    stored = rows.sparkSession.read.schema(sorted_out.schema).parquet(folder)
    return stored.where("readable").select("point.*"), stored.where("NOT readable").select(*rows.columns)
