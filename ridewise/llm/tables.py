"""Reading input tables and keeping intermediate results.

Intermediate results are written as Parquet below ``spark.checkpoint.dir``
(see ``ridewise.session``), so they outlive a lost executor and cut the plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.session import run_dir, ship_package


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table, for a job whose functions may run in Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read from the shared folder."""
    spark = df.sparkSession
    path = run_dir(spark, name) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    An expression used inside a lambda would otherwise be evaluated again for
    every element that the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
