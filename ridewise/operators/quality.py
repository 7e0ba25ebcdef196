"""Profiling and data-quality aggregations.

Every profile is one pass over the table: per-column counts are
``count_if`` expressions inside a single ``agg``, so the scan is shared and
the shuffle carries one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.schema import TRIP_COLUMNS


def missing_like(c: Column) -> Column:
    """Null, the empty string, or text containing ``None`` or ``NULL`` (case-sensitive).

    Values are compared as text, so numbers and timestamps count only when null
    and ANSI mode never sees a string compared with a number.
    """
    text = c.cast("string")
    return text.isNull() | (text == F.lit("")) | text.contains("None") | text.contains("NULL")


def null_counts(df: DataFrame) -> DataFrame:
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def missing_like_counts(df: DataFrame) -> DataFrame:
    return df.agg(*[F.count_if(missing_like(F.col(c))).alias(c) for c in df.columns])


def column_kind(dtype: T.DataType) -> str:
    """Text columns are categorical; every other type, timestamps included, is numeric."""
    return "categorical" if isinstance(dtype, T.StringType) else "numeric"


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column with its kind, nulls and missing-like values, from one scan."""
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(missing_like(F.col(c))).alias(f"{c}__missing"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(column_kind(f.dataType)).alias("kind"),
                        F.col(f"`{f.name}__nulls`").alias("nulls"),
                        F.col(f"`{f.name}__missing`").alias("missing_like"))
               for f in df.schema.fields]
    return wide.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows that belong to a group of identical rows, first copies included; 0 if none."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                      .cast("bigint").alias("duplicate_rows"))


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max per non-timestamp column.

    Number columns get all five, with min and max as decimal text; text columns
    get count, min and max by code-point order.  All from one aggregation.
    """
    fields = [f for f in df.schema.fields
              if not isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]
    aggs = []
    for f in fields:
        c = F.col(f.name)
        numeric = isinstance(f.dataType, T.NumericType)
        aggs += [F.count(c).alias(f"{f.name}__count"),
                 (F.avg(c) if numeric else F.lit(None)).cast("double").alias(f"{f.name}__mean"),
                 (F.stddev_samp(c) if numeric else F.lit(None)).cast("double").alias(f"{f.name}__stddev"),
                 F.min(c).cast("string").alias(f"{f.name}__min"),
                 F.max(c).cast("string").alias(f"{f.name}__max")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"),
                        *[F.col(f"`{f.name}__{s}`").alias(s) for s in ("count", "mean", "stddev", "min", "max")])
               for f in fields]
    return wide.select(F.explode(F.array(*entries)).alias("d")).select("d.*")


def station_key_check(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct station names against distinct station numbers, for start and end.

    The exact form counts distinct values; the approximate form uses
    HyperLogLog++ sketches (relative error ``rsd``), which merge partially
    and never hold the distinct values anywhere.
    """
    def distinct(col: str) -> Column:
        if approximate:
            return F.approx_count_distinct(col, rsd)
        return F.count_distinct(col)

    wide = df.agg(distinct("start_station").alias("sn"), distinct("start_station_number").alias("si"),
                  distinct("end_station").alias("en"), distinct("end_station_number").alias("ei"))
    entries = F.array(
        F.struct(F.lit("start").alias("side"), F.col("sn").cast("bigint").alias("names"),
                 F.col("si").cast("bigint").alias("numbers")),
        F.struct(F.lit("end").alias("side"), F.col("en").cast("bigint").alias("names"),
                 F.col("ei").cast("bigint").alias("numbers")))
    return (wide.select(F.explode(entries).alias("s")).select("s.*")
            .withColumn("same", F.col("names") == F.col("numbers")))


def extreme_duration_count(df: DataFrame, limit: int = 50000) -> DataFrame:
    return df.agg(F.count_if(F.col("duration") > F.lit(limit)).alias("above"),
                  F.count(F.lit(1)).alias("total"))


def sigma_bounds(df: DataFrame, k: float = 3.0) -> tuple[float | None, float | None]:
    """Mean minus and plus ``k`` sample deviations of the non-null durations.

    One aggregate row comes back to the driver; the bounds then become literals,
    so the outlier filter is pushed into the scan.
    """
    row = df.agg(F.avg("duration").alias("m"), F.stddev_samp("duration").alias("s")).first()
    if row is None or row["m"] is None or row["s"] is None:
        return None, None
    return row["m"] - k * row["s"], row["m"] + k * row["s"]


def outside(lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return F.lit(False)
    d = F.col("duration")
    return (d < F.lit(lo)) | (d > F.lit(hi))


def sigma_outliers(df: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose duration lies strictly outside mean ± k sample deviations."""
    lo, hi = sigma_bounds(df, k)
    return df.where(outside(lo, hi))


def duration_outlier_summary(df: DataFrame, limit: int = 50000, k: float = 3.0,
                             lo: int = 500, hi: int = 2500) -> DataFrame:
    """The cleaning counts before training, in one more pass after the bounds."""
    s_lo, s_hi = sigma_bounds(df, k)
    d = F.col("duration")
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(d > F.lit(limit)).alias("above_limit"),
                  F.count_if(outside(s_lo, s_hi)).alias("sigma_outliers"),
                  F.count_if(d.between(F.lit(lo), F.lit(hi))).alias("in_band"))


def trip_column_names() -> list[str]:
    return list(TRIP_COLUMNS)
