"""Headed trip CSV files, as the quarterly trip history is published.

Files carry the original headers (``Duration``, ``Start date`` ...).  Reading
maps each header to its table column and type; a whole folder is one table.
Writing produces the same layout and replaces any earlier dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.dates import parse_utc, utc_text
from ridewise.schema import DATE_FORMAT, HEADER_TO_COLUMN, TRIP_FIELDS, TRIP_HEADERS

MAX_FILE_ROWS = 1_000_000

# Headers are read as text first, then cast, so a bad field is null instead of failing the read.
_TEXT_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in TRIP_HEADERS])


def _typed_from_text(df: DataFrame) -> DataFrame:
    out = []
    for name, dtype, header in TRIP_FIELDS:
        raw = F.col(f"`{header}`")
        if isinstance(dtype, T.TimestampType):
            value = parse_utc(raw)
        elif isinstance(dtype, T.IntegerType):
            value = raw.try_cast(T.IntegerType())
        else:
            value = F.nullif(raw, F.lit(""))
        out.append(value.alias(name))
    return df.select(*out)


def read_trip_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a headed trip CSV file or folder into the typed trip table.

    With ``infer=True`` Spark infers the column types first (an extra pass over
    the files); the headers are still mapped to table column names.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("multiLine", True))
    if infer:
        raw = reader.option("inferSchema", True).option("timestampFormat", DATE_FORMAT).option(
            "timeZone", "UTC").csv(path)
        renamed = raw.select(*[F.col(f"`{c}`").alias(HEADER_TO_COLUMN.get(c, c)) for c in raw.columns])
        return renamed.select(*[F.col(n).cast(t).alias(n) for n, t, _ in TRIP_FIELDS])
    raw = (reader.schema(_TEXT_SCHEMA).option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return _typed_from_text(raw)


def trips_as_csv_text(df: DataFrame) -> DataFrame:
    """The trip columns as text under the original headers."""
    cols = []
    for name, dtype, header in TRIP_FIELDS:
        if isinstance(dtype, T.TimestampType):
            value = utc_text(name)
        else:
            value = F.col(name).cast(T.StringType())
        cols.append(value.alias(header))
    return df.select(*cols)


def write_trip_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write trips as a headed CSV dataset, replacing any earlier one.  Readers unpack compressed files.

    Names may hold line breaks, so a reader can't split a file; files stay small instead.
    """
    (trips_as_csv_text(df).write.mode("overwrite")
     .option("header", True).option("escapeQuotes", True).option("compression", compression)
     .option("maxRecordsPerFile", MAX_FILE_ROWS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# The parser hands an unquoted empty field to Spark as this marker, which then
# reads it as null, while a quoted empty field stays an empty string.
_UNQUOTED_EMPTY = "\u0000"


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported trip CSV dataset back with every column as text.

    Empty fields are nulls and quoted empty fields are empty strings, which is
    how the writer tells the two apart.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).schema(_TEXT_SCHEMA).option("enforceSchema", False)
           .option("nullValue", _UNQUOTED_EMPTY)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*[F.col(f"`{h}`").alias(n) for n, _, h in TRIP_FIELDS])
