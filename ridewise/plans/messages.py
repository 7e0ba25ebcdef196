"""Decoding jobs over the live trip topic.

``trip_messages`` holds the records of both trip topics; the consumers read
``trips-live`` only.  Decoding is a per-record projection (``from_json`` and
casts inside whole-stage code generation), so it needs no shuffle and scales
with the number of topic partitions read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.functions import messages as M
from ridewise.schema import DATE_COLUMNS, NUMBER_COLUMNS, TRIP_COLUMNS, TRIP_HEADERS
from ridewise.sources.tables import read_live_messages

_KEYS, _COLUMNS = TRIP_HEADERS, TRIP_COLUMNS
_NUMBERS, _DATES = set(NUMBER_COLUMNS), set(DATE_COLUMNS)

_STAGED = """WITH m AS (
  SELECT partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, value,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
      THEN decode(value) END AS j
  FROM trip_messages WHERE topic = 'trips-live'
)"""


def _path(key: str) -> str:
    return "'$.\"" + key + "\"'"


def _permissive_field(key: str, col: str) -> str:
    p = _path(key)
    if col in _NUMBERS:
        return (f"CASE WHEN json_type(j, {p}) IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract_string(j, {p}) AS INTEGER) END AS {col}")
    if col in _DATES:
        return (f"CASE WHEN json_type(j, {p}) = 'VARCHAR' "
                f"THEN try_strptime(json_extract_string(j, {p}), '%Y-%m-%d %H:%M:%S') END AS {col}")
    return f"CASE WHEN json_type(j, {p}) <> 'NULL' THEN json_extract_string(j, {p}) END AS {col}"


def _strict_field(key: str, col: str) -> str:
    p = _path(key)
    text = f"CASE WHEN json_type(j, {p}) <> 'NULL' THEN json_extract_string(j, {p}) END"
    if col in _NUMBERS:
        return (f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') "
                f"THEN TRY_CAST(trim({text}) AS INTEGER) END AS {col}")
    if col in _DATES:
        return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S') AS {col}"
    return f"{text} AS {col}"


_HAS_ALL = "list_has_all(json_keys(j), [" + ", ".join(f"'{k}'" for k in _KEYS) + "])"


def decode_messages_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_permissive(read_live_messages(spark, data_dir))


DECODE_MESSAGES_PERMISSIVE_SQL = _STAGED + "\nSELECT partition, \"offset\", timestamp,\n  " + ",\n  ".join(
    _permissive_field(k, c) for k, c in zip(_KEYS, _COLUMNS)) + "\nFROM m"


def decode_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_strict(read_live_messages(spark, data_dir))


DECODE_MESSAGES_STRICT_SQL = _STAGED + "\nSELECT partition, \"offset\", timestamp,\n  " + ",\n  ".join(
    _strict_field(k, c) for k, c in zip(_KEYS, _COLUMNS)) + f"\nFROM m WHERE j IS NOT NULL AND {_HAS_ALL}"


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rejected_messages(read_live_messages(spark, data_dir))


REJECTED_MESSAGES_SQL = _STAGED + f"""
SELECT partition, "offset", timestamp, value,
  CASE WHEN j IS NULL THEN 'not_object' ELSE 'missing_key' END AS reason
FROM m WHERE j IS NULL OR NOT {_HAS_ALL}
"""
