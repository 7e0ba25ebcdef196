"""Date and time expressions.  All read and write UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewise.schema import DATE_FORMAT

# Pattern of an English full weekday name (Monday ... Sunday).
WEEKDAY_PATTERN = "EEEE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_time(ts: Column | str) -> list[Column]:
    """UTC hour, minute and second of a timestamp, whatever the session's time zone."""
    seconds = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    return [F.floor(seconds / 3600).cast("int"), F.floor(seconds % 3600 / 60).cast("int"),
            (seconds % 60).cast("int")]


def weekday_name(ts: Column | str) -> Column:
    """English full name of a timestamp's UTC weekday; null stays null."""
    return F.date_format(utc_day(ts), WEEKDAY_PATTERN)


def utc_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, fractions left out."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(_col(ts)), epoch).cast("string")


def parse_utc(text: Column | str, pattern: str = DATE_FORMAT) -> Column:
    """The moment that a text of ``pattern`` names in UTC; null if it doesn't fit."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(f"{pattern}X"))


def window_label(ts: Column | str) -> Column:
    """A window bound as ``yyyy-MM-ddTHH:mm``, with ``:ss`` only when the seconds are not zero."""
    return F.regexp_replace(F.translate(utc_text(ts), " ", "T"), ":00$", "")


def parse_day_first(text: Column | str) -> Column:
    """Parse ``d/M/yyyy H:m:s[.ffffff]`` text that may also carry a redundant AM/PM marker."""
    cleaned = F.trim(F.regexp_replace(_col(text), r"(?i)\s*[AP]M\s*$", ""))
    return F.coalesce(parse_utc(cleaned, "d/M/yyyy H:m:s.SSSSSS"), parse_utc(cleaned, "d/M/yyyy H:m:s"))
