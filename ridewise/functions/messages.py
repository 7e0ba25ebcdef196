"""JSON encoding and decoding of trip messages.

A trip message is one UTF-8 JSON object with the nine original trip headers
as keys plus ``ts``, the send time in epoch seconds.  Duration and the two
station numbers are JSON numbers, dates are ``yyyy-MM-dd HH:mm:ss`` text.

Two decoders exist because the two kinds of consumer disagree on bad input:

* permissive: every record yields a row; whatever cannot be read is null, and
  a number sent as text (even ``"7"``) or with a fraction is null;
* strict: only objects holding all nine keys survive; a number sent as text
  that reads as a whole number converts, anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.dates import parse_utc, utc_text
from ridewise.schema import DATE_COLUMNS, NUMBER_COLUMNS, TRIP_FIELDS, TRIP_HEADERS

# Record columns kept beside the decoded trip fields.
RECORD_COLUMNS = ["partition", "offset", "timestamp"]

_PERMISSIVE_SCHEMA = T.StructType([
    T.StructField(h, T.IntegerType() if n in NUMBER_COLUMNS else T.StringType(), True)
    for n, _, h in TRIP_FIELDS])
_TEXT_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in TRIP_HEADERS])

_WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def value_text(value: Column | str = "value") -> Column:
    """The record value as text (bytes decoded as UTF-8)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def permissive_fields_of(parsed: Column) -> list[Column]:
    """The nine typed trip columns of a message parsed with the permissive schema."""
    out = []
    for name, _, header in TRIP_FIELDS:
        field = parsed.getField(header)
        if name in DATE_COLUMNS:
            field = parse_utc(field)
        out.append(field.alias(name))
    return out


def strict_fields_of(parsed: Column) -> list[Column]:
    """The nine typed trip columns of a message parsed with the all-text schema."""
    out = []
    for name, _, header in TRIP_FIELDS:
        field = parsed.getField(header)
        if name in DATE_COLUMNS:
            field = parse_utc(field)
        elif name in NUMBER_COLUMNS:
            field = F.when(field.rlike(_WHOLE_NUMBER), F.trim(field).try_cast("int"))
        out.append(field.alias(name))
    return out


def _object_of(text: Column, schema: T.StructType) -> Column:
    """A message parsed with ``schema``; null unless the whole text is one JSON object.

    A parser stops after the first complete value, so the text is read as the first of
    two elements, which text after the object would break or add to.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(schema))
    whole = F.filter(F.array(both), lambda b: (F.size(b) == 2) & F.get(b, F.lit(1)).isNull())
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _parsed(messages: DataFrame, schema: T.StructType, *kept: str) -> DataFrame:
    """``messages`` with the object ``_m``.  The generator keeps Spark from parsing a message
    again for every filter and field that uses it."""
    return messages.select(*kept, F.explode(F.array(
        _object_of(value_text("value"), schema))).alias("_m"))


def message_keys(text: Column) -> Column:
    """Keys of a JSON object value; null when the value is not a JSON object."""
    return F.json_object_keys(text)


def has_all_trip_keys(keys: Column) -> Column:
    """True when an object's key list holds all nine trip headers.

    ``keys`` appears once in the expression, so a filter pushed below the
    projection that computes it still reads each message's keys once.
    """
    missing = F.array_except(F.array(*[F.lit(h) for h in TRIP_HEADERS]), keys)
    return F.coalesce(F.size(missing) == 0, F.lit(False))


def decode_permissive(messages: DataFrame) -> DataFrame:
    """One row per record, bad ones included, with its partition, offset and timestamp."""
    parsed = _parsed(messages, _PERMISSIVE_SCHEMA, *RECORD_COLUMNS)
    return parsed.select(*RECORD_COLUMNS, *permissive_fields_of(F.col("_m")))


def decode_strict(messages: DataFrame) -> DataFrame:
    """One row per record whose value is a JSON object holding all nine trip keys."""
    kept = messages.where(has_all_trip_keys(message_keys(value_text("value"))))
    parsed = _parsed(kept, _TEXT_SCHEMA, *RECORD_COLUMNS).where(F.col("_m").isNotNull())
    return parsed.select(*RECORD_COLUMNS, *strict_fields_of(F.col("_m")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The records strict decoding drops, with value bytes unchanged and the reason:
    ``not_object`` or ``missing_key``."""
    keys = message_keys(value_text("value"))
    whole = _parsed(messages, _TEXT_SCHEMA, *RECORD_COLUMNS, "value").withColumn("keys", keys)
    reason = (F.when(F.col("keys").isNull() | F.col("_m").isNull(), F.lit("not_object"))
              .when(~has_all_trip_keys(F.col("keys")), F.lit("missing_key")))
    return whole.select(*RECORD_COLUMNS, "value", reason.alias("reason")).where("reason IS NOT NULL")


def encode_trip_json(sent_at: Column) -> Column:
    """One JSON object per trip under the original headers, plus ``ts`` in epoch seconds.

    Null fields are written as JSON null instead of being left out, so strict
    decoding of the value gives back the input row.
    """
    # Names are given as literals: struct fields named by alias lose their
    # names when a generator (such as the topic explode) shares the projection.
    fields = []
    for name, dtype, header in TRIP_FIELDS:
        c = F.col(name)
        if isinstance(dtype, T.TimestampType):
            c = utc_text(c)
        fields += [F.lit(header), c]
    fields += [F.lit("ts"), F.unix_seconds(sent_at)]
    return F.to_json(F.named_struct(*fields), {"ignoreNullFields": "false"})
