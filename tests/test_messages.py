"""Message values that hold more than one JSON object are not trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridewise.functions import messages as M
from ridewise.operators.filters import as_timestamp

# Made up for the test: one trip as the sender writes it.
TRIP = ('{"Duration": 600, "Start date": "2016-01-01 08:00:00", "End date": "2016-01-01 08:10:00", '
        '"Start station number": 31000, "Start station": "A", "End station number": 31001, '
        '"End station": "B", "Bike number": "W1", "Member type": "Member", "ts": 1}')


def records(spark, *values):
    return spark.createDataFrame([(0, i, dt.datetime(2017, 2, 1), v.encode()) for i, v in enumerate(values)],
                                 "partition int, offset long, timestamp timestamp, value binary")


@pytest.mark.parametrize("value", [TRIP + " tail", TRIP + TRIP, f"{TRIP},{TRIP}", TRIP + "] x"])
def test_text_after_the_object_is_not_a_trip(spark, value):
    df = records(spark, value, f" {TRIP} ")
    assert [r.offset for r in M.decode_strict(df).collect()] == [1]
    assert {r.offset: r.duration for r in M.decode_permissive(df).collect()} == {0: None, 1: 600}
    assert [(r.offset, r.reason) for r in M.rejected_messages(df).collect()] == [(0, "not_object")]


def test_values_without_a_zone_are_utc(spark):
    df = spark.range(1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(*[F.unix_seconds(as_timestamp(v)) for v in (
            dt.date(2016, 2, 1), dt.datetime(2016, 2, 1), "2016-02-01")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert set(row) == {1454284800}
