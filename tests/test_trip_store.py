"""The trip store takes each row once, and the point import loses no row."""

import datetime as dt

from ridewise.schema import TRIP_SCHEMA
from ridewise.sources.points import import_points
from ridewise.sources.trip_store import add_delivery, new_rows, stored_trips


def _trip(day: int, bike: str | None = "W1", month: int = 1) -> tuple:
    start = dt.datetime(2016, month, day, 8)
    return 600, start, start + dt.timedelta(seconds=600), 31000, "Made Up", 31001, "Other", bike, "Member"


DELIVERIES = [[_trip(1), _trip(1), _trip(2, None), _trip(31)],
              [_trip(31), _trip(1, month=2), (60, *[None] * 8), (60, *[None] * 8)]]
EXPECTED = {(_trip(1), True), (_trip(2, None), False), (_trip(31), True), (_trip(1, month=2), True),
            ((60, *[None] * 8), False)}


def _contents(spark, store):
    rows = [tuple(r) for r in stored_trips(spark, store).collect()]
    assert len(rows) == len(set(rows))
    return {(r[:-1], r[-1]) for r in rows}


def test_deliveries_add_up_in_any_order(spark, tmp_path):
    for order in ([0, 1, 1], [1, 0, 1, 0]):
        store = str(tmp_path / "-".join(map(str, order)))
        for i in order:
            add_delivery(spark.createDataFrame(DELIVERIES[i], TRIP_SCHEMA), store)
        assert _contents(spark, store) == EXPECTED


def test_stopped_delivery_is_completed(spark, tmp_path):
    store = str(tmp_path / "store")
    add_delivery(spark.createDataFrame([t for t in DELIVERIES[0] if None not in t], TRIP_SCHEMA), store)
    for rows in DELIVERIES:
        add_delivery(spark.createDataFrame(rows, TRIP_SCHEMA), store)
    assert _contents(spark, store) == EXPECTED


def test_a_delivery_is_shuffled_once(spark):
    delivered, stored = (spark.createDataFrame(rows, TRIP_SCHEMA) for rows in DELIVERIES)
    added = new_rows(delivered, stored)
    assert added._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in added.collect()} == {t for t in DELIVERIES[0] if t not in DELIVERIES[1]}


def test_empty_store(spark, tmp_path):
    assert stored_trips(spark, str(tmp_path / "none")).count() == 0


def test_import_sets_unreadable_rows_aside(spark, tmp_path):
    good = dict(partition=0, offset=1, stamp="05/02/2017 17:30:00.250000 PM", start_date="1486315800",
                duration="600", start_station_number="31000", start_station="Made Up", end_station_number="31001",
                end_station=None, bike_number="W1", member_type="")
    rows = [good, {**good, "offset": 2, "stamp": "17:30"}, {**good, "offset": 3, "duration": "1.5"},
            {**good, "offset": 4, "start_date": None}, {**good, "offset": 5, "end_station_number": "99999999999"}]
    text = spark.createDataFrame(rows, "partition int, offset long, " + ", ".join(
        f"{name} string" for name in good if name not in ("partition", "offset")))
    points, aside = import_points(text, str(tmp_path / "points"))
    assert [tuple(r) for r in points.collect()] == [
        (0, 1, "tabela", dt.datetime(2017, 2, 5, 17, 30, 0, 250000), 1486315800, 31000, "Made Up", 31001, None, "W1",
         "", 600)]
    assert sorted(r["offset"] for r in aside.collect()) == [2, 3, 4, 5]
    assert aside.columns == text.columns
