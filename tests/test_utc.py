"""Times are read and written in UTC, also in a session set to another time zone."""

import datetime as dt
import os

import pytest

from ridewise.functions.dates import parse_day_first
from ridewise.plans import batch, files, messages, windows
from ridewise.sources.csv_files import read_trip_csv, write_trip_csv
from ridewise.sources.tables import read_trip_history
from tests.compare import assert_same, normalised


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("module,name", [
    (messages, "decode_messages_strict"), (messages, "decode_messages_permissive"), (windows, "window_labels"),
    (files, "export_trips_csv"), (batch, "trips_with_weekdays")])
def test_job_is_the_same_in_new_york(new_york, data_root, module, name):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(getattr(module, name)(new_york, data_dir), getattr(module, f"{name.upper()}_SQL"), data_dir)


def test_trip_files_give_back_times_in_new_york(new_york, odd_dir, tmp_path):
    trips = read_trip_history(new_york, odd_dir).select("start_date", "end_date")
    write_trip_csv(read_trip_history(new_york, odd_dir), str(tmp_path / "csv"))
    found = read_trip_csv(new_york, str(tmp_path / "csv")).select("start_date", "end_date")
    assert normalised(found.collect()) == normalised(trips.collect())


@pytest.mark.parametrize("text,expected", [
    ("05/02/2017 17:30:00.250000 PM", dt.datetime(2017, 2, 5, 17, 30, 0, 250000)),
    ("5/2/2017 7:03:00 AM", dt.datetime(2017, 2, 5, 7, 3)),
    ("13/03/2016 02:30:00", dt.datetime(2016, 3, 13, 2, 30)),  # an hour that New York skipped
    ("02/13/2016 02:30:00", None), ("soon", None), ("", None), (None, None)])
def test_day_first_times(new_york, text, expected):
    row = new_york.createDataFrame([(text,)], "t string").select(parse_day_first("t")).first()
    assert row[0] == expected
