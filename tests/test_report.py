"""The trip report over CSV files equals the report over the table, and writes its result tables."""

import os

from ridewise.plans import report
from ridewise.sources.csv_files import write_trip_csv
from ridewise.sources.tables import read_trip_history


def test_report_from_files_matches_table(spark, sf0001, tmp_path):
    csv_dir = str(tmp_path / "trips")
    write_trip_csv(read_trip_history(spark, sf0001), csv_dir)
    out = str(tmp_path / "out")
    from_files = report.report_from_files(spark, csv_dir, station=report.REPORT_STATION, out_dir=out)
    from_table = report.station_trip_report(spark, sf0001, out_dir=str(tmp_path / "out2"))
    assert from_files.collect() == from_table.collect()
    for name in ("weekday_ranking", "top_start_stations", "hourly_profile"):
        assert os.path.isdir(os.path.join(out, name))
    top = spark.read.parquet(os.path.join(out, "top_start_stations"))
    assert top.count() == 10
    hours = spark.read.parquet(os.path.join(out, "hourly_profile")).collect()
    assert len(hours) <= 25


def test_bike_report_counts_exact_label(spark, sf0001):
    row = report.bike_trip_report(spark, sf0001, bike="no-such-bike").collect()[0]
    assert row["bike_rows"] == 0 and row["period_rows"] == 0
    assert row["rows"] == read_trip_history(spark, sf0001).count()


def test_report_of_an_empty_table_counts_zero(spark, sf0001, tmp_path):
    spark.read.parquet(os.path.join(sf0001, "trip_history.parquet")).limit(0).write.parquet(
        str(tmp_path / "trip_history.parquet"))
    row = report.station_trip_report(spark, str(tmp_path), out_dir=str(tmp_path / "out")).first()
    assert [row[c] for c in ("rows", "station_rows", "period_rows", "long_other_rows")] == [0, 0, 0, 0]
    assert row["mean_duration"] is row["stddev_duration"] is row["busiest_weekday"] is None
