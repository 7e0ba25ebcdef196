"""Route percentiles against a brute-force rank check, and the forest's
feature importances."""

import bisect
import math
import os

import duckdb
import pytest

from ridewise.operators.features import FEATURE_COLUMNS
from ridewise.plans import batch, demand, model


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_percentiles_are_true_quantiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r["start_station"], r["end_station"]): r for r in
           batch.route_duration_percentiles(spark, data_dir).collect()}
    con = duckdb.connect()
    durations = {}
    for s, e, d in con.execute(
            f"SELECT start_station, end_station, duration FROM read_parquet('{data_dir}/trip_history.parquet') "
            "WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND duration IS NOT NULL").fetchall():
        durations.setdefault((s, e), []).append(d)
    assert set(got) == set(durations)
    for key, values in durations.items():
        row = got[key]
        assert row["trips"] == len(values)
        for p, q in ((0.5, row["p50"]), (0.9, row["p90"])):
            # groups here are far below the sketch accuracy, so the answer is
            # the exact lower p-quantile: the smallest value with rank >= p * n
            ordered = sorted(values)
            assert q == ordered[max(math.ceil(p * len(values)), 1) - 1]


def test_feature_importances_cover_the_ten_features(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    rows = model.model_feature_importances(spark, data_dir, str(tmp_path / "m")).collect()
    assert [r["feature"] for r in rows] == FEATURE_COLUMNS
    assert all(r["importance"] >= 0 for r in rows)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_quantiles_lie_near_their_rank(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["start_station_number"]: r for r in batch.duration_quantiles_approx(spark, data_dir).collect()}
    durations = {}
    for station, duration in duckdb.sql(
            f"SELECT start_station_number, duration FROM '{data_dir}/trip_history.parquet' "
            "WHERE start_station_number IS NOT NULL AND duration IS NOT NULL ORDER BY duration").fetchall():
        durations.setdefault(station, []).append(duration)
    assert set(got) == set(durations)
    for station, values in durations.items():
        assert got[station]["trips"] == len(values)
        for p, q in ((0.5, got[station]["p50"]), (0.9, got[station]["p90"])):
            if len(values) < 100:
                assert q == values[max(math.ceil(p * len(values)), 1) - 1]
            else:
                assert bisect.bisect_left(values, q) - 0.01 * len(values) <= p * len(values)
                assert bisect.bisect_right(values, q) + 0.01 * len(values) >= p * len(values)


def test_forecast_is_closer_than_last_week(spark, data_root):
    rows = demand.station_demand_forecast(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and len(rows) % 168 == 0
    assert (sum((r["forecast"] - r["departures"]) ** 2 for r in rows)
            < sum((r["last_week"] - r["departures"]) ** 2 for r in rows))


def test_demand_jobs_without_rows(spark, data_root):
    none = batch.read_trip_history(spark, os.path.join(data_root, "sf0.001")).limit(0)
    for job in (demand.peak_use, demand.silences, demand.demand_forecast):
        assert job(none).collect() == []
