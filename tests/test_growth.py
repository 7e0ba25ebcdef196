"""Jobs whose work must not outgrow the trips: windows are made from panes in order, and
moves between docks are found without a second shuffle of all trips."""

import collections
import datetime as dt
import random

import pytest

from ridewise.operators import windows as W
from ridewise.plans import fleet
from ridewise.schema import TRIP_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("length, slide", [(60, 20), (50, 20), (20, 20), (172_800, 43_200)])
def test_windows_of_panes(spark, length, slide):
    # Made-up departures around two midnights, one of them before 1970.
    draw = random.Random(7)
    midnights = [0, 86_400 * 17_000]
    rows = [(draw.choice(["A", "B", None]), draw.choice(midnights) + draw.randrange(-200, 200),
             draw.choice([None, 5, 70])) for _ in range(300)]
    expected = collections.defaultdict(list)
    for station, second, duration in rows:
        last = second // slide * slide
        for start in range(last, second - length, -slide):
            expected[station, start].append(duration)
    trips = spark.createDataFrame(rows, "start_station string, second long, duration int").selectExpr(
        "start_station", "timestamp_seconds(second) AS start_date", "duration")
    counts = W.station_window_counts(trips, "start_date", f"{length} seconds", f"{slide} seconds")
    got = counts.selectExpr("start_station", "unix_seconds(start_date)", "unix_seconds(end_date)",
                            "popularity_count").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((s, t, t + length, len(d)) for (s, t), d in expected.items()), key=str)
    stats = W.station_window_stats(trips, "start_date", f"{length} seconds", f"{slide} seconds").selectExpr(
        "start_station", "unix_seconds(start_date)", "avg_duration", "min_duration", "max_duration").collect()
    known = {k: [x for x in d if x is not None] for k, d in expected.items() if k[0]}
    assert {(r[0], r[1]): tuple(r[2:]) for r in stats} == {
        k: (pytest.approx(sum(d) / len(d)), min(d), max(d)) if d else (None, None, None) for k, d in known.items()}
    # Windows, of which there are more than panes, are never held in a hash table.
    assert _plan(counts).count("HashAggregate") == 2


def test_moves_need_no_join(spark):
    def trip(day, hour, start, end, bike="w1"):
        at = dt.datetime(2016, 1, day, hour)
        return 600, at, at + dt.timedelta(seconds=600), start, "Made Up", end, "Other", bike, "Member"

    trips = [trip(1, 8, 1, 2), trip(1, 8, 1, 2), trip(1, 9, 3, 4), trip(2, 9, 5, 6, "W1"), trip(5, 9, 6, 1),
             trip(6, 7, 2, None), trip(6, 8, 9, 9), trip(7, 8, 9, 9), trip(1, 8, 2, 2, "w2"), trip(9, 8, 3, 3, "w2")]
    moves = fleet.relocations(spark.createDataFrame(trips, TRIP_SCHEMA))
    assert sorted(map(tuple, moves.collect())) == [(1, 2, 1, 1), (2, 3, 2, 2), (4, 5, 1, 1)]
    assert "Join" not in _plan(moves)
