"""The live monitors end with the same result as DuckDB over every record,
whether the topic arrives in one batch, file by file, or across a restart."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridewise.functions.messages import decode_permissive
from ridewise.schema import MESSAGE_SCHEMA, TRIP_HEADERS
from ridewise.sources.tables import read_trip_messages, read_watchlist
from ridewise.streaming import monitor as M
from ridewise.streaming import trips as T
from ridewise.streaming.lateness import LATE_LIVE_RECORDS_SQL, late_live_records, with_newest_before
from ridewise.streaming.results import append_result_table
from ridewise.streaming.runner import console_sink, emit_snapshot, run_to_end, start
from ridewise.streaming.topic import replay_stream, topic_records
from tests.compare import assert_same

STREAMS = [
    ("station_window_stats_stream", M.STATION_WINDOW_STATS_STREAM_SQL),
    ("top_station_windows_stream", M.TOP_STATION_WINDOWS_STREAM_SQL),
    ("watchlist_window_stats_stream", M.WATCHLIST_WINDOW_STATS_STREAM_SQL),
    ("window_leaderboard_stream", M.WINDOW_LEADERBOARD_STREAM_SQL),
    ("unique_live_trips", T.UNIQUE_LIVE_TRIPS_SQL),
    ("bike_locations", T.BIKE_LOCATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", STREAMS)
def test_stream_matches_sql(spark, data_root, tmp_path, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    df = getattr(M if hasattr(M, name) else T, name)(spark, data_dir, output=str(tmp_path / "out"))
    assert_same(df, sql, data_dir)


def _split_topic(spark, data_dir, parts):
    """The stored records as ``parts`` random groups, so later groups hold
    late records (older timestamps than records already seen)."""
    return read_trip_messages(spark, data_dir).randomSplit([1.0] * parts, seed=11)


def _append(group, topic_dir, files):
    group.repartition(files).write.mode("append").parquet(topic_dir)


def test_restart_keeps_every_record_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    topic_dir = str(tmp_path / "topic")
    groups = _split_topic(spark, data_dir, 2)
    out = str(tmp_path / "stats")
    top_out = str(tmp_path / "top")
    board_out = str(tmp_path / "board")
    watch_out = str(tmp_path / "watch")
    unique_out = str(tmp_path / "unique")
    watchlist = read_watchlist(spark, data_dir)

    def run():
        q1, stats = M.station_stats_query(replay_stream(spark, topic_dir, files_per_trigger=1), out)
        q2, top = M.top_windows_query(replay_stream(spark, topic_dir, files_per_trigger=1), top_out)
        q3 = M.leaderboard_query(replay_stream(spark, topic_dir, files_per_trigger=1), board_out, 5,
                                 lateness="10 days")
        q4, watch = M.watchlist_stats_query(replay_stream(spark, topic_dir, files_per_trigger=1), watchlist,
                                            watch_out)
        q5, unique = T.unique_trips_query(replay_stream(spark, topic_dir, files_per_trigger=1), unique_out)
        run_to_end(q1, q2, q3, q4, q5)
        return stats, top, watch, unique

    _append(groups[0], topic_dir, 3)
    run()
    _append(groups[1], topic_dir, 3)
    stats, top, watch, unique = run()

    assert_same(stats.latest(spark), M.STATION_WINDOW_STATS_STREAM_SQL, data_dir)
    assert_same(M.top_windows(top.latest(spark)), M.TOP_STATION_WINDOWS_STREAM_SQL, data_dir)
    boards = M.closed_leaderboards(spark, board_out).unionByName(M.open_leaderboards(spark, board_out))
    assert_same(boards, M.WINDOW_LEADERBOARD_STREAM_SQL, data_dir)
    assert_same(watch.latest(spark), M.WATCHLIST_WINDOW_STATS_STREAM_SQL, data_dir)
    assert_same(unique.latest(spark), T.UNIQUE_LIVE_TRIPS_SQL, data_dir)
    # The result is a table that others read by its name.
    assert_same(spark.table("live.watchlist_window_stats"), M.WATCHLIST_WINDOW_STATS_STREAM_SQL, data_dir)


def test_leaderboards_are_written_once(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    records = read_trip_messages(spark, data_dir)
    first_time = records.agg(F.min(F.unix_seconds("timestamp"))).first()[0]
    part = F.floor((F.unix_seconds("timestamp") - first_time) / (7 * 3600))  # 36 hours in six parts
    for first, last in ((0, 3), (3, 6)):  # the second part arrives after a restart
        for i in range(first, last):
            _append(records.where(part == i), str(tmp_path / "topic"), 1)
        run_to_end(M.leaderboard_query(replay_stream(spark, str(tmp_path / "topic"), files_per_trigger=1),
                                       str(tmp_path / "b")))
    written = M.closed_leaderboards(spark, str(tmp_path / "b"))
    assert written.count() == written.select(*M.BOARD_KEYS).distinct().count() > 0
    boards = written.unionByName(M.open_leaderboards(spark, str(tmp_path / "b")))
    assert_same(boards, M.WINDOW_LEADERBOARD_STREAM_SQL, data_dir)


def test_rerun_after_end_changes_nothing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "stats")
    first = M.station_window_stats_stream(spark, data_dir, output=out).count()
    again = M.station_window_stats_stream(spark, data_dir, output=out)
    assert again.count() == first
    assert_same(again, M.STATION_WINDOW_STATS_STREAM_SQL, data_dir)


def test_station_monitor_feeds_both_tables(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    rows = {r["result"]: r["rows"] for r in
            M.station_monitor_stream(spark, data_dir, output=str(tmp_path / "m")).collect()}
    assert rows["top_station_windows"] == 10
    expected = M.station_window_stats_stream(spark, data_dir, output=str(tmp_path / "s")).count()
    assert rows["station_window_stats"] == expected


@pytest.fixture
def late_topic(spark, tmp_path):
    """Made-up records, one every 20 s at one station, then one 30 s late and one 10 min late."""
    start = dt.datetime(2024, 5, 1, 12, 0)
    seconds = [*range(0, 1600, 20), 1550, 980]
    value = json.dumps({**dict.fromkeys(TRIP_HEADERS, ""), "Duration": 60, "Start station": "Made Up", "ts": 1})
    rows = [("trips-live", 0, i, start + dt.timedelta(seconds=s), 0, None, bytearray(value.encode()))
            for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in/trip_messages.parquet"))
    return str(tmp_path / "in")


def test_watermarked_counts_drop_only_late_records(spark, late_topic, tmp_path):
    # 82 records lie in three windows each; only the one ten minutes late is dropped
    counts = M.watermarked_window_counts(spark, late_topic, output=str(tmp_path / "w"))
    assert counts.agg(F.sum("popularity_count")).first()[0] == 3 * 81


def test_lateness_is_the_same_in_any_number_of_batches(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    records = read_trip_messages(spark, data_dir)
    half = records.agg(F.max("offset")).first()[0] / 2
    for name, batches in (("one", [records]), ("two", [records.where(F.col("offset") <= half),
                                                       records.where(F.col("offset") > half)])):
        for batch in batches:
            batch.coalesce(1).write.mode("append").parquet(str(tmp_path / name / "trip_messages.parquet"))
    results = [late_live_records(spark, str(tmp_path / name), output=str(tmp_path / f"{name}-out"),
                                 files_per_trigger=1) for name in ("one", "two")]
    for rows in results:
        assert rows.count() > 0
        assert_same(rows, LATE_LIVE_RECORDS_SQL, data_dir)


def test_newest_time_is_found_across_blocks(spark):
    times = [5, 3, 9, 9, 1, 12, 4]
    rows = [(0, i, dt.datetime(2024, 5, 1, 12, 0, s)) for i, s in enumerate(times)]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    found = {r["offset"]: r["newest_timestamp"] for r in with_newest_before(records, block=2).collect()}
    assert [found[i] and found[i].second for i in range(7)] == [None, 5, 5, 9, 9, 9, 12]


def test_closed_windows_are_emitted_once(spark, late_topic, tmp_path):
    closed = M.closed_window_stats(spark, late_topic, output=str(tmp_path / "c"))
    rows = closed.select("start_date", "start_station_count").collect()
    assert len(rows) == len({r["start_date"] for r in rows}) > 60
    assert sum(r["start_station_count"] == 3 for r in rows) >= len(rows) - 3


def test_result_tables_are_created_and_appended_to(spark):
    for i in range(2):
        append_result_table(spark.range(i, i + 1), "made_up_results.numbers")
    assert sorted(r["id"] for r in spark.table("made_up_results.numbers").collect()) == [0, 1]


def test_monitor_runs_at_a_fixed_cadence(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    started = M.start_station_monitor(topic_records(spark, data_dir), str(tmp_path / "m"),
                                      {"processingTime": "1 second"})
    for query, _ in started:
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    assert_same(started[0][1].latest(spark), M.STATION_WINDOW_STATS_STREAM_SQL, data_dir)


def test_first_failure_stops_the_other_queries(spark, data_root, tmp_path):
    records = topic_records(spark, os.path.join(data_root, "odd"))
    live = start(records.writeStream.format("noop"), str(tmp_path / "a"), {"processingTime": "1 second"})
    broken = start(records.select(F.raise_error(F.lit("made up"))).writeStream.format("noop"), str(tmp_path / "b"))
    with pytest.raises(StreamingQueryException):
        run_to_end(live, broken)
    assert not live.isActive


def test_processing_time_windows_are_twenty_seconds_long(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    counts = M.processing_time_window_counts(spark, data_dir, output=str(tmp_path / "p"))
    assert counts.columns == ["start_station", "start_date", "end_date", "popularity_count"]
    assert counts.where(F.col("end_date") != F.col("start_date") + F.expr("INTERVAL 20 SECONDS")).count() == 0
    live = read_trip_messages(spark, data_dir).where("topic = 'trips-live'").count()
    assert counts.agg(F.sum("popularity_count")).first()[0] == 2 * live > 0


def test_console_snapshot_runs_to_the_end(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    counts = decode_permissive(replay_stream(spark, f"{data_dir}/trip_messages.parquet")).groupBy(
        "member_type").count()
    query = start(console_sink(emit_snapshot(counts), rows=5), str(tmp_path / "c"))
    run_to_end(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) > 0
