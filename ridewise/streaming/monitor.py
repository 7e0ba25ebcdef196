"""Live station monitors: sliding-window statistics, counts and leaderboards.

Every monitor reads the live topic from its first record and windows records by their
record timestamp.  Records are added up once for each station and pane, the longest
interval that every window holds whole or not at all, and the result table combines panes
into windows when it is read.  Results cover every record, late ones included, so the
state of a pane is kept for good; sessions from ``build_session`` keep it in the RocksDB
state store, off the executor heap.

Leaderboards per window, closed windows and windows of processing time don't change any
more once the watermark has passed them.  They are written at that moment and leave the
state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions.messages import decode_permissive, decode_strict
from ridewise.operators import windows as W
from ridewise.plans.messages import DECODE_MESSAGES_PERMISSIVE_SQL, DECODE_MESSAGES_STRICT_SQL
from ridewise.session import run_dir
from ridewise.sources.tables import read_watchlist
from ridewise.sources.watchlist import watchlist_trips
from ridewise.streaming.lateness import split_by_lateness
from ridewise.streaming.results import NAMESPACE, LiveTable
from ridewise.streaming.runner import (emit_final, emit_updates, job_dir, run_to_end, start, with_arrival_time,
                                      with_lateness)
from ridewise.streaming.topic import topic_records

TIME = "timestamp"
BOARD_KEYS = ["window_start", "window_end"]

# Trip records arrive up to 20 minutes late; leaderboards wait a little longer.
BOARD_LATENESS = "30 minutes"


def _panes(records: DataFrame, keys: list[str], length: str, slide: str, *aggregates: Column) -> DataFrame:
    pane = F.window(TIME, W.pane_length(length, slide)).alias("pane")
    return records.groupBy(*keys, pane).agg(*aggregates)


def _keep(panes: DataFrame, folder: str, trigger: dict | None):
    """Start a query whose result is its state."""
    return start(emit_updates(panes).format("noop"), f"{folder}/checkpoint", trigger)


# ------------------------------------------------- station window statistics

def station_stats_query(records: DataFrame, folder: str, length: str = "60 seconds", slide: str = "20 seconds",
                        trigger: dict | None = None, name: str = f"{NAMESPACE}.station_window_stats"):
    """Start the station window statistics of permissively decoded records."""
    rows = decode_permissive(records).where("start_station IS NOT NULL")
    panes = _panes(rows, ["start_station"], length, slide, F.sum("duration"), F.count("duration"),
                   F.min("duration"), F.max("duration"), F.count(F.lit(1)))
    return _keep(panes, folder, trigger), LiveTable(name, f"{folder}/checkpoint", f"""
SELECT start_station, w.start AS start_date, w.end AS end_date,
  try_divide(sum(v.total), sum(v.durations)) AS avg_duration,
  try_divide(sum(v.total), sum(v.durations)) AS mean_duration,
  min(v.low) AS min_duration, max(v.high) AS max_duration, sum(v.records) AS start_station_count
FROM (SELECT key.start_station, window(key.window.start, '{length}', '{slide}') AS w,
        CAST(value AS STRUCT<total: BIGINT, durations: BIGINT, low: INT, high: INT, records: BIGINT>) AS v
      FROM {{state}})
GROUP BY start_station, w
""")


def station_window_stats_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Per start station and 60 s window sliding 20 s of record time: mean,
    min and max duration and record count, over every record of the topic."""
    folder = output or job_dir(spark, data_dir, "station-window-panes")
    query, table = station_stats_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger), folder)
    run_to_end(query)
    return table.latest(spark)


# ------------------------------------------------- top station-window counts

def _window_counts_table(name: str, folder: str, length: str, slide: str) -> LiveTable:
    return LiveTable(name, f"{folder}/checkpoint", f"""
SELECT start_station, sum(records) AS popularity_count, w.start AS start_date, w.end AS end_date
FROM (SELECT key.start_station, window(key.window.start, '{length}', '{slide}') AS w, value.count AS records
      FROM {{state}})
GROUP BY start_station, w
""")


def top_windows_query(records: DataFrame, folder: str, length: str = "60 seconds", slide: str = "20 seconds",
                      trigger: dict | None = None, name: str = f"{NAMESPACE}.station_window_counts"):
    """Start the counts of every station and window, former leaders among them."""
    panes = _panes(decode_permissive(records), ["start_station"], length, slide, F.count(F.lit(1)))
    return _keep(panes, folder, trigger), _window_counts_table(name, folder, length, slide)


def top_windows(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest counts (``n`` of 0 means 5)."""
    return counts.orderBy(F.col("popularity_count").desc(), F.col("start_station").asc_nulls_last(),
                          F.col("start_date").asc()).limit(n or 5)


def top_station_windows_stream(spark: SparkSession, data_dir: str, n: int = 10, output: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """The ``n`` largest counts of records per start station (null included)
    and 60 s window sliding 20 s, over the whole topic."""
    folder = output or job_dir(spark, data_dir, "station-count-panes")
    query, table = top_windows_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger), folder)
    run_to_end(query)
    return top_windows(table.latest(spark), n)


def start_station_monitor(records: DataFrame, folder: str, trigger: dict | None = None):
    """Start the station statistics and the window counts side by side on any record stream.

    Returns (query, table) of both; ``run_to_end`` on the queries stops both when one fails.
    """
    return (station_stats_query(records, f"{folder}/stats", trigger=trigger, name=f"{NAMESPACE}.monitor_stats"),
            top_windows_query(records, f"{folder}/top", trigger=trigger, name=f"{NAMESPACE}.monitor_counts"))


def station_monitor_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Station window statistics and top station-window counts fed side by
    side from one topic, each query with its own checkpoint; one row per
    result table with its name and row count."""
    folder = output or job_dir(spark, data_dir, "station-monitor-panes")
    records = topic_records(spark, data_dir, files_per_trigger=files_per_trigger)
    (stats_q, stats), (top_q, top) = start_station_monitor(records, folder)
    run_to_end(stats_q, top_q)
    sizes = [rows.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(result).alias("result"), F.lit(table.name).alias("table"), "rows") for result, table, rows in
        (("station_window_stats", stats, stats.latest(spark)),
         ("top_station_windows", top, top_windows(top.latest(spark))))]
    return sizes[0].unionByName(sizes[1])


# ------------------------------------------------------ watchlisted stations

def watchlist_stats_query(records: DataFrame, watchlist: DataFrame, folder: str, length: str = "20 seconds",
                          slide: str = "10 seconds", trigger: dict | None = None,
                          name: str = f"{NAMESPACE}.watchlist_window_stats"):
    """Start the watchlist window statistics of strictly decoded records."""
    trips = watchlist_trips(decode_strict(records), watchlist).dropna(subset=["duration", "start_station_number"])
    panes = _panes(trips, ["start_station_number"], length, slide, F.sum("duration"), F.min("duration"),
                   F.max("duration"), F.count(F.lit(1)), F.max(F.struct(TIME, "start_station")))
    return _keep(panes, folder, trigger), LiveTable(name, f"{folder}/checkpoint", f"""
SELECT start_station_number, w.start AS window_start, w.end AS window_end, max(v.latest).name AS start_station,
  sum(v.total) / sum(v.records) AS avg_duration, CAST(min(v.low) AS DOUBLE) AS min_duration,
  CAST(max(v.high) AS DOUBLE) AS max_duration, CAST(sum(v.total) AS DOUBLE) AS total_duration,
  CAST(sum(v.records) AS INT) AS count
FROM (SELECT key.start_station_number, window(key.window.start, '{length}', '{slide}') AS w,
        CAST(value AS STRUCT<total: BIGINT, low: INT, high: INT, records: BIGINT,
                             latest: STRUCT<time: TIMESTAMP, name: STRING>>) AS v
      FROM {{state}})
GROUP BY start_station_number, w
""")


def watchlist_window_stats_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """For watchlisted stations, per station number and 20 s window sliding
    10 s of record time: latest name, mean, min, max, total and count."""
    folder = output or job_dir(spark, data_dir, "watchlist-window-panes")
    query, table = watchlist_stats_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger),
                                         read_watchlist(spark, data_dir), folder)
    run_to_end(query)
    return table.latest(spark)


# ------------------------------------------------------ windows written once

def leaderboard_query(records: DataFrame, folder: str, n: int = 5, length: str = "20 seconds",
                      slide: str = "10 seconds", lateness: str = BOARD_LATENESS, trigger: dict | None = None):
    """Start the per-window leaderboard of start stations by record count.

    A window is written to ``folder/boards`` once, when the newest record is ``lateness``
    past its end.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = with_lateness(decode_strict(records), TIME, lateness)
    counts = (rows.groupBy(W.sliding_window(TIME, length, slide).alias("w"), "start_station")
              .agg(F.count(F.lit(1)).alias("trips")))

    def write(closed: DataFrame, batch_id: int) -> None:
        W.window_leaders(_window_counts(closed), n).write.mode("overwrite").parquet(f"{folder}/boards/batch={batch_id}")

    return start(emit_final(counts).foreachBatch(write), f"{folder}/checkpoint", trigger)


def _window_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "start_station", "trips")


def closed_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboards of the windows that are closed."""
    return spark.read.schema("window_start timestamp, window_end timestamp, stations array<string>, "
                             "counts array<int>").parquet(f"{folder}/boards").drop("batch")


def open_leaderboards(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Leaderboards so far of the windows that a stopped query has not closed,
    read from its saved state."""
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    counts = state.select("key.*", "value.*").toDF("w", "start_station", "trips")
    return W.window_leaders(_window_counts(counts), n)


def window_leaderboard_stream(spark: SparkSession, data_dir: str, n: int = 5, output: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Per 20 s window sliding 10 s of record time, the top ``n`` start
    station names by record count as aligned name and count lists.

    The end of the replay closes the windows that are still open."""
    folder = output or job_dir(spark, data_dir, f"leaderboards-{n}")
    run_to_end(leaderboard_query(topic_records(spark, data_dir, files_per_trigger=files_per_trigger), folder, n))
    return closed_leaderboards(spark, folder).unionByName(open_leaderboards(spark, folder, n))


def _timely_records(spark: SparkSession, data_dir: str, folder: str, lateness: str,
                    files_per_trigger: int | None) -> DataFrame:
    """The topic's timely records as a stream, from the table that lateness is told in."""
    records = decode_permissive(topic_records(spark, data_dir, files_per_trigger=files_per_trigger))
    query, schema = split_by_lateness(records, f"{folder}/lateness", lateness)
    run_to_end(query)
    return spark.readStream.schema(schema).parquet(f"{folder}/lateness/records/batch=*").where("NOT late")


def closed_window_stats(spark: SparkSession, data_dir: str, output: str | None = None,
                        lateness: str = "1 minute", files_per_trigger: int | None = None) -> DataFrame:
    """Station window statistics (60 s sliding 20 s) of timely records, emitted once per
    window when the watermark passes its end, appended to a Parquet table.

    Windows still open when the replay ends are not emitted yet.
    """
    folder = output or run_dir(spark, "closed-window-stats")
    records = _timely_records(spark, data_dir, folder, lateness, files_per_trigger)
    stats = W.station_window_stats(with_lateness(records, TIME, lateness), TIME)
    writer = emit_final(stats).format("parquet").option("path", f"{folder}/table")
    run_to_end(start(writer, f"{folder}/checkpoint"))
    return spark.read.schema(stats.schema).parquet(f"{folder}/table")


def watermarked_window_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                              lateness: str = "1 minute", length: str = "60 seconds", slide: str = "20 seconds",
                              files_per_trigger: int | None = None) -> DataFrame:
    """Records per start station and window of record time, without those that arrive more
    than ``lateness`` after a newer one of their partition."""
    folder = output or run_dir(spark, "timely-window-counts")
    records = _timely_records(spark, data_dir, folder, lateness, files_per_trigger)
    run_to_end(_keep(_panes(records, ["start_station"], length, slide, F.count(F.lit(1))), folder, None))
    table = _window_counts_table(f"{NAMESPACE}.timely_window_counts", folder, length, slide)
    return table.latest(spark).select("start_station", "start_date", "end_date", "popularity_count")


def processing_time_window_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Records per start station and 20 s window sliding 10 s of the
    wall-clock time each record is processed.

    Arrival stamps only grow, so no record is ever late for its window: with a zero-delay
    watermark each window is written once, and the state holds the open ones.
    """
    folder = output or job_dir(spark, data_dir, "processing-time-windows")
    records = decode_permissive(topic_records(spark, data_dir, files_per_trigger=files_per_trigger))
    stamped = with_lateness(with_arrival_time(records, "processed_at"), "processed_at", "0 seconds")
    counts = W.station_window_counts(stamped, "processed_at", "20 seconds", "10 seconds")
    writer = emit_final(counts).format("parquet").option("path", f"{folder}/table")
    run_to_end(start(writer, f"{folder}/checkpoint"))
    still_open = spark.read.format("statestore").load(f"{folder}/checkpoint").select("key.*", "value.*").toDF(
        "start_station", "w", "popularity_count")
    return spark.read.schema(counts.schema).parquet(f"{folder}/table").unionByName(still_open.select(
        "start_station", F.col("w.start").alias("start_date"), F.col("w.end").alias("end_date"), "popularity_count"))


# --------------------------------------------------- DuckDB result statements

def _record_windows(decoded_sql: str, length_s: int, slide_s: int) -> str:
    """DuckDB CTEs: decoded records ``t`` and each record once per window ``w``
    (window start ``ws``, end ``we``) of its record timestamp."""
    slide_us = f"{slide_s} * 1000000::BIGINT"
    return f"""WITH t AS ({decoded_sql}),
w AS (
  SELECT t.*, make_timestamp((epoch_us(timestamp) // ({slide_us}) - r.i) * {slide_us}) AS ws,
    make_timestamp((epoch_us(timestamp) // ({slide_us}) - r.i) * {slide_us} + {length_s} * 1000000::BIGINT) AS we
  FROM t, range({length_s // slide_s}) r(i)
)"""


STATION_WINDOW_STATS_STREAM_SQL = _record_windows(DECODE_MESSAGES_PERMISSIVE_SQL, 60, 20) + """
SELECT start_station, ws AS start_date, we AS end_date, avg(duration) AS avg_duration,
  avg(duration) AS mean_duration, min(duration) AS min_duration, max(duration) AS max_duration,
  count(*) AS start_station_count
FROM w WHERE start_station IS NOT NULL GROUP BY start_station, ws, we
"""

TOP_STATION_WINDOWS_STREAM_SQL = _record_windows(DECODE_MESSAGES_PERMISSIVE_SQL, 60, 20) + """
SELECT start_station, count(*) AS popularity_count, ws AS start_date, we AS end_date
FROM w GROUP BY start_station, ws, we
ORDER BY popularity_count DESC, start_station ASC NULLS LAST, start_date ASC LIMIT 10
"""

WATCHLIST_WINDOW_STATS_STREAM_SQL = _record_windows(DECODE_MESSAGES_STRICT_SQL, 20, 10) + """
SELECT start_station_number, ws AS window_start, we AS window_end,
  first(start_station ORDER BY timestamp DESC, start_station DESC) AS start_station,
  avg(duration)::DOUBLE AS avg_duration, min(duration)::DOUBLE AS min_duration,
  max(duration)::DOUBLE AS max_duration, sum(duration)::DOUBLE AS total_duration,
  CAST(count(*) AS INTEGER) AS count
FROM w
WHERE start_station IN (SELECT station_name FROM station_watchlist)
  AND duration IS NOT NULL AND start_station_number IS NOT NULL
GROUP BY start_station_number, ws, we
"""

WINDOW_LEADERBOARD_STREAM_SQL = _record_windows(DECODE_MESSAGES_STRICT_SQL, 20, 10) + """,
c AS (SELECT ws, we, start_station, count(*) AS trips FROM w GROUP BY ws, we, start_station),
r AS (SELECT *, row_number() OVER (PARTITION BY ws, we ORDER BY trips DESC, start_station ASC NULLS LAST)
  AS rn FROM c)
SELECT ws AS window_start, we AS window_end, list(start_station ORDER BY rn) AS stations,
  list(CAST(trips AS INTEGER) ORDER BY rn) AS counts
FROM r WHERE rn <= 5 GROUP BY ws, we
"""
