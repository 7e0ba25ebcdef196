"""Sliding-window station statistics.

Windows are epoch-aligned: starts are whole multiples of the slide since
1970-01-01 00:00 UTC and each window ``[start, start + length)`` is half-open.
Rows are added up once for each pane, the longest interval that every window holds
whole or not at all, and panes are then combined into windows; so no row is copied for
each window that holds it.  A stream with a watermark is grouped by window at once,
because Spark closes windows and not panes.  Rows without a time belong to no window.

The same functions serve tables and streams; ``time_col`` chooses the clock
(a trip's start, a record's timestamp, or processing time).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.arrays import ranked_arrays
from ridewise.functions.dates import window_label
from ridewise.operators import aggregates as A
from ridewise.operators.ranking import top_k


_DAY = 86_400_000_000


def sliding_window(time_col: str, length: str, slide: str) -> Column:
    return F.window(F.col(time_col), length, slide)


def _micros(interval: str) -> int:
    return pd.Timedelta(interval) // pd.Timedelta(microseconds=1)


def pane_length(length: str, slide: str) -> str:
    """The greatest common divisor of a window's length and slide."""
    return f"{math.gcd(_micros(length), _micros(slide))} microseconds"


def _total(values: Column) -> Column:
    return F.reduce(F.slice(values, 2, F.size(values)), F.get(values, F.lit(0)), lambda a, b: a + b)


def _whole(moment: Column, unit: int) -> Column:
    """The last multiple of ``unit`` up to ``moment``."""
    return moment - F.pmod(moment, F.lit(unit))


def per_window(df: DataFrame, keys: list[str], time_col: str, length: str, slide: str,
               parts: dict[str, tuple[Column, Callable]]) -> DataFrame:
    """Aggregates per keys and window ``w``.

    ``parts`` gives for each result the aggregate of the rows and the one that merges a list of them.
    """
    if df.isStreaming:
        return df.groupBy(*keys, sliding_window(time_col, length, slide).alias("w")).agg(
            *[rows.alias(name) for name, (rows, _) in parts.items()])
    span, step = _micros(length), _micros(slide)
    width = math.gcd(span, step)
    panes = df.groupBy(*keys, _whole(F.unix_micros(time_col), width).alias("pane")).agg(
        *[rows.alias(name) for name, (rows, _) in parts.items()])
    return _merged_panes(panes, keys, span, step, width, {name: merge for name, (_, merge) in parts.items()})


def _merged_panes(panes: DataFrame, keys: list[str], span: int, step: int, width: int,
                  merges: dict[str, Callable]) -> DataFrame:
    """Panes combined into windows of ``span`` every ``step`` microseconds.

    Panes are read in order of time, a day at a time, and each window is made once, at its
    first pane.  So no task has to hold the windows, which outnumber the panes.  A pane that
    windows of the day before reach into is in both days.
    """
    day = -(-max(span, _DAY) // step) * step
    pane, start = F.col("pane"), F.col("start")
    in_order = Window.partitionBy(*keys, "day").orderBy("pane")
    days = F.array_distinct(F.array(_whole(pane, day), _whole(pane - (span - width), day)))
    first = F.greatest(F.lag("pane").over(in_order) + 1, pane - (span - 1), F.col("day"))
    last = _whole(F.least(pane, F.col("day") + (day - 1)), step)
    ahead = panes.withColumn("day", F.explode(days)).select(
        *keys, (first + F.pmod(-first, F.lit(step))).alias("first"), last.alias("last"),
        F.collect_list(F.struct("pane", *merges)).over(in_order.rangeBetween(0, span - width)).alias("panes"))
    windows = ahead.where("first <= last").withColumn("start", F.explode(F.sequence("first", "last", F.lit(step))))
    inside = windows.withColumn("panes", F.filter("panes", lambda p: p["pane"] < start + span))
    return inside.select(
        *keys, F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + span).alias("end")).alias("w"),
        *[merge(F.array_compact(F.col(f"panes.{name}"))).alias(name) for name, merge in merges.items()])


def timed(df: DataFrame, time_col: str) -> DataFrame:
    return df.where(F.col(time_col).isNotNull())


def trip_windows(df: DataFrame, time_col: str = "start_date", length: str = "60 seconds",
                 slide: str = "20 seconds") -> DataFrame:
    """Each row once per window containing its time, with the window bounds."""
    w = sliding_window(time_col, length, slide)
    return (timed(df, time_col).select(*df.columns, w.alias("w"))
            .select(*df.columns, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")))


def station_window_stats(df: DataFrame, time_col: str = "start_date", length: str = "60 seconds",
                         slide: str = "20 seconds", lexicographic: bool = False) -> DataFrame:
    """Per start station and window: mean, min, max of duration and the row count.

    ``lexicographic=True`` compares durations as text for min and max, which is
    what a consumer that keeps durations as strings reports.
    """
    rows = timed(df, time_col).where(F.col("start_station").isNotNull())
    d = F.col("duration")
    compared = d.cast("string") if lexicographic else d
    out = per_window(rows, ["start_station"], time_col, length, slide, {
        "total": (F.sum(d), _total), "durations": (F.count(d), _total),
        "min_duration": (F.min(compared), F.array_min), "max_duration": (F.max(compared), F.array_max),
        "start_station_count": (F.count(F.lit(1)), _total)})
    return out.select("start_station", F.col("w.start").alias("start_date"), F.col("w.end").alias("end_date"),
                      F.try_divide("total", "durations").alias("avg_duration"),
                      F.col("avg_duration").alias("mean_duration"),
                      "min_duration", "max_duration", "start_station_count")


def station_window_counts(df: DataFrame, time_col: str = "start_date", length: str = "60 seconds",
                          slide: str = "20 seconds") -> DataFrame:
    """Rows per start station and window; a null station is a group and counts."""
    out = per_window(timed(df, time_col), ["start_station"], time_col, length, slide,
                     {"popularity_count": (F.count(F.lit(1)), _total)})
    return out.select("start_station", F.col("w.start").alias("start_date"), F.col("w.end").alias("end_date"),
                      "popularity_count")


def top_station_windows(df: DataFrame, time_col: str = "start_date", length: str = "60 seconds",
                        slide: str = "20 seconds", n: int = 10) -> DataFrame:
    """The ``n`` largest station-window counts over all windows together."""
    counts = station_window_counts(df, time_col, length, slide)
    order = [F.col("popularity_count").desc(), F.col("start_station").asc_nulls_last(),
             F.col("start_date").asc()]
    return top_k(counts, order, n).select("rank", "start_station", "popularity_count", "start_date", "end_date")


def watchlist_window_stats(df: DataFrame, time_col: str = "start_date", length: str = "20 seconds",
                           slide: str = "10 seconds", count_type: str = "int") -> DataFrame:
    """Per start station number and window: latest name, avg, min, max, total and count.

    The caller keeps only watchlisted stations first (see ``watchlist``), so the
    filter runs before the shuffle.
    """
    rows = timed(df, time_col).where(F.col("duration").isNotNull() & F.col("start_station_number").isNotNull())
    d = F.col("duration").cast("double")
    # Per name first: choosing the latest name sorts its input.
    names = per_window(rows, ["start_station_number", "start_station"], time_col, length, slide, {
        "time": (F.max(time_col), F.array_max), "low": (F.min(d), F.array_min), "high": (F.max(d), F.array_max),
        "total": (F.sum(d), _total), "rows": (F.count(F.lit(1)), _total)})
    out = names.groupBy("start_station_number", "w").agg(
        A.latest_name("start_station", "time").alias("start_station"),
        (F.sum("total") / F.sum("rows")).alias("avg_duration"), F.min("low").alias("min_duration"),
        F.max("high").alias("max_duration"), F.sum("total").alias("total_duration"),
        F.sum("rows").cast(count_type).alias("count"))
    return out.select("start_station_number", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "start_station", "avg_duration", "min_duration",
                      "max_duration", "total_duration", "count")


def leaderboard_from_counts(counts: DataFrame, n: int) -> DataFrame:
    """Per window, the top ``n`` stations of per-station counts as aligned lists.

    Counting comes first, so each window's list holds at most one entry per
    station and ranking works on bounded arrays, never on buffered trips.
    """
    grouped = counts.groupBy("window_start", "window_end").agg(
        F.collect_list(F.struct(F.col("start_station").alias("name"), F.col("trips").alias("count"))).alias("e"))
    names, values = ranked_arrays(F.col("e"), n)
    return grouped.select("window_start", "window_end", names.alias("stations"), values.alias("counts"))


def window_leaders(counts: DataFrame, n: int) -> DataFrame:
    """Per window, the lists of its top ``n`` stations, from trips per window and station.

    Stations are ranked with ``row_number``, which Spark plans as a per-partition
    group limit before the final window, so only ``n`` rows per window reach the
    list building step.
    """
    ranked = counts.withColumn("r", F.row_number().over(
        Window.partitionBy("window_start", "window_end")
        .orderBy(F.col("trips").desc(), F.col("start_station").asc_nulls_last())))
    return leaderboard_from_counts(ranked.where(F.col("r") <= n).drop("r"), n)


def window_leaderboard(df: DataFrame, n: int = 5, time_col: str = "start_date", length: str = "20 seconds",
                       slide: str = "10 seconds") -> DataFrame:
    """Per window, the top ``n`` start station names by trip count (batch form)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    counts = station_window_counts(df, time_col, length, slide).select(
        F.col("start_date").alias("window_start"), F.col("end_date").alias("window_end"), "start_station",
        F.col("popularity_count").alias("trips"))
    return window_leaders(counts, n)


def window_labels(df: DataFrame, time_col: str = "start_date", length: str = "20 seconds",
                  slide: str = "10 seconds") -> DataFrame:
    """The distinct windows holding a row, with their bounds as leaderboard labels."""
    w = sliding_window(time_col, length, slide)
    bounds = (timed(df, time_col).select(w.alias("w"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).distinct())
    return bounds.select("window_start", "window_end", window_label("window_start").alias("start_label"),
                         window_label("window_end").alias("end_label"))
