"""Aggregations of the trip table.

All are single ``groupBy``/``agg`` steps over built-in aggregate functions,
so Spark aggregates partially before the shuffle: a station holding a third
of all trips costs one partial row per input partition, not one hot task.
Nulls form their own group and names group exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.arrays import rounded_ratio
from ridewise.functions.dates import utc_day, utc_time, weekday_name
from ridewise.operators.filters import Moment, station_trips_in_period

ROUTE_KEYS = ["bike_number", "start_station", "end_station"]


def count_by(df: DataFrame, key: Column | str, name: str | None = None,
             count_name: str = "trips") -> DataFrame:
    """Rows per distinct value of ``key``; null is one group."""
    k = F.col(key) if isinstance(key, str) else key
    if name:
        k = k.alias(name)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(count_name))


def duration_stat_columns(col: str = "duration") -> list[Column]:
    """Min, max, mean and sample deviation of the non-null values."""
    c = F.col(col)
    return [F.min(c).alias("min_duration"), F.max(c).alias("max_duration"),
            F.avg(c).cast("double").alias("mean_duration"),
            F.stddev_samp(c).cast("double").alias("stddev_duration")]


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, repeats included, and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def duration_stats(df: DataFrame) -> DataFrame:
    return df.agg(*duration_stat_columns())


def trips_by_weekday(df: DataFrame) -> DataFrame:
    return count_by(df, weekday_name("start_date"), "weekday")


def trips_by_start_station(df: DataFrame) -> DataFrame:
    return count_by(df, "start_station")


def trips_by_end_station(df: DataFrame) -> DataFrame:
    return count_by(df, "end_station")


def trips_by_member_type(df: DataFrame) -> DataFrame:
    return count_by(df, "member_type")


def trips_by_bike(df: DataFrame) -> DataFrame:
    return count_by(df, "bike_number")


def hourly_ride_profile(df: DataFrame, divisor: float = 24) -> DataFrame:
    """Trips per start hour divided by ``divisor`` (not the number of days), rounded half up."""
    return (df.groupBy(utc_time("start_date")[0].alias("hour"))
            .agg(rounded_ratio(F.count(F.lit(1)), divisor, 2).cast("double").alias("avg_rides")))


def avg_duration_by_station(df: DataFrame) -> DataFrame:
    return df.groupBy("start_station").agg(F.avg("duration").cast("double").alias("avg_duration"))


def bike_route_max(df: DataFrame) -> DataFrame:
    return df.groupBy(*ROUTE_KEYS).agg(F.max("duration").alias("max_duration"))


def bike_route_min(df: DataFrame) -> DataFrame:
    return df.groupBy(*ROUTE_KEYS).agg(F.min("duration").alias("min_duration"))


def duration_stats_by_member_type(df: DataFrame) -> DataFrame:
    return df.groupBy("member_type").agg(F.count(F.lit(1)).alias("trips"), *duration_stat_columns())


def station_period_summary(df: DataFrame, station: str, start: Moment, end: Moment,
                           threshold: int | None = None) -> DataFrame:
    """Count and duration statistics of one station's trips in a period, over a threshold."""
    rows = station_trips_in_period(df, station, start, end)
    if threshold is not None:
        rows = rows.where(F.col("duration") > F.lit(threshold))
    return rows.agg(F.count(F.lit(1)).alias("trips"), *duration_stat_columns())


def latest_name(name: str = "start_station", time: str = "start_date") -> Column:
    """The name on the row with the latest time (null times earliest), ties to the
    greatest name; null names are ignored unless every name is null."""
    order = F.struct(F.col(name).isNotNull().alias("has_name"),
                     F.col(time).isNotNull().alias("has_time"),
                     F.coalesce(F.col(time), F.lit(0).cast("timestamp")).alias("time"),
                     F.col(name).alias("name"))
    return F.max_by(F.col(name), order)


def duration_summary(grouped_df: DataFrame, keys: list[str],
                     name: str = "start_station", time: str = "start_date",
                     count_type: str = "bigint") -> DataFrame:
    """Name, average, minimum, maximum, total and count of duration per group.

    Choosing the latest name sorts its input, so rows are first reduced to one per
    group and name.
    """
    d = F.col("duration").cast("double")
    names = grouped_df.groupBy(*keys, name).agg(
        F.max(time).alias(time), F.min(d).alias("low"), F.max(d).alias("high"),
        F.sum(d).alias("total"), F.count(d).alias("durations"), F.count(F.lit(1)).alias("rows"))
    return names.groupBy(*keys).agg(
        latest_name(name, time).alias("start_station"),
        F.try_divide(F.sum("total"), F.sum("durations")).alias("avg_duration"),
        F.min("low").alias("min_duration"), F.max("high").alias("max_duration"),
        F.sum("total").alias("total_duration"), F.sum("rows").cast(count_type).alias("count"))


def station_duration_summary(df: DataFrame) -> DataFrame:
    """Per start station number, over all time, for rows with a duration."""
    rows = df.where(F.col("start_station_number").isNotNull() & F.col("duration").isNotNull())
    return duration_summary(rows, ["start_station_number"])


def duration_quantiles_approx(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per start station number.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially like a sum; with the default accuracy the rank error is at most
    ``n / accuracy`` and small groups are exact.
    """
    rows = df.where(F.col("start_station_number").isNotNull() & F.col("duration").isNotNull())
    return rows.groupBy("start_station_number").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("int").alias("p90"))


def hourly_ride_profile_by_weekday(df: DataFrame) -> DataFrame:
    """Trips per weekday and start hour, to set weekday commuting peaks against
    weekend leisure peaks; trips without a start time are left out."""
    rows = df.where(F.col("start_date").isNotNull())
    return rows.groupBy(F.dayofweek(utc_day("start_date")).cast("int").alias("weekday_number"),
                        weekday_name("start_date").alias("weekday"),
                        utc_time("start_date")[0].alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def station_flow_balance(df: DataFrame) -> DataFrame:
    """Per station name and calendar day: departures, arrivals and their
    difference, the bikes a dock gains or loses in a day.

    Each trip becomes two events, its departure and its arrival, in one
    explode; a single aggregate then counts both sides, so no join of two
    aggregates is needed and a busy station still aggregates partially.
    Sides with no station or no date are left out.
    """
    side = [
        F.struct(F.col("start_station").alias("station"), utc_day("start_date").alias("day"),
                 F.lit(1).alias("departure"), F.lit(0).alias("arrival")),
        F.struct(F.col("end_station").alias("station"), utc_day("end_date").alias("day"),
                 F.lit(0).alias("departure"), F.lit(1).alias("arrival")),
    ]
    events = df.select(F.explode(F.array(*side)).alias("e")).select("e.*")
    events = events.where(F.col("station").isNotNull() & F.col("day").isNotNull())
    out = events.groupBy("station", "day").agg(F.sum("departure").cast("long").alias("departures"),
                                               F.sum("arrival").cast("long").alias("arrivals"))
    return out.withColumn("net_departures", F.col("departures") - F.col("arrivals"))


def route_duration_percentiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of duration per route of start
    and end station name, with the route's trip count.

    As in ``duration_quantiles_approx`` the sketch merges partially, so a
    route holding a third of the trips is still spread over all tasks.
    """
    rows = df.where(F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
                    & F.col("duration").isNotNull())
    return rows.groupBy("start_station", "end_station").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("int").alias("p90"))


def station_dock_shortfall(df: DataFrame) -> DataFrame:
    """Per station number and UTC hour of day: departures, arrivals and their running
    net from midnight, which shows when a dock empties.

    Each end of a trip counts on its own.  Counts per station and hour come first, so the
    window sums 24 rows per station and never sees the trips.
    """
    ends = F.array(*[
        F.struct(F.col(f"{side}_station_number").alias("station_number"),
                 utc_time(f"{side}_date")[0].alias("hour"), F.lit(left).alias("left"))
        for side, left in (("start", True), ("end", False))])
    counts = (df.select(F.explode(ends).alias("e")).select("e.*").dropna()
              .groupBy("station_number", "hour")
              .agg(F.count_if("left").alias("departures"), F.count_if(~F.col("left")).alias("arrivals")))
    hours = counts.select("station_number").distinct().withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    filled = hours.join(counts, ["station_number", "hour"], "left").fillna(0, ["departures", "arrivals"])
    so_far = Window.partitionBy("station_number").orderBy("hour")
    return filled.withColumn("running_net", F.sum(F.col("departures") - F.col("arrivals")).over(so_far))


def member_type_route_mix(df: DataFrame) -> DataFrame:
    """Trips per route and membership type, and the type's share of the route.

    Null names and types are values of their own.
    """
    route = ["start_station", "end_station"]
    counts = df.groupBy(*route, "member_type").agg(F.count(F.lit(1)).alias("trips"))
    whole = F.sum("trips").over(Window.partitionBy(*route))
    return counts.withColumn("route_trips", whole).withColumn("share", F.col("trips") / F.col("route_trips"))
