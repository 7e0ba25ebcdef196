"""How many bikes and docks are needed: rides under way, silent docks and next week's departures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.dates import utc_day
from ridewise.sources.tables import read_trip_history

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR
_WEEK_HOURS = 168
FORECAST_DAY = "2016-06-24"
#: What a week counts in the forecast, compared with the week after it.
WEEK_DECAY = 0.9


def _start_of(micros: Column, length: int) -> Column:
    return micros - F.pmod(micros, F.lit(length))


def peak_use(trips: DataFrame) -> DataFrame:
    """Per UTC day, the most rides under way at once, since when, at midnight and on average.

    Starts and ends are added up per moment.  Running counts are taken within hours, on top
    of what earlier hours leave, so only one row per hour is ever put in one order.
    """
    rides = trips.where("start_date < end_date").distinct().select(
        F.unix_micros("start_date").alias("start"), F.unix_micros("end_date").alias("end"))
    midnights = rides.agg(F.min("start").alias("first"), F.max("end").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence(_start_of(F.col("first"), _DAY), F.col("last"), F.lit(_DAY))).alias("moment"),
        F.lit(0).alias("change"))
    moments = (rides.select(F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))).alias("event")).select("event.*")
        .union(midnights).groupBy("moment").agg(F.sum("change").alias("change"))
        .withColumn("hour", _start_of(F.col("moment"), _HOUR)))
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(earlier_hours), F.lit(0)).alias("before"))
    day = _start_of(F.col("moment"), _DAY)
    counted = moments.join(hours, "hour").select(
        "moment", "change", day.alias("day"),
        (F.col("before") + F.sum("change").over(Window.partitionBy("hour").orderBy("moment"))).alias("rides"))
    # Every change after midnight counts for the rest of the day.
    rest = F.col("change").cast("decimal(18,0)") * (F.col("day") + _DAY - F.col("moment")).cast("decimal(18,0)")
    days = counted.groupBy("day").agg(
        F.max(F.struct("rides", (-F.col("moment")).alias("earlier"))).alias("peak"),
        F.max(F.when(F.col("moment") == F.col("day"), F.col("rides"))).alias("at_midnight"),
        F.coalesce(F.sum(F.when(F.col("moment") > F.col("day"), rest)), F.lit(0)).alias("later"))
    return days.select(
        utc_day(F.timestamp_micros("day")).alias("day"), F.col("peak.rides").alias("peak_rides"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_from"), "at_midnight",
        ((F.col("at_midnight").cast("decimal(18,0)") * F.lit(_DAY).cast("decimal(18,0)") + F.col("later"))
         .cast("double") / _DAY).alias("mean_rides"))


def fleet_peak_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_use(read_trip_history(spark, data_dir))


FLEET_PEAK_USE_SQL = """
WITH r AS (
  SELECT start_date AT TIME ZONE 'UTC' AS s, end_date AT TIME ZONE 'UTC' AS e
  FROM (SELECT DISTINCT * FROM trip_history WHERE start_date < end_date)),
d AS (SELECT unnest(generate_series(date_trunc('day', min(s)), max(e), INTERVAL 1 DAY)) AS day FROM r),
c AS (SELECT s AS t, 1 AS n FROM r UNION ALL SELECT e, -1 FROM r UNION ALL SELECT day, 0 FROM d),
m AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS k FROM c GROUP BY t),
p AS (
  SELECT date_trunc('day', t) AS day, max(k) AS peak, first(t ORDER BY k DESC, t) AS since, first(k ORDER BY t) AS midnight
  FROM m GROUP BY 1),
u AS (
  SELECT day, sum(epoch_us(least(e, day + INTERVAL 1 DAY)) - epoch_us(greatest(s, day))) / 86400000000 AS mean
  FROM d JOIN r ON s < day + INTERVAL 1 DAY AND e > day GROUP BY day)
SELECT CAST(day AS DATE) AS day, CAST(peak AS BIGINT) AS peak_rides, since AS peak_from,
  CAST(midnight AS BIGINT) AS at_midnight, coalesce(CAST(mean AS DOUBLE), 0.0) AS mean_rides
FROM p LEFT JOIN u USING (day)
"""


def silences(trips: DataFrame) -> DataFrame:
    """Each station's longest time without a departure, and the arrivals during it.

    Departures are put in order per station and day, and days are joined by their first and
    last ones, so the trips of one station are never in one task together.
    """
    departures = (trips.dropna(subset=["start_station_number", "start_date"])
                  .groupBy(F.col("start_station_number").alias("station_number"), F.col("start_date").alias("time"))
                  .agg(F.count(F.lit(1)).alias("departures")).withColumn("day", utc_day("time")))

    def silence(start: str, end: Column, ongoing: Column) -> Column:
        since = F.unix_micros(start)
        return F.when(end.isNotNull(), F.struct(
            (F.unix_micros(end) - since).alias("length"), (-since).alias("earlier"),
            F.col(start).alias("silent_from"), end.alias("silent_until"), ongoing.alias("ongoing")))

    in_day = Window.partitionBy("station_number", "day").orderBy("time")
    days = (departures.withColumn("next", F.lead("time").over(in_day)).groupBy("station_number", "day").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.sum("departures").alias("departures"),
        F.max(silence("time", F.col("next"), F.lit(False))).alias("within")))
    newest = trips.where("start_station_number IS NOT NULL").agg(F.max("start_date")).scalar()
    days = days.withColumn("newest", newest).withColumn("next", F.lead("first").over(
        Window.partitionBy("station_number").orderBy("day")))
    after = silence("last", F.coalesce("next", "newest"), F.col("next").isNull() & (F.col("last") < F.col("newest")))
    longest = days.groupBy("station_number").agg(
        F.max(F.greatest("within", after)).alias("silence"), F.sum("departures").alias("departures")).select(
        "station_number", "silence.silent_from", "silence.silent_until", "silence.ongoing", "departures")
    arrivals = (trips.select(F.col("end_station_number").alias("station_number"), "end_date")
                .join(longest.drop("departures"), "station_number")
                .where("end_date > silent_from AND end_date < silent_until")
                .groupBy("station_number").agg(F.count(F.lit(1)).alias("arrivals")))
    return longest.join(arrivals, "station_number", "left").select(
        "station_number", "silent_from", "silent_until", "ongoing",
        F.coalesce("arrivals", F.lit(0).cast("long")).alias("arrivals"), "departures")


def station_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    return silences(read_trip_history(spark, data_dir))


STATION_SILENCES_SQL = """
WITH d AS (
  SELECT start_station_number AS n, start_date AT TIME ZONE 'UTC' AS t, count(*) AS k
  FROM trip_history WHERE start_station_number IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT n, t, k, lead(t) OVER (PARTITION BY n ORDER BY t) AS following, max(t) OVER () AS newest FROM d),
s AS (
  SELECT n, first(t ORDER BY coalesce(following, newest) - t DESC, t) AS lo,
    first(coalesce(following, newest) ORDER BY coalesce(following, newest) - t DESC, t) AS hi, sum(k) AS k
  FROM g GROUP BY n)
SELECT n AS station_number, lo AS silent_from, hi AS silent_until,
  NOT EXISTS (SELECT 1 FROM d WHERE d.n = s.n AND d.t = s.hi) AS ongoing,
  (SELECT count(*) FROM trip_history h WHERE h.end_station_number = s.n
    AND h.end_date AT TIME ZONE 'UTC' > s.lo AND h.end_date AT TIME ZONE 'UTC' < s.hi) AS arrivals,
  CAST(k AS BIGINT) AS departures
FROM s
"""


def demand_forecast(trips: DataFrame, first_day: str = FORECAST_DAY) -> DataFrame:
    """Expected and actual departures per station and hour of the week from ``first_day``.

    The forecast is the weighted mean of the same hour in all weeks since the station's first
    departure; each week counts ``WEEK_DECAY`` times as much as the one after it.
    """
    midnight = dt.datetime.fromisoformat(first_day).replace(tzinfo=dt.timezone.utc)
    begin = int(midnight.timestamp()) * 1_000_000
    hour = F.call_function("div", _start_of(F.unix_micros("start_date") - begin, _HOUR), F.lit(_HOUR))
    counts = (trips.where("start_station_number IS NOT NULL").select("start_station_number", hour.alias("hour"))
              .where(F.col("hour") < _WEEK_HOURS).groupBy("start_station_number", "hour")
              .agg(F.count(F.lit(1)).alias("departures"))
              .withColumn("slot", F.pmod("hour", F.lit(_WEEK_HOURS)))
              .withColumn("weeks_ago", F.call_function("div", F.col("slot") - F.col("hour"), F.lit(_WEEK_HOURS))))

    def in_week(ago: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("weeks_ago") == ago, F.col("departures"))), F.lit(0))

    past = F.when(F.col("weeks_ago") > 0, F.col("departures") * F.pow(F.lit(WEEK_DECAY), F.col("weeks_ago") - 1))
    slots = counts.groupBy("start_station_number", "slot").agg(
        F.sum(past).alias("weighted"), in_week(0).alias("departures"), in_week(1).alias("last_week"))
    stations = counts.groupBy("start_station_number").agg(F.max("weeks_ago").alias("weeks")).where("weeks > 0").select(
        "start_station_number", ((1 - F.pow(F.lit(WEEK_DECAY), "weeks")) / (1 - WEEK_DECAY)).alias("weight"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_WEEK_HOURS - 1).cast("long"))).alias("slot"))
    none = F.lit(0).cast("long")
    return stations.join(slots, ["start_station_number", "slot"], "left").select(
        "start_station_number", F.timestamp_micros(F.lit(begin) + F.col("slot") * _HOUR).alias("hour_start"),
        F.coalesce(F.col("weighted") / F.col("weight"), F.lit(0.0)).alias("forecast"),
        F.coalesce("departures", none).alias("departures"), F.coalesce("last_week", none).alias("last_week"))


def station_demand_forecast(spark: SparkSession, data_dir: str, first_day: str = FORECAST_DAY) -> DataFrame:
    return demand_forecast(read_trip_history(spark, data_dir), first_day)


STATION_DEMAND_FORECAST_SQL = f"""
WITH t AS (
  SELECT start_station_number AS n, floor(epoch(start_date - TIMESTAMPTZ '{FORECAST_DAY} 00:00:00+00') / 3600) AS h
  FROM trip_history WHERE start_station_number IS NOT NULL AND start_date IS NOT NULL),
s AS (SELECT n, CAST(ceil(-min(h) / 168) AS BIGINT) AS weeks FROM t GROUP BY n HAVING min(h) < 0),
g AS (SELECT n, weeks, unnest(range(168)) AS slot FROM s)
SELECT g.n AS start_station_number, TIMESTAMP '{FORECAST_DAY}' + to_hours(CAST(slot AS INTEGER)) AS hour_start,
  coalesce(sum({WEEK_DECAY} ** ((slot - h) / 168 - 1)) FILTER (h < 0), 0)
    / list_sum(list_transform(range(any_value(weeks)), lambda w: {WEEK_DECAY} ** w)) AS forecast,
  count(h) FILTER (h = slot) AS departures, count(h) FILTER (h = slot - 168) AS last_week
FROM g LEFT JOIN t ON t.n = g.n AND h <= slot AND (slot - h) % 168 = 0
GROUP BY g.n, slot
"""
