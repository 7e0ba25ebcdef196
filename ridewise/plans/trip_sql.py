"""SQL fragments shared by the DuckDB statements of the trip jobs.

DuckDB reads the trip times as ``TIMESTAMP WITH TIME ZONE``; the statements
turn them into plain UTC timestamps, which is how Spark returns them.
"""

TRIP_SELECT = """duration,
  start_date AT TIME ZONE 'UTC' AS start_date,
  end_date AT TIME ZONE 'UTC' AS end_date,
  start_station_number, start_station, end_station_number, end_station,
  bike_number, member_type"""

TRIP_ORDER = """start_date ASC NULLS LAST, duration ASC NULLS LAST, end_date ASC NULLS LAST,
  start_station_number ASC NULLS LAST, start_station ASC NULLS LAST,
  end_station_number ASC NULLS LAST, end_station ASC NULLS LAST,
  bike_number ASC NULLS LAST, member_type ASC NULLS LAST"""


def window_starts(length_s: int, slide_s: int, ts: str = "start_date") -> str:
    """Rows of (trip, window start) for epoch-aligned sliding windows."""
    return (f"make_timestamp((epoch_us({ts}) // ({slide_s} * 1000000::BIGINT) - r.i) "
            f"* {slide_s} * 1000000::BIGINT)")
