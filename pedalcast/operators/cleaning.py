"""The rules that decide which raw trips count as demand.

A trip is *valid* if both its times are readable, it lasts more than nothing and at most five
hours, and its start station has a numeric id. Repeated rows are kept.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from pedalcast.functions.clock import floor_hour
from pedalcast.functions.parsing import parse_time, station_location
from pedalcast.schemas import (
    CLEAN_TRIPS_SCHEMA,
    HOUR_COL,
    LOCATION_COL,
    REJECTED_TRIPS_SCHEMA,
)

MAX_DURATION = timedelta(hours=5)


def parse_trips(trips: DataFrame) -> DataFrame:
    """Add ``start_time``, ``end_time``, ``duration`` and the pickup location and hour.

    Every row is kept; what cannot be read is null.
    """
    parsed = {
        "start_time": parse_time(col("started_at")),
        "end_time": parse_time(col("ended_at")),
        LOCATION_COL: station_location(col("start_station_id")),
    }
    duration = (col("end_time") - col("start_time")).alias("duration")
    # Filters are not pushed through a generator. Without this one-row generator, each condition
    # on a parsed value would get its own copy of the parsing.
    parsed_once = inline(array(struct(*parsed, duration)))
    return (
        trips.withColumns(parsed)
        .select(*trips.columns, parsed_once)
        .withColumn(HOUR_COL, floor_hour("start_time"))
    )


def first_violated_rule(max_duration: timedelta | None = MAX_DURATION) -> Column:
    """The first rule that a parsed trip breaks, or null. ``None`` lifts the duration limit."""
    duration = col("duration")
    too_long = lit(False) if max_duration is None else duration > lit(max_duration)
    return (
        when(isnull("started_at") | isnull("ended_at"), "missing_time")
        .when(duration.isNull(), "bad_time")
        .when(duration <= lit(timedelta(0)), "not_positive")
        .when(too_long, "too_long")
        .when(isnull("start_station_id"), "missing_station")
        .when(isnull(LOCATION_COL), "bad_station")
    )


def filter_valid_trips(
    trips: DataFrame, max_duration: timedelta | None = MAX_DURATION
) -> DataFrame:
    """The valid trips, with their raw columns and those of :func:`parse_trips`."""
    return parse_trips(trips).filter(first_violated_rule(max_duration).isNull())


def to_clean_trips(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """The valid trips in the layout of the clean table, with times in place of their text."""
    typed = {
        "started_at": col("start_time"),
        "ended_at": col("end_time"),
        # The cast gives whole seconds, so the interval is stretched a millionfold first.
        "duration_us": (col("duration") * 1_000_000).cast("long"),
    }
    return (
        filter_valid_trips(trips)
        .withColumns(typed)
        .select(*CLEAN_TRIPS_SCHEMA.names, *extra_columns)
    )


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """The raw text of the trips that are not valid, each with the first rule it breaks."""
    return (
        parse_trips(trips)
        .withColumn("reason", first_violated_rule())
        .filter(col("reason").isNotNull())
        .select(*REJECTED_TRIPS_SCHEMA.names)
    )
