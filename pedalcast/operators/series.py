"""Hourly demand per location, as sparse counts and as dense, gap-filled time series.

Trips are partially aggregated by location and hour before the first shuffle, which reduces skew
from busy stations. Only those counts are shuffled from then on. Missing hours are zero-filled
after the last shuffle, one block of hours at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from pedalcast.functions.arrays import posexplode_non_empty
from pedalcast.functions.clock import (
    HOURS_PER_WEEK,
    dates_in_hour_range,
    to_epoch_hour,
    from_epoch_hour,
)
from pedalcast.operators.cleaning import filter_valid_trips
from pedalcast.runtime import checkpoint_reliably, spread
from pedalcast.schemas import HOUR_COL, LOCATION_COL

BLOCK_HOURS = 4 * HOURS_PER_WEEK
TOP_LOCATIONS = 3


def count_pickups(
    trips: DataFrame, *extra_aggs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Count valid trips as ``rides`` by location, start hour and ``per``, plus ``extra_aggs``."""
    return (
        filter_valid_trips(trips)
        .groupBy(*per, LOCATION_COL, to_epoch_hour("start_time").alias(HOUR_COL))
        .agg(count("*").alias("rides"), *extra_aggs)
        .withColumn(HOUR_COL, from_epoch_hour(HOUR_COL))
    )


def sum_rides_by_location(counts: DataFrame) -> DataFrame:
    """Sum ``rides`` by location."""
    return counts.groupBy(LOCATION_COL).agg(F.sum("rides").alias("rides"))


def get_busiest_locations(counts: DataFrame, n: int = TOP_LOCATIONS) -> DataFrame:
    """Return the top ``n`` locations by total rides, breaking ties by lowest id."""
    return sum_rides_by_location(counts).orderBy(desc("rides"), LOCATION_COL).limit(n)


@dataclass(frozen=True)
class HourlyDemand:
    """An hourly time series for each of ``locations`` over a shared time range.

    ``counts`` is sparse: hours without a row have zero rides. ``first`` and ``last`` are the
    inclusive bounds of the range, in epoch hours.
    """

    counts: DataFrame
    locations: DataFrame
    first: int
    last: int

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "HourlyDemand":
        """Build demand over the full time range of stored or checkpointed ``counts``."""
        first, last = counts.agg(
            to_epoch_hour(F.min(HOUR_COL)), to_epoch_hour(F.max(HOUR_COL))
        ).first()
        if first is None:
            first, last = 0, -1
        return cls(counts, counts.select(LOCATION_COL).distinct(), first, last)

    @classmethod
    def from_trips(cls, trips: DataFrame, *extra_aggs: Column) -> "HourlyDemand":
        """Aggregate raw trips, checkpointing the counts so the trips are scanned only once."""
        return cls.from_counts(checkpoint_reliably(count_pickups(trips, *extra_aggs)))

    @property
    def hours(self) -> int:
        """The number of hours in the time range."""
        return self.last - self.first + 1

    @property
    def days(self) -> list[str]:
        """The dates that overlap the time range."""
        return dates_in_hour_range(self.first, self.last)

    def busiest(self, n: int | None = TOP_LOCATIONS) -> "HourlyDemand":
        """Keep the ``n`` busiest locations, or all if ``None``. The time range is unchanged."""
        if n is None:
            return self
        top_locations = get_busiest_locations(self.counts, n).select(LOCATION_COL)
        return replace(
            self,
            counts=self.counts.join(top_locations, LOCATION_COL, "semi"),
            locations=top_locations,
        )


@dataclass(frozen=True)
class Blocks:
    """Epoch hours ``first`` to ``last`` split into blocks with ``history`` hours of lookback each.

    The overlap makes every block self-contained, so no task needs a location's whole series.
    """

    first: int
    last: int
    history: int = 0
    length: int = BLOCK_HOURS

    def start_of(self, epoch_hour: Column) -> Column:
        """Return the start hour of the block containing ``epoch_hour``."""
        return epoch_hour - pmod(epoch_hour - self.first, self.length)

    def starts(self, min_hour: Column, max_hour: Column) -> Column:
        """Explode into the start hour of each block overlapping ``[min_hour, max_hour]``."""
        block_starts = sequence(
            self.start_of(min_hour), greatest(min_hour, max_hour), lit(self.length)
        )
        return explode(when(min_hour <= max_hour, block_starts)).alias("block_start")


def build_dense_blocks(
    demand: HourlyDemand,
    blocks: Blocks,
    only: DataFrame | None = None,
    gap: int | None = 0,
) -> DataFrame:
    """Build one row per location and block, with ``block_start``, ``block_end`` and ``series``.

    ``series`` is an array of hourly counts from ``block_start - history`` to ``block_end``, with
    missing hours filled with ``gap``. ``only`` restricts the result to the given pairs of location
    and ``block_start``, which must be distinct.
    """
    block_key = [LOCATION_COL, "block_start"]
    first_hour = lit(blocks.first)
    last_hour = lit(blocks.last)
    epoch_hour = col("number")
    readings = demand.counts.select(
        LOCATION_COL, to_epoch_hour(HOUR_COL).alias("number"), "rides"
    ).select(
        "*",
        blocks.starts(
            greatest(epoch_hour, first_hour),
            least(epoch_hour + blocks.history, last_hour),
        ),
    )
    # The collected list is bounded: at most one reading per hour of the block and its lookback.
    sorted_readings = sort_array(collect_list(struct("number", "rides")))
    sparse_blocks = (
        spread(readings, *block_key)
        .groupBy(block_key)
        .agg(sorted_readings.alias("readings"))
    )
    target_blocks = (
        demand.locations.select(LOCATION_COL, blocks.starts(first_hour, last_hour))
        if only is None
        else only
    )
    block_end = least(col("block_start") + (blocks.length - 1), last_hour)
    series = _fill_series(
        col("readings"), col("block_start") - blocks.history, block_end, gap
    )
    return (
        spread(target_blocks, *block_key)
        .join(sparse_blocks.hint("merge"), block_key, "left")
        .withColumns({"block_end": block_end, "series": series})
        .drop("readings")
    )


def _fill_series(
    readings: Column, first_hour: Column, last_hour: Column, fill_value: int | None
) -> Column:
    """Gap-fill sorted readings (may be null) to one count per hour in the inclusive range."""
    fill_literal = lit(fill_value).cast("long")

    def fill_preceding_gap(reading: Column, index: Column) -> Column:
        previous_hour = coalesce(get(readings, index - 1)["number"], first_hour - 1)
        padding = array_repeat(fill_literal, reading["number"] - previous_hour - 1)
        return array_append(padding, reading["rides"])

    filled_prefix = coalesce(flatten(transform(readings, fill_preceding_gap)), array())
    last_observed_hour = coalesce(
        try_element_at(readings, lit(-1))["number"], first_hour - 1
    )
    return concat(
        filled_prefix, array_repeat(fill_literal, last_hour - last_observed_hour)
    )


def fill_missing_hours(demand: HourlyDemand) -> DataFrame:
    """Return one row per location and hour in the time range, zero-filling missing ``rides``."""
    return (
        build_dense_blocks(demand, Blocks(demand.first, demand.last))
        .select(
            LOCATION_COL,
            "block_start",
            posexplode_non_empty("series", "offset", "rides"),
        )
        .select(
            LOCATION_COL,
            from_epoch_hour(col("block_start") + col("offset")).alias(HOUR_COL),
            "rides",
        )
    )
