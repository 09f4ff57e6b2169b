"""Seasonal exponential smoothing: a baseline forecast that needs no trained model."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, posexplode, struct
from pyspark.sql.types import ArrayType

from pedalcast.functions.clock import HOURS_PER_DAY, to_epoch_hour, from_epoch_hour
from pedalcast.models.ensemble import matrix_to_list_array
from pedalcast.operators.series import HourlyDemand
from pedalcast.runtime import spread
from pedalcast.schemas import DOUBLE, HOUR_COL, LOCATION_COL, LONG, build_schema

_SMOOTHED_SCHEMA = build_schema(
    pickup_location_id=LONG, next_day=ArrayType(DOUBLE), mae=DOUBLE
)
# Size limit (hours x locations) for the dense, zero-filled matrix that a task builds per chunk.
_MATRIX_CELLS = 2**23


def forecast_with_smoothing(
    demand: HourlyDemand, level_rate: float = 0.1, season_rate: float = 0.2
) -> DataFrame:
    """Forecast the 24 hours after the series from a level plus an hour-of-day seasonal component.

    The first day initializes both. Each later hour updates them by their smoothing rate times the
    one-step-ahead error; ``mae`` is computed over those errors. Series of a day or less give no rows.

    The recurrence is sequential in time but independent across locations. Only hours with rides
    are shuffled, and each task then iterates over time, vectorized across locations.
    """
    n_hours = demand.hours

    def smooth_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max(_MATRIX_CELLS // n_hours, 1)):
                offsets, rides = chunk["readings"].flatten().flatten()
                counts = np.zeros((n_hours, chunk.num_rows))
                counts[offsets, pc.list_parent_indices(chunk["readings"])] = rides
                next_day, mae = _smooth(counts, level_rate, season_rate)
                columns = [chunk[LOCATION_COL], matrix_to_list_array(next_day), mae]
                yield pa.record_batch(columns, _SMOOTHED_SCHEMA.names)

    # collect_list is bounded: a location has at most one reading per hour of the series.
    reading = struct((to_epoch_hour(HOUR_COL) - demand.first).alias("offset"), "rides")
    forecast_hour = from_epoch_hour(col("ahead") + (demand.last + 1)).alias(
        "forecast_hour"
    )
    return (
        spread(demand.counts.filter(lit(n_hours > HOURS_PER_DAY)), LOCATION_COL)
        .groupBy(LOCATION_COL)
        .agg(collect_list(reading).alias("readings"))
        .mapInArrow(smooth_batches, _SMOOTHED_SCHEMA)
        .select(LOCATION_COL, posexplode("next_day").alias("ahead", "forecast"), "mae")
        .select(LOCATION_COL, forecast_hour, "forecast", "mae")
    )


def _smooth(
    counts: np.ndarray, level_rate: float, season_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next-day forecast and MAE for each column of ``counts`` (hours x locations)."""
    level = counts[:HOURS_PER_DAY].mean(axis=0)
    seasonal = counts[:HOURS_PER_DAY] - level
    abs_error_sum = np.zeros_like(level)
    for hour in range(HOURS_PER_DAY, len(counts)):
        error = counts[hour] - level - seasonal[hour % HOURS_PER_DAY]
        level += level_rate * error
        seasonal[hour % HOURS_PER_DAY] += season_rate * error
        abs_error_sum += np.abs(error)
    return level + np.roll(seasonal, -len(counts), axis=0), abs_error_sum / (
        len(counts) - HOURS_PER_DAY
    )
