"""Recursive multi-step demand forecasting.

A stored lag window describes an hour whose demand is already known. Each forecast step slides it
forward: the oldest lag is dropped and the latest count, observed or predicted, is appended.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, date_sub

from pedalcast.functions.arrays import posexplode_non_empty
from pedalcast.functions.clock import HOURS_PER_DAY, to_epoch_hour, from_epoch_hour
from pedalcast.functions.metrics import error_summary
from pedalcast.functions.serving import ride_count
from pedalcast.models.ensemble import Ensemble, to_input_matrix, matrix_to_list_array
from pedalcast.operators.ranking import get_latest_per_location
from pedalcast.operators.splitting import filter_complete_rows
from pedalcast.schemas import (
    HOUR_COL,
    INPUT_COLUMNS,
    LABEL_COL,
    LAG_COLUMNS,
    LOCATION_COL,
)


def forecast_ahead(
    features: DataFrame, model: Ensemble, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Forecast ``hours`` steps past each location's latest complete window, without adding noise."""
    step = col("index") + 1
    return (
        get_latest_per_location(filter_complete_rows(features))
        .select(LOCATION_COL, HOUR_COL, _forecast_recursively(model, hours))
        .select(
            col(LOCATION_COL).alias("location_id"),
            step.alias("step"),
            from_epoch_hour(to_epoch_hour(HOUR_COL) + step).alias("forecast_hour"),
            "score",
            ride_count(col("score")).alias("predicted_rides"),
        )
    )


def evaluate_by_horizon(features: DataFrame, model: Ensemble) -> DataFrame:
    """Backtest the day-ahead forecast from every midnight and report errors per horizon step.

    ``naive_mae`` is the MAE of repeating the previous day. A day's last window holds all its hourly
    counts, so each forecast joins to a single row of actuals. Both windows must be complete.
    """
    hourly_counts = array(*(*LAG_COLUMNS, LABEL_COL)[-HOURS_PER_DAY:])
    end_of_day_df = (
        filter_complete_rows(features)
        .filter(F.hour(HOUR_COL) == HOURS_PER_DAY - 1)
        .withColumns({"day": col(HOUR_COL).cast("date"), "counts": hourly_counts})
    )
    next_day_df = end_of_day_df.select(
        LOCATION_COL,
        date_sub("day", 1).alias("day"),
        col("counts").alias("next_counts"),
    )
    actual = col("next_counts")[col("index")]
    return (
        end_of_day_df.join(next_day_df, [LOCATION_COL, "day"])
        .select("counts", "next_counts", _forecast_recursively(model, HOURS_PER_DAY))
        .groupBy((col("index") + 1).alias("step"))
        .agg(
            count("*").alias("n_forecasts"),
            *error_summary(ride_count(col("score")) - actual),
            avg(F.abs(col("counts")[col("index")] - actual)).alias("naive_mae"),
        )
    )


def _forecast_recursively(model: Ensemble, hours: int) -> Column:
    """Return a generator column of ``index`` and ``score`` for the hours after a complete window.

    Each served count is fed back as the latest lag of the next step. Rows are independent, so all
    steps of a batch run in one pass.
    """
    if hours < 1:
        raise ValueError("forecast at least one hour ahead")

    @arrow_udf("array<double>")
    def score_horizon(target: pa.Array, *columns: pa.Array) -> pa.Array:
        inputs = to_input_matrix(columns)
        latest_counts = target.to_numpy()
        scores = []
        for _ in range(hours):
            inputs = _advance_one_hour(inputs, latest_counts)
            scores.append(model.scores(inputs))
            latest_counts = np.floor(scores[-1].clip(min=0))
        return matrix_to_list_array(np.array(scores))

    return posexplode_non_empty(
        score_horizon(LABEL_COL, *INPUT_COLUMNS), "index", "score"
    )


def _advance_one_hour(inputs: np.ndarray, latest_counts: np.ndarray) -> np.ndarray:
    _, *lags, hour, weekday, location = inputs
    day_offset, next_hour = np.divmod(hour + 1, HOURS_PER_DAY)
    return np.array(
        [*lags, latest_counts, next_hour, (weekday + day_offset) % 7, location]
    )
