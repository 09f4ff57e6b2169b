"""Forecast accuracy reports that compare served predictions with actual ride counts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from pedalcast.functions.clock import to_epoch_hour
from pedalcast.functions.metrics import error_summary
from pedalcast.operators.series import HourlyDemand
from pedalcast.reports.predictions import get_latest_per_hour
from pedalcast.schemas import (
    HOUR_COL,
    LOCATION_COL,
    PREDICTED_RIDES_COL,
    PREDICTION_TIME_COL,
)


def compute_hourly_errors(predictions: DataFrame, demand: HourlyDemand) -> DataFrame:
    """Return the latest prediction per location and hour with its ``actual`` rides and ``error``.

    Hours outside the time range of the trips are excluded: their demand is unknown, not zero.
    """
    actuals = demand.counts.select(
        col(LOCATION_COL).alias("location_id"),
        to_epoch_hour(HOUR_COL).alias("number"),
        "rides",
    )
    return (
        get_latest_per_hour(predictions)
        .filter(col("number").between(demand.first, demand.last))
        .join(actuals, ["location_id", "number"], "left")
        .withColumn("actual", coalesce("rides", lit(0)))
        .withColumn("error", col(PREDICTED_RIDES_COL) - col("actual"))
    )


def compute_errors_by_location(
    predictions: DataFrame, demand: HourlyDemand
) -> DataFrame:
    """Compute totals and error metrics per predicted location, including those with no trips."""
    return (
        compute_hourly_errors(predictions, demand)
        .groupBy("location_id")
        .agg(
            count("*").alias("n_hours"),
            F.sum(PREDICTED_RIDES_COL).alias("predicted_total"),
            F.sum("actual").alias("actual_total"),
            *error_summary(col("error")),
        )
    )


def compute_errors_by_day(
    predictions: DataFrame,
    demand: HourlyDemand,
    trailing_days: int = 7,
    tolerance: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Compute daily errors, setting ``alert`` if MAE exceeds ``tolerance`` times the trailing MAE.

    The comparison uses exact integer arithmetic, so a day exactly at the threshold never alerts.
    """
    daily_totals = (
        compute_hourly_errors(predictions, demand)
        .groupBy(col(PREDICTION_TIME_COL).cast("date").alias("day"))
        .agg(
            count("*").alias("n"),
            F.sum(F.abs("error")).alias("absolute"),
            F.sum("error").alias("signed"),
        )
    )
    # Each day's totals contribute to that day and to every later day whose trailing window has it.
    days_back = col("days_back")

    def sum_where(condition: Column, *col_names: str) -> list[Column]:
        return [F.sum(when(condition, col(name))) for name in col_names]

    n, abs_error, signed_error = sum_where(days_back == 0, "n", "absolute", "signed")
    trailing_n, trailing_abs_error = sum_where(days_back > 0, "n", "absolute")
    decimal_type = "decimal(38, 0)"
    exceeds_tolerance = (
        abs_error.cast(decimal_type) * trailing_n * tolerance.denominator
        > trailing_abs_error.cast(decimal_type) * n * tolerance.numerator
    )
    return (
        daily_totals.withColumn(
            "days_back", explode(sequence(lit(0), lit(trailing_days)))
        )
        .groupBy(date_add("day", days_back).alias("prediction_date"))
        .agg(
            n.alias("n_predictions"),
            (abs_error / n).alias("mae"),
            (signed_error / n).alias("bias"),
            (trailing_abs_error / trailing_n).alias("trailing_mae"),
            coalesce(exceeds_tolerance, lit(False)).alias("alert"),
        )
        .filter(col("n_predictions").isNotNull())
    )
