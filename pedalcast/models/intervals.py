"""Prediction intervals for deciding how many bikes a location should hold."""

from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, percentile_approx

from pedalcast.errors import NotEnoughDataError
from pedalcast.functions.counts import inverse_sqrt_transform, sqrt_transform
from pedalcast.functions.serving import DEFAULT_SEED
from pedalcast.models.boosting import TrainingSet
from pedalcast.operators.splitting import (
    filter_complete_rows,
    random_test_condition,
    temporal_test_condition,
)
from pedalcast.runtime import checkpoint_reliably
from pedalcast.schemas import FEATURE_KEY, INPUT_COLUMNS, LABEL_COL

_CALIBRATION_FRACTION = Fraction(1, 4)


def forecast_intervals(
    features: DataFrame, level: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Forecast the last two weeks from earlier rows, with intervals of nominal coverage ``level``.

    Uses split conformal prediction: a random forest is fitted on 75% of the earlier rows, and its
    residual quantiles on the remaining 25% set the bounds. Both steps use square-root counts to
    stabilize the variance across busy and quiet hours, so intervals are wide at rush hour and
    narrow at night. ``coverage`` is the fraction of targets that fall within their interval.
    """
    complete_df = filter_complete_rows(features)
    is_test = temporal_test_condition(complete_df)
    history_df = complete_df.filter(~is_test).withColumn(
        LABEL_COL, sqrt_transform(LABEL_COL)
    )
    is_calibration = random_test_condition(history_df, _CALIBRATION_FRACTION, seed)
    training_set = TrainingSet.of(history_df.filter(~is_calibration))
    if not training_set.size:
        raise NotEnoughDataError("too few complete rows lie before the last two weeks")

    forest = RandomForestRegressor(
        labelCol=LABEL_COL, numTrees=16, maxDepth=7, minInstancesPerNode=5, seed=seed
    ).fit(training_set.vectors())
    assembler = VectorAssembler(inputCols=list(INPUT_COLUMNS), outputCol="features")

    def predict(df: DataFrame) -> DataFrame:
        return forest.transform(assembler.transform(df))

    residuals = col(LABEL_COL) - col("prediction")
    quantiles = [(1 - level) / 2, 0.5, (1 + level) / 2]
    (offsets,) = (
        predict(history_df.filter(is_calibration))
        .agg(percentile_approx(residuals, quantiles))
        .first()
    )

    bounds = [
        inverse_sqrt_transform(col("prediction") + offset).alias(name)
        for name, offset in zip(("lower_rides", "forecast", "upper_rides"), offsets)
    ]
    intervals = checkpoint_reliably(
        predict(complete_df.filter(is_test)).select(*FEATURE_KEY, LABEL_COL, *bounds)
    )
    is_covered = col(LABEL_COL).between(col("lower_rides"), col("upper_rides"))
    return intervals.withColumn(
        "coverage", intervals.agg(avg(is_covered.cast("int"))).scalar()
    )
