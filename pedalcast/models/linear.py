"""Linear regression of demand on its lags, used as an interpretable baseline."""

from itertools import compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, stddev_pop

from pedalcast.operators.splitting import filter_complete_rows
from pedalcast.runtime import create_empty_df, create_local_df
from pedalcast.schemas import DOUBLE, LABEL_COL, LAG_COLUMNS, LONG, STRING, build_schema

COEFFICIENTS_SCHEMA = build_schema(
    term=STRING, coefficient=DOUBLE, n_rows=LONG, mae=DOUBLE
)


def fit_lag_weights(features: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Fit a ridge regression of the target on the unscaled lags, using all complete rows.

    Minimizes MSE plus ``penalty`` times the sum of squared weights; the intercept is not penalized.
    The normal equations are aggregated on the executors in one pass. Returns one row per term with
    the training ``mae``, or an empty DataFrame if there are no complete rows.
    """
    spark = features.sparkSession
    complete_df = filter_complete_rows(features)
    is_varying = array(*[expr(f"min({name}) < max({name})") for name in LAG_COLUMNS])
    n_rows, label_stddev, varying_mask = complete_df.agg(
        count("*"), stddev_pop(LABEL_COL), is_varying
    ).first()
    if not n_rows:
        return create_empty_df(spark, COEFFICIENTS_SCHEMA)
    # Drop constant lags: their weight is 0, and they make Spark fall back to an inexact solver.
    lags = list(compress(LAG_COLUMNS, varying_mask)) or [LAG_COLUMNS[0]]
    # Spark divides the penalty by the label's standard deviation, so multiply to cancel it out.
    ridge = LinearRegression(
        labelCol=LABEL_COL,
        regParam=penalty * label_stddev,
        standardization=False,
        solver="normal",
    )
    model = ridge.fit(
        VectorAssembler(inputCols=lags, outputCol="features").transform(complete_df)
    )

    weights = {"intercept": model.intercept, **dict.fromkeys(LAG_COLUMNS, 0.0)}
    weights.update(zip(lags, model.coefficients.toArray()))
    metrics = {"n_rows": n_rows, "mae": model.summary.meanAbsoluteError}
    terms = [
        {"term": term, "coefficient": weight, **metrics}
        for term, weight in weights.items()
    ]
    return create_local_df(spark, terms, COEFFICIENTS_SCHEMA)
