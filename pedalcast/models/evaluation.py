"""Evaluate published models on the stored features, using only complete rows.

When comparing many forecasts of the same row, each Arrow batch is pre-aggregated to error sums
within its task. The table is scanned once, and only a few values per forecast are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    least,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pedalcast.functions.metrics import error_summary, mean_absolute_error
from pedalcast.functions.serving import ride_count
from pedalcast.models.ensemble import Ensemble, to_input_matrix, load_ensembles
from pedalcast.operators.splitting import filter_complete_rows
from pedalcast.runtime import checkpoint_reliably, create_local_df
from pedalcast.schemas import (
    DOUBLE,
    INPUT_COLUMNS,
    INT,
    LABEL_COL,
    LAG_COLUMNS,
    LOCATION_COL,
    LONG,
    MODEL_KEY,
    STRING,
    build_schema,
)

# Maximum trees when batching models into one pass over the features (tens of megabytes).
TREES_PER_PASS = 10_000

ERROR_SUMS_SCHEMA = build_schema(
    forecast_no=INT, n_rows=LONG, absolute=DOUBLE, squared=DOUBLE, signed=DOUBLE
)
_MODEL_INDEX_SCHEMA = build_schema(
    forecast_no=INT, model_name=STRING, model_version=LONG
)


def compute_error_sums(
    forecasts: Iterable[np.ndarray], target: np.ndarray
) -> pa.RecordBatch:
    """Return one ``ERROR_SUMS_SCHEMA`` row per forecast of ``target``, numbered from 0."""
    errors = (forecast - target for forecast in forecasts)
    sums = [
        dict(
            zip(
                ERROR_SUMS_SCHEMA.names,
                (index, len(e), np.abs(e).sum(), (e * e).sum(), e.sum()),
            )
        )
        for index, e in enumerate(errors)
    ]
    return pa.RecordBatch.from_pylist(sums, to_arrow_schema(ERROR_SUMS_SCHEMA))


def aggregate_errors(error_sums: DataFrame) -> DataFrame:
    """Aggregate per-batch error sums into ``n_rows``, ``mae``, ``rmse`` and ``bias`` per forecast."""
    n_rows = F.sum("n_rows")
    return error_sums.groupBy("forecast_no").agg(
        n_rows.alias("n_rows"),
        (F.sum("absolute") / n_rows).alias("mae"),
        sqrt(F.sum("squared") / n_rows).alias("rmse"),
        (F.sum("signed") / n_rows).alias("bias"),
    )


def _evaluate_forecasts(
    features: DataFrame, forecast_fn: Callable[[np.ndarray], Iterable[np.ndarray]]
) -> DataFrame:
    def sum_batch_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_input_matrix(batch.columns)
            yield compute_error_sums(forecast_fn(values[:-1]), values[-1])

    complete_df = filter_complete_rows(features).select(*INPUT_COLUMNS, LABEL_COL)
    return aggregate_errors(complete_df.mapInArrow(sum_batch_errors, ERROR_SUMS_SCHEMA))


def compare_versions(
    features: DataFrame, registry: DataFrame, trees: DataFrame
) -> DataFrame:
    """Evaluate every registered version with saved trees. ``place`` is its MAE rank per model name."""
    spark = features.sparkSession
    tree_counts = (
        trees.join(registry, list(MODEL_KEY), "semi").groupBy(*MODEL_KEY).count()
    )

    def evaluate_models(keys: list[tuple[str, int]]) -> DataFrame:
        index_rows = [
            dict(zip(_MODEL_INDEX_SCHEMA.names, (n, *key)))
            for n, key in enumerate(keys)
        ]
        model_index = create_local_df(spark, index_rows, _MODEL_INDEX_SCHEMA)
        models = load_ensembles(trees.join(model_index, list(MODEL_KEY), "semi"))
        errors = _evaluate_forecasts(
            features, lambda inputs: (models[key].scores(inputs) for key in keys)
        )
        return errors.join(model_index, "forecast_no")

    errors = reduce(
        DataFrame.unionByName,
        map(evaluate_models, _batch_models(sorted(tree_counts.collect()))),
    )
    rank_window = Window.partitionBy("model_name").orderBy("mae", "model_version")
    return errors.join(registry, list(MODEL_KEY)).select(
        *MODEL_KEY,
        "n_rows",
        "mae",
        "rmse",
        "bias",
        col("metrics")["mae"].alias("registered_mae"),
        row_number().over(rank_window).alias("place"),
    )


def _batch_models(
    tree_counts: Iterable[tuple[str, int, int]],
) -> Iterator[list[tuple[str, int]]]:
    """Batch model keys to bound the number of trees scored in each pass over the features."""
    keys, n_batch_trees = [], 0
    for name, version, n_trees in tree_counts:
        if keys and n_batch_trees + n_trees > TREES_PER_PASS:
            yield keys
            keys, n_batch_trees = [], 0
        keys.append((name, version))
        n_batch_trees += n_trees
    yield keys


def compute_error_curve(features: DataFrame, model: Ensemble) -> DataFrame:
    """Compute the error after each tree. ``is_best`` flags the lowest MAE; ties go to fewer trees."""
    errors = _evaluate_forecasts(features, model.staged_scores)
    n_trees = (col("forecast_no") + 1).alias("n_trees")
    curve = checkpoint_reliably(errors.select(n_trees, "n_rows", "mae", "rmse"))
    best_n_trees = curve.agg(min_by("n_trees", struct("mae", "n_trees"))).scalar()
    return curve.withColumn("is_best", col("n_trees") == best_n_trees)


def evaluate_by_week_hour(features: DataFrame, model: Ensemble) -> DataFrame:
    """Compute MAE and bias of the raw score and served count, per stored weekday and hour of day."""
    score = col("score")
    served_count = ride_count(col("score"))
    return (
        filter_complete_rows(features)
        .withColumn("score", model.score())
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            count("*").alias("n_rows"),
            mean_absolute_error(score).alias("mae"),
            avg(score - col(LABEL_COL)).alias("bias"),
            mean_absolute_error(served_count).alias("served_mae"),
            avg(served_count - col(LABEL_COL)).alias("served_bias"),
        )
    )


def compute_skill_by_location(features: DataFrame, model: Ensemble) -> DataFrame:
    """Compare the model with a naive last-hour baseline for each location.

    ``skill`` is the relative reduction in MAE over the baseline. It is negative where the global
    model is worse than the baseline, and null where the baseline MAE is zero.
    """
    return (
        filter_complete_rows(features)
        .withColumn("score", model.score())
        .groupBy(LOCATION_COL)
        .agg(
            count("*").alias("n_rows"),
            *error_summary(col("score") - col(LABEL_COL)),
            mean_absolute_error(col(LAG_COLUMNS[-1])).alias("naive_mae"),
        )
        .withColumn("skill", 1 - try_divide("mae", "naive_mae"))
    )


def evaluate_baselines(features: DataFrame) -> DataFrame:
    """Compute the MAE of three naive baselines per location and report the ``best`` one.

    The baselines are the last hour, the same hour yesterday and the window mean. Errors are summed
    as integer multiples of 1/28 ride so that ties are exact; ties go to the first baseline listed.
    """
    n_lags = len(LAG_COLUMNS)

    def scale_column(name: str) -> Column:
        return col(name).cast("long") * n_lags

    baselines = {
        "last_hour": scale_column(LAG_COLUMNS[-1]),
        "yesterday": scale_column(LAG_COLUMNS[-24]),
        "window_mean": expr(" + ".join(["0L", *LAG_COLUMNS])),
    }
    error_sums = [
        F.sum(F.abs(value - scale_column(LABEL_COL))).alias(name)
        for name, value in baselines.items()
    ]
    best_baseline = coalesce(
        *[when(col(name) == least(*baselines), name) for name in baselines]
    )
    mae_columns = [
        (col(name) / (col("n_rows") * n_lags)).alias(f"mae_{name}")
        for name in baselines
    ]
    return (
        filter_complete_rows(features)
        .groupBy(LOCATION_COL)
        .agg(count("*").alias("n_rows"), *error_sums)
        .select(LOCATION_COL, "n_rows", *mae_columns, best_baseline.alias("best"))
    )
