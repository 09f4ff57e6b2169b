"""Per-location models, each fitted only on that location's rows.

Most locations have too little history for trees, so each gets a ridge regression on square-root
counts. The fit needs only the Gram matrix, which is additive: partial matrices are computed for
each 13-week period of a location's history, and the solver reads those instead of the raw rows.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    lit,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from pedalcast.functions.clock import HOURS_PER_WEEK, to_epoch_hour
from pedalcast.functions.counts import inverse_sqrt_transform, sqrt_transform
from pedalcast.functions.metrics import mean_absolute_error
from pedalcast.models.ensemble import to_input_matrix
from pedalcast.operators.splitting import filter_complete_rows, temporal_test_condition
from pedalcast.runtime import map_batches
from pedalcast.schemas import (
    CALENDAR_COLUMNS,
    DOUBLE,
    HOUR_COL,
    LABEL_COL,
    LAG_COLUMNS,
    LOCATION_COL,
    LONG,
    build_schema,
)
from pedalcast.storage.store import Store
from pedalcast.storage.table import TableSpec

LOCAL_INPUTS = (*LAG_COLUMNS, *CALENDAR_COLUMNS)
MIN_TRAINING_ROWS = 40
# ``weights`` holds the intercept, then one weight per local input. Null if no model was fitted.
LOCATION_MODELS = TableSpec(
    "location_models",
    build_schema(pickup_location_id=LONG, n_train=LONG, weights=ArrayType(DOUBLE)),
    (LOCATION_COL,),
)

_GRAM_MATRIX_SCHEMA = build_schema(pickup_location_id=LONG, products=ArrayType(DOUBLE))
_PERIOD_HOURS = 13 * HOURS_PER_WEEK
# L2 regularization strength for standardized inputs, as a number of pseudo-observations.
_PRIOR_ROWS = 20


def _regression_terms() -> list[Column]:
    sqrt_lags = [sqrt_transform(name).alias(name) for name in LAG_COLUMNS]
    return [lit(1.0).alias("constant"), *sqrt_lags, *map(col, CALENDAR_COLUMNS)]


def fit_per_location(
    train_df: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return a ``LOCATION_MODELS`` row per location, fitted if it has at least ``min_rows`` rows."""

    def compute_gram_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            terms = to_input_matrix(batch.columns[1:])
            locations, starts = np.unique(
                batch[LOCATION_COL].to_numpy(), return_index=True
            )
            for location, location_terms in zip(
                locations, np.split(terms, starts[1:], axis=1)
            ):
                yield location, np.einsum(
                    "ik,jk->ij", location_terms, location_terms
                ).ravel()

    def fit_models(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        partial_grams = (
            (location.as_py(), partial_gram.values.to_numpy())
            for batch in batches
            for location, partial_gram in zip(*batch.columns)
        )
        for location, group in groupby(partial_grams, itemgetter(0)):
            gram_matrix = sum(partial_gram for _, partial_gram in group).reshape(
                len(LOCAL_INPUTS) + 2, -1
            )
            n_rows = round(gram_matrix[0, 0])
            yield location, n_rows, (
                _solve_ridge(gram_matrix) if n_rows >= min_rows else None
            )

    return (
        train_df.repartition(
            LOCATION_COL, floor(to_epoch_hour(HOUR_COL) / _PERIOD_HOURS)
        )
        .sortWithinPartitions(LOCATION_COL)
        .select(
            LOCATION_COL,
            *_regression_terms(),
            sqrt_transform(LABEL_COL).alias(LABEL_COL)
        )
        .transform(map_batches, compute_gram_matrices, _GRAM_MATRIX_SCHEMA)
        .repartition(LOCATION_COL)
        .sortWithinPartitions(LOCATION_COL)
        .transform(map_batches, fit_models, LOCATION_MODELS.schema)
    )


def _solve_ridge(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the intercept and weights from the Gram matrix of ``[constant, *inputs, target]``."""
    n_rows = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / n_rows
    covariance = gram_matrix[1:, 1:] / n_rows - np.outer(means, means)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    # The added constant keeps the system non-singular when an input has near-zero variance.
    penalty = (cov_xx.diagonal() + 0.1) * _PRIOR_ROWS / n_rows
    weights = np.linalg.solve(cov_xx + np.diag(penalty), cov_xy)
    return np.append(means[-1] - weights @ means[:-1], weights)


def score_per_location(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``n_train``, ``own_model`` and ``score``; without a model, fall back to the latest lag."""
    products = zip_with(
        "weights", array(*_regression_terms()), lambda weight, term: weight * term
    )
    sqrt_score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    has_model = col("weights").isNotNull()
    columns = {
        "n_train": coalesce("n_train", lit(0)),
        "own_model": has_model,
        "score": when(has_model, inverse_sqrt_transform(col("root"))).otherwise(
            col(LAG_COLUMNS[-1])
        ),
    }
    joined_df = features.join(models, LOCATION_COL, "left").withColumn(
        "root", sqrt_score
    )
    return joined_df.withColumns(columns).drop("weights", "root")


def load_location_model(store: Store, location: int) -> list[float] | None:
    """Load a location's saved weights, or ``None`` if it had too little history for a model."""
    model_row = (
        store.table(LOCATION_MODELS)
        .read()
        .filter(col(LOCATION_COL) == location)
        .first()
    )
    return model_row["weights"] if model_row else None


def train_per_location(store: Store) -> DataFrame:
    """Fit and save a model per location, and score the last two weeks with the saved models."""
    complete_df = filter_complete_rows(store.features.read())
    is_test = temporal_test_condition(complete_df)
    models_table = store.table(LOCATION_MODELS)
    models_table.replace(fit_per_location(complete_df.filter(~is_test)))
    # Window partitions are bounded: a location has at most two weeks of hourly test rows.
    location_mae = mean_absolute_error(col("score")).over(
        Window.partitionBy(LOCATION_COL)
    )
    return score_per_location(complete_df.filter(is_test), models_table.read()).select(
        LOCATION_COL,
        HOUR_COL,
        "n_train",
        "own_model",
        LABEL_COL,
        "score",
        location_mae.alias("location_mae"),
    )
