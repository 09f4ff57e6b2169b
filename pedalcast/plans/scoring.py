"""Jobs that score the feature table and write to the prediction table.

Stored windows are scored as is, so each prediction is for the window's own target hour. To forecast
further ahead, see :mod:`pedalcast.models.forecasting`. A small amount of deterministic noise is
added to served counts so that the demo dashboard varies; set the amplitude to 0 to disable it.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pedalcast.functions.clock import timestamp_ntz_literal
from pedalcast.functions.serving import NOISE_AMPLITUDE, uniform_noise, ride_count
from pedalcast.models.ensemble import DEMAND_MODEL, Ensemble
from pedalcast.operators.ranking import get_latest_per_location
from pedalcast.operators.series import TOP_LOCATIONS
from pedalcast.operators.splitting import has_all_inputs
from pedalcast.runtime import run_concurrently, checkpoint_reliably
from pedalcast.schemas import (
    TIMESTAMP_NTZ,
    HOUR_COL,
    INPUT_COLUMNS,
    LOCATION_COL,
    LONG,
    PREDICTION_KEY,
    PREDICTION_TIME_COL,
    build_schema,
)
from pedalcast.storage.store import Store
from pedalcast.storage.table import TableSpec

log = logging.getLogger(__name__)

# Predictions skipped because of a missing input, each with the hour of the incomplete feature row.
UNSCORED_ROWS = TableSpec(
    "unscored_rows",
    build_schema(
        location_id=LONG, prediction_time=TIMESTAMP_NTZ, pickup_hour=TIMESTAMP_NTZ
    ),
    PREDICTION_KEY,
    event_time=PREDICTION_TIME_COL,
)


def get_serving_inputs(features: DataFrame) -> DataFrame:
    """Return the hour and model inputs of each location's latest window, without the target."""
    return get_latest_per_location(features.select(HOUR_COL, *INPUT_COLUMNS))


def run_inference(
    store: Store,
    run_time: datetime,
    model_version: int | None = None,
    n_locations: int | None = TOP_LOCATIONS,
    model_name: str = DEMAND_MODEL,
    noise_amplitude: int = NOISE_AMPLITUDE,
) -> DataFrame:
    """Score the latest window of the ``n_locations`` lowest IDs (all if None) and store the batch.

    Defaults to the serving model version. A location whose latest row has a missing input is
    recorded in ``unscored_rows``, with no fallback to older rows. Returns the batch with its
    score and noise columns.
    """
    model = store.models.load(model_name, model_version)
    latest_rows = checkpoint_reliably(get_serving_inputs(store.features.read()))
    complete_rows = latest_rows.filter(has_all_inputs())
    if n_locations is not None:
        complete_rows = complete_rows.orderBy(LOCATION_COL).limit(n_locations)
    incomplete_rows = latest_rows.filter(~has_all_inputs())
    prediction_time = timestamp_ntz_literal(run_time)
    return _score_and_store(
        store, complete_rows, incomplete_rows, model, prediction_time, noise_amplitude
    )


def backfill_predictions(
    store: Store,
    model_version: int | None = None,
    model_name: str = DEMAND_MODEL,
    noise_amplitude: int = NOISE_AMPLITUDE,
) -> DataFrame:
    """Backfill a prediction for every stored window, using its hour as the prediction time.

    Rows with a missing input are recorded in ``unscored_rows``. Returns the scored rows.
    """
    model = store.models.load(model_name, model_version)
    features = store.features.read()
    complete_rows = features.filter(has_all_inputs())
    incomplete_rows = features.filter(~has_all_inputs())
    return _score_and_store(
        store, complete_rows, incomplete_rows, model, col(HOUR_COL), noise_amplitude
    )


def _score_and_store(
    store: Store,
    complete_rows: DataFrame,
    incomplete_rows: DataFrame,
    model: Ensemble,
    prediction_time: Column,
    noise_amplitude: int,
) -> DataFrame:
    key_cols = [
        col(LOCATION_COL).alias("location_id"),
        prediction_time.alias(PREDICTION_TIME_COL),
    ]

    def store_predictions() -> DataFrame:
        batch = checkpoint_reliably(
            complete_rows.select(*key_cols, model.score().alias("score"))
            .withColumn(
                "noise", uniform_noise(*PREDICTION_KEY, amplitude=noise_amplitude)
            )
            .withColumn("predicted_rides", ride_count(col("score") + col("noise")))
        )
        store.predictions.upsert(batch.drop("score", "noise"))
        return batch

    def report_unscored() -> None:
        if n_rows := incomplete_rows.count():
            unscored_table = store.table(UNSCORED_ROWS)
            unscored_table.upsert(incomplete_rows.select(*key_cols, HOUR_COL))
            log.warning(
                "%d rows lack an input and were not scored, see %s",
                n_rows,
                unscored_table.path,
            )

    batch, _ = run_concurrently(store.spark, store_predictions, report_unscored)
    return batch
