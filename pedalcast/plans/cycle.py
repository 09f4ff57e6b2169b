"""End-to-end forecast pipeline: feature generation, training, scoring and ranking."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pedalcast.errors import NotEnoughDataError
from pedalcast.functions.clock import timestamp_ntz_literal, to_epoch_hour, to_naive_utc
from pedalcast.functions.metrics import with_figures
from pedalcast.functions.serving import ride_count
from pedalcast.models.boosting import Boosting
from pedalcast.models.ensemble import DEMAND_MODEL
from pedalcast.operators.ranking import get_latest_per_location
from pedalcast.operators.series import HourlyDemand
from pedalcast.operators.splitting import at_or_after_hour, has_all_inputs
from pedalcast.operators.windows import build_lag_windows
from pedalcast.plans.training import run_training
from pedalcast.reports.predictions import with_rank
from pedalcast.runtime import checkpoint_reliably
from pedalcast.schemas import (
    HOUR_COL,
    LABEL_COL,
    LOCATION_COL,
    PREDICTED_RIDES_COL,
    PREDICTION_TIME_COL,
    WINDOW_HOURS,
)
from pedalcast.storage.store import Store
from pedalcast.storage.table import IdempotencyToken


def run_forecast_cycle(
    store: Store,
    trips: DataFrame,
    run_time: datetime,
    model_name: str = DEMAND_MODEL,
    hyperparams: Boosting = Boosting(),
) -> DataFrame:
    """Run the pipeline from raw trips to ranked predictions for all locations, adding no noise.

    Each stage reads the previous stage's stored output and tags its own write with an idempotency
    token based on the run time. Rerunning with the same run time skips completed stages and does
    not publish a duplicate model version.
    """
    token = IdempotencyToken(f"cycle {to_naive_utc(run_time).isoformat()}")

    if not store.features.holds(token):
        demand = HourlyDemand.from_trips(trips)
        if demand.hours <= WINDOW_HOURS:
            raise NotEnoughDataError(
                f"the valid trips span {demand.hours} hours: no window exists"
            )
        store.features.upsert(build_lag_windows(demand), token, fold=demand.days)

    version = store.models.published_by(model_name, token.source)
    if version is None:
        version = run_training(store, model_name, hyperparams, token.source).version

    score = store.models.load(model_name, version).score().alias("score")
    latest_windows = _get_latest_windows(store.features.read()).filter(has_all_inputs())
    scored = checkpoint_reliably(
        latest_windows.select(col(LOCATION_COL).alias("location_id"), LABEL_COL, score)
    )
    prediction_time = timestamp_ntz_literal(run_time)
    batch = scored.select(
        "location_id",
        ride_count(col("score")).alias(PREDICTED_RIDES_COL),
        prediction_time.alias(PREDICTION_TIME_COL),
    )
    store.predictions.upsert(batch, token)

    stored_batch = store.predictions.read(store.predictions.slices_of(batch)).filter(
        col(PREDICTION_TIME_COL) == prediction_time
    )
    ranked = with_rank(stored_batch.join(scored, "location_id", "left")).select(
        "location_id",
        PREDICTION_TIME_COL,
        LABEL_COL,
        "score",
        PREDICTED_RIDES_COL,
        "place",
        lit(version).cast("long").alias("model_version"),
    )
    metrics = store.models.metrics(model_name, version)
    return with_figures(
        ranked, mae=metrics["mae"], baseline_mae=metrics["baseline_mae"]
    )


def _get_latest_windows(features: DataFrame) -> DataFrame:
    """Return the latest window for each location.

    Key columns are scanned first to find a lower bound, so older history is not read or sorted.
    """
    latest_hours = features.groupBy(LOCATION_COL).agg(F.max(HOUR_COL).alias(HOUR_COL))
    (cutoff_hour,) = latest_hours.agg(to_epoch_hour(F.min(HOUR_COL))).first()
    return get_latest_per_location(features.filter(at_or_after_hour(cutoff_hour or 0)))
