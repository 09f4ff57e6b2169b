"""Streaming queries over incoming predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit
from pyspark.sql.streaming import StreamingQuery

from pedalcast import schemas
from pedalcast.functions.clock import floor_hour
from pedalcast.operators.cleaning import filter_valid_trips
from pedalcast.operators.ranking import top_n_per_group
from pedalcast.reports.predictions import get_latest_batch, with_rank
from pedalcast.runtime import checkpoint_reliably
from pedalcast.schemas import (
    TIMESTAMP_NTZ,
    HOUR_COL,
    LOCATION_COL,
    LONG,
    PREDICTION_KEY,
    PREDICTED_RIDES_COL,
    PREDICTION_TIME_COL,
    WRITE_ID_COL,
    build_schema,
)
from pedalcast.storage.store import Store
from pedalcast.storage.table import IdempotencyToken, TableSpec
from pedalcast.streaming.runner import start_foreach_batch
from pedalcast.streaming.trips import HOURLY_COUNTS, get_affected_keys

LEADERBOARD = TableSpec(
    "leaderboard",
    build_schema(schemas.PREDICTION_WRITES_SCHEMA, place=LONG),
    ("location_id",),
)
FORECAST_ERRORS = TableSpec(
    "forecast_errors",
    build_schema(
        location_id=LONG,
        prediction_time=TIMESTAMP_NTZ,
        predicted_rides=LONG,
        actual_rides=LONG,
        error_rides=LONG,
    ),
    PREDICTION_KEY,
    event_time=PREDICTION_TIME_COL,
)


def start_leaderboard(
    store: Store, writes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``leaderboard``, the ranking of the latest prediction batch.

    The table is initialized from the store's predictions. The latest run time never decreases, so
    the leaderboard is the only state required; writes for older batches are discarded.
    """
    leaderboard_table = store.table(LEADERBOARD)
    if not leaderboard_table.exists():
        leaderboard_table.replace(
            with_rank(get_latest_batch(store.predictions.create().read(write_ids=True)))
        )

    def update_leaderboard(batch_df: DataFrame, _: IdempotencyToken) -> None:
        candidates = (
            leaderboard_table.read()
            .drop("place")
            .unionByName(batch_df.dropna(subset=PREDICTION_KEY))
        )
        latest_writes = top_n_per_group(
            get_latest_batch(candidates), ["location_id"], [desc(WRITE_ID_COL)]
        )
        leaderboard_table.replace(with_rank(latest_writes))

    return start_foreach_batch(
        writes, store, LEADERBOARD.name, every, update_leaderboard
    )


def start_forecast_errors(
    store: Store, predictions: DataFrame, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``forecast_errors``: predicted versus actual hourly rides.

    Predictions and trips may arrive in either order, with any delay. One query reads both, so each
    micro-batch first adds its trips to the stored counts, then computes errors for its new
    predictions and for stored predictions whose location and hour received new trips.
    """
    counts_table = store.table(HOURLY_COUNTS, "forecast_error_counts").create()
    errors_table = store.table(FORECAST_ERRORS).create()
    join_keys = [LOCATION_COL, HOUR_COL]

    def with_join_keys(df: DataFrame) -> DataFrame:
        key_exprs = {
            LOCATION_COL: col("location_id"),
            HOUR_COL: floor_hour(PREDICTION_TIME_COL),
        }
        return df.select(*schemas.PREDICTIONS_SCHEMA.names).withColumns(key_exprs)

    def upsert_errors(batch_df: DataFrame, token: IdempotencyToken) -> None:
        batch_counts = checkpoint_reliably(
            batch_df.groupBy(batch_df.columns).agg(count("*").alias("rides"))
        )
        is_trip = col(PREDICTION_TIME_COL).isNull()
        pickups = batch_counts.filter(is_trip).select(*join_keys, "rides")
        counts_table.upsert(pickups, token)

        affected_dates = counts_table.slices_of(batch_counts)
        new_predictions = batch_counts.filter(~is_trip).drop("rides")
        stale_predictions = with_join_keys(errors_table.read(affected_dates)).join(
            get_affected_keys(pickups), join_keys, "semi"
        )
        to_evaluate = new_predictions.unionByName(
            stale_predictions.join(new_predictions, list(PREDICTION_KEY), "anti")
        )
        actuals = counts_table.read(affected_dates).join(
            get_affected_keys(batch_counts), join_keys, "semi"
        )
        errors_df = (
            to_evaluate.join(actuals, join_keys, "left")
            .withColumn("actual_rides", coalesce("rides", lit(0)))
            .withColumn("error_rides", col(PREDICTED_RIDES_COL) - col("actual_rides"))
        )
        errors_table.upsert(errors_df.select(*FORECAST_ERRORS.schema.names))

    keyed_predictions = with_join_keys(predictions.dropna(subset=PREDICTION_KEY))
    combined_stream = keyed_predictions.unionByName(
        filter_valid_trips(trips).select(join_keys), allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_stream, store, FORECAST_ERRORS.name, every, upsert_errors
    )
