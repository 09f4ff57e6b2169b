"""Streaming queries that process all available input in the data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models.ensemble import load_ensemble
from pedalcast.queries.inputs import MODEL_DATASETS, create_scratch_store
from pedalcast.sources.datasets import read_dataset, stream_dataset
from pedalcast.streaming import features, predictions, trips
from pedalcast.streaming.runner import await_all


def stream_trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trip stream and count clean and quarantined trips by outcome."""
    store = create_scratch_store(spark, data_dir)
    await_all(*trips.start_validation(store, stream_dataset(spark, data_dir, "trips")))
    return trips.count_validation_outcomes(store)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count pickups per location and hour from the trip stream."""
    store = create_scratch_store(spark, data_dir)
    trips.start_hourly_counts(
        store, stream_dataset(spark, data_dir, "trips")
    ).awaitTermination()
    return store.table(trips.HOURLY_COUNTS).read()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count pickups per location and hour from a stream of ZIP archives."""
    store = create_scratch_store(spark, data_dir)
    archive_stream = stream_dataset(spark, data_dir, "trip_archives")
    trips.start_archive_counts(store, archive_stream).awaitTermination()
    return store.table(trips.ARCHIVE_COUNTS).read()


def stream_unique_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly pickups before and after deduplicating redelivered rides."""
    store = create_scratch_store(spark, data_dir)
    trip_stream = stream_dataset(spark, data_dir, "trips")
    trips.start_unique_ride_counts(store, trip_stream).awaitTermination()
    return store.table(trips.UNIQUE_RIDE_COUNTS).read()


def stream_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each location's latest lag window for scoring as trips arrive."""
    store = create_scratch_store(spark, data_dir)
    trips.start_latest_windows(
        store, stream_dataset(spark, data_dir, "trips")
    ).awaitTermination()
    return store.table(trips.LATEST_WINDOWS).read()


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each location's latest feature row for online serving as writes arrive."""
    store = create_scratch_store(spark, data_dir, "hourly_features")
    feature_stream = stream_dataset(spark, data_dir, "feature_writes")
    features.start_online_features(store, feature_stream).awaitTermination()
    return store.table(features.ONLINE_FEATURES).read()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest feature write for each key with the serving model."""
    store = create_scratch_store(spark, data_dir)
    model = load_ensemble(read_dataset(spark, data_dir, "model_trees"))
    feature_stream = stream_dataset(spark, data_dir, "feature_writes")
    features.start_scoring(store, feature_stream, model).awaitTermination()
    return store.table(features.SCORES).read()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, retrain_after: int = 50
) -> DataFrame:
    """Score the feature stream with periodic retraining, recording each score's model version."""
    store = create_scratch_store(spark, data_dir, "hourly_features", *MODEL_DATASETS)
    feature_stream = stream_dataset(spark, data_dir, "feature_writes")
    features.start_model_refresh(
        store, feature_stream, retrain_after
    ).awaitTermination()
    return store.table(features.LIVE_SCORES).read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ranking of the latest prediction batch as writes arrive."""
    store = create_scratch_store(spark, data_dir, "predictions")
    prediction_stream = stream_dataset(spark, data_dir, "prediction_writes")
    predictions.start_leaderboard(store, prediction_stream).awaitTermination()
    leaderboard = store.table(predictions.LEADERBOARD).read()
    return leaderboard.select(
        "location_id", "place", "predicted_rides", "prediction_time"
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each prediction's error from the prediction and trip streams."""
    store = create_scratch_store(spark, data_dir)
    input_streams = [
        stream_dataset(spark, data_dir, name) for name in ("predictions", "trips")
    ]
    predictions.start_forecast_errors(store, *input_streams).awaitTermination()
    return store.table(predictions.FORECAST_ERRORS).read()
