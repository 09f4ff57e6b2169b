"""Inference, evaluation and explainability queries for published models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models import evaluation, importance
from pedalcast.models.ensemble import Ensemble, load_ensemble
from pedalcast.models.forecasting import evaluate_by_horizon, forecast_ahead
from pedalcast.plans import scoring
from pedalcast.queries.inputs import (
    MODEL_DATASETS,
    SCORING_RUN_TIME,
    create_scratch_store,
)
from pedalcast.reports.registry import list_versions
from pedalcast.schemas import LOCATION_COL
from pedalcast.sources.datasets import read_dataset


def inference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's model inputs for a scoring run, including missing values."""
    inputs = scoring.get_serving_inputs(
        read_dataset(spark, data_dir, "hourly_features")
    )
    return inputs.withColumnRenamed(LOCATION_COL, "location_id")


def inference_job(
    spark: SparkSession, data_dir: str, run_time: datetime = SCORING_RUN_TIME
) -> DataFrame:
    """Run batch inference and return the batch written to the prediction table."""
    store = create_scratch_store(
        spark, data_dir, "hourly_features", "predictions", *MODEL_DATASETS
    )
    return scoring.run_inference(store, run_time)


def prediction_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical predictions from all stored feature rows and return them."""
    store = create_scratch_store(
        spark, data_dir, "hourly_features", "predictions", *MODEL_DATASETS
    )
    return scoring.backfill_predictions(store)


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the hour after each location's latest complete window."""
    return forecast_ahead(*_load_features_and_model(spark, data_dir), hours=1).drop(
        "step"
    )


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 24 hours after each location's latest complete window."""
    return forecast_ahead(*_load_features_and_model(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error at each of the 24 horizons of a day-ahead forecast made at midnight."""
    return evaluate_by_horizon(*_load_features_and_model(spark, data_dir))


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all published model versions with their description and recorded error."""
    return list_versions(read_dataset(spark, data_dir, "model_registry"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by split count for each model version."""
    return importance.get_top_features(read_dataset(spark, data_dir, "model_trees"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the serving model's error when each feature is permuted."""
    return importance.compute_permutation_importance(
        *_load_features_and_model(spark, data_dir)
    )


def explain_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each location's latest score."""
    return importance.explain_newest_scores(*_load_features_and_model(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of all published model versions on the same stored features."""
    tables = [
        read_dataset(spark, data_dir, name)
        for name in ("hourly_features", *MODEL_DATASETS)
    ]
    return evaluation.compare_versions(*tables)


def model_error_by_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's error by hour of the week, before and after score truncation."""
    return evaluation.evaluate_by_week_hour(*_load_features_and_model(spark, data_dir))


def model_skill_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model with a persistence (previous-hour) baseline per location."""
    return evaluation.compute_skill_by_location(
        *_load_features_and_model(spark, data_dir)
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's error after each boosting iteration."""
    return evaluation.compute_error_curve(*_load_features_and_model(spark, data_dir))


def naive_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-location errors of the naive baselines that a trained model should outperform."""
    return evaluation.evaluate_baselines(
        read_dataset(spark, data_dir, "hourly_features")
    )


def _load_features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Ensemble]:
    model = load_ensemble(read_dataset(spark, data_dir, "model_trees"))
    return read_dataset(spark, data_dir, "hourly_features"), model
