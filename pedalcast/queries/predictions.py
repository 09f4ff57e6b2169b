"""Reporting queries for stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.plans.dashboard import build_dashboard
from pedalcast.queries.inputs import MODEL_DATASETS, read_demand, create_scratch_store
from pedalcast.reports import accuracy
from pedalcast.reports import predictions as views
from pedalcast.sources.datasets import read_dataset


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics shown on the dashboard."""
    return build_dashboard(
        create_scratch_store(spark, data_dir, "predictions", *MODEL_DATASETS)
    )


def latest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the locations in the latest batch by predicted rides."""
    return views.build_leaderboard(read_dataset(spark, data_dir, "predictions"))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three locations per batch with their rank in the previous batch."""
    return views.get_top_locations_per_batch(
        read_dataset(spark, data_dir, "predictions")
    )


def compare_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the prediction history of the three most frequently scored locations."""
    return views.pivot_top_locations(read_dataset(spark, data_dir, "predictions"))


def prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 24 predictions per location, oldest first."""
    return views.get_recent_predictions(read_dataset(spark, data_dir, "predictions"))


def predicted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations that have predictions, with how often and how recently each was scored."""
    return views.compute_location_coverage(read_dataset(spark, data_dir, "predictions"))


def hourly_prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forecast per location and clock hour, forward-filled across missed runs."""
    return views.forward_fill_hourly(read_dataset(spark, data_dir, "predictions"))


def prediction_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's hourly predictions."""
    return views.find_run_gaps(read_dataset(spark, data_dir, "predictions"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the latest feature row as of its prediction time."""
    features = read_dataset(spark, data_dir, "hourly_features")
    return views.join_features_as_of(
        read_dataset(spark, data_dir, "predictions"), features
    )


def forecast_accuracy_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored predictions with actual rides per location."""
    predictions = read_dataset(spark, data_dir, "predictions")
    return accuracy.compute_errors_by_location(
        predictions, read_demand(spark, data_dir)
    )


def daily_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error of served predictions and flag degradation from the previous week."""
    predictions = read_dataset(spark, data_dir, "predictions")
    return accuracy.compute_errors_by_day(predictions, read_demand(spark, data_dir))
