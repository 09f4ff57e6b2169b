"""Data quality queries for the trip feed and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.queries.inputs import read_demand
from pedalcast.reports import feed, quality, sketches
from pedalcast.sources.datasets import read_dataset


def station_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations merged into each location by rounding, and the dominant station."""
    return feed.summarize_merged_stations(read_dataset(spark, data_dir, "trips"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each month's demand data after each delivery."""
    return feed.compute_delivery_completeness(read_dataset(spark, data_dir, "trips"))


def resent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides and report whether their records match."""
    return feed.find_duplicate_rides(read_dataset(spark, data_dir, "trips"))


def feature_trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each location's stored targets with counts recomputed from the trips."""
    demand = read_demand(spark, data_dir)
    return quality.reconcile_targets_with_trips(
        read_dataset(spark, data_dir, "hourly_features"), demand
    )


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, range and spread of each column in the feature table."""
    return quality.profile_columns(read_dataset(spark, data_dir, "hourly_features"))


def feature_window_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each location's stored windows are consecutive and match their timestamps."""
    return quality.check_window_consistency(
        read_dataset(spark, data_dir, "hourly_features")
    )


def restamped_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate windows that repeated feature runs stored under different hours."""
    return quality.find_duplicate_windows(
        read_dataset(spark, data_dir, "hourly_features")
    )


def demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target drift between each location's latest month and its earlier training data."""
    return quality.compute_target_drift(
        read_dataset(spark, data_dir, "hourly_features")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles per location as a check on the five-hour limit."""
    return sketches.estimate_duration_quantiles(read_dataset(spark, data_dir, "trips"))


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations that account for at least 1% of all pickups."""
    return sketches.find_heavy_hitter_locations(read_dataset(spark, data_dir, "trips"))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of rides and active locations per day, per month and overall."""
    return sketches.estimate_distinct_counts_by_period(
        read_dataset(spark, data_dir, "trips")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of every lag column and the target."""
    return sketches.compute_feature_quantiles(
        read_dataset(spark, data_dir, "hourly_features")
    )
