"""Demand analysis queries computed directly from trip data."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models.clustering import cluster_profiles, build_daily_profiles
from pedalcast.models.smoothing import forecast_with_smoothing
from pedalcast.queries.inputs import read_demand
from pedalcast.reports import demand
from pedalcast.sources.datasets import read_dataset


def top_locations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest locations per month with their previous month's rank."""
    return demand.rank_locations_by_month(read_dataset(spark, data_dir, "trips"))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's typical demand by weekday and hour."""
    return demand.compute_weekly_profile(read_demand(spark, data_dir))


def daily_demand_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and the peak hour per location and day."""
    return demand.compute_daily_peaks(read_demand(spark, data_dir))


def idle_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one day in which a location had no pickups."""
    return demand.find_idle_periods(read_demand(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with demand far above the location's baseline for that hour of the week."""
    return demand.detect_spikes(read_demand(spark, data_dir))


def hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drop-offs with pickups to show where bike shortages occur during the day."""
    return demand.compute_net_flow(read_dataset(spark, data_dir, "trips"))


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's demand autocorrelation at lags of 1 to 168 hours."""
    return demand.compute_autocorrelation(read_demand(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's next-day demand using seasonal exponential smoothing."""
    return forecast_with_smoothing(read_demand(spark, data_dir))


def cluster_demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by daily demand profile."""
    return cluster_profiles(
        build_daily_profiles(read_dataset(spark, data_dir, "trips"))
    )
