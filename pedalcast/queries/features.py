"""Feature engineering queries for hourly series, lag windows and the feature table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pedalcast.functions.clock import to_epoch_hour
from pedalcast.operators import windows
from pedalcast.operators.series import (
    get_busiest_locations,
    count_pickups,
    fill_missing_hours,
)
from pedalcast.plans import features as jobs
from pedalcast.queries.inputs import FEATURE_RUN_TIME, read_demand, create_scratch_store
from pedalcast.schemas import HOUR_COL
from pedalcast.sources.datasets import read_dataset


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location and hour, omitting hours with no pickups."""
    return count_pickups(read_dataset(spark, data_dir, "trips"))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series for every location over the time range of all trips."""
    return fill_missing_hours(read_demand(spark, data_dir))


def top_locations_by_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three locations with the most pickups across all deliveries."""
    return get_busiest_locations(hourly_counts(spark, data_dir))


def last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each location's lag window for the last hour of the time range."""
    return windows.build_last_windows(read_demand(spark, data_dir))


def top_location_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand with 28 hourly lags for the three busiest locations."""
    return windows.build_lag_windows(read_demand(spark, data_dir).busiest())


def strided_windows(
    spark: SparkSession, data_dir: str, size: int = 24, step: int = 7
) -> DataFrame:
    """Build a strided training set for all locations; ``is_last`` flags each one's final window."""
    demand = read_demand(spark, data_dir)
    is_last = to_epoch_hour(HOUR_COL) == windows.get_last_target_hour(
        demand, size, step
    )
    return windows.build_lag_windows(demand, size, step).withColumn("is_last", is_last)


def rolling_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand with rolling statistics over the preceding day, week and four weeks."""
    return windows.compute_rolling_features(read_demand(spark, data_dir))


def late_trip_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected versions of only the windows changed by late-arriving trips."""
    return windows.repair_late_windows(read_dataset(spark, data_dir, "trips"))


def feature_job(
    spark: SparkSession, data_dir: str, run_time: datetime = FEATURE_RUN_TIME
) -> DataFrame:
    """Run the monthly feature pipeline and return the windows it writes."""
    store = create_scratch_store(spark, data_dir, "hourly_features")
    return jobs.run_feature_pipeline(
        store, read_dataset(spark, data_dir, "trip_archives"), run_time
    )


def monthly_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty feature table with one feature run per delivery month and return it."""
    store = create_scratch_store(spark, data_dir)
    jobs.catch_up_features(store, read_dataset(spark, data_dir, "trips"))
    return store.features.read()


def feature_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table with the full history of windows and return it."""
    store = create_scratch_store(spark, data_dir, "hourly_features")
    jobs.backfill_features(store, read_dataset(spark, data_dir, "trips"))
    return store.features.read()


def feature_version_job(
    spark: SparkSession,
    data_dir: str,
    size: int = 24,
    step: int = 7,
    run_time: datetime = FEATURE_RUN_TIME,
) -> DataFrame:
    """Build table versions 2 (monthly run) and 3 (backfill) with the given window size and step."""
    store = create_scratch_store(spark, data_dir, "hourly_features")
    archives, trips = (
        read_dataset(spark, data_dir, name) for name in ("trip_archives", "trips")
    )
    jobs.run_feature_pipeline(
        store, archives, run_time, window_size=size, step=step, table_version=2
    )
    jobs.backfill_features(store, trips, window_size=size, step=step, table_version=3)
    monthly_windows, backfill_windows = (
        store.feature_windows(size, version)
        .read()
        .select(lit(version).alias("table_version"), "*")
        for version in (2, 3)
    )
    return monthly_windows.union(backfill_windows)


def feature_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a consistent feature table from overlapping stored windows."""
    return jobs.repair_features(
        create_scratch_store(spark, data_dir, "hourly_features"), table_version=2
    )
