"""Shared helpers for preparing query inputs from a data directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from pedalcast.operators.series import HourlyDemand
from pedalcast.plans.ingest import bootstrap_tables
from pedalcast.runtime import new_scratch_path
from pedalcast.sources.datasets import read_dataset
from pedalcast.storage.store import Store

MODEL_DATASETS = ("model_registry", "model_trees")

# Default run times are fixed so that query results are reproducible.
FEATURE_RUN_TIME = datetime(2024, 4, 1, 0, 5)
SCORING_RUN_TIME = datetime(2024, 4, 1, 0, 5, 30, 250_000)


def read_demand(spark: SparkSession, data_dir: str) -> HourlyDemand:
    """Build the hourly demand series from all trips in ``data_dir``."""
    return HourlyDemand.from_trips(read_dataset(spark, data_dir, "trips"))


def create_scratch_store(spark: SparkSession, data_dir: str, *datasets: str) -> Store:
    """Create a store in shared scratch space containing only copies of the given datasets."""
    store = Store(spark, new_scratch_path(spark, "store"))
    bootstrap_tables(store, data_dir, datasets)
    return store
