"""Ingestion queries for archives, trip cleaning and pending writes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pedalcast.functions.clock import previous_month
from pedalcast.operators.cleaning import to_clean_trips
from pedalcast.plans import ingest
from pedalcast.queries.inputs import FEATURE_RUN_TIME, create_scratch_store
from pedalcast.sources.archives import describe_archives
from pedalcast.sources.datasets import dataset_path, read_dataset


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's status and how many records reading only its first CSV would miss."""
    return describe_archives(read_dataset(spark, data_dir, "trip_archives"))


def scan_previous_month(
    spark: SparkSession, data_dir: str, run_time: datetime = FEATURE_RUN_TIME
) -> DataFrame:
    """Read the feature run's raw input: the first CSV member of each of last month's archives."""
    archives = read_dataset(spark, data_dir, "trip_archives")
    return ingest.scan_month(
        create_scratch_store(spark, data_dir), archives, previous_month(run_time)
    )


def land_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived trip files into the raw trip table and return its records."""
    archives = read_dataset(spark, data_dir, "trip_archives")
    return ingest.ingest_archives(create_scratch_store(spark, data_dir), archives)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with typed columns and their pickup location and hour."""
    return to_clean_trips(read_dataset(spark, data_dir, "trips"))


def trip_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and return them, each with the first rule it violates."""
    trips = read_dataset(spark, data_dir, "trips")
    return ingest.quarantine_trips(create_scratch_store(spark, data_dir), trips)


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending writes to the feature table and return it."""
    table = create_scratch_store(spark, data_dir, "hourly_features").features
    ingest.apply_pending_writes(
        table, _read_with_inferred_schema(spark, data_dir, "feature_writes")
    )
    return table.read()


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending writes to the prediction table and return it."""
    table = create_scratch_store(spark, data_dir, "predictions").predictions
    ingest.apply_pending_writes(
        table, _read_with_inferred_schema(spark, data_dir, "prediction_writes")
    )
    return table.read()


def _read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read pending writes with the files' schema; an explicit one would hide missing columns."""
    return spark.read.parquet(dataset_path(data_dir, name))
