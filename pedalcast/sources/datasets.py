"""Read datasets from a data folder, each stored as a ``<dataset>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast import schemas
from pedalcast.storage.files import HadoopPath

DATASET_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "trip_archives": schemas.TRIP_ARCHIVES_SCHEMA,
    "hourly_features": schemas.FEATURES_SCHEMA,
    "feature_writes": schemas.FEATURE_WRITES_SCHEMA,
    "predictions": schemas.PREDICTIONS_SCHEMA,
    "prediction_writes": schemas.PREDICTION_WRITES_SCHEMA,
    "model_registry": schemas.MODEL_REGISTRY_SCHEMA,
    "model_trees": schemas.MODEL_TREES_SCHEMA,
}

# Process a backlog in micro-batches of about this size to limit the work lost on failure.
MICRO_BATCH_BYTES = 256 * 2**30


def dataset_path(folder: str, name: str) -> str:
    """Return the path of a dataset within a data folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(dataset_path(folder, name))


def stream_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset as a file stream."""
    return stream_parquet(
        spark, dataset_path(folder, name), DATASET_SCHEMAS[name], MICRO_BATCH_BYTES
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or glob, so wrap the file name in braces.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
