"""Catalog of the tables shared between jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from pedalcast import schemas
from pedalcast.storage.files import HadoopPath
from pedalcast.storage.registry import ModelRegistry
from pedalcast.storage.table import Table, TableSpec, unused_folders

FEATURES = TableSpec(
    "hourly_features", schemas.FEATURES_SCHEMA, schemas.FEATURE_KEY, schemas.HOUR_COL
)
PREDICTIONS = TableSpec(
    "predictions",
    schemas.PREDICTIONS_SCHEMA,
    schemas.PREDICTION_KEY,
    schemas.PREDICTION_TIME_COL,
)


@dataclass(frozen=True)
class Store:
    """A root directory shared by all executors, with each table at ``<root>/<name>/v<version>``.

    The names and versions of the feature and prediction tables are configured here for all jobs.
    """

    spark: SparkSession
    root: str
    feature_table: str = FEATURES.name
    feature_version: int = 1
    prediction_table: str = PREDICTIONS.name
    prediction_version: int = 1

    def table(
        self, spec: TableSpec, name: str | None = None, version: int = 1
    ) -> Table:
        """Return the table for ``spec``, optionally overriding its name."""
        return Table(self.spark, self.path(name or spec.name, version), spec)

    def path(self, name: str, version: int = 1) -> str:
        """Return the directory of a table version."""
        return f"{self.root}/{name}/v{version}"

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, kept with the tables its offsets must match."""
        return f"{self.root}/_streams/{name}"

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, safe to delete once no running job can be using them."""
        return sorted(
            folder
            for name in HadoopPath(self.spark, self.root).names()
            for version in HadoopPath(self.spark, f"{self.root}/{name}").names()
            for folder in unused_folders(self.spark, f"{self.root}/{name}/{version}")
        )

    @property
    def features(self) -> Table:
        """The lag feature table used for training and scoring, keyed by location and hour."""
        return self.feature_windows()

    def feature_windows(
        self, window_size: int = schemas.WINDOW_HOURS, version: int | None = None
    ) -> Table:
        """Return the feature table with ``window_size`` lags, at the store's version by default."""
        spec = replace(FEATURES, schema=schemas.build_feature_schema(window_size))
        return self.table(spec, self.feature_table, version or self.feature_version)

    @property
    def predictions(self) -> Table:
        """The table of served ride count predictions, keyed by location and prediction time."""
        return self.table(PREDICTIONS, self.prediction_table, self.prediction_version)

    @property
    def models(self) -> ModelRegistry:
        """The registry of published models, keyed by name and version."""
        return ModelRegistry(self.table)
