"""Model registry that stores the metadata, trees and serving version of published models."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pedalcast import schemas
from pedalcast.errors import MissingInputError
from pedalcast.models.ensemble import (
    FIRST_VERSION,
    Ensemble,
    matches_model_version,
    load_ensemble,
)
from pedalcast.runtime import create_local_df
from pedalcast.schemas import INT, LONG, MODEL_KEY, STRING
from pedalcast.storage.table import IdempotencyToken, Table, TableSpec

MODEL_REGISTRY = TableSpec("model_registry", schemas.MODEL_REGISTRY_SCHEMA, MODEL_KEY)
MODEL_TREES = TableSpec(
    "model_trees",
    schemas.MODEL_TREES_SCHEMA,
    (*MODEL_KEY, "tree_index"),
    slice_by="concat(model_name, '/', model_version)",
)
SERVING_MODELS = TableSpec(
    "serving_models",
    schemas.build_schema(model_name=STRING, model_version=LONG),
    ("model_name",),
)

EXAMPLE_ROWS = 5
# Maps Spark types to the type names used in a registry entry's input schema.
_TYPE_NAMES = {INT: "int32", LONG: "int64"}


class ModelRegistry:
    """Registry of immutable model versions, numbered from 1 per name. Names must match exactly."""

    def __init__(self, open_table: Callable[[TableSpec], Table]):
        self.entries = open_table(MODEL_REGISTRY)
        self.trees = open_table(MODEL_TREES)
        self.serving = open_table(SERVING_MODELS)
        self._spark = self.entries.spark

    def publish(
        self,
        name: str,
        model: Ensemble,
        description: str,
        metrics: Mapping[str, float],
        example_df: DataFrame,
        run_id: str | None = None,
    ) -> int:
        """Save a model as the next version of ``name`` and return that version.

        ``example_df`` has the model's input columns; its schema and first five rows are recorded.
        The registry entry is written last, so a run that fails earlier registers nothing, and the
        next run overwrites its orphaned trees. ``run_id`` is recorded for :meth:`published_by`.

        At most one concurrent publish succeeds; the others raise
        :class:`~pedalcast.errors.ConcurrentWriteError` and leave registered versions unchanged.
        """
        example_rows = [row.asDict() for row in example_df.take(EXAMPLE_ROWS)]
        # Order matters: pin before claiming. The claim fences off a concurrent writer that has
        # saved its trees but not its entry. A writer fenced off by a later claim has already pinned
        # the trees table, so it cannot overwrite the trees that the later writer saves.
        trees_table = self.trees.pinned()
        entries_table = self.entries.create().pinned()
        entries_table.claim()
        versions_df = entries_table.read().filter(col("model_name") == name)
        version = (versions_df.agg(F.max("model_version")).first()[0] or 0) + 1
        key = {"model_name": name, "model_version": version}
        input_schema = [
            {"name": f.name, "type": _TYPE_NAMES[f.dataType]} for f in example_df.schema
        ]
        entry = {
            **key,
            "description": description,
            "metrics": [(metric, float(value)) for metric, value in metrics.items()],
            "input_schema": json.dumps(input_schema),
            "input_example": json.dumps(example_rows),
        }
        tree_rows = [
            {**key, "tree_index": index, "nodes": [node._asdict() for node in nodes]}
            for index, nodes in enumerate(model.trees)
        ]
        trees_table.replace(
            create_local_df(self._spark, tree_rows, MODEL_TREES.schema),
            [f"{name}/{version}"],
        )
        token = IdempotencyToken(f"{name}/{run_id}", version) if run_id else None
        entries_table.append(
            create_local_df(self._spark, [entry], MODEL_REGISTRY.schema), token
        )
        return version

    def published_by(self, name: str, run_id: str) -> int | None:
        """Return the version a run already published, if any, so a restart can skip training."""
        return self.entries.progress(f"{name}/{run_id}")

    def require(self, name: str, version: int) -> Row:
        """Return the registry entry for a version, raising if it is not registered."""
        entry = self.entries.read().filter(matches_model_version(name, version)).first()
        if entry is None:
            raise MissingInputError(
                f"version {version} of model {name} is not registered"
            )
        return entry

    def metrics(self, name: str, version: int) -> dict[str, float]:
        """Return the metrics recorded when a version was published."""
        return self.require(name, version)["metrics"] or {}

    def trees_of(self, name: str, version: int) -> DataFrame:
        """Return a version's saved trees, raising if it is not registered or has no trees."""
        self.require(name, version)
        trees_df = self.trees.read([f"{name}/{version}"])
        if trees_df.isEmpty():
            raise MissingInputError(
                f"version {version} of model {name} has no saved trees"
            )
        return trees_df

    def load(self, name: str, version: int | None = None) -> Ensemble:
        """Load a version (the serving version by default), raising if it is not registered."""
        if version is None:
            version = self.serving_version(name)
        return load_ensemble(self.trees_of(name, version), name, version)

    def serving_version(self, name: str) -> int:
        """Return the default version for scoring, which is the first until another is promoted."""
        if not self.serving.exists():
            return FIRST_VERSION
        serving_row = self.serving.read().filter(col("model_name") == name).first()
        return serving_row["model_version"] if serving_row else FIRST_VERSION

    def serve(self, name: str, version: int) -> None:
        """Promote a registered version to be the serving version."""
        self.require(name, version)
        serving_row = {"model_name": name, "model_version": version}
        self.serving.upsert(
            create_local_df(self._spark, [serving_row], SERVING_MODELS.schema)
        )
