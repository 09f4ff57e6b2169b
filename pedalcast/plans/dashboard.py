"""Reporting job that builds all dashboard data as a single long-format table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from pedalcast.errors import MissingInputError
from pedalcast.functions.clock import timestamp_ntz_literal
from pedalcast.models.ensemble import DEMAND_MODEL
from pedalcast.models.importance import get_top_features
from pedalcast.operators.ranking import with_global_row_number
from pedalcast.operators.series import TOP_LOCATIONS
from pedalcast.reports import predictions as views
from pedalcast.reports.predictions import TREND_LENGTH
from pedalcast.reports.registry import list_versions
from pedalcast.runtime import run_concurrently, checkpoint_reliably
from pedalcast.schemas import PREDICTED_RIDES_COL, PREDICTION_TIME_COL
from pedalcast.storage.store import Store

TREND_LENGTHS = range(6, 169, 6)


def build_dashboard(
    store: Store,
    location: int | None = None,
    trend_length: int = TREND_LENGTH,
    model_version: int | None = None,
    model_name: str = DEMAND_MODEL,
) -> DataFrame:
    """Return one row per dashboard data point, numbered by ``position`` within its ``panel``.

    * ``latest``: the latest batch, ordered by predicted rides descending.
    * ``compare``: all predictions for the three locations with the most predictions, by time.
    * ``trend``: the last ``trend_length`` predictions for ``location`` (default: lowest id).
    * ``versions``: the registered versions of the model, with their descriptions.
    * ``importance``: the ten most used features of ``model_version`` (default: lowest version).
    """
    if trend_length not in TREND_LENGTHS:
        raise ValueError("the trend length must be 6 to 168 in steps of 6")
    registry_entries = store.models.entries.read().filter(
        col("model_name") == model_name
    )

    def build_prediction_panels() -> DataFrame:
        return _build_prediction_panels(
            store.predictions.read(), location, trend_length
        )

    def build_versions_panel() -> DataFrame:
        return _format_panel(
            "versions", list_versions(registry_entries), "description", "model_version"
        )

    def build_importance_panel() -> DataFrame:
        version = model_version
        if version is None:
            (version,) = registry_entries.agg(F.min("model_version")).first()
        if version is None:
            raise MissingInputError(f"no version of model {model_name} is registered")
        trees = store.models.trees_of(model_name, version)
        return _format_panel(
            "importance", get_top_features(trees), "feature", "importance"
        )

    panels = run_concurrently(
        store.spark,
        build_prediction_panels,
        build_versions_panel,
        build_importance_panel,
    )
    return reduce(DataFrame.unionByName, panels)


def _build_prediction_panels(
    predictions: DataFrame, location: int | None, trend_length: int
) -> DataFrame:
    """Build the ``latest``, ``compare`` and ``trend`` panels.

    A single scan finds the latest run and the locations to show, so panels read only those rows.
    """
    summary = checkpoint_reliably(
        predictions.groupBy("location_id").agg(
            count("*").alias("n"), F.max(PREDICTION_TIME_COL).alias(PREDICTION_TIME_COL)
        )
    )
    latest_time, min_location_id = summary.agg(
        F.max(PREDICTION_TIME_COL), F.min("location_id")
    ).first()

    def build_latest_panel() -> DataFrame:
        batch = predictions.filter(
            col(PREDICTION_TIME_COL)
            == (latest_time and timestamp_ntz_literal(latest_time))
        )
        ranked = views.with_rank(batch).withColumnRenamed("place", "position")
        return _format_prediction_panel("latest", ranked)

    def build_compare_panel() -> DataFrame:
        top_locations = summary.orderBy(desc("n"), "location_id").take(TOP_LOCATIONS)
        histories = views.get_prediction_histories(
            predictions, [row["location_id"] for row in top_locations]
        )
        return _format_prediction_panel(
            "compare",
            with_global_row_number(
                histories, [PREDICTION_TIME_COL, "location_id"], "position"
            ),
        )

    def build_trend_panel() -> DataFrame:
        location_predictions = predictions.filter(
            col("location_id") == (min_location_id if location is None else location)
        )
        return _format_prediction_panel(
            "trend", views.get_recent_predictions(location_predictions, trend_length)
        )

    panels = run_concurrently(
        predictions.sparkSession,
        build_latest_panel,
        build_compare_panel,
        build_trend_panel,
    )
    return reduce(DataFrame.unionByName, panels)


def _format_prediction_panel(name: str, rows: DataFrame) -> DataFrame:
    return _format_panel(
        name, rows, "location_id", PREDICTED_RIDES_COL, col(PREDICTION_TIME_COL)
    )


def _format_panel(
    name: str,
    rows: DataFrame,
    item_col: str,
    amount_col: str,
    prediction_time: Column | None = None,
) -> DataFrame:
    return rows.select(
        lit(name).alias("panel"),
        col("position").cast("long"),
        col(item_col).cast("string").alias("item"),
        lit(prediction_time).cast("timestamp_ntz").alias(PREDICTION_TIME_COL),
        col(amount_col).alias("amount"),
    )
