"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pedalcast.queries import (
    demand,
    features,
    ingest,
    models,
    predictions,
    quality,
    streams,
    training,
)

QUERY_MODULES = (
    ingest,
    features,
    demand,
    quality,
    training,
    models,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
