"""Helpers for exploding computed arrays into rows."""

from pyspark.sql import Column
from pyspark.sql.functions import posexplode_outer


def posexplode_non_empty(
    array: Column | str, pos_alias: str, value_alias: str
) -> Column:
    """Explode an array known to be non-empty into zero-based positions and values.

    With a plain ``posexplode`` Spark adds a filter for empty arrays and pushes it down, which
    evaluates the array twice. ``posexplode_outer`` avoids that filter.
    """
    return posexplode_outer(array).alias(pos_alias, value_alias)
