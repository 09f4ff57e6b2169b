"""Variance-stabilizing square-root transform for ride counts.

The variance of a count grows with its mean. Square roots have roughly constant variance, so a model
fitted on them is not dominated by rush hours and spikes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when


def sqrt_transform(col_name: str) -> Column:
    """Return the square root of a count column, clipping negative counts to 0."""
    return expr(f"sqrt(CASE WHEN {col_name} < 0 THEN 0 ELSE {col_name} END)")


def inverse_sqrt_transform(sqrt_count: Column) -> Column:
    """Convert a prediction on the square-root scale back to a count, clipping negative input to 0."""
    return F.pow(when(sqrt_count < 0, 0.0).otherwise(sqrt_count), 2)
