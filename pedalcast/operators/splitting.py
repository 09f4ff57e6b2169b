"""Train/test splitting of feature rows.

A split is a predicate on the row key, so applying it requires no shuffle and is deterministic
across partition layouts and retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct

from pedalcast.functions.clock import (
    HOURS_PER_WEEK,
    timestamp_ntz_literal,
    to_epoch_hour,
    from_epoch_hour,
)
from pedalcast.functions.serving import DEFAULT_SEED, seeded_hash
from pedalcast.schemas import FEATURE_KEY, HOUR_COL, INPUT_COLUMNS, LOCATION_COL

TEST_FRACTION = Fraction(1, 10)
HOLDOUT_HOURS = 2 * HOURS_PER_WEEK

# The cutoff search collects at most 2 ** _BITS_PER_PASS bucket counts per pass, and stops once
# at most _MAX_FINALISTS candidate rows remain.
_BITS_PER_PASS = 12
_MAX_FINALISTS = 100_000


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, as they cannot be used for training."""
    return features.dropna()


def has_all_inputs() -> Column:
    """Check that all model inputs are non-null so the row can be scored. The target is ignored."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in INPUT_COLUMNS))


def random_split_key(seed: int = DEFAULT_SEED) -> Column:
    """Return the seeded hash that orders rows for sampling into the test set."""
    return seeded_hash(*FEATURE_KEY, seed=seed, purpose="split")


def random_test_condition(
    rows: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that randomly selects exactly ``ceil(test_fraction * n)`` of ``n`` rows.

    The rows with the lowest hashes are selected. Radix selection finds the cutoff without a full
    sort: rows are counted by hash prefix, and only the bucket containing the cutoff is refined.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")
    sort_key = struct(random_split_key(seed).alias("number"), *FEATURE_KEY)
    candidates = rows.select(sort_key.alias("ticket"))

    n_remaining = None
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        hash_prefix = shiftright("ticket.number", shift)
        histogram = sorted(candidates.groupBy(hash_prefix).count().collect())
        if not histogram:
            return lit(False)
        n_remaining = n_remaining or math.ceil(
            test_fraction * sum(bucket_size for _, bucket_size in histogram)
        )
        for bucket, bucket_size in histogram:
            if n_remaining <= bucket_size:
                break
            n_remaining -= bucket_size
        candidates = candidates.filter(hash_prefix == bucket)
        if bucket_size <= _MAX_FINALISTS:
            break

    (cutoff,) = (
        candidates.orderBy("ticket").limit(n_remaining).agg(F.max("ticket")).first()
    )
    return sort_key <= struct(
        lit(cutoff["number"]).cast("long").alias("number"),
        lit(cutoff[LOCATION_COL]).cast("long").alias(LOCATION_COL),
        timestamp_ntz_literal(cutoff[HOUR_COL]).alias(HOUR_COL),
    )


def get_end_hour(rows: DataFrame) -> int:
    """Return the epoch hour after the latest row, as an exclusive upper bound."""
    (max_hour,) = rows.agg(to_epoch_hour(F.max(HOUR_COL))).first()
    return (max_hour or 0) + 1


def at_or_after_hour(epoch_hour: int) -> Column:
    """Check whether a row is at or after ``epoch_hour``. Supports Parquet predicate pushdown."""
    return col(HOUR_COL) >= from_epoch_hour(lit(epoch_hour))


def temporal_test_condition(rows: DataFrame, hours: int = HOLDOUT_HOURS) -> Column:
    """Return a predicate that selects the last ``hours`` hours as an out-of-time holdout."""
    return at_or_after_hour(get_end_hour(rows) - hours)
