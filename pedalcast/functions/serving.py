"""Post-process raw model scores into ride counts for serving."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, when, xxhash64

DEFAULT_SEED = 42
NOISE_AMPLITUDE = 2


def seeded_hash(
    *key_cols: Column | str, seed: int = DEFAULT_SEED, purpose: str
) -> Column:
    """Hash the key columns, ``seed`` and ``purpose`` to a uniformly distributed ``BIGINT``.

    Unlike ``rand``, the result is deterministic across partitionings and task retries.
    ``purpose`` acts as a salt, so different purposes give independent values.
    """
    return xxhash64(lit(f"{purpose}:{seed}"), *key_cols)


def uniform_noise(
    *key_cols: Column | str, amplitude: int = NOISE_AMPLITUDE, seed: int = DEFAULT_SEED
) -> Column:
    """Return deterministic, uniform integer noise from ``-amplitude`` to ``amplitude``, inclusive."""
    bucket = pmod(seeded_hash(*key_cols, seed=seed, purpose="noise"), 2 * amplitude + 1)
    return (bucket - amplitude).cast("int")


def ride_count(score: Column) -> Column:
    """Clip negative scores to 0 and round down. Null scores stay null."""
    return when(score < 0, 0).otherwise(floor(score))
