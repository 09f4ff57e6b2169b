"""Parse trip file strings into timestamps and locations. Malformed values become null.

Spark's casts are lenient: they accept ``2024-03`` as a timestamp, and ``5012d`` and ``NaN`` as
numbers. Each cast is therefore guarded by a regex for the formats allowed in the source data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, when

_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})? *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
# Fast path for nearly all ids. With at most 15 digits, they round correctly as doubles.
_SHORT_NUMBER_PATTERN = r"\A\d{1,9}+(?:\.\d{1,6}+)?+\z"


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss[.ffffff]`` timestamp, also accepting a ``T`` separator."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_station_id(text: Column) -> Column:
    """Parse a numeric station id as a double. The sign, fraction and exponent are optional."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def station_location(text: Column) -> Column:
    """Round a station id half to even to get its location id, or null on ``BIGINT`` overflow.

    Uncommon formats fall back to a slower decimal cast, which preserves the precision of long ids.
    """
    number = text.try_cast("double")
    exact = bround(text.try_cast("decimal(38, 19)")).try_cast("long")
    # Even try_cast to decimal fails on extreme exponents, so handle those before the cast.
    slow_path = when(F.abs(number) < 0.25, 0).when(F.abs(number) < 1e19, exact)
    fast_path = rint(number).try_cast("long")
    return when(text.rlike(_SHORT_NUMBER_PATTERN), fast_path).when(
        text.rlike(_NUMBER_PATTERN), slow_path
    )
