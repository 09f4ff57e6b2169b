"""Wall-clock date and time arithmetic.

All timestamps are ``TIMESTAMP_NTZ`` and every day has 24 hours. ``date_trunc`` and
``timestampdiff`` are avoided because they convert through the session time zone and shift values
around DST transitions. Time series use *epoch hours*: whole hours since 1970-01-01 00:00.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    lpad,
    pmod,
    substring,
    unix_date,
    weekday,
    year,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
MONTH_FORMAT = "%Y%m"

# The Unix epoch falls on a Thursday, three days after the start of the week.
_EPOCH_HOUR_OF_WEEK = 3 * HOURS_PER_DAY


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def to_epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to the epoch hour that contains it."""
    return unix_date(_as_column(ts).cast("date")) * HOURS_PER_DAY + hour(ts)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    elapsed = expr("INTERVAL 1 HOUR") * _as_column(epoch_hour)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def floor_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hour(to_epoch_hour(ts))


def hour_of_week(epoch_hour: Column | str) -> Column:
    """Convert an epoch hour to the hour of the week: 0 is Monday 00:00, 167 is Sunday 23:00."""
    return pmod(_as_column(epoch_hour) + _EPOCH_HOUR_OF_WEEK, HOURS_PER_WEEK)


def calendar_features(ts: Column | str) -> dict[str, Column]:
    """Return the model's calendar features: hour (0 to 23) and weekday (Monday 0 to Sunday 6)."""
    return {
        "hour_of_day": hour(ts),
        "day_of_week": weekday(_as_column(ts).cast("date")),
    }


def format_month(ts: Column | str) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    day = _as_column(ts).cast("date")
    return lpad((year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(_as_column(ts).cast("string"), 1, 19)


def interval_to_seconds(interval: Column | str) -> Column:
    """Convert an interval to exact seconds, as a decimal with six places."""
    return _as_column(interval).cast("decimal(19, 6)")


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal that is independent of the system and session time zones."""
    return lit(to_naive_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def in_date_range(ts: Column | str, start_date: str, end_date: str) -> Column:
    """Build a plain range predicate on ``ts`` between two ``yyyy-MM-dd`` dates, inclusive."""
    start = datetime.fromisoformat(start_date)
    end = datetime.fromisoformat(f"{end_date} 23:59:59.999999")
    return _as_column(ts).between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def previous_month(day: date) -> str:
    """Return the last full calendar month before ``day``, as ``yyyyMM``."""
    return (day.replace(day=1) - timedelta(days=1)).strftime(MONTH_FORMAT)


def month_end(month: str) -> datetime:
    """Return the exclusive end of a ``yyyyMM`` month: midnight at the start of the next month."""
    return (datetime.strptime(month, MONTH_FORMAT) + timedelta(days=31)).replace(day=1)


def dates_in_hour_range(start_hour: int, end_hour: int) -> list[str]:
    """Return the ``yyyy-MM-dd`` dates covered by an inclusive range of epoch hours."""
    days = range(start_hour // HOURS_PER_DAY, end_hour // HOURS_PER_DAY + 1)
    return [(date(1970, 1, 1) + timedelta(days=day)).isoformat() for day in days]
