"""Lag and rolling features built from the hourly time series.

A *window* is the feature row for one location and target hour: the counts of the preceding hours
(``feature_1`` is the oldest), the hour of day and weekday, and the hour's own count as ``target``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from pedalcast.functions.arrays import posexplode_non_empty
from pedalcast.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    calendar_features,
    floor_hour,
    to_epoch_hour,
    from_epoch_hour,
    format_month,
)
from pedalcast.operators.series import (
    BLOCK_HOURS,
    Blocks,
    HourlyDemand,
    build_dense_blocks,
)
from pedalcast.runtime import checkpoint_reliably, spread
from pedalcast.schemas import (
    HOUR_COL,
    LABEL_COL,
    LOCATION_COL,
    WINDOW_HOURS,
    build_feature_schema,
    lag_names,
)

SEASONAL_WEEKS = 4

_STATUSES = ("added", "kept", "mended")
_BLOCK_KEY = (LOCATION_COL, "block_start")
# Blocks aligned to epoch hour 0, for use before the time range is known.
_FIXED_BLOCKS = Blocks(first=0, last=0)


def build_lag_windows(
    demand: HourlyDemand, size: int = WINDOW_HOURS, step: int = 1
) -> DataFrame:
    """Build a window every ``step`` hours per location, starting ``size`` hours into the range.

    Returns no rows if the time range is ``size`` hours or shorter.
    """
    return _build_windows_from(demand, demand.first + size, size, step)


def get_last_target_hour(
    demand: HourlyDemand, size: int = WINDOW_HOURS, step: int = 1
) -> int:
    """Return the epoch hour of the last target of :func:`build_lag_windows`.

    If there are no windows, the result is past the end of the time range.
    """
    first_target_hour = demand.first + size
    return first_target_hour + max(demand.last - first_target_hour, 0) // step * step


def build_last_windows(
    demand: HourlyDemand, size: int = WINDOW_HOURS, step: int = 1
) -> DataFrame:
    """Build only the last row of :func:`build_lag_windows` for each location."""
    return _build_windows_from(
        demand, get_last_target_hour(demand, size, step), size, step
    )


def _build_windows_from(
    demand: HourlyDemand, first_target_hour: int, size: int, step: int
) -> DataFrame:
    if size < 1 or step < 1:
        raise ValueError("window size and step must be at least 1")
    # Use a multiple of the step as the block length so every block starts on a target hour.
    block_length = step * max(BLOCK_HOURS // step, 1)
    blocks = build_dense_blocks(
        demand, Blocks(first_target_hour, demand.last, size, block_length)
    )
    target_hours = explode(sequence("block_start", "block_end", lit(step)))
    return blocks.withColumn("number", target_hours).select(_window_columns(size))


def _window_columns(size: int) -> list[Column]:
    """Return the columns for target hour ``number`` from a block with a ``size``-hour lookback."""
    *lag_cols, target_col = (
        expr(f"CAST(series[number - block_start + {offset}] AS INT) AS {name}")
        for offset, name in enumerate([*lag_names(size), LABEL_COL])
    )
    hour = from_epoch_hour("number")
    calendar_cols = [
        column.alias(name) for name, column in calendar_features(hour).items()
    ]
    return [
        col(LOCATION_COL),
        hour.alias(HOUR_COL),
        *lag_cols,
        *calendar_cols,
        target_col,
    ]


def repair_late_windows(trips: DataFrame, size: int = WINDOW_HOURS) -> DataFrame:
    """Recompute only the windows affected by late-arriving trips.

    A trip is late if it was delivered after the month in which it started. ``late_rides`` counts
    such trips in the window's lags and target. Values are recomputed from all trips and are ready
    to be upserted.
    """
    is_late = col("archive_month") > format_month("start_time")
    demand = HourlyDemand.from_trips(trips, count_if(is_late).alias("late_rides"))
    blocks = Blocks(demand.first + size, demand.last, size)

    affected_hours = explode(
        sequence(to_epoch_hour(HOUR_COL), to_epoch_hour(HOUR_COL) + size)
    )
    stale_blocks = (
        demand.counts.filter(col("late_rides") > 0)
        .select(LOCATION_COL, affected_hours.alias("number"), "late_rides")
        .filter(col("number").between(blocks.first, blocks.last))
        .groupBy(LOCATION_COL, "number")
        .agg(F.sum("late_rides").alias("late_rides"))
        .groupBy(LOCATION_COL, blocks.start_of(col("number")).alias("block_start"))
        .agg(collect_list(struct("number", "late_rides")).alias("targets"))
    )
    return (
        build_dense_blocks(demand, blocks, only=stale_blocks)
        .select(LOCATION_COL, "block_start", "series", inline("targets"))
        .select(*_window_columns(size), "late_rides")
    )


def has_wrong_calendar() -> Column:
    """Check whether hour of day or weekday conflicts with the timestamp. Nulls are ignored."""
    hour_mismatch, weekday_mismatch = (
        col(name) != expected for name, expected in calendar_features(HOUR_COL).items()
    )
    return coalesce(hour_mismatch | weekday_mismatch, lit(False))


def is_intact(size: int = WINDOW_HOURS) -> Column:
    """Check that a window has no nulls, correct calendar features and an hour-aligned timestamp."""
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in build_feature_schema(size).names)
    )
    return is_complete & ~has_wrong_calendar() & (col(HOUR_COL) == floor_hour(HOUR_COL))


def recover_windows(features: DataFrame, size: int = WINDOW_HOURS) -> DataFrame:
    """Reconstruct every window whose counts are all available from overlapping stored windows.

    Each stored window supplies counts for its target hour and the preceding ``size`` hours; nulls
    are ignored. On conflict, the latest window takes precedence. An hour with no value is treated
    as unknown, never 0. Counts from windows with mismatched calendar features are ignored.

    ``status`` is ``added`` for a new key, ``kept`` if the window is unchanged, else ``mended``.
    """
    epoch_hour = col("number")
    status = col("status")
    hourly_status = checkpoint_reliably(
        _build_hourly_status(_reconcile_windows(features, size), size)
    )
    counts = hourly_status.select(
        LOCATION_COL, from_epoch_hour(epoch_hour).alias(HOUR_COL), "rides"
    ).dropna(subset="rides")
    demand = HourlyDemand.from_counts(counts)
    blocks = Blocks(demand.first, demand.last, size)
    target_blocks = (
        hourly_status.filter(epoch_hour.between(blocks.first, blocks.last))
        .groupBy(LOCATION_COL, blocks.start_of(epoch_hour).alias("block_start"))
        .agg(
            *(
                collect_list(when(status == name, epoch_hour)).alias(name)
                for name in _STATUSES
            )
        )
    )
    # Nulls sort first, so this is null if any count in the window is unknown.
    min_count = sort_array(
        F.slice("series", epoch_hour - col("block_start") + 1, size + 1)
    )[0]
    # Checkpoint blocks: they store each count about once and expand to windows without a shuffle.
    return (
        checkpoint_reliably(
            build_dense_blocks(demand, blocks, only=target_blocks, gap=None)
        )
        .unpivot([*_BLOCK_KEY, "series"], _STATUSES, "status", "targets")
        .withColumn("number", explode("targets"))
        .filter(min_count.isNotNull())
        .select(*_window_columns(size), "status")
    )


def _reconcile_windows(features: DataFrame, size: int) -> DataFrame:
    """Apply corrections from later windows to each stored window's ``counts``, as ``settled``.

    ``n_new`` is the number of hours not covered by the previous window. Each block receives every
    window that overlaps it, so windows are shuffled only here and no task needs a location's full
    history.
    """
    target_hour = col("reporter")
    n_new = col("n_new")
    nulls_if_invalid = when(has_wrong_calendar(), array_repeat(lit(None), size + 1))
    windows = features.select(
        LOCATION_COL,
        to_epoch_hour(HOUR_COL).alias("reporter"),
        (col(HOUR_COL) == floor_hour(HOUR_COL)).alias("on_the_hour"),
        is_intact(size).alias("is_intact"),
        nulls_if_invalid.otherwise(array(*lag_names(size), LABEL_COL)).alias("counts"),
    ).select("*", _FIXED_BLOCKS.starts(target_hour - size, target_hour))

    block_spec = Window.partitionBy(*_BLOCK_KEY)
    ordered_spec = block_spec.orderBy(target_hour, desc("on_the_hour"))
    overlap_frame = block_spec.orderBy(target_hour).rangeBetween(0, size)
    # Only a window that differs from its predecessor on their overlap can override earlier counts.
    previous_overlap = F.slice(F.lag("counts").over(ordered_spec), n_new + 1, size + 1)
    has_changed = F.slice("counts", 1, size + 1 - n_new) != previous_overlap

    def apply_correction(counts: Column, correction: Column) -> Column:
        newer_counts = correction["counts"]
        offset = correction["reporter"] - target_hour
        return transform(
            counts, lambda rides, i: coalesce(get(newer_counts, i - offset), rides)
        )

    return (
        spread(windows, *_BLOCK_KEY)
        .withColumn(
            "n_new",
            least(target_hour - F.lag(target_hour).over(ordered_spec), lit(size + 1)),
        )
        .withColumn("correction", when(has_changed, struct("reporter", "counts")))
        .withColumn("corrections", collect_list("correction").over(overlap_frame))
        .withColumn("settled", aggregate("corrections", "counts", apply_correction))
    )


def _build_hourly_status(windows: DataFrame, size: int) -> DataFrame:
    """Compute ``status`` for each stored window and each covered hour with no window of its own.

    Each hour's ``rides`` is populated in only one row, from the earliest window that covers it.
    """
    target_hour = col("reporter")
    epoch_hour = col("number")
    first_new_hour = target_hour - col("n_new") + 1
    is_new = epoch_hour >= first_new_hour
    is_stored = (epoch_hour == target_hour) & col("on_the_hour")
    is_unchanged = col("is_intact") & (col("counts") == col("settled"))
    status = (
        when(is_stored & is_unchanged, "kept")
        .when(is_stored, "mended")
        .when(is_new, "added")
    )
    rides = when(is_new, get("settled", epoch_hour - target_hour + size).cast("long"))
    return (
        windows.withColumn(
            "number", explode(sequence(least(first_new_hour, target_hour), target_hour))
        )
        .filter(_FIXED_BLOCKS.start_of(epoch_hour) == col("block_start"))
        .select(LOCATION_COL, epoch_hour, rides.alias("rides"), status.alias("status"))
    )


def compute_rolling_features(demand: HourlyDemand) -> DataFrame:
    """Return hourly counts with rolling statistics over the preceding day, week and four weeks.

    Each statistic excludes the current hour and is null unless its full lookback is in the time
    range. Rolling means and standard deviation use differences of exact cumulative sums, so their
    cost is independent of the lookback length.
    """
    lookback_hours = SEASONAL_WEEKS * HOURS_PER_WEEK
    epoch_hour = col("number")
    rides = col("rides")
    ordered_spec = Window.partitionBy(LOCATION_COL, "block_start").orderBy("number")
    preceding_frame = ordered_spec.rowsBetween(Window.unboundedPreceding, -1)

    def lag(column: str, hours: int) -> Column:
        return F.lag(column, hours).over(ordered_spec)

    def rolling_sum(cumsum_col: str, hours: int) -> Column:
        return col(cumsum_col) - lag(cumsum_col, hours)

    def square(value: Column) -> Column:
        return value.cast("decimal(15, 0)") * value.cast("decimal(15, 0)")

    hourly = (
        build_dense_blocks(
            demand,
            Blocks(
                demand.first, demand.last, lookback_hours, length=4 * lookback_hours
            ),
        )
        .select(
            LOCATION_COL,
            "block_start",
            posexplode_non_empty("series", "offset", "rides"),
        )
        .withColumn("number", col("block_start") - lookback_hours + col("offset"))
        .filter(epoch_hour >= demand.first)
        .withColumns(
            {
                "total": coalesce(F.sum(rides).over(preceding_frame), lit(0)),
                "squares": coalesce(F.sum(square(rides)).over(preceding_frame), lit(0)),
                "day_max": F.max(rides).over(
                    ordered_spec.rowsBetween(-HOURS_PER_DAY, -1)
                ),
            }
        )
    )
    week_total = rolling_sum("total", HOURS_PER_WEEK)
    week_scaled_stddev = sqrt(
        rolling_sum("squares", HOURS_PER_WEEK) * HOURS_PER_WEEK - square(week_total)
    )
    weekly_lags = [
        lag("rides", week * HOURS_PER_WEEK) for week in range(1, SEASONAL_WEEKS + 1)
    ]
    statistics = {
        "mean_24h": rolling_sum("total", HOURS_PER_DAY) / HOURS_PER_DAY,
        "max_24h": when(epoch_hour >= demand.first + HOURS_PER_DAY, col("day_max")),
        "mean_168h": week_total / HOURS_PER_WEEK,
        "stddev_168h": week_scaled_stddev / HOURS_PER_WEEK,
        "week_ago": weekly_lags[0],
        "mean_4_weeks": sum(weekly_lags) / SEASONAL_WEEKS,
    }
    return (
        hourly.withColumns(statistics)
        .filter(epoch_hour >= col("block_start"))
        .select(
            LOCATION_COL,
            from_epoch_hour(epoch_hour).alias(HOUR_COL),
            "rides",
            *statistics,
        )
    )
