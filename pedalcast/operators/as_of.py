"""As-of (point-in-time) join of events to the state in effect at event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, last, lit, struct

from pedalcast.operators.ranking import top_n_per_group


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    join_key: str,
    event_time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    ``states`` must have at most one row per key and timestamp. The lookback is unbounded, and
    events with no matching state get nulls.

    Both sides are unioned, partitioned by key and day, and the state is forward-filled. This avoids
    join fan-out and splits skewed keys by day. Each day is seeded with the closing state of earlier
    days, which is computed from only one row per key and day.
    """
    state_cols = [name for name in states.columns if name != join_key]
    state_changes = states.select(
        join_key,
        col(state_time_col).cast("date").alias("_day"),
        col(state_time_col).alias("_time"),
        struct(*state_cols).alias("_state"),
    )
    event_lookups = events.withColumns(
        {
            "_day": col(event_time_col).cast("date"),
            "_time": col(event_time_col),
            "_asks": lit(True),
        }
    )

    def forward_fill_lookups(timeline: DataFrame, window: Window) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        filled = timeline.withColumn(
            "_state", last("_state", ignorenulls=True).over(running_window)
        )
        return filled.filter("_asks").drop("_asks")

    # A day's lookup row has a null timestamp, so it sorts before all state changes on that day.
    closing_states = top_n_per_group(state_changes, [join_key, "_day"], [desc("_time")])
    day_lookups = event_lookups.select(join_key, "_day", "_asks").distinct()
    opening_states = forward_fill_lookups(
        closing_states.unionByName(day_lookups, allowMissingColumns=True),
        Window.partitionBy(join_key).orderBy("_day", "_time"),
    )
    matched = forward_fill_lookups(
        state_changes.unionByName(opening_states).unionByName(
            event_lookups, allowMissingColumns=True
        ),
        Window.partitionBy(join_key, "_day").orderBy("_time", "_asks"),
    )
    return matched.select(*events.columns, "_state.*")
