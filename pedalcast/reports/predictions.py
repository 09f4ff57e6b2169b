"""Reports on the prediction table. A *batch* is all predictions with the same run timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lead,
    lit,
    max_by,
    raise_error,
    row_number,
    sequence,
    when,
)

from pedalcast.functions.clock import (
    to_epoch_hour,
    from_epoch_hour,
    interval_to_seconds,
    format_timestamp,
)
from pedalcast.operators.as_of import as_of_join
from pedalcast.operators.ranking import (
    top_n_per_group,
    with_global_row_number,
    with_previous_rank,
)
from pedalcast.operators.series import TOP_LOCATIONS
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably, spread
from pedalcast.schemas import (
    FEATURE_VALUE_COLUMNS,
    HOUR_COL,
    LOCATION_COL,
    PREDICTED_RIDES_COL,
    PREDICTION_TIME_COL,
)

TREND_LENGTH = 24


def _ranking_order() -> list[Column]:
    return [desc(PREDICTED_RIDES_COL), col("location_id")]


def _latest_prediction_time(predictions: DataFrame) -> Column:
    return predictions.agg(F.max(PREDICTION_TIME_COL)).scalar()


def get_latest_batch(predictions: DataFrame) -> DataFrame:
    """Return the latest run's predictions. Locations skipped by that run are not included."""
    return predictions.filter(
        col(PREDICTION_TIME_COL) == _latest_prediction_time(predictions)
    )


def with_rank(batch: DataFrame) -> DataFrame:
    """Add a 1-based ``place`` by descending predicted rides, breaking ties by lowest location id."""
    return with_global_row_number(batch, _ranking_order(), "place")


def build_leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank the latest batch and add its timestamp, at second precision, as ``as_of``."""
    as_of = format_timestamp(PREDICTION_TIME_COL).alias("as_of")
    return with_rank(get_latest_batch(predictions)).select(
        "location_id", "place", PREDICTED_RIDES_COL, as_of
    )


def get_top_locations_per_batch(
    predictions: DataFrame, n: int = TOP_LOCATIONS
) -> DataFrame:
    """Return each batch's top ``n`` locations with their rank and rides in the previous batch."""
    runs = with_global_row_number(
        predictions.select(PREDICTION_TIME_COL).distinct(), [PREDICTION_TIME_COL], "run"
    )
    previous_runs = runs.select(
        (col("run") + 1).alias("run"), col(PREDICTION_TIME_COL).alias("previous_period")
    )
    top_locations = top_n_per_group(
        predictions, [PREDICTION_TIME_COL], _ranking_order(), n, "place"
    )
    top_with_previous_run = checkpoint_reliably(
        top_locations.join(runs.join(previous_runs, "run", "left"), PREDICTION_TIME_COL)
    )
    return with_previous_rank(
        top_with_previous_run,
        predictions,
        PREDICTION_TIME_COL,
        "location_id",
        PREDICTED_RIDES_COL,
    ).select(
        PREDICTION_TIME_COL,
        col("place").cast("long"),
        "location_id",
        PREDICTED_RIDES_COL,
        "previous_place",
        col("previous_value").alias("previous_rides"),
    )


def compute_location_coverage(predictions: DataFrame) -> DataFrame:
    """Compute each location's prediction count, first and last run time, and batch coverage."""
    n_batches = predictions.agg(count_distinct(PREDICTION_TIME_COL)).scalar()
    return (
        predictions.groupBy("location_id")
        .agg(
            count("*").alias("n_predictions"),
            F.min(PREDICTION_TIME_COL).alias("first_time"),
            F.max(PREDICTION_TIME_COL).alias("last_time"),
        )
        .withColumn("coverage", col("n_predictions") / n_batches)
        .withColumn(
            "in_latest_batch", col("last_time") == _latest_prediction_time(predictions)
        )
    )


def get_most_predicted_locations(
    predictions: DataFrame, n: int = TOP_LOCATIONS
) -> list[int]:
    """Return the ``n`` location ids with the most predictions, breaking ties by lowest id."""
    counts = predictions.groupBy("location_id").count()
    return [
        location_id
        for location_id, _ in counts.orderBy(desc("count"), "location_id").take(n)
    ]


def get_prediction_histories(
    predictions: DataFrame, location_ids: Sequence[int]
) -> DataFrame:
    """Return all predictions for the given locations.

    Evaluating the result raises an error if a location has duplicate rows for a prediction time.
    """
    duplicate_key_error = raise_error(
        concat_ws(
            " ",
            lit("two predictions for location"),
            "location_id",
            lit("at"),
            PREDICTION_TIME_COL,
        )
    )
    return (
        predictions.filter(col("location_id").isin(list(location_ids)))
        .groupBy("location_id", PREDICTION_TIME_COL)
        .agg(
            when(count("*") > 1, duplicate_key_error)
            .otherwise(F.max(PREDICTED_RIDES_COL))
            .alias(PREDICTED_RIDES_COL)
        )
    )


def pivot_top_locations(predictions: DataFrame, n: int = TOP_LOCATIONS) -> DataFrame:
    """Pivot the ``n`` most frequently predicted locations into column pairs, with one row per run.

    Rides are null, not 0, if a run skipped a location. ``position`` numbers runs, oldest first.
    """
    top_location_ids = get_most_predicted_locations(predictions, n)
    pivot_cols = []
    for rank, location_id in enumerate(
        [*top_location_ids, *[None] * (n - len(top_location_ids))], 1
    ):
        location_id = lit(location_id).cast("long")
        rides = F.max(when(col("location_id") == location_id, col(PREDICTED_RIDES_COL)))
        pivot_cols += [
            location_id.alias(f"location_{rank}"),
            rides.alias(f"rides_{rank}"),
        ]
    pivoted = (
        get_prediction_histories(predictions, top_location_ids)
        .groupBy(PREDICTION_TIME_COL)
        .agg(*pivot_cols)
    )
    return with_global_row_number(pivoted, [PREDICTION_TIME_COL], "position").select(
        PREDICTION_TIME_COL, "position", *pivoted.columns[1:]
    )


def get_recent_predictions(predictions: DataFrame, n: int = TREND_LENGTH) -> DataFrame:
    """Return each location's last ``n`` predictions (rows, not hours), numbered oldest first."""
    position = row_number().over(
        Window.partitionBy("location_id").orderBy(PREDICTION_TIME_COL)
    )
    recent = top_n_per_group(
        predictions, ["location_id"], [desc(PREDICTION_TIME_COL)], n
    )
    return recent.select(
        "location_id",
        PREDICTION_TIME_COL,
        position.alias("position"),
        PREDICTED_RIDES_COL,
    )


def get_latest_per_hour(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per location and epoch hour (``number``).

    ``first_time`` is the hour's earliest run. Each location has at most one row per hour regardless
    of scoring frequency, so its rows can be sorted within a single task.
    """
    return predictions.groupBy(
        "location_id", to_epoch_hour(PREDICTION_TIME_COL).alias("number")
    ).agg(
        F.min(PREDICTION_TIME_COL).alias("first_time"),
        F.max(PREDICTION_TIME_COL).alias(PREDICTION_TIME_COL),
        max_by(PREDICTED_RIDES_COL, PREDICTION_TIME_COL).alias(PREDICTED_RIDES_COL),
    )


def forward_fill_hourly(predictions: DataFrame) -> DataFrame:
    """Return one forecast per location and hour, forward-filled through the table's last hour."""
    location_window = Window.partitionBy("location_id").orderBy("number")
    max_epoch_hour = predictions.agg(to_epoch_hour(F.max(PREDICTION_TIME_COL))).scalar()
    return (
        spread(get_latest_per_hour(predictions), "location_id")
        .withColumn("until", lead("number").over(location_window) - 1)
        .withColumn("until", coalesce("until", max_epoch_hour))
        .withColumn("served", explode(sequence("number", "until")))
        .select(
            "location_id",
            from_epoch_hour("served").alias("clock_hour"),
            PREDICTION_TIME_COL,
            PREDICTED_RIDES_COL,
            (col("served") - col("number")).cast("long").alias("age_hours"),
        )
    )


def find_run_gaps(predictions: DataFrame) -> DataFrame:
    """Find gaps of one or more full clock hours between a location's consecutive predictions.

    ``hours_without_run`` distinguishes a job outage from a skipped location. It is derived from a
    cumulative count of the hours with a run, which avoids exploding each gap into hourly rows.
    """
    run_hours = predictions.select(
        to_epoch_hour(PREDICTION_TIME_COL).alias("number")
    ).distinct()
    run_hours = with_global_row_number(run_hours, ["number"], "runs_so_far")
    location_window = Window.partitionBy("location_id").orderBy("number")

    def count_skipped(counter_col: str) -> Column:
        return (lead(counter_col).over(location_window) - col(counter_col) - 1).cast(
            "long"
        )

    return (
        get_latest_per_hour(predictions)
        .join(broadcast_if_small(run_hours, run_hours.count()), "number")
        .select(
            "location_id",
            col(PREDICTION_TIME_COL).alias("last_time"),
            lead("first_time").over(location_window).alias("next_time"),
            count_skipped("number").alias("missed_hours"),
            (count_skipped("number") - count_skipped("runs_so_far")).alias(
                "hours_without_run"
            ),
        )
        .filter(col("missed_hours") > 0)
    )


def join_features_as_of(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Join each prediction to the latest feature row as of its run time and add that row's age."""
    feature_history = features.withColumnRenamed(LOCATION_COL, "location_id")
    age_seconds = floor(
        interval_to_seconds(col(PREDICTION_TIME_COL) - col(HOUR_COL))
    ).cast("long")
    return as_of_join(
        predictions, feature_history, "location_id", PREDICTION_TIME_COL, HOUR_COL
    ).select(
        "location_id",
        PREDICTION_TIME_COL,
        PREDICTED_RIDES_COL,
        HOUR_COL,
        age_seconds.alias("age_seconds"),
        *FEATURE_VALUE_COLUMNS,
    )
