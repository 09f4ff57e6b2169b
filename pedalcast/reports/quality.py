"""Data quality checks for the feature table."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    log,
    posexplode,
    sequence,
    stddev_pop,
    trunc,
    when,
)

from pedalcast.functions.clock import to_epoch_hour
from pedalcast.operators.series import BLOCK_HOURS, HourlyDemand
from pedalcast.operators.splitting import filter_complete_rows
from pedalcast.operators.windows import has_wrong_calendar
from pedalcast.schemas import (
    CALENDAR_COLUMNS,
    FEATURE_VALUE_COLUMNS,
    HOUR_COL,
    LABEL_COL,
    LAG_COLUMNS,
    LOCATION_COL,
)

# Inclusive upper bounds of the demand bins; an overflow bin holds values above the last bound.
DRIFT_BIN_EDGES = (0, 2, 5, 10, 20)


def profile_columns(features: DataFrame) -> DataFrame:
    """Profile nulls, zeros and summary statistics per value column, plus rows dropped in training.

    Values are unpivoted and grouped by column index. A single aggregation with about 200 outputs
    would be too wide for whole-stage code generation, and four times slower.
    """
    is_incomplete = F.expr(" OR ".join(f"{name} IS NULL" for name in features.columns))
    value = col("cell")
    count_aggs = {
        "n_rows": F.count("*"),
        "n_incomplete": count_if("is_incomplete"),
        "n_null": count_if(value.isNull()),
        "n_zero": count_if(value == 0),
    }
    stat_aggs = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "stddev_value": stddev_pop(value),
    }
    profiles = (
        features.withColumn("is_incomplete", is_incomplete)
        .select(
            "is_incomplete",
            posexplode(array(*FEATURE_VALUE_COLUMNS)).alias("number", "cell"),
        )
        .groupBy("number")
        .agg(*[expr.alias(name) for name, expr in (count_aggs | stat_aggs).items()])
    )
    # Return a row for every column, even if the table is empty.
    col_names = features.sparkSession.tvf.posexplode(lit(list(FEATURE_VALUE_COLUMNS)))
    named_profiles = col_names.toDF("number", "column_name").join(
        profiles, "number", "left"
    )
    return named_profiles.fillna(0, list(count_aggs)).drop("number")


def check_window_consistency(features: DataFrame) -> DataFrame:
    """Count missing hours, inconsistent lag windows and incorrect calendar features per location.

    A lag window should equal the previous one shifted by an hour. Nulls never count as mismatches.
    Rows are sorted per block, and each block's last hour is copied to the next block for ``lag``.
    """
    current_block, next_hour_block = (
        floor((col("number") + offset) / BLOCK_HOURS) for offset in (0, 1)
    )
    block_window = Window.partitionBy(LOCATION_COL, "block").orderBy("number")
    previous_row_cols = {
        "follows": lag("number").over(block_window) == col("number") - 1,
        "expected": lag(array(*LAG_COLUMNS[1:], LABEL_COL)).over(block_window),
    }
    has_lag_mismatch = F.expr(
        " OR ".join(f"{name} != expected[{i}]" for i, name in enumerate(LAG_COLUMNS))
    )
    expected_hours = F.max("number") - F.min("number") + 1
    return (
        features.withColumn("number", to_epoch_hour(HOUR_COL))
        .withColumn("block", explode(sequence(current_block, next_hour_block)))
        # Repartition and sort first to avoid shuffling and sorting the array of expected values.
        .repartition(LOCATION_COL, "block")
        .sortWithinPartitions(LOCATION_COL, "block", "number")
        .withColumns(previous_row_cols)
        .filter(col("block") == current_block)
        .groupBy(LOCATION_COL)
        .agg(
            F.count("*").alias("n_rows"),
            (expected_hours - F.count("*")).alias("missing_hours"),
            count_if("follows").alias("n_pairs"),
            count_if(col("follows") & has_lag_mismatch).alias("n_broken"),
            count_if(has_wrong_calendar()).alias("n_wrong_calendar"),
        )
    )


def find_duplicate_windows(features: DataFrame) -> DataFrame:
    """Find complete windows duplicated across hours, which can cause leakage in a random split."""
    return (
        filter_complete_rows(features)
        .groupBy(LOCATION_COL, *FEATURE_VALUE_COLUMNS)
        .agg(
            F.min(HOUR_COL).alias("first_hour"),
            F.max(HOUR_COL).alias("last_hour"),
            F.count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select(
            LOCATION_COL,
            "first_hour",
            "last_hour",
            "copies",
            *CALENDAR_COLUMNS,
            LABEL_COL,
        )
    )


def reconcile_targets_with_trips(
    features: DataFrame, demand: HourlyDemand
) -> DataFrame:
    """Reconcile each location's stored targets with ride counts recomputed from the trips.

    Only rows with a non-null target within the time range of the trips are checked. Mismatches come
    from late-arriving trips, re-timestamped windows, or features built from a different feed.
    """
    actual_rides = coalesce("rides", lit(0))
    return (
        features.filter(col(LABEL_COL).isNotNull())
        .filter(to_epoch_hour(HOUR_COL).between(demand.first, demand.last))
        .join(demand.counts, [LOCATION_COL, HOUR_COL], "left")
        .groupBy(LOCATION_COL)
        .agg(
            F.count("*").alias("n_rows"),
            count_if(col(LABEL_COL) != actual_rides).alias("n_different"),
            F.sum(LABEL_COL).alias("stored_rides"),
            F.sum(actual_rides).alias("counted_rides"),
        )
    )


def compute_target_drift(
    features: DataFrame, bin_edges: Sequence[int] = DRIFT_BIN_EDGES
) -> DataFrame:
    """Measure each location's target drift between the latest month and all earlier months.

    ``psi`` is the population stability index over the demand bins, with add-one smoothing to keep
    it finite when a bin is empty. Locations missing either period are excluded.
    """
    target = col(LABEL_COL)
    month = trunc(col(HOUR_COL).cast("date"), "month")
    labeled_rows = features.filter(target.isNotNull())
    labeled_rows = labeled_rows.withColumn(
        "is_recent", month == labeled_rows.agg(F.max(month)).scalar()
    )

    def summarize_period(period: str, in_period: Column) -> list[Column]:
        cumulative_counts = [
            count_if(in_period & (target <= edge)) for edge in bin_edges
        ] + [count_if(in_period)]
        bin_counts = [cumulative_counts[0]] + [
            upper - lower for lower, upper in pairwise(cumulative_counts)
        ]
        shares = [
            (count + 1) / (cumulative_counts[-1] + len(bin_counts))
            for count in bin_counts
        ]
        return [
            cumulative_counts[-1].alias(f"n_{period}"),
            avg(when(in_period, target)).alias(f"mean_{period}"),
            array(*shares).alias(period),
        ]

    baseline = col("before")
    recent = col("recent")
    psi_terms = [
        (recent[i] - baseline[i]) * log(recent[i] / baseline[i])
        for i in range(len(bin_edges) + 1)
    ]
    return (
        labeled_rows.groupBy(LOCATION_COL)
        .agg(
            *summarize_period("before", ~col("is_recent")),
            *summarize_period("recent", col("is_recent")),
        )
        .filter("n_before > 0 AND n_recent > 0")
        .withColumn("psi", reduce(add, psi_terms))
        .select(
            LOCATION_COL, "n_before", "n_recent", "mean_before", "mean_recent", "psi"
        )
    )
