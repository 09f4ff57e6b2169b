"""Feed monitoring with sketches and compact summaries, built per partition and then merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    substring,
    trunc,
    when,
)

from pedalcast.functions.clock import format_month, interval_to_seconds
from pedalcast.operators.cleaning import MAX_DURATION, filter_valid_trips
from pedalcast.runtime import checkpoint_reliably
from pedalcast.schemas import HOUR_COL, LABEL_COL, LAG_COLUMNS, LOCATION_COL

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 duration per location, including trips over ``MAX_DURATION``."""
    percentiles = (50, 90, 99)
    duration_seconds = interval_to_seconds("duration").cast("double")
    quantiles = percentile_approx(
        duration_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_trips(trips, max_duration=None)
        .groupBy(LOCATION_COL)
        .agg(
            count("*").alias("n_trips"),
            count_if(col("duration") > lit(MAX_DURATION)).alias("n_too_long"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def find_heavy_hitter_locations(trips: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find locations with at least ``min_percent`` percent of all pickups.

    Per-task counts by location are already as compact as a sketch, so exact counts are used.
    """
    location_counts = checkpoint_reliably(
        filter_valid_trips(trips).groupBy(LOCATION_COL).count()
    )
    return location_counts.select(
        LOCATION_COL,
        col("count").alias("estimated_rides"),
        location_counts.agg(F.sum("count")).scalar().alias("total_rides"),
    ).filter(col("estimated_rides") * 100 >= col("total_rides") * min_percent)


def estimate_distinct_counts_by_period(trips: DataFrame) -> DataFrame:
    """Count trips and estimate distinct rides and locations by day, month and overall (``all``).

    Only the daily sketches are built from trips; longer periods use unions of those sketches.
    """
    daily_sketches = (
        filter_valid_trips(trips)
        .groupBy(col("start_time").cast("date").alias("day"))
        .agg(
            count("*").alias("n_trips"),
            hll_sketch_agg("ride_id", _HLL_BITS).alias("rides"),
            hll_sketch_agg(LOCATION_COL, _HLL_BITS).alias("locations"),
        )
    )
    day = col("day").cast("string")
    periods = array(day, substring(day, 1, 7), lit("all"))
    return (
        daily_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            hll_sketch_estimate(hll_union_agg("rides")).alias("distinct_rides"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("distinct_locations"),
        )
    )


def compute_feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute monthly quantiles of each lag column and the target, ignoring nulls per column.

    Ride counts have low cardinality: ``r`` rides yield at most about ``sqrt(2 r)`` distinct values.
    A histogram is therefore as compact as a sketch, several times cheaper, and exact.
    """
    value_cols = [*LAG_COLUMNS, LABEL_COL]
    month = trunc(col(HOUR_COL).cast("date"), "month")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("month", "number").orderBy("cell")
    )
    total_count = F.sum("count").over(Window.partitionBy("month", "number"))
    quantiles = [
        F.min(
            when(col("up_to_here") * 100 >= col("n_values") * percentile, col("cell"))
        ).alias(f"p{percentile}")
        for percentile in (25, 50, 75, 90, 99)
    ]
    return (
        features.withColumn("month", month)
        .select("month", posexplode(array(*value_cols)).alias("number", "cell"))
        .filter(col("cell").isNotNull())
        .groupBy("month", "number", "cell")
        .count()
        .withColumns({"up_to_here": cumulative_count, "n_values": total_count})
        .groupBy(
            format_month("month").alias("pickup_month"),
            lit(value_cols)[col("number")].alias("column_name"),
            "n_values",
        )
        .agg(*quantiles)
    )
