"""Ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from pedalcast import runtime
from pedalcast.schemas import HOUR_COL, LOCATION_COL

Order = Sequence[Column | str]

# Target number of rows per salt bucket when splitting a period across tasks.
_ROWS_PER_SALT = 1_000_000


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``rank_col`` if given.

    Spark also applies the group limit before the shuffle (for ``n`` up to 1,000), so each input
    partition shuffles at most ``n`` rows per group regardless of group size.
    """
    name = rank_col or "_rank"
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= n).drop("_rank")


def get_latest_per_location(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each location."""
    return top_n_per_group(features, [LOCATION_COL], [desc(HOUR_COL)])


def with_global_row_number(rows: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned and numbered within each partition; only per-partition statistics
    are collected, to compute offsets. The sorted rows are checkpointed so that partition sizes and
    row numbers stay consistent even if executors are lost.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_rows = runtime.checkpoint_reliably(
        rows.orderBy(*order_by).withColumns(id_cols)
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    # One JSON literal is far cheaper to build than a literal for each of thousands of partitions.
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_rows.withColumn(name, col("_serial") + offset).drop(*id_cols)


def with_previous_rank(
    top_items: DataFrame,
    all_items: DataFrame,
    period_col: str,
    item_col: str,
    value: str,
) -> DataFrame:
    """Add each top item's ``previous_value`` and rank (``previous_place``) in ``previous_period``.

    ``all_items`` has one row per period and item, ranked by value descending, then by item. Both
    columns are null if the item was absent from the previous period. Ranks are computed by counting
    higher-ranked items instead of sorting the period. That join is salted in proportion to period
    size to split skewed periods across tasks. ``top_items`` should be checkpointed.
    """
    n_top_items = top_items.count()
    previous = all_items.select(
        col(period_col).alias("previous_period"),
        item_col,
        col(value).alias("previous_value"),
    )
    join_keys = ["previous_period", item_col]
    matched = previous.join(
        runtime.broadcast_if_small(top_items.select(join_keys), n_top_items),
        join_keys,
        "semi",
    )

    salt_count = ceil(count("*") / _ROWS_PER_SALT).alias("_salts")
    skewed_periods = runtime.checkpoint_reliably(
        previous.groupBy("previous_period").agg(salt_count).filter("_salts > 1")
    )
    n_skewed, max_salts = skewed_periods.agg(count("*"), F.max("_salts")).first()

    def with_salt_count(rows: DataFrame) -> DataFrame:
        lookup = runtime.broadcast_if_small(skewed_periods, n_skewed)
        return rows.join(lookup, "previous_period", "left").fillna({"_salts": 1})

    salted = with_salt_count(matched).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    salted = runtime.broadcast_if_small(salted, n_top_items * (max_salts or 1))
    peers = with_salt_count(previous).select(
        "previous_period",
        pmod(F.hash(item_col), "_salts").alias("_salt"),
        col(item_col).alias("_rival"),
        col("previous_value").alias("_rival_value"),
    )
    peer_value = col("_rival_value")
    item_value = col("previous_value")
    peer_wins_tiebreak = (peer_value == item_value) & (col("_rival") < col(item_col))
    previous_ranks = (
        peers.join(salted, ["previous_period", "_salt"])
        .groupBy(*join_keys, "previous_value")
        .agg(
            (count_if((peer_value > item_value) | peer_wins_tiebreak) + 1).alias(
                "previous_place"
            )
        )
    )
    return top_items.join(previous_ranks, join_keys, "left")
