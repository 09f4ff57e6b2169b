import math

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from pedalcast import runtime, schemas
from pedalcast.operators import ranking, splitting
from pedalcast.operators.as_of import as_of_join
from pedalcast.operators.series import count_pickups
from pedalcast.reports.predictions import (
    get_top_locations_per_batch,
    pivot_top_locations,
)
from pedalcast.runtime import create_local_df
from pedalcast.schemas import TIMESTAMP_NTZ, LONG, build_schema
from pedalcast.sources.datasets import read_dataset
from tests.builders import (
    hour,
    make_prediction,
    collect_sorted_tuples,
    make_feature_row,
)
from tests.physical_plans import assert_scales, get_physical_plan, get_pushed_filters


def test_global_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(0, 1000, 1, 5).withColumn("rides", col("id") % 3)
    numbered_df = ranking.with_global_row_number(df, [desc("rides"), "id"], "place")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    expected = sorted(range(1000), key=lambda n: (-(n % 3), n))
    assert collect_sorted_tuples(numbered_df, "place", "id") == list(
        enumerate(expected, 1)
    )


def test_salted_and_broadcast_previous_ranks_match(spark, monkeypatch):
    rows = [make_prediction(key, hour(0), key % 4) for key in range(60)]
    rows += [make_prediction(key, hour(1), 1) for key in (0, 3, 77)]
    predictions_df = create_local_df(spark, rows, schemas.PREDICTIONS_SCHEMA)
    broadcast_result = collect_sorted_tuples(
        get_top_locations_per_batch(predictions_df)
    )
    assert [row[2:] for row in broadcast_result[3:]] == [
        (0, 1, 46, 0),
        (3, 1, 1, 3),
        (77, 1, None, None),
    ]

    monkeypatch.setattr(ranking, "_ROWS_PER_SALT", 10)
    assert (
        collect_sorted_tuples(get_top_locations_per_batch(predictions_df))
        == broadcast_result
    )
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_sorted_tuples(get_top_locations_per_batch(predictions_df))
        == broadcast_result
    )


def test_pivot_pads_missing_locations_and_rejects_duplicate_predictions(spark):
    rows = [
        make_prediction(5, hour(0), 4),
        make_prediction(5, hour(1), 0),
        make_prediction(4, hour(1), 2),
    ]
    assert collect_sorted_tuples(
        pivot_top_locations(create_local_df(spark, rows, schemas.PREDICTIONS_SCHEMA))
    ) == [
        (hour(0), 1, 5, 4, 4, None, None, None),
        (hour(1), 2, 5, 0, 4, 2, None, None),
    ]
    with pytest.raises(Exception, match="two predictions for location 5"):
        pivot_top_locations(
            create_local_df(spark, [*rows, rows[0]], schemas.PREDICTIONS_SCHEMA)
        )


def test_as_of_join_returns_latest_state_including_nulls_regardless_of_age(spark):
    states = [
        (1, hour(0), 10),
        (1, hour(5), None),
        (1, hour(240), 30),
        (2, hour(24), 40),
    ]
    events = [
        (1, hour(0, -1), None, None),
        (1, hour(0), hour(0), 10),
        (1, hour(4, 59), hour(0), 10),
        (1, hour(239), hour(5), None),
        (1, hour(9000), hour(240), 30),
        (2, hour(24), hour(24), 40),
        (3, hour(50), None, None),
    ]
    state_schema = build_schema(key=LONG, since=TIMESTAMP_NTZ, v=LONG)
    event_schema = build_schema(key=LONG, at=TIMESTAMP_NTZ)
    input_dfs = [
        create_local_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)
        for rows, schema in ((events, event_schema), (states, state_schema))
    ]
    assert collect_sorted_tuples(as_of_join(*input_dfs, "key", "at", "since")) == events


def make_features_df(spark, n_rows):
    return create_local_df(
        spark,
        [make_feature_row(i % 3, hour(i)) for i in range(n_rows)],
        schemas.FEATURES_SCHEMA,
    )


@pytest.mark.parametrize("n", [0, 1, 10, 11, 30])
def test_random_split_holds_out_ten_percent_rounded_up(spark, n):
    features_df = make_features_df(spark, n)
    assert features_df.filter(
        splitting.random_test_condition(features_df)
    ).count() == math.ceil(n / 10)


def test_random_split_depends_only_on_rows_and_seed(spark, monkeypatch):
    def collect_holdout_keys(df, **options):
        return collect_sorted_tuples(
            df.filter(splitting.random_test_condition(df, **options)),
            *schemas.FEATURE_KEY
        )

    features_df = make_features_df(spark, 3000)
    baseline_keys = collect_holdout_keys(features_df)
    assert all(
        70 < sum(key == location for key, _ in baseline_keys) < 130
        for location in range(3)
    )
    assert collect_holdout_keys(features_df, seed=1) != baseline_keys

    monkeypatch.setattr(splitting, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(splitting, "_MAX_FINALISTS", 20)
    assert collect_holdout_keys(features_df.repartition(7)) == baseline_keys


def test_plan_check_rejects_unpartitioned_windows(spark):
    for window_function in ("row_number() OVER (ORDER BY id)", "sum(id) OVER ()"):
        with pytest.raises(AssertionError):
            assert_scales(spark.range(9).selectExpr(window_function))


def test_count_pickups_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(count_pickups(read_dataset(spark, sample_dir, "trips")))
    assert "struct<started_at:string,ended_at:string,start_station_id:string>" in plan
    assert "partial_count" in plan
    assert plan.count("hashpartitioning") == 1
    assert plan.count("RLIKE(started_at") == 1


def test_latest_per_location_applies_group_limit_before_shuffle(spark, sample_dir):
    features_df = read_dataset(spark, sample_dir, "hourly_features")
    assert "row_number(), 1, Partial" in get_physical_plan(
        ranking.get_latest_per_location(features_df)
    )


def test_temporal_split_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    features_df = read_dataset(spark, sample_dir, "hourly_features")
    (pushed_filters,) = get_pushed_filters(
        get_physical_plan(
            features_df.filter(splitting.temporal_test_condition(features_df))
        )
    )
    assert "GreaterThanOrEqual(pickup_hour" in pushed_filters


def test_spread_respects_large_shuffle_partitions_setting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 999)
    assert ", 999)" in get_physical_plan(runtime.spread(session.range(9), "id"))
