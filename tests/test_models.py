"""Tests for tree ensemble scoring and explanations against brute-force references."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast import schemas
from pedalcast.errors import MissingInputError
from pedalcast.models import evaluation, importance
from pedalcast.models.ensemble import Ensemble, load_ensemble
from pedalcast.models.evaluation import compare_versions
from pedalcast.models.forecasting import evaluate_by_horizon, forecast_ahead
from pedalcast.runtime import create_local_df
from pedalcast.schemas import INPUT_COLUMNS, LAG_COLUMNS
from pedalcast.sources.datasets import read_dataset
from tests.builders import (
    SMALL_MODEL,
    hour,
    make_leaf,
    split,
    collect_sorted_tuples,
    score_by_tree_traversal,
    make_feature_row,
)
from tests.physical_plans import assert_scales

INPUT_SUBSET = LAG_COLUMNS[:5]


def coalition_value(model, row, coalition):
    """Return the expected score given only the row's values for the ``coalition`` features."""

    def subtree_value(tree, node):
        if node.is_leaf:
            return node.leaf_value
        left = tree[node.left_child]
        right = tree[node.right_child]
        name = INPUT_COLUMNS[node.input_index]
        if name in coalition:
            return subtree_value(tree, left if row[name] <= node.threshold else right)
        child_values = [subtree_value(tree, left), subtree_value(tree, right)]
        return np.average(child_values, weights=[left.train_rows, right.train_rows])

    return sum(subtree_value(tree, tree[0]) for tree in model.trees)


def brute_force_shapley_values(model, row):
    used_features = {
        INPUT_COLUMNS[node.input_index]
        for tree in model.trees
        for node in tree
        if not node.is_leaf
    }
    values = dict.fromkeys(INPUT_COLUMNS, 0.0)
    for name, size in itertools.product(used_features, range(len(used_features))):
        for coalition in itertools.combinations(used_features - {name}, size):
            marginal_contribution = coalition_value(
                model, row, {*coalition, name}
            ) - coalition_value(model, row, coalition)
            values[name] += (
                marginal_contribution
                / len(used_features)
                / math.comb(len(used_features) - 1, size)
            )
    return values


@st.composite
def trees(draw):
    """Generate a tree of arbitrary shape by splitting random leaves."""
    nodes = [make_leaf(draw(st.integers(-9, 9)))]
    for _ in range(draw(st.integers(0, 9))):
        leaf_index = draw(
            st.sampled_from([n for n, node in enumerate(nodes) if node.is_leaf])
        )
        name = draw(st.sampled_from(INPUT_SUBSET))
        threshold = draw(st.integers(0, 3))
        nodes[leaf_index] = split(
            name, threshold, len(nodes), len(nodes) + 1, nodes[leaf_index].train_rows
        )
        nodes += [
            make_leaf(draw(st.integers(-9, 9)), draw(st.integers(1, 50)))
            for _ in range(2)
        ]
    return nodes


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.lists(trees(), min_size=1, max_size=2), st.lists(st.integers(0, 4), min_size=5)
)
def test_scores_and_shapley_values_match_brute_force(forest, values):
    model = Ensemble(forest)
    row = make_feature_row(1, hour(0), **dict(zip(INPUT_SUBSET, values)))
    inputs = np.array([[row[name]] for name in INPUT_COLUMNS], float)
    assert model.scores(inputs)[0] == score_by_tree_traversal(model, row)
    assert importance.base_value(model) == pytest.approx(
        coalition_value(model, row, ())
    )
    expected = list(brute_force_shapley_values(model, row).values())
    assert importance.compute_shapley_values(model, inputs)[:, 0] == pytest.approx(
        expected, abs=1e-10
    )


def test_sample_scores_match_tree_traversal_and_are_null_for_missing_inputs(
    spark, sample_dir
):
    trees_df = read_dataset(spark, sample_dir, "model_trees")
    model = load_ensemble(trees_df)
    null_input_df = create_local_df(
        spark, [make_feature_row(1, hour(0), feature_3=None)], schemas.FEATURES_SCHEMA
    )
    features_df = read_dataset(spark, sample_dir, "hourly_features").unionByName(
        null_input_df
    )
    for row in features_df.withColumn("score", model.score()).collect():
        has_inputs = all(row[name] is not None for name in INPUT_COLUMNS)
        assert row["score"] == (
            score_by_tree_traversal(model, row) if has_inputs else None
        )
    with pytest.raises(MissingInputError):
        load_ensemble(trees_df, "DEMAND_FULL")


def test_explains_latest_scores_unless_an_input_is_missing(spark):
    latest_by_location = {
        1: make_feature_row(1, hour(5), 4, target=None),
        3: make_feature_row(3, hour(40), 9),
    }
    excluded_rows = [
        make_feature_row(1, hour(0)),
        make_feature_row(2, hour(0)),
        make_feature_row(2, hour(1), feature_1=None),
    ]
    features_df = create_local_df(
        spark, [*latest_by_location.values(), *excluded_rows], schemas.FEATURES_SCHEMA
    )
    explanations_df = importance.explain_newest_scores(features_df, SMALL_MODEL)
    assert_scales(explanations_df)
    rows = explanations_df.collect()

    assert len(rows) == 2 * len(INPUT_COLUMNS)
    for location, feature_row in latest_by_location.items():
        location_rows = [row for row in rows if row["location_id"] == location]
        contributions = {row["feature"]: row["contribution"] for row in location_rows}
        assert contributions == pytest.approx(
            brute_force_shapley_values(SMALL_MODEL, feature_row)
        )
        assert location_rows[0]["score"] == score_by_tree_traversal(
            SMALL_MODEL, feature_row
        )
        assert location_rows[0]["base_value"] + sum(
            contributions.values()
        ) == pytest.approx(location_rows[0]["score"])


def test_forecasts_recursively_across_week_boundary(spark):
    origin_rows = [
        make_feature_row(1, hour(160), 4, target=6),
        make_feature_row(3, hour(23), 0),
    ]
    incomplete_rows = [
        make_feature_row(1, hour(161), target=None),
        make_feature_row(2, hour(0), feature_9=None),
    ]
    expected = []
    for origin in origin_rows:
        location = origin["pickup_location_id"]
        counts = [origin[c] for c in (*LAG_COLUMNS, "target")]
        for step in range(1, 25):
            forecast_time = origin["pickup_hour"] + (hour(step) - hour(0))
            score = score_by_tree_traversal(
                SMALL_MODEL,
                make_feature_row(
                    location, forecast_time, **dict(zip(LAG_COLUMNS, counts[-28:]))
                ),
            )
            counts.append(int(max(score, 0)))
            expected.append((location, step, forecast_time, score, counts[-1]))
    features_df = create_local_df(
        spark, origin_rows + incomplete_rows, schemas.FEATURES_SCHEMA
    )
    assert collect_sorted_tuples(forecast_ahead(features_df, SMALL_MODEL)) == expected


def test_evaluates_midnight_forecasts_against_next_day_actuals(spark):
    series = [n % 7 for n in range(100)]

    def make_window_row(n, location=1):
        return make_feature_row(
            location,
            hour(n),
            target=series[n],
            **dict(zip(LAG_COLUMNS, series[n - 28 :]))
        )

    def make_df(*rows):
        return create_local_df(spark, rows, schemas.FEATURES_SCHEMA)

    forecasts = [
        row[-1]
        for row in collect_sorted_tuples(
            forecast_ahead(make_df(make_window_row(47)), SMALL_MODEL)
        )
    ]
    features_df = make_df(
        make_window_row(46),
        make_window_row(47),
        make_window_row(70),
        make_window_row(71),
        make_window_row(95, 2),
    )
    assert collect_sorted_tuples(
        evaluate_by_horizon(features_df, SMALL_MODEL).drop("mae", "rmse")
    ) == [
        (n + 1, 1, forecasts[n] - series[48 + n], abs(series[24 + n] - series[48 + n]))
        for n in range(24)
    ]


def test_permutation_importance_approximates_mean_error_increase_over_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    rows = [make_feature_row(n % 4, hour(n), rng.randint(0, 7)) for n in range(1500)]
    for row in rows:
        row["target"] = round(score_by_tree_traversal(SMALL_MODEL, row))
    features_df = create_local_df(spark, rows, schemas.FEATURES_SCHEMA)
    monkeypatch.setattr(importance, "_SHUFFLE_GROUP_ROWS", 100)
    actual = collect_sorted_tuples(
        importance.compute_permutation_importance(features_df, SMALL_MODEL)
    )
    repartitioned_result = collect_sorted_tuples(
        importance.compute_permutation_importance(
            features_df.repartition(3), SMALL_MODEL
        )
    )
    assert [row[3] for row in repartitioned_result] == pytest.approx(
        [row[3] for row in actual]
    )

    def absolute_error(row):
        return abs(score_by_tree_traversal(SMALL_MODEL, row) - row["target"])

    assert [row[0] for row in actual] == sorted(INPUT_COLUMNS)
    for name, n_rows, base_mae, mae_increase in actual:
        assert (n_rows, base_mae) == (
            len(rows),
            pytest.approx(statistics.mean(map(absolute_error, rows))),
        )
        values, weights = np.unique([row[name] for row in rows], return_counts=True)
        error_deltas = np.array(
            [
                [absolute_error({**row, name: v}) - absolute_error(row) for v in values]
                for row in rows
            ]
        )
        expected_increase = np.average(error_deltas, axis=1, weights=weights).mean()
        assert abs(
            mae_increase - expected_increase
        ) <= 5 * error_deltas.std() / math.sqrt(len(rows))


def test_multi_pass_model_comparison_matches_single_pass(
    spark, sample_dir, monkeypatch
):
    names = ("hourly_features", "model_registry", "model_trees")
    input_dfs = [read_dataset(spark, sample_dir, name) for name in names]
    single_pass_result = collect_sorted_tuples(compare_versions(*input_dfs))
    monkeypatch.setattr(evaluation, "TREES_PER_PASS", 120)
    assert collect_sorted_tuples(compare_versions(*input_dfs)) == single_pass_result
