"""Test model training using holdout accuracy and closed-form solutions, with few trees for speed."""

import json
import math
import random
import statistics
from dataclasses import replace

import numpy as np
import pytest

from pedalcast import schemas
from pedalcast.models.clustering import cluster_profiles, build_daily_profiles
from pedalcast.models.intervals import forecast_intervals
from pedalcast.models.linear import fit_lag_weights
from pedalcast.models.per_location import (
    LOCAL_INPUTS,
    load_location_model,
    train_per_location,
)
from pedalcast.plans import training
from pedalcast.runtime import create_local_df
from pedalcast.schemas import LAG_COLUMNS
from tests.builders import (
    seed_feature_table,
    hour,
    make_learnable_windows,
    publish,
    make_trip,
    collect_sorted_tuples,
    make_feature_row,
)

ROWS = make_learnable_windows()
ROWS_BY_KEY = {(row["pickup_location_id"], row["pickup_hour"]): row for row in ROWS}
HOLDOUT_CUTOFF = ROWS[-1]["pickup_hour"] - (hour(336) - hour(0))
TRAIN_ROWS = [row for row in ROWS if row["pickup_hour"] <= HOLDOUT_CUTOFF]
HOLDOUT_ROWS = [row for row in ROWS if row["pickup_hour"] > HOLDOUT_CUTOFF]
# This row has a null feature, so it must not affect the dataset's latest timestamp.
INCOMPLETE_ROW = make_feature_row(1, hour(5000), feature_2=None)


def make_features_df(spark, rows=ROWS):
    return create_local_df(spark, [*rows, INCOMPLETE_ROW], schemas.FEATURES_SCHEMA)


def get_source_row(row):
    return ROWS_BY_KEY[row["pickup_location_id"], row["pickup_hour"]]


def mae(rows, predict):
    return statistics.mean(abs(predict(row) - row["target"]) for row in rows)


def mean_target(rows):
    return statistics.mean(row["target"] for row in rows)


def test_trains_per_location_models_only_with_enough_history(store):
    long_history = make_learnable_windows(locations=(1, 2), hours=5000, step=7)
    short_history = [make_feature_row(8, hour(n), 2) for n in range(39)] + [
        make_feature_row(9, hour(n), 2) for n in range(40)
    ]
    holdout_rows = [
        make_feature_row(location, hour(4990), 5, feature_28=7)
        for location in (7, 8, 9)
    ]
    seed_feature_table(store, long_history + short_history + holdout_rows)
    scored_df = train_per_location(store)

    columns = ("pickup_location_id", "n_train", "own_model", "score", "location_mae")
    assert collect_sorted_tuples(
        scored_df.filter("pickup_location_id > 2"), *columns
    ) == [
        (7, 0, False, 7.0, 2.0),
        (8, 39, False, 7.0, 2.0),
        (9, 40, True, pytest.approx(2.0), pytest.approx(3.0)),
    ]
    location_scores = scored_df.filter("pickup_location_id = 1").collect()
    history = {
        r["pickup_hour"]: r for r in long_history if r["pickup_location_id"] == 1
    }
    assert location_scores[0]["n_train"] == len(history) - len(location_scores)
    assert (
        location_scores[0]["location_mae"]
        < mae(location_scores, lambda _: mean_target(history.values())) / 2
    )
    row = history[location_scores[0]["pickup_hour"]]
    terms = [
        1,
        *(
            math.sqrt(row[name]) if name in LAG_COLUMNS else row[name]
            for name in LOCAL_INPUTS
        ),
    ]
    assert location_scores[0]["score"] == pytest.approx(
        np.dot(load_location_model(store, 1), terms) ** 2
    )
    assert load_location_model(store, 7) is load_location_model(store, 8) is None


@pytest.mark.parametrize(
    "rows",
    [
        ROWS,
        ROWS[:1],
        ROWS[:5],
        [{**row, "feature_1": 4, "feature_2": row["feature_3"]} for row in ROWS],
        [{**row, "target": 0} for row in ROWS],
    ],
    ids=[
        "plain",
        "one row",
        "fewer rows than lags",
        "constant and twin lags",
        "constant target",
    ],
)
def test_lag_weights_match_closed_form_ridge_solution(spark, rows):
    design_matrix = np.array(
        [[1, *(row[name] for name in LAG_COLUMNS)] for row in rows], float
    )
    targets = np.array([row["target"] for row in rows])
    penalty = np.diag([0] + [0.1 * len(rows)] * len(LAG_COLUMNS))
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ targets
    )

    results_by_term = {
        row["term"]: row
        for row in fit_lag_weights(make_features_df(spark, rows)).collect()
    }
    coefficients = [
        results_by_term[term]["coefficient"] for term in ("intercept", *LAG_COLUMNS)
    ]
    assert coefficients == pytest.approx(weights, abs=1e-8)
    fit_metrics = (
        results_by_term["intercept"]["n_rows"],
        results_by_term["intercept"]["mae"],
    )
    assert fit_metrics == pytest.approx(
        (len(rows), np.abs(design_matrix @ weights - targets).mean()), abs=1e-8
    )


def test_prediction_intervals_are_narrow_with_about_80_percent_coverage(spark):
    rows = make_learnable_windows(step=1)
    intervals = forecast_intervals(make_features_df(spark, rows)).collect()
    assert len(intervals) == 3 * 336
    assert all(
        0 <= row["lower_rides"] <= row["forecast"] <= row["upper_rides"]
        for row in intervals
    )
    coverage = statistics.mean(
        r["lower_rides"] <= r["target"] <= r["upper_rides"] for r in intervals
    )
    assert 0.7 < coverage < 0.9 and intervals[0]["coverage"] == pytest.approx(coverage)
    p10, p90 = np.percentile([row["target"] for row in rows], [10, 90])
    assert (
        statistics.mean(r["upper_rides"] - r["lower_rides"] for r in intervals)
        < (p90 - p10) / 2
    )


def make_daily_profiles(spark, hours_by_location):
    trips = [
        make_trip(hour(n), location)
        for location, hours in hours_by_location.items()
        for n in hours
    ]
    return build_daily_profiles(create_local_df(spark, trips, schemas.TRIPS_SCHEMA))


def test_clusters_are_converged_deterministic_and_numbered_by_lowest_id(spark):
    rng = random.Random(2)
    hours_by_location = {
        location: [int(rng.gauss(location, 4)) % 24 for _ in range(30)]
        for location in range(40)
    }
    profiles_df = make_daily_profiles(spark, {**hours_by_location, 99: range(23)})
    rows = collect_sorted_tuples(cluster_profiles(profiles_df))
    assert [
        row[:3] for row in collect_sorted_tuples(cluster_profiles(profiles_df))
    ] == [row[:3] for row in rows]

    assert [row[:2] for row in rows] == [
        (location, 30) for location in hours_by_location
    ]
    labels = np.array([row[2] for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    hourly_shares = np.array(
        [np.bincount(hours, minlength=24) / 30 for hours in hours_by_location.values()]
    )
    centroids = np.array(
        [hourly_shares[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    squared_distances = ((hourly_shares[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1) + 1) == list(labels)
    assert [row[3] for row in rows] == pytest.approx(squared_distances.min(axis=1))


@pytest.mark.parametrize("n_kinds", [1, 2, 4])
def test_few_distinct_profiles_each_get_a_cluster(spark, n_kinds):
    peak_hours = [*range(n_kinds), *[0] * 30]
    profiles_df = make_daily_profiles(
        spark,
        {location: [peak_hour] * 24 for location, peak_hour in enumerate(peak_hours)},
    )
    expected = [
        (location, 24, peak_hour + 1, pytest.approx(0))
        for location, peak_hour in enumerate(peak_hours)
    ]
    assert collect_sorted_tuples(cluster_profiles(profiles_df)) == expected
