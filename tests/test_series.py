import random
import statistics

import pytest

from pedalcast.models.smoothing import forecast_with_smoothing
from pedalcast.operators.series import BLOCK_HOURS, fill_missing_hours
from pedalcast.operators.windows import (
    build_lag_windows,
    build_last_windows,
    compute_rolling_features,
)
from pedalcast.reports.demand import compute_autocorrelation, compute_weekly_profile
from tests.builders import make_hourly_demand, hour, collect_sorted_tuples


def make_sparse_series(hours):
    """Return hourly counts for a busy location that sets the time range, a sparse one, and one with a single ride."""
    rng = random.Random(hours)
    sparse_counts = [rng.choice([0] * 30 + [1, 4]) for _ in range(hours - 1)] + [1]
    single_ride_counts = [int(n == hours // 2) for n in range(hours)]
    return {
        1: [rng.randint(1, 9) for _ in range(hours)],
        2: sparse_counts,
        3: single_ride_counts,
    }


def build_expected_windows(series, size, step):
    return [
        (
            location,
            hour(n),
            *values[n - size : n],
            hour(n).hour,
            hour(n).weekday(),
            values[n],
        )
        for location, values in series.items()
        for n in range(size, len(values), step)
    ]


@pytest.mark.parametrize("hours", [1, BLOCK_HOURS, 2 * BLOCK_HOURS + 1])
def test_fills_missing_hours_for_every_location(spark, hours):
    series = make_sparse_series(hours)
    expected = [
        (key, hour(n), v)
        for key, values in series.items()
        for n, v in enumerate(values)
    ]
    assert (
        collect_sorted_tuples(fill_missing_hours(make_hourly_demand(spark, series)))
        == expected
    )


@pytest.mark.parametrize(
    ("hours", "size", "step"),
    [
        (5, 28, 1),
        (28, 28, 1),
        (29, 28, 1),
        (7, 3, 2),
        (1500, 28, 1),
        (1500, 5, 11),
        (1500, 2, 700),
    ],
)
def test_lag_windows_match_series_slices(spark, hours, size, step):
    series = make_sparse_series(hours)
    demand = make_hourly_demand(spark, series)
    expected = build_expected_windows(series, size, step)
    assert collect_sorted_tuples(build_lag_windows(demand, size, step)) == expected
    last_windows = [row for row in expected if row[1] == expected[-1][1]]
    assert collect_sorted_tuples(build_last_windows(demand, size, step)) == last_windows


def test_busiest_breaks_ties_by_lowest_id_and_preserves_time_range(spark):
    demand = make_hourly_demand(
        spark, {5002: [0, 1, 0, 1], 5001: [2, 0, 0, 0]}
    ).busiest(1)
    assert collect_sorted_tuples(fill_missing_hours(demand)) == [
        (5001, hour(n), v) for n, v in enumerate([2, 0, 0, 0])
    ]


def test_rolling_statistics_stay_exact_across_blocks_and_for_large_counts(spark):
    rng = random.Random(3)
    values = [10**9 + rng.randint(0, 5) for _ in range(3000)]
    rows = collect_sorted_tuples(
        compute_rolling_features(make_hourly_demand(spark, {1: values}))
    )
    assert len(rows) == len(values)
    for n in (672, 2687, 2688, 2689, 2999):
        day_window = values[n - 24 : n]
        week_window = values[n - 168 : n]
        assert rows[n][2:] == pytest.approx(
            (
                values[n],
                statistics.mean(day_window),
                max(day_window),
                statistics.mean(week_window),
                statistics.pstdev(week_window),
                values[n - 168],
                statistics.mean(values[n - 672 : n : 168]),
            ),
            rel=1e-13,
        )


def test_autocorrelation_aggregates_across_blocks_and_is_null_for_constant_series(
    spark,
):
    series = {**make_sparse_series(200), 4: [3] * 200}
    actual = collect_sorted_tuples(
        compute_autocorrelation(make_hourly_demand(spark, series), max_lag=3)
    )
    assert [row[:2] for row in actual] == [
        (key, lag) for key in series for lag in (1, 2, 3)
    ]
    for location, lag, autocorrelation in actual:
        deviations = [
            count - statistics.mean(series[location]) for count in series[location]
        ]
        sum_squares = sum(deviation * deviation for deviation in deviations)
        sum_products = sum(a * b for a, b in zip(deviations, deviations[lag:]))
        assert autocorrelation == (
            pytest.approx(sum_products / sum_squares) if sum_squares else None
        )


def test_short_series_reports_only_available_lags_and_hours_of_week(spark):
    demand = make_hourly_demand(spark, {1: [1, 0, 2]})
    assert collect_sorted_tuples(compute_autocorrelation(demand), "lag_hours") == [
        (1,),
        (2,),
    ]
    profile = collect_sorted_tuples(
        compute_weekly_profile(demand), "day_of_week", "hour_of_day", "n_hours", "rides"
    )
    assert profile == [(0, 0, 1, 1), (0, 1, 1, 0), (0, 2, 1, 2)]


@pytest.mark.parametrize("hours", [24, 25, 1500])
def test_smoothing_matches_reference_recurrence(spark, hours):
    series = make_sparse_series(hours)
    expected = []
    for location, values in series.items():
        level = statistics.mean(values[:24])
        season = [value - level for value in values[:24]]
        errors = []
        for n in range(24, hours):
            errors.append(values[n] - level - season[n % 24])
            level += 0.1 * errors[-1]
            season[n % 24] += 0.2 * errors[-1]
        for n in range(hours, hours + 24) if errors else ():
            forecast = level + season[n % 24]
            mae = statistics.mean(map(abs, errors))
            expected.append(
                (location, hour(n), pytest.approx(forecast), pytest.approx(mae))
            )
    assert (
        collect_sorted_tuples(
            forecast_with_smoothing(make_hourly_demand(spark, series))
        )
        == expected
    )
