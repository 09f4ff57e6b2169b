"""Tests for sketch estimates against exact results."""

import random
from collections import defaultdict

from pedalcast import schemas
from pedalcast.reports.sketches import (
    estimate_distinct_counts_by_period,
    estimate_duration_quantiles,
)
from pedalcast.runtime import create_local_df
from tests.builders import hour, make_trip, collect_sorted_tuples


def test_duration_quantiles_are_observed_values_within_half_percent_rank_error(spark):
    rng = random.Random(1)
    minutes_by_location = {
        1: [rng.randint(1, 4000) / 8 for _ in range(20_000)],
        2: [300, 2_000_000],
        3: [1],
    }
    rows = [
        make_trip(hour(0), key, duration)
        for key, durations in minutes_by_location.items()
        for duration in durations
    ]
    invalid_rows = [
        make_trip(hour(0), 3, 0),
        make_trip(hour(0), 4, -1),
        make_trip(hour(0), "x"),
    ]
    actual = collect_sorted_tuples(
        estimate_duration_quantiles(
            create_local_df(spark, rows + invalid_rows, schemas.TRIPS_SCHEMA)
        )
    )

    assert [row[0] for row in actual] == list(minutes_by_location)
    for location, n_trips, n_too_long, *quantiles in actual:
        seconds = [60 * duration for duration in minutes_by_location[location]]
        assert (n_trips, n_too_long) == (
            len(seconds),
            sum(s > 5 * 3600 for s in seconds),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in seconds
            assert sum(s < estimate for s in seconds) / n_trips <= probability + 0.005
            assert sum(s <= estimate for s in seconds) / n_trips >= probability - 0.005


def test_distinct_counts_per_period_are_within_five_percent(spark):
    rng = random.Random(2)
    rows = [
        make_trip(
            hour(rng.randint(700, 800)), n % 3000, ride_id=f"r{rng.randrange(15_000)}"
        )
        for n in range(30_000)
    ]
    rows.append(make_trip(hour(2000), 1, ride_id=None))
    rows_by_period = defaultdict(list)
    for row in rows:
        for period in (row["started_at"][:10], row["started_at"][:7], "all"):
            rows_by_period[period].append(row)

    actual = collect_sorted_tuples(
        estimate_distinct_counts_by_period(
            create_local_df(spark, rows, schemas.TRIPS_SCHEMA)
        )
    )
    assert [row[:2] for row in actual] == sorted(
        (name, len(period_rows)) for name, period_rows in rows_by_period.items()
    )
    for period, _, *estimates in actual:
        for column, estimate in zip(("ride_id", "start_station_id"), estimates):
            exact_count = len({row[column] for row in rows_by_period[period]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count
