"""Streaming tests for out-of-order data, multiple micro-batches and restarts between writes."""

import itertools
from inspect import signature

import pytest

from pedalcast import schemas
from pedalcast.plans.ingest import ARCHIVE_PROBLEMS, get_quarantine_table
from pedalcast.runtime import create_local_df
from pedalcast.sources.archives import stream_zip_files
from pedalcast.sources.datasets import stream_parquet
from pedalcast.streaming import features, predictions, trips
from pedalcast.streaming.runner import await_all
from tests.builders import (
    SMALL_MODEL,
    make_csv,
    seed_feature_table,
    hour,
    make_prediction,
    publish,
    stopping_at,
    make_trip,
    collect_sorted_tuples,
    score_by_tree_traversal,
    make_feature_row,
    write_parquet,
    make_zip,
)


class MicroBatchSource:
    """A Parquet streaming source that reads each file as a separate micro-batch."""

    def __init__(self, spark, source_dir, schema):
        source_dir.mkdir()
        self._paths = (source_dir / f"{index}.parquet" for index in itertools.count())
        self._schema = schema
        self.stream = stream_parquet(spark, str(source_dir), schema, batch_bytes=1)

    def deliver(self, *rows):
        """Write rows to a new file atomically; Spark ignores the underscore-prefixed temp file."""
        path = next(self._paths)
        staging_path = path.with_name(f"_{path.name}")
        write_parquet(staging_path, list(rows), self._schema)
        staging_path.rename(path)


@pytest.fixture
def trip_feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "trips", schemas.TRIPS_SCHEMA)


@pytest.fixture
def feature_feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "writes", schemas.FEATURE_WRITES_SCHEMA)


def test_validation_resumes_without_duplicating_rows(store, trip_feed):
    for station in ("x", None):
        trip_feed.deliver(make_trip(hour(0), 1), make_trip(hour(0), station))
        await_all(*trips.start_validation(store, trip_feed.stream))
    assert collect_sorted_tuples(trips.count_validation_outcomes(store)) == [
        ("202401", "bad_station", 1),
        ("202401", "missing_station", 1),
        ("202401", "valid", 2),
    ]


def test_hourly_counts_include_trips_arriving_months_late(store, trip_feed):
    trip_feed.deliver(make_trip(hour(0), 1), make_trip(hour(3000), 1))
    trip_feed.deliver(make_trip(hour(0, 59), 1.2), make_trip(hour(0), "x"))
    with stopping_at("hourly_counts", after=1):
        await_all(trips.start_hourly_counts(store, trip_feed.stream))
    await_all(trips.start_hourly_counts(store, trip_feed.stream))
    assert collect_sorted_tuples(store.table(trips.HOURLY_COUNTS).read()) == [
        (1, hour(0), 2),
        (1, hour(3000), 1),
    ]


def test_late_batch_writes_only_affected_rows(spark, store, trip_feed):
    counts_table = store.table(trips.HOURLY_COUNTS)

    def ingest_and_list_files(locations):
        trip_feed.deliver(
            *[make_trip(hour(24 * day), n) for day in range(90) for n in locations]
        )
        await_all(trips.start_hourly_counts(store, trip_feed.stream))
        return set(counts_table.read().inputFiles())

    initial_files = ingest_and_list_files(range(20))
    assert spark.read.parquet(*ingest_and_list_files([7]) - initial_files).count() == 90
    assert collect_sorted_tuples(counts_table.read()) == [
        (n, hour(24 * day), 1 + (n == 7)) for n in range(20) for day in range(90)
    ]


def test_stream_with_trigger_interval_keeps_running(store, trip_feed):
    query = trips.start_hourly_counts(store, trip_feed.stream, every="100 milliseconds")
    try:
        for n_batches in (1, 2):
            trip_feed.deliver(make_trip(hour(0), 1))
            # The first call may return on a directory listing that began before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_tuples(store.table(trips.HOURLY_COUNTS).read()) == [
                (1, hour(0), n_batches)
            ]
    finally:
        query.stop()


def test_each_archive_is_counted_exactly_once(spark, store, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    archives_df = stream_zip_files(spark, str(download_dir))
    trips_csv = make_csv([make_trip(hour(0), 1)])
    (download_dir / "202401-a.zip").write_bytes(
        make_zip({"a.csv": trips_csv, "b.csv": trips_csv})
    )
    (download_dir / "202401-b.zip").write_bytes(b"a made-up error page")
    with stopping_at(ARCHIVE_PROBLEMS.name):
        await_all(trips.start_archive_counts(store, archives_df))
    (download_dir / "202403-a.zip").write_bytes(make_zip({"a.csv": trips_csv}))
    await_all(trips.start_archive_counts(store, archives_df))
    assert collect_sorted_tuples(store.table(trips.ARCHIVE_COUNTS).read()) == [
        (1, hour(0), 3, 2)
    ]
    assert collect_sorted_tuples(
        store.table(ARCHIVE_PROBLEMS).read(), "archive_name"
    ) == [("202401-b.zip",)]


def test_rides_are_deduplicated_across_batches_and_restarts(store, trip_feed):
    trip_feed.deliver(
        *[make_trip(hour(0), 1, ride_id=ride_id) for ride_id in ("a", "a", None)]
    )
    with stopping_at(trips.SEEN_RIDES.name):
        await_all(trips.start_unique_ride_counts(store, trip_feed.stream))
    resent_trips = [
        make_trip(hour(0), 1, ride_id=ride_id) for ride_id in ("a", "A", None)
    ]
    trip_feed.deliver(*resent_trips, make_trip(hour(1), 1, ride_id="a"))
    await_all(trips.start_unique_ride_counts(store, trip_feed.stream))
    counts_df = store.table(trips.UNIQUE_RIDE_COUNTS).read()
    assert collect_sorted_tuples(counts_df) == [(1, hour(0), 6, 4), (1, hour(1), 1, 1)]


def test_latest_windows_require_enough_history_and_advance_with_new_data(
    store, trip_feed
):
    def ingest_and_collect_windows(*rows):
        trip_feed.deliver(*rows)
        await_all(trips.start_latest_windows(store, trip_feed.stream))
        return collect_sorted_tuples(store.table(trips.LATEST_WINDOWS).read())

    def make_expected_row(location, hour_offset, **counts):
        return tuple(
            make_feature_row(location, hour(hour_offset), 0, **counts).values()
        )

    assert ingest_and_collect_windows(make_trip(hour(500), 1)) == []
    assert ingest_and_collect_windows(make_trip(hour(0), 2)) == [
        make_expected_row(1, 500, target=1),
        make_expected_row(2, 500),
    ]
    assert ingest_and_collect_windows(
        make_trip(hour(528), 2), make_trip(hour(500), 1)
    ) == [
        make_expected_row(1, 528, feature_1=2),
        make_expected_row(2, 528, target=1),
    ]


def test_online_features_update_only_for_newer_hour_or_higher_write_id(
    store, feature_feed
):
    seed_feature_table(
        store, [make_feature_row(1, hour(5)), make_feature_row(2, hour(5))]
    )
    feature_feed.deliver(
        make_feature_row(1, hour(5), 8, write_id=8),
        make_feature_row(None, hour(9), write_id=1),
    )
    with stopping_at("hourly_features"):
        await_all(features.start_online_features(store, feature_feed.stream))
    feature_feed.deliver(
        make_feature_row(1, hour(5), 7, write_id=7),
        make_feature_row(2, hour(4), 9, write_id=9),
    )
    await_all(features.start_online_features(store, feature_feed.stream))

    columns = (*schemas.FEATURE_KEY, "target")
    online_df = store.table(features.ONLINE_FEATURES).read()
    assert collect_sorted_tuples(online_df, *columns, "write_id") == [
        (1, hour(5), 8, 8),
        (2, hour(5), 1, None),
    ]
    offline_rows = collect_sorted_tuples(store.features.read(), *columns)
    assert offline_rows == [(1, hour(5), 8), (2, hour(4), 9), (2, hour(5), 1)]
    assert collect_sorted_tuples(
        get_quarantine_table(store.features).read(), "write_id"
    ) == [(1,)]


def test_scoring_uses_row_with_highest_write_id(store, feature_feed):
    latest_row = make_feature_row(1, hour(0), 4, write_id=5, target=None)
    feature_feed.deliver(latest_row, make_feature_row(2, hour(0), write_id=1))
    feature_feed.deliver(
        make_feature_row(1, hour(0), 9, write_id=4),
        make_feature_row(2, hour(0), None, write_id=2),
    )
    await_all(features.start_scoring(store, feature_feed.stream, SMALL_MODEL))
    expected_score = score_by_tree_traversal(SMALL_MODEL, latest_row)
    assert collect_sorted_tuples(store.table(features.SCORES).read()) == [
        (1, hour(0), 5, expected_score, int(expected_score)),
        (2, hour(0), 2, None, None),
    ]


def test_leaderboard_applies_retries_and_drops_older_batches(spark, store, tmp_path):
    prediction_feed = MicroBatchSource(
        spark, tmp_path / "writes", schemas.PREDICTION_WRITES_SCHEMA
    )
    existing_rows = [
        make_prediction(1, hour(1), 5),
        make_prediction(2, hour(1), 4),
        make_prediction(3, hour(0), 9),
    ]
    store.predictions.append(
        create_local_df(spark, existing_rows, schemas.PREDICTIONS_SCHEMA)
    )

    def ingest_and_collect_leaderboard(*writes):
        prediction_feed.deliver(
            *[
                make_prediction(location, hour(n), rides, write_id=i)
                for i, location, n, rides in writes
            ]
        )
        await_all(predictions.start_leaderboard(store, prediction_feed.stream))
        leaderboard_df = store.table(predictions.LEADERBOARD).read()
        return collect_sorted_tuples(
            leaderboard_df, "place", "location_id", "predicted_rides"
        )

    assert ingest_and_collect_leaderboard((7, 2, 1, 6), (8, None, 9, 1)) == [
        (1, 2, 6),
        (2, 1, 5),
    ]
    assert ingest_and_collect_leaderboard((6, 2, 1, 0), (9, 3, 0, 50)) == [
        (1, 2, 6),
        (2, 1, 5),
    ]
    assert ingest_and_collect_leaderboard((1, 3, 2, 1)) == [(1, 3, 1)]


def test_forecast_errors_update_regardless_of_arrival_order(
    spark, store, tmp_path, trip_feed
):
    prediction_feed = MicroBatchSource(
        spark, tmp_path / "predictions", schemas.PREDICTIONS_SCHEMA
    )

    def run_and_collect_errors():
        await_all(
            predictions.start_forecast_errors(
                store, prediction_feed.stream, trip_feed.stream
            )
        )
        errors_df = store.table(predictions.FORECAST_ERRORS).read()
        return collect_sorted_tuples(
            errors_df, "location_id", "prediction_time", "actual_rides", "error_rides"
        )

    prediction_feed.deliver(make_prediction(1, hour(0, 5), 4))
    trip_feed.deliver(make_trip(hour(2000), 2))
    assert run_and_collect_errors() == [(1, hour(0, 5), 0, 4)]

    prediction_feed.deliver(
        make_prediction(1, hour(0, 35), 1), make_prediction(2, hour(2000, 5), 0)
    )
    trip_feed.deliver(
        make_trip(hour(0, 1), 1), make_trip(hour(0, 59), 1), make_trip(hour(1), 1)
    )
    with stopping_at(predictions.FORECAST_ERRORS.name):
        run_and_collect_errors()
    assert run_and_collect_errors() == [
        (1, hour(0, 5), 2, 2),
        (1, hour(0, 35), 2, -1),
        (2, hour(2000, 5), 1, -1),
    ]
