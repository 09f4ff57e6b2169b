"""Tests for the scheduled jobs: persisted output, failure handling and restart behavior."""

import random
from dataclasses import replace
from datetime import datetime

import pytest

from pedalcast import schemas
from pedalcast.errors import InvalidRowsError, MissingInputError
from pedalcast.models.ensemble import Ensemble
from pedalcast.operators.series import BLOCK_HOURS
from pedalcast.plans import features, ingest, scoring
from pedalcast.plans.cycle import run_forecast_cycle
from pedalcast.plans.dashboard import build_dashboard
from pedalcast.queries.features import feature_version_job, strided_windows
from pedalcast.runtime import create_local_df
from pedalcast.sources.datasets import read_dataset
from tests.builders import (
    SMALL_MODEL,
    make_archive_rows,
    make_csv,
    seed_feature_table,
    hour,
    make_leaf,
    make_prediction,
    publish,
    split,
    stopping_at,
    make_trip,
    collect_sorted_tuples,
    score_by_tree_traversal,
    make_feature_row,
    write_parquet,
    make_zip,
)
from tests.physical_plans import capture_job_plans, get_pushed_filters, get_shuffles

RUN_TIME = datetime(2024, 1, 9, 7, 5, 30, 250_000)
RUN_HOUR = datetime(2024, 1, 9, 7)


def make_trips_df(spark, rows):
    return create_local_df(spark, rows, schemas.TRIPS_SCHEMA)


def make_archives_df(spark, archives):
    return create_local_df(
        spark, make_archive_rows(archives), schemas.TRIP_ARCHIVES_SCHEMA
    )


def test_feature_pipeline_upserts_latest_windows_from_first_file_of_previous_month_archives(
    spark, store
):
    december_trips = [
        make_trip(hour(0), 9),
        make_trip(hour(1), 1),
        make_trip(hour(28), 2),
        make_trip(hour(28), 2),
    ]
    ignored_csv = make_csv([make_trip(hour(50), 8)] * 9)
    archives = {
        "202312-a.zip": make_zip(
            {"z.csv": make_csv(december_trips), "a.csv": ignored_csv}
        ),
        "202312-b.zip": make_zip(
            {"t.csv": make_csv([make_trip(hour(29), 3), make_trip(hour(60), "x")])}
        ),
        "202312-c.zip": make_zip({"docks.csv": "dock\nQuay", "t.csv": ignored_csv}),
        "202312-d.zip": b"a made-up error page",
        "202401-a.zip": make_zip({"t.csv": ignored_csv}),
    }
    unchanged_row = make_feature_row(1, hour(0))
    seed_feature_table(store, [unchanged_row, make_feature_row(2, RUN_HOUR, 77)])
    calendar_features = {"hour_of_day": 5, "day_of_week": 1}
    expected = [
        make_feature_row(1, RUN_HOUR, 0, feature_1=1, **calendar_features),
        make_feature_row(2, RUN_HOUR, 0, feature_28=2, **calendar_features),
        make_feature_row(3, RUN_HOUR, 0, target=1, **calendar_features),
    ]
    for _ in range(2):
        written_df = features.run_feature_pipeline(
            store, make_archives_df(spark, archives), RUN_TIME
        )
        assert collect_sorted_tuples(written_df) == [
            tuple(row.values()) for row in expected
        ]
    assert collect_sorted_tuples(store.features.read()) == [
        tuple(row.values()) for row in [unchanged_row, *expected]
    ]
    assert collect_sorted_tuples(
        store.table(ingest.ARCHIVE_PROBLEMS).read(), "archive_name", "problem"
    ) == [
        ("202312-c.zip", "bad_header"),
        ("202312-d.zip", "unreadable"),
    ]


def test_feature_pipeline_requires_valid_archive_but_allows_empty_output(spark, store):
    for archives in ({}, {"202312-a.zip": b""}):
        with pytest.raises(MissingInputError, match="202312"):
            features.run_feature_pipeline(
                store, make_archives_df(spark, archives), RUN_TIME
            )
    short_history_archives = {
        "202312-b.zip": make_zip(
            {"t.csv": make_csv([make_trip(hour(0), 1), make_trip(hour(27), 1)])}
        )
    }
    assert (
        features.run_feature_pipeline(
            store, make_archives_df(spark, short_history_archives), RUN_TIME
        ).count()
        == 0
    )
    assert store.features.read().count() == 0


def test_catch_up_resumes_from_incomplete_month(spark, store):
    rows = [make_trip(hour(n), 1, archive_month="202312") for n in (0, 30)]
    rows += [make_trip(hour(n), 2, archive_month="202401") for n in (0, 40, 40)]
    rows += [make_trip(hour(0), 3, archive_month="202402")]
    trips_df = make_trips_df(spark, rows)
    with stopping_at("hourly_features", after=1):
        features.catch_up_features(store, trips_df)
    assert features.catch_up_features(store, trips_df) == ["202401", "202402"]
    assert features.catch_up_features(store, trips_df) == []
    assert collect_sorted_tuples(
        store.features.read(), *schemas.FEATURE_KEY, "target"
    ) == [
        (1, datetime(2024, 1, 1), 1),
        (2, datetime(2024, 2, 1), 2),
    ]


def test_monthly_merge_is_idempotent_and_counts_late_trips_by_event_hour(spark, store):
    late_trip = make_trip(hour(0), 1, archive_month="202403")
    trips_df = make_trips_df(
        spark, [make_trip(hour(0), 1), late_trip, late_trip, make_trip(hour(1500), 1)]
    )
    with stopping_at(ingest.DELIVERED_COUNTS.name, after=1):
        ingest.merge_monthly_counts(store, trips_df)
    assert collect_sorted_tuples(
        ingest.merge_monthly_counts(store, trips_df, ["202403", "202401", "202403"])
    ) == [
        (1, hour(0), 3, 1, "202401", "202403"),
        (1, hour(1500), 1, 1, "202403", "202403"),
    ]


def test_reloading_corrected_month_overwrites_its_quarantined_trips(spark, store):
    ingest.quarantine_trips(
        store,
        make_trips_df(spark, [make_trip(hour(0), "x"), make_trip(hour(800), None)]),
    )
    quarantined_df = ingest.quarantine_trips(
        store, make_trips_df(spark, [make_trip(hour(0), 1)])
    )
    assert collect_sorted_tuples(quarantined_df, "archive_month", "reason") == [
        ("202402", "missing_station")
    ]


STORED_FEATURE_ROWS = [
    make_feature_row(1, hour(0)),
    make_feature_row(1, hour(1), feature_7=None),
    make_feature_row(2, hour(0), 9),
    make_feature_row(2, hour(30), 0, target=None),
    make_feature_row(3, hour(5), 4),
    make_feature_row(4, hour(5), 6),
]


def test_inference_scores_lowest_ids_with_complete_features_and_preserves_history(
    spark, store
):
    seed_feature_table(store, STORED_FEATURE_ROWS)
    publish(store)
    existing_prediction = (2, 5, hour(0))
    store.predictions.append(
        create_local_df(
            spark, [make_prediction(2, hour(0), 5)], schemas.PREDICTIONS_SCHEMA
        )
    )
    with pytest.raises(MissingInputError):
        scoring.run_inference(store, RUN_TIME, model_version=2)

    batch = collect_sorted_tuples(scoring.run_inference(store, RUN_TIME, n_locations=2))
    assert (
        collect_sorted_tuples(scoring.run_inference(store, RUN_TIME, n_locations=2))
        == batch
    )
    scores = [
        score_by_tree_traversal(SMALL_MODEL, row) for row in STORED_FEATURE_ROWS[3:5]
    ]
    assert [row[:3] for row in batch] == [
        (2, RUN_TIME, scores[0]),
        (3, RUN_TIME, scores[1]),
    ]
    assert all(rides == int(max(score + noise, 0)) for *_, score, noise, rides in batch)
    new_predictions = [(location, rides, time) for location, time, *_, rides in batch]
    assert collect_sorted_tuples(store.predictions.read()) == sorted(
        [existing_prediction, *new_predictions]
    )
    assert collect_sorted_tuples(store.table(scoring.UNSCORED_ROWS).read()) == [
        (1, RUN_TIME, hour(1))
    ]


def test_backfill_scores_each_complete_feature_row_at_its_pickup_hour(store):
    seed_feature_table(store, STORED_FEATURE_ROWS)
    publish(store)
    with stopping_at("predictions"):
        scoring.backfill_predictions(store)
    scored_df = scoring.backfill_predictions(store)
    assert collect_sorted_tuples(
        scored_df, "location_id", "prediction_time", "score"
    ) == [
        (
            row["pickup_location_id"],
            row["pickup_hour"],
            score_by_tree_traversal(SMALL_MODEL, row),
        )
        for row in STORED_FEATURE_ROWS
        if row["feature_7"] is not None
    ]
    assert collect_sorted_tuples(store.predictions.read()) == collect_sorted_tuples(
        scored_df, *schemas.PREDICTIONS_SCHEMA.names
    )
    assert collect_sorted_tuples(store.table(scoring.UNSCORED_ROWS).read()) == [
        (1, hour(1), hour(1))
    ]


def test_dashboard_applies_options_and_rejects_invalid_input(spark, store):
    rows = [
        make_prediction(location, hour(n), n) for location in (1, 2) for n in range(8)
    ]
    store.predictions.append(create_local_df(spark, rows, schemas.PREDICTIONS_SCHEMA))
    publish(store)
    publish(
        store, Ensemble([[split("feature_9", 0, 1, 2), make_leaf(0), make_leaf(1)]])
    )

    dashboard_rows = collect_sorted_tuples(
        build_dashboard(store, location=2, trend_length=6, model_version=2)
    )
    trend = [row[1:] for row in dashboard_rows if row[0] == "trend"]
    assert trend == [(n - 1, "2", hour(n), n) for n in range(2, 8)]
    assert ("importance", 10, "feature_9", None, 1) in dashboard_rows
    with pytest.raises(ValueError):
        build_dashboard(store, trend_length=7)
    with pytest.raises(MissingInputError):
        build_dashboard(store, model_version=3)
    store.predictions.append(
        create_local_df(spark, rows[:1], schemas.PREDICTIONS_SCHEMA)
    )
    with pytest.raises(Exception, match="two predictions for location 1"):
        build_dashboard(store)


def test_interrupted_backfill_leaves_table_unchanged_and_retry_upserts_windows(
    spark, store
):
    existing_rows = [make_feature_row(1, hour(28), 7), make_feature_row(2, hour(28), 7)]
    seed_feature_table(store, existing_rows)
    trips_df = make_trips_df(spark, [make_trip(hour(0), 1), make_trip(hour(29), 1)])
    with stopping_at("hourly_features"):
        features.backfill_features(store, trips_df)
    assert collect_sorted_tuples(store.features.read()) == [
        tuple(row.values()) for row in existing_rows
    ]

    expected = [
        make_feature_row(1, hour(28), 0, feature_1=1),
        make_feature_row(1, hour(29), 0, target=1),
        existing_rows[1],
    ]
    for _ in range(2):
        features.backfill_features(store, trips_df)
        assert collect_sorted_tuples(store.features.read()) == [
            tuple(row.values()) for row in expected
        ]


def test_custom_window_size_and_step_write_to_separate_table_versions(spark, store):
    seed_feature_table(store, [make_feature_row(1, hour(0))])
    trips = [make_trip(hour(n), 1) for n in (0, 7, 31, 31, 37)]
    archives_df = make_archives_df(
        spark, {"202312.zip": make_zip({"t.csv": make_csv(trips)})}
    )
    window_options = {"window_size": 24, "step": 7}
    columns = "pickup_hour", "feature_1", "hour_of_day", "target"

    written_df = features.run_feature_pipeline(
        store, archives_df, RUN_TIME, table_version=2, **window_options
    )
    assert collect_sorted_tuples(written_df, *columns) == [(RUN_HOUR, 1, 7, 2)]
    features.backfill_features(
        store, make_trips_df(spark, trips), table_version=3, **window_options
    )
    backfilled_df = store.feature_windows(24, 3).read()
    assert collect_sorted_tuples(backfilled_df, *columns) == [
        (hour(24), 1, 0, 0),
        (hour(31), 1, 7, 2),
    ]
    with pytest.raises(InvalidRowsError, match="other columns"):
        features.backfill_features(store, make_trips_df(spark, trips), **window_options)
    assert store.features.read().count() == 1


def test_backfilled_version_matches_strided_windows(spark, sample_dir):
    stored_rows = collect_sorted_tuples(feature_version_job(spark, sample_dir))
    assert [row[0] for row in stored_rows[:4]] == [2, 2, 2, 3]
    strided_rows = collect_sorted_tuples(
        strided_windows(spark, sample_dir).drop("is_last")
    )
    assert [row[1:] for row in stored_rows[3:]] == strided_rows


def test_repair_recovers_overlapping_windows_and_reports_unrecoverable_rows(store):
    seed_feature_table(
        store,
        [
            make_feature_row(1, hour(28), 5, feature_28=None),
            make_feature_row(1, hour(30), 5, feature_27=6),
            make_feature_row(1, hour(31), 9, hour_of_day=0),
            make_feature_row(2, hour(28), feature_1=None),
        ],
    )
    with stopping_at(features.REPAIR_PROBLEMS.name):
        features.repair_features(store, 2)
    expected = [
        make_feature_row(1, hour(28), 5, target=6, status="mended"),
        make_feature_row(1, hour(29), 5, feature_28=6, status="added"),
        make_feature_row(1, hour(30), 5, feature_27=6, status="kept"),
    ]
    assert collect_sorted_tuples(features.repair_features(store, 2)) == [
        tuple(row.values()) for row in expected
    ]
    assert collect_sorted_tuples(
        store.table(features.REPAIR_PROBLEMS, version=2).read()
    ) == [
        (1, hour(31), "set_aside"),
        (1, hour(31), "unrecovered"),
        (2, hour(28), "unrecovered"),
    ]
    assert store.features.read().count() == 4
    second_pass_df = features.repair_features(replace(store, feature_version=2), 3)
    assert collect_sorted_tuples(second_pass_df) == [
        tuple({**row, "status": "kept"}.values()) for row in expected
    ]
    with pytest.raises(ValueError):
        features.repair_features(store, 1)


def test_repair_shuffles_full_windows_once_partitioned_by_block(store):
    seed_feature_table(store, [make_feature_row(1, hour(n)) for n in range(3)])
    shuffles = get_shuffles(
        capture_job_plans(lambda: features.repair_features(store, 2))
    )
    (window_shuffle,) = [
        shuffle
        for shuffle in shuffles
        if "feature_1#" in shuffle or "counts#" in shuffle
    ]
    assert "block_start" in window_shuffle.partition("hashpartitioning")[2]


def test_repair_of_conflicting_windows_matches_reference_implementation(store):
    rng = random.Random(3)
    count_columns = [*schemas.LAG_COLUMNS, schemas.LABEL_COL]
    stored_rows, counts_by_hour = {}, {}
    for n in sorted(rng.sample(range(2 * BLOCK_HOURS), BLOCK_HOURS)):
        # Inject synthetic corruption: occasional null or incorrect counts, or a wrong hour_of_day.
        counts = [
            rng.choices([h % 7, None, 9], [400, 1, 3])[0] for h in range(n - 28, n + 1)
        ]
        stored_rows[n] = make_feature_row(
            1, hour(n), **dict(zip(count_columns, counts))
        )
        if rng.random() < 0.05 or 100 < n < 140:
            stored_rows[n]["hour_of_day"] = (n + 1) % 24
        else:
            counts_by_hour |= {
                h: rides for h, rides in enumerate(counts, n - 28) if rides is not None
            }

    expected = []
    for n in sorted(counts_by_hour):
        if None not in (
            counts := [counts_by_hour.get(h) for h in range(n - 28, n + 1)]
        ):
            row = make_feature_row(1, hour(n), **dict(zip(count_columns, counts)))
            status = (
                "added"
                if n not in stored_rows
                else "kept" if stored_rows[n] == row else "mended"
            )
            expected.append((*row.values(), status))
    seed_feature_table(store, rng.sample([*stored_rows.values()], len(stored_rows)))
    assert collect_sorted_tuples(features.repair_features(store, 2)) == expected


def test_repair_handles_null_keys_duplicate_keys_and_unaligned_timestamps(
    store, tmp_path
):
    rows = [
        make_feature_row(None, hour(0)),
        make_feature_row(1, None),
        *[make_feature_row(2, hour(0))] * 2,
        make_feature_row(3, hour(0)),
        make_feature_row(3, hour(0), target=None),
        make_feature_row(4, hour(0, minutes=30)),
        make_feature_row(5, hour(0), day_of_week=None),
        *[make_feature_row(6, hour(0), None)] * 2,
        make_feature_row(7, hour(0)),
        make_feature_row(7, hour(0), target=2),
        make_feature_row(7, hour(1)),
    ]
    store.features.create(
        write_parquet(tmp_path / "odd.parquet", rows, schemas.FEATURES_SCHEMA)
    )
    assert collect_sorted_tuples(
        features.repair_features(store, 2), *schemas.FEATURE_KEY, "status"
    ) == [
        *[(2, hour(0), "kept")] * 2,
        (3, hour(0), "kept"),
        (3, hour(0), "mended"),
        (4, hour(0), "added"),
        (5, hour(0), "mended"),
        (7, hour(0), "kept"),
        (7, hour(0), "mended"),
        (7, hour(1), "kept"),
    ]
    unrecovered_keys = [
        (None, hour(0)),
        (1, None),
        (4, hour(0, minutes=30)),
        (6, hour(0)),
        (6, hour(0)),
    ]
    problems_table = store.table(features.REPAIR_PROBLEMS, version=2)
    assert collect_sorted_tuples(problems_table.read()) == [
        (*key, "unrecovered") for key in unrecovered_keys
    ]


def test_repair_of_empty_table_returns_no_rows(store):
    store.features.create()
    assert features.repair_features(store, 2).isEmpty()
    assert store.feature_windows(version=2).read().isEmpty()


@pytest.mark.parametrize(
    "job", [features.catch_up_features, ingest.merge_monthly_counts]
)
def test_aggregates_all_missing_months_in_one_scan(spark, store, sample_dir, job):
    trips_df = read_dataset(spark, sample_dir, "trips")
    assert (
        capture_job_plans(lambda: job(store, trips_df)).count("started_at:string") == 1
    )


def test_dashboard_performs_one_unfiltered_scan(store, sample_dir):
    ingest.bootstrap_tables(store, sample_dir)
    plan_nodes = capture_job_plans(lambda: build_dashboard(store)).split("\n\n")
    scan_filters = get_pushed_filters(
        "".join(node for node in plan_nodes if "prediction_time:" in node)
    )
    assert len(scan_filters) == 4 and scan_filters.count("") == 1
