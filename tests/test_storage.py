import json
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pedalcast import schemas
from pedalcast.errors import ConcurrentWriteError, InvalidRowsError, MissingInputError
from pedalcast.models.ensemble import Ensemble
from pedalcast.plans.ingest import apply_pending_writes, get_quarantine_table
from pedalcast.runtime import create_local_df
from pedalcast.sources.datasets import dataset_path
from pedalcast.storage.store import FEATURES, PREDICTIONS
from pedalcast.storage.table import IdempotencyToken, Table
from tests.builders import (
    SMALL_MODEL,
    hour,
    make_leaf,
    make_prediction,
    publish,
    stopping_at,
    collect_sorted_tuples,
    make_feature_row,
    write_parquet,
)
from tests.physical_plans import (
    capture_job_plans,
    get_physical_plan,
    get_pushed_filters,
    get_shuffles,
)


def make_predictions_df(spark, *rows):
    """Build a predictions DataFrame from ``(location, hour, rides)`` tuples."""
    rows = [make_prediction(location, hour(n), rides) for location, n, rides in rows]
    return create_local_df(spark, rows, schemas.PREDICTIONS_SCHEMA)


def make_writes_df(spark, *rows):
    """Build a DataFrame of writes for one hour from ``(write_id, location, rides)`` tuples."""
    rows = [
        make_prediction(location, hour(0), rides, write_id=write_id)
        for write_id, location, rides in rows
    ]
    return create_local_df(spark, rows, schemas.PREDICTION_WRITES_SCHEMA)


def collect_predicted_rides(df):
    return collect_sorted_tuples(df, "location_id", "predicted_rides")


def get_data_dirs(table):
    return {
        path.removeprefix("file://").rpartition("/")[0]
        for path in table.read().inputFiles()
    }


def test_upsert_writes_only_incoming_rows_until_partition_is_compacted(spark, store):
    table = store.predictions
    table.upsert(make_predictions_df(spark, (1, 0, 1), (2, 0, 2), (3, 30, 3)))
    snapshot_df, (base_dir,) = table.read(), get_data_dirs(table)
    table.upsert(make_predictions_df(spark, (2, 0, 9), (4, 1, 4)))
    (delta_dir,) = get_data_dirs(table) - {base_dir}
    assert collect_predicted_rides(spark.read.parquet(delta_dir)) == [(2, 9), (4, 4)]
    assert collect_predicted_rides(table.read()) == [(1, 1), (2, 9), (3, 3), (4, 4)]

    table.upsert(make_predictions_df(spark, (2, 0, 9), (4, 1, 4)), fold=["2024-01-01"])
    (compacted_dir,) = get_data_dirs(table) - {base_dir}
    assert collect_predicted_rides(spark.read.parquet(compacted_dir)) == [
        (1, 1),
        (2, 9),
        (4, 4),
    ]
    assert collect_predicted_rides(table.read()) == [(1, 1), (2, 9), (3, 3), (4, 4)]
    assert "Exchange" not in get_physical_plan(table.read())
    assert collect_predicted_rides(table.read(["2024-01-02", "2030-01-01"])) == [(3, 3)]
    assert collect_predicted_rides(snapshot_df) == [(1, 1), (2, 2), (3, 3)]


def test_upserts_keep_scan_count_bounded_and_auto_compact_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("pedalcast.storage.table.FOLD_AFTER", 2)
    table = store.predictions
    for day in range(5):
        table.upsert(
            make_predictions_df(
                spark, *[(1, 24 * (day + day_offset), day) for day_offset in range(3)]
            )
        )
        assert len(get_pushed_filters(get_physical_plan(table.read()))) <= 2
    assert collect_sorted_tuples(
        table.read(), "prediction_time", "predicted_rides"
    ) == [(hour(24 * day), min(day, 4)) for day in range(7)]
    assert max(table._current().folders_per_slice().values()) == 2


def test_partition_read_pushes_filters_down_to_every_scan(spark, store, sample_dir):
    table = store.predictions.create(initial=dataset_path(sample_dir, "predictions"))
    days = ["2024-01-01", "2024-01-02"]
    (initial_filters,) = get_pushed_filters(get_physical_plan(table.read(days)))
    assert "GreaterThanOrEqual(prediction_time" in initial_filters
    table.upsert(make_predictions_df(spark, (1, 0, 1), (1, 900, 1)))
    for pushed_filters in get_pushed_filters(get_physical_plan(table.read(days))):
        assert (
            "GreaterThanOrEqual(prediction_time" in pushed_filters
            or "EqualTo(_slice" in pushed_filters
        )


def test_interrupted_write_is_atomic_and_retries_are_idempotent(spark, store):
    table = store.table(
        replace(PREDICTIONS, totals={"predicted_rides": "sum(predicted_rides)"})
    )

    def upsert_batch(batch_id):
        table.upsert(
            make_predictions_df(spark, (1, 0, 5)), IdempotencyToken("feed", batch_id)
        )

    upsert_batch(0)
    with stopping_at(table.spec.name):
        upsert_batch(1)
    assert collect_predicted_rides(table.read()) == [(1, 5)]
    for batch_id in (0, 1, 1, 0):
        upsert_batch(batch_id)
    assert collect_predicted_rides(table.read()) == [(1, 10)]


def test_compaction_merges_fragmented_partitions_and_releases_old_dirs(spark, store):
    table = store.predictions
    for row in ((1, 0, 1), (2, 0, 2), (3, 30, 3)):
        table.append(make_predictions_df(spark, row), IdempotencyToken("feed", row[0]))
    dirs_before = get_data_dirs(table)
    table.compact()
    assert collect_predicted_rides(table.read()) == [(1, 1), (2, 2), (3, 3)]
    dirs_after = get_data_dirs(table)
    assert (len(dirs_before), len(dirs_after), len(dirs_before & dirs_after)) == (
        3,
        2,
        1,
    )
    assert store.unused_folders() == sorted(dirs_before - dirs_after)
    assert table.progress("feed") == 3


def test_shallow_clone_never_modifies_its_source(spark, store, tmp_path):
    rows = [
        make_prediction(1, hour(0), 1),
        make_prediction(2, hour(0), 2),
        make_prediction(3, hour(30), 3),
    ]
    source_path = write_parquet(
        tmp_path / "source.parquet", rows, schemas.PREDICTIONS_SCHEMA
    )
    original_bytes = Path(source_path).read_bytes()
    table = store.predictions.create(initial=source_path)
    assert collect_predicted_rides(table.read(["2024-01-02"])) == [(3, 3)]

    table.upsert(make_predictions_df(spark, (1, 0, 7)))
    assert collect_predicted_rides(table.create(initial=source_path).read()) == [
        (1, 7),
        (2, 2),
        (3, 3),
    ]
    table.upsert(make_predictions_df(spark, (3, 30, 8)))
    table.compact()
    assert collect_predicted_rides(table.read()) == [(1, 7), (2, 2), (3, 8)]
    assert not any("source.parquet" in path for path in table.read().inputFiles())
    assert Path(source_path).read_bytes() == original_bytes


def test_rejects_invalid_rows_without_creating_table(spark, store):
    table = store.predictions
    valid_df = make_predictions_df(spark, (1, 0, 1))
    for invalid_df in (
        valid_df.drop("predicted_rides"),
        valid_df.withColumn("note", lit("x")),
        valid_df.withColumn("predicted_rides", lit(1.0)),
        make_predictions_df(spark, (None, 0, 1)),
    ):
        with pytest.raises(InvalidRowsError):
            table.upsert(invalid_df)
    with pytest.raises(InvalidRowsError, match="write_id"):
        apply_pending_writes(table, valid_df)
    with pytest.raises(Exception, match="repeat a key"):
        table.upsert(make_predictions_df(spark, (1, 0, 1), (1, 0, 2)))
    with pytest.raises(MissingInputError):
        table.read()


def test_table_versions_are_isolated_and_enforce_schema(spark, store):
    store.predictions.append(make_predictions_df(spark, (1, 0, 1)))
    assert replace(store, prediction_version=2).predictions.create().read().count() == 0
    with pytest.raises(InvalidRowsError, match="other columns"):
        store.table(FEATURES, name="predictions").read()


def test_highest_write_id_wins_regardless_of_arrival_order(spark, store):
    table = store.predictions
    apply_pending_writes(
        table, make_writes_df(spark, (5, 1, 50), (5, 1, 50), (4, 1, 40), (9, None, 0))
    )
    for _ in range(2):
        apply_pending_writes(
            table, make_writes_df(spark, (3, 1, 30), (1, 2, 10), (9, None, 0))
        )
    assert collect_predicted_rides(table.read()) == [(1, 50), (2, 10)]
    assert collect_sorted_tuples(get_quarantine_table(table).read(), "write_id") == [
        (9,)
    ]


def test_merge_on_read_shuffles_once_by_day_and_location(spark, store):
    table = store.features
    for write_id in (1, 2):
        rows = [
            make_feature_row(1, hour(n), write_id, write_id=write_id) for n in range(3)
        ]
        table.apply_writes(create_local_df(spark, rows, schemas.FEATURE_WRITES_SCHEMA))
    (shuffle,) = get_shuffles(get_physical_plan(table.read()))
    assert re.search(
        r"hashpartitioning\(_slice#\d+, pickup_location_id#\d+L, \d+\)", shuffle
    )
    assert collect_sorted_tuples(table.read(), "pickup_hour", "target") == [
        (hour(n), 2) for n in range(3)
    ]


def test_apply_writes_applies_group_limit_before_single_shuffle(spark, store):
    table = store.predictions
    writes_df = make_writes_df(spark, (1, 1, 10), (2, 1, 20), (3, 2, 30))
    plan = capture_job_plans(lambda: table.apply_writes(writes_df))
    assert len(get_shuffles(plan)) == 1
    assert plan.index(") WindowGroupLimit") < plan.index(") Exchange")
    assert collect_predicted_rides(table.read()) == [(1, 20), (2, 30)]


def test_pending_writes_handle_null_and_duplicate_keys(spark, store, tmp_path):
    unchanged_rows = [
        make_feature_row(1, hour(1)),
        make_feature_row(None, hour(0)),
        *[make_feature_row(1, hour(30))] * 2,
    ]
    existing_rows = [
        *unchanged_rows,
        *[make_feature_row(1, hour(0)), make_feature_row(2, hour(0))] * 2,
    ]
    table = store.features.create(
        write_parquet(tmp_path / "odd.parquet", existing_rows, schemas.FEATURES_SCHEMA)
    )
    null_values_row = make_feature_row(1, hour(0), None)
    inserted_row = make_feature_row(3, hour(60), 5)
    pending_writes = [
        make_feature_row(1, hour(0), 9, write_id=1),
        *[{**null_values_row, "write_id": 2}, {**inserted_row, "write_id": 3}] * 2,
        make_feature_row(3, hour(60), 9, write_id=None),
        make_feature_row(1, None, write_id=4),
    ]
    expected_df = create_local_df(
        spark,
        [*unchanged_rows, make_feature_row(2, hour(0)), null_values_row, inserted_row],
        schemas.FEATURES_SCHEMA,
    )
    for rows in (pending_writes, [], pending_writes):
        apply_pending_writes(
            table, create_local_df(spark, rows, schemas.FEATURE_WRITES_SCHEMA)
        )
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(get_quarantine_table(table).read(), "write_id") == [
        (4,)
    ]


@pytest.mark.parametrize("fold", [(), ["2024-01-01"]])
def test_stale_and_replayed_writes_do_not_overwrite_upsert(spark, store, fold):
    table = store.predictions
    table.apply_writes(make_writes_df(spark, (9, 1, 90), (9, 2, 90), (9, 3, 90)))
    table.upsert(make_predictions_df(spark, (1, 0, 7), (2, 0, 7), (3, 0, 7)), fold=fold)
    table.apply_writes(make_writes_df(spark, (1, 1, 10), (9, 2, 90), (10, 3, 100)))
    actual = collect_sorted_tuples(
        table.read(write_ids=True), "location_id", "predicted_rides", "write_id"
    )
    assert actual == [(1, 7, 9), (2, 7, 9), (3, 100, 10)]


def test_detects_concurrent_write(spark, store, monkeypatch):
    table = store.predictions.create()
    original_write = table._write

    def write_after_concurrent_append(*args):
        store.predictions.append(make_predictions_df(spark, (2, 0, 2)))
        original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(make_predictions_df(spark, (1, 0, 1)))
    assert collect_predicted_rides(table.read()) == [(2, 2)]


def test_published_versions_increment_and_are_immutable(store):
    other_model = Ensemble([[make_leaf(3)]])
    assert [publish(store), publish(store, other_model)] == [1, 2]
    assert publish(store, other_model, "Demand_Full") == 1
    registry = store.models
    assert registry.load("demand_full") == SMALL_MODEL
    registry.serve("demand_full", 2)
    assert (registry.load("demand_full"), registry.load("demand_full", 1)) == (
        other_model,
        SMALL_MODEL,
    )

    entry = registry.require("demand_full", 1)
    assert entry["metrics"] == {"mae": 1.5}
    assert json.loads(entry["input_schema"])[-1] == {
        "name": "pickup_location_id",
        "type": "int64",
    }
    with pytest.raises(MissingInputError):
        registry.serve("demand_full", 3)


def test_interrupted_publish_registers_nothing_and_leaves_no_orphaned_trees(store):
    with stopping_at("model_registry"):
        publish(store)
    with pytest.raises(MissingInputError):
        store.models.load("demand_full", 1)
    smaller_model = Ensemble([[make_leaf(3)]])
    assert publish(store, smaller_model) == 1
    assert store.models.load("demand_full", 1) == smaller_model


@pytest.mark.parametrize("overtaken_at", ["model_trees", "model_registry"])
def test_only_one_concurrent_publish_succeeds(store, monkeypatch, overtaken_at):
    concurrent_model = Ensemble([[make_leaf(3)]])
    original_replace = Table.replace

    def replace_after_concurrent_publish(table, *args, **kwargs):
        if table.spec.name == overtaken_at:
            monkeypatch.undo()
            assert publish(store, concurrent_model) == 1
        original_replace(table, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_after_concurrent_publish)
    with pytest.raises(ConcurrentWriteError):
        publish(store)
    assert store.models.entries.read().count() == 1
    assert store.models.load("demand_full", 1) == concurrent_model


def test_loads_large_model_with_special_characters_in_name(store):
    large_model = Ensemble([[make_leaf(1)]] * 10_001)
    name = "it's \\ large"
    assert store.models.load(name, publish(store, large_model, name)) == large_model
