"""Synthetic data builders and shared test helpers."""

import io
import random
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from pedalcast import schemas
from pedalcast.models.ensemble import Ensemble, Node
from pedalcast.operators.series import HourlyDemand
from pedalcast.runtime import create_local_df
from pedalcast.schemas import INPUT_COLUMNS, LAG_COLUMNS
from pedalcast.storage.table import Table

MONDAY = datetime(2024, 1, 1)


def hour(offset, minutes=0):
    return MONDAY + timedelta(hours=offset, minutes=minutes)


def make_trip(start, station, minutes=10, **overrides):
    """Build a raw trip row. ``archive_month`` defaults to the month in which the trip starts."""
    return {
        "started_at": str(start),
        "ended_at": str(start + timedelta(minutes=minutes)),
        "start_station_id": None if station is None else str(station),
        "archive_month": start.strftime("%Y%m"),
        **overrides,
    }


def make_feature_row(location, timestamp, value=1, **overrides):
    """Build a feature row whose lags and target default to ``value``."""
    calendar_time = timestamp or MONDAY
    return {
        "pickup_location_id": location,
        "pickup_hour": timestamp,
        **dict.fromkeys(LAG_COLUMNS, value),
        "hour_of_day": calendar_time.hour,
        "day_of_week": calendar_time.weekday(),
        "target": value,
        **overrides,
    }


def make_prediction(location, timestamp, rides, **overrides):
    return {
        "location_id": location,
        "predicted_rides": rides,
        "prediction_time": timestamp,
        **overrides,
    }


def make_learnable_windows(locations=(1, 2, 3), hours=900, step=3):
    """Build feature windows from noisy series with daily seasonality and a per-location offset."""
    rng = random.Random(7)
    rows = []
    for location in locations:
        series = [5 * location + n % 24 + rng.randint(0, 3) for n in range(hours)]
        for n in range(len(LAG_COLUMNS), hours, step):
            lags = dict(zip(LAG_COLUMNS, series[n - len(LAG_COLUMNS) : n]))
            rows.append(make_feature_row(location, hour(n), target=series[n], **lags))
    return rows


def make_hourly_demand(spark, series_by_location):
    """Build ``HourlyDemand`` from a list of counts per location, each starting at ``MONDAY``."""
    counts = [
        {"pickup_location_id": location, "pickup_hour": hour(n), "rides": rides}
        for location, series in series_by_location.items()
        for n, rides in enumerate(series)
        if rides
    ]
    return HourlyDemand.from_counts(
        create_local_df(spark, counts, schemas.HOURLY_COUNTS_SCHEMA)
    )


def make_leaf(value, n_rows=1):
    return Node(None, None, None, None, float(value), n_rows)


def split(feature_name, threshold, left, right, n_rows=2):
    return Node(
        INPUT_COLUMNS.index(feature_name), float(threshold), left, right, None, n_rows
    )


# An unbalanced tree that splits twice on one feature and lists children before their parents, a
# tree that splits on calendar features and location, and a single-leaf tree.
SMALL_MODEL = Ensemble(
    [
        [
            split("feature_28", 2, 6, 5, 100),
            make_leaf(2.25, 25),
            make_leaf(4.5, 10),
            split("feature_28", 5, 1, 2, 35),
            make_leaf(7.75, 5),
            split("feature_27", 3, 3, 4, 40),
            make_leaf(-1.5, 60),
        ],
        [
            split("hour_of_day", 11.5, 1, 2, 100),
            split("day_of_week", 0, 3, 4, 30),
            split("pickup_location_id", 2, 5, 6, 70),
            make_leaf(3, 10),
            make_leaf(0, 20),
            make_leaf(4.125, 50),
            make_leaf(0.5, 20),
        ],
        [make_leaf(0.75, 100)],
    ]
)


def score_by_tree_traversal(model, row):
    """Score a row by traversing each tree from root to leaf."""
    total = 0.0
    for tree in model.trees:
        node = tree[0]
        while node.leaf_value is None:
            goes_left = row[INPUT_COLUMNS[node.input_index]] <= node.threshold
            node = tree[node.left_child if goes_left else node.right_child]
        total += node.leaf_value
    return total


def make_tree_rows(name, version, model):
    key = {"model_name": name, "model_version": version}
    return [
        {**key, "tree_index": index, "nodes": [node._asdict() for node in tree]}
        for index, tree in enumerate(model.trees)
    ]


def publish(store, model=SMALL_MODEL, name="demand_full"):
    input_example = create_local_df(
        store.spark, [make_feature_row(1, MONDAY)], schemas.FEATURES_SCHEMA
    ).select(*INPUT_COLUMNS)
    return store.models.publish(name, model, "made up", {"mae": 1.5}, input_example)


def seed_feature_table(store, rows):
    store.features.replace(create_local_df(store.spark, rows, schemas.FEATURES_SCHEMA))


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_csv(trips):
    columns = schemas.REQUIRED_TRIP_COLUMNS
    return "\n".join(
        [",".join(columns), *(",".join(t[c] for c in columns) for t in trips)]
    )


def make_archive_rows(archives):
    return [
        {"archive_name": name, "zip_bytes": content}
        for name, content in archives.items()
    ]


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


@contextmanager
def stopping_at(table_name, after=0):
    """Inject a failure after ``after`` successful writes to a table and expect the block to raise.

    The write fails just before publishing, leaving its files uncommitted.
    """
    original_publish, attempts = Table._publish, []

    def publish_or_fail(table, manifest, token=None):
        if table.spec.name == table_name and manifest.folders:
            attempts.append(manifest)
            if len(attempts) > after:
                raise RuntimeError("stopped for the test")
        original_publish(table, manifest, token)

    with patch.object(Table, "_publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
