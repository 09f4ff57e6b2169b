"""Small synthetic datasets that cover edge cases.

They include ties, gaps, nulls, duplicates, late-arriving data, a daylight saving transition, and
skew: one location and one key each account for a third of the rows.
"""

import random
from datetime import datetime, timedelta

from pedalcast.models.ensemble import Ensemble
from pedalcast.schemas import FEATURE_VALUE_COLUMNS, LAG_COLUMNS
from pedalcast.sources.datasets import DATASET_SCHEMAS, dataset_path
from tests.builders import (
    SMALL_MODEL,
    make_leaf,
    make_prediction,
    make_tree_rows,
    make_trip,
    make_feature_row,
    write_parquet,
)

START = datetime(2024, 1, 30, 21)
HOURS = 24 * 42 + 5
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def write_edge_case_datasets(data_dir, n_files=1):
    """Write each dataset as ``n_files`` files, with its rows in a random order."""
    rng = random.Random(11)
    features = _generate_features(rng)
    predictions = _generate_predictions(rng)
    constant_model = Ensemble([[make_leaf(2)]])
    versions = [("demand_full", n) for n in (1, 2, 9, 10)] + [
        ("Demand_Full", 11),
        ("bare", 1),
    ]
    tables = {
        "trips": _generate_trips(rng),
        "hourly_features": features,
        "feature_writes": _generate_writes(
            rng, features, "pickup_location_id", "pickup_hour", "target"
        ),
        "predictions": predictions,
        "prediction_writes": _generate_writes(
            rng, predictions, "location_id", "prediction_time", "predicted_rides"
        ),
        "model_registry": [
            {
                "model_name": name,
                "model_version": version,
                "description": rng.choice([None, "", "two\nlines"]),
                "metrics": rng.choice([None, [], [("mae", 1.25)]]),
            }
            for name, version in versions
        ],
        "model_trees": [
            *make_tree_rows("demand_full", 1, SMALL_MODEL),
            *make_tree_rows("demand_full", 9, constant_model),
            *make_tree_rows("demand_full", 10, constant_model),
            *make_tree_rows("Demand_Full", 11, SMALL_MODEL),
            *make_tree_rows("unregistered", 1, constant_model),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(n_files):
            path = f"{dataset_path(data_dir, name)}/{file_index}.parquet"
            write_parquet(path, rows[file_index::n_files], DATASET_SCHEMAS[name])
    return str(data_dir)


def _generate_trips(rng):
    skewed_stations = ["7.07"] * 6 + ["07.070", " 7.4"]
    stations = [*skewed_stations, "1.5", "2.50", "+2e0", "-3.2", "0", "QX1", "", None]
    rows = []
    for i in range(1500):
        start = START + timedelta(seconds=rng.uniform(0, HOURS * 3600))
        if i % 3 == 0:
            start = DST_GAP_TIME + timedelta(minutes=rng.randint(-120, 120))
        row = make_trip(
            start, rng.choice(stations), rng.choice([9, 45, 45, 300, 301, 0, -5])
        )
        row["ride_id"] = rng.choice([None, "same", "SAME", f"r{i}", f"r{i}"])
        row["end_station_id"] = rng.choice([*stations, "900"])
        if i % 40 == 1:
            row["archive_month"] = "202403"
        if i % 50 == 2:
            row["ended_at"] = rng.choice(
                [None, "", "2024-02-30 10:00:00", "3/1/2024 10:00"]
            )
        rows.append(row)
    sparse_trips = [
        make_trip(START + timedelta(hours=24), 50),
        make_trip(START + timedelta(hours=49), 50),
    ]
    return [
        *rows,
        *rows[:30],
        *sparse_trips,
        make_trip(START, 51),
        make_trip(START + timedelta(hours=24), 51),
    ]


def _generate_features(rng):
    rows = []
    for location, n_hours in ((7, 300), (2, 280), (-3, 200), (0, 40), (9, 1)):
        series = [
            rng.choice([0, 0, 1, 2, 3, 5, 6, 11, 21]) for _ in range(n_hours + 29)
        ]
        for n in range(n_hours):
            timestamp = datetime(2024, 2, 27, 20) + timedelta(hours=n)
            row = make_feature_row(
                location,
                timestamp,
                target=series[n + 28],
                **dict(zip(LAG_COLUMNS, series[n:])),
            )
            if n % 17 == 5:
                row = {**rows[-3], "pickup_hour": timestamp}
            if n % 13 == 0 and n:
                row[rng.choice(FEATURE_VALUE_COLUMNS)] = None
            if n % 23 != 9:
                rows.append(row)
    return [
        *rows,
        make_feature_row(4, START, 0),
        make_feature_row(4, START + timedelta(days=35), 0),
    ]


def _generate_predictions(rng):
    timestamps = [
        START - timedelta(hours=3),
        DST_GAP_TIME,
        DST_GAP_TIME.replace(minute=0),
    ]
    timestamps += [
        DST_GAP_TIME + timedelta(hours=rng.uniform(-400, 90)) for _ in range(200)
    ]
    rows = [
        make_prediction(location, timestamp, rng.randint(0, 3))
        for timestamp in timestamps
        for location, probability in (
            (7, 0.95),
            (2, 0.6),
            (-3, 0.6),
            (0, 0.5),
            (9, 0.2),
            (99, 0.03),
        )
        if rng.random() < probability
    ]
    latest_timestamp = max(timestamps).replace(microsecond=999_999) + timedelta(hours=2)
    return rows + [
        make_prediction(location, latest_timestamp, location % 2)
        for location in (7, 2, 0, 9)
    ]


def _generate_writes(rng, existing_rows, location_col, time_col, value_col):
    writes = []
    for write_id in rng.sample(range(-50, 1000), 150):
        row = {
            **rng.choice([existing_rows[-1], *rng.sample(existing_rows, 2)]),
            "write_id": write_id,
        }
        row[value_col] = rng.randint(0, 9)
        if write_id % 5 == 0:
            row[time_col] -= timedelta(days=rng.choice([1, 90]))
        if write_id % 11 == 0:
            row[rng.choice([location_col, time_col])] = None
        writes.append(row)
    return writes + writes[:20]
