import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from pedalcast import schemas
from pedalcast.functions import clock
from pedalcast.functions.parsing import parse_time, station_location
from pedalcast.functions.serving import uniform_noise, ride_count
from pedalcast.operators.cleaning import get_rejected_trips, to_clean_trips
from pedalcast.runtime import create_local_df
from pedalcast.schemas import DOUBLE, STRING, build_schema
from tests.builders import make_trip, collect_sorted_tuples

# The malformed timestamps and IDs below are synthetic test data.
TIMESTAMP_CASES = {
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "  2024-01-01T00:00:00.5 ": datetime(2024, 1, 1, 0, 0, 0, 500_000),
    "2024-03-10 02:30:00.123456": datetime(2024, 3, 10, 2, 30, 0, 123_456),
    "2024-01-01 00:00:00.1234567": None,
    "2024-01-01 00:00:00.": None,
    "2023-02-29 10:00:00": None,
    "2024-01-01 24:00:00": None,
    "2024-01-01 10:00:60": None,
    "0000-01-01 00:00:00": None,
    "2024-01-01 10:00:00Z": None,
    "2024-01-01 10:00:00\n": None,
    "\t2024-01-01 10:00:00": None,
    "2024-01-01 10:00": None,
    "2024-1-1 10:00:00": None,
    "2024-01-01": None,
    "": None,
    None: None,
}
STATION_ID_CASES = {
    "5012.07": 5012,
    "5001.50": 5002,
    "5002.50": 5002,
    " 05002.5 ": 5002,
    "5002.5000000000000001": 5003,
    "-2.5": -2,
    "+3.5": 4,
    ".5": 0,
    "7.": 7,
    "5.0125E3": 5012,
    "1e-999999999": 0,
    "0e99": 0,
    "9007199254740993": 9007199254740993,
    "9223372036854775807.4": 2**63 - 1,
    "-9223372036854775808.5": -(2**63),
    "9223372036854775807.5": None,
    "1e19": None,
    "1e999999999": None,
    "1e2147483647": None,
    "1e99999999999": None,
    "5012d": None,
    "5012,05": None,
    "1_000": None,
    "0x10": None,
    "٥٠١٢": None,
    "NaN": None,
    "inf": None,
    ".": None,
    "": None,
    None: None,
}


def evaluate_column_function(spark, column_fn, values, data_type=STRING):
    # Repartition to prevent constant folding of the literal rows, so the generated code runs.
    df = create_local_df(
        spark, [{"value": v} for v in values], build_schema(value=data_type)
    ).repartition(2)
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parses_only_valid_timestamps_in_feed_format(spark):
    assert (
        evaluate_column_function(spark, parse_time, TIMESTAMP_CASES) == TIMESTAMP_CASES
    )


def test_station_ids_round_half_to_even_without_precision_loss(spark):
    assert (
        evaluate_column_function(spark, station_location, STATION_ID_CASES)
        == STATION_ID_CASES
    )


def test_random_station_id_strings_match_decimal_rounding(spark):
    rng = random.Random(4)

    def random_digits(max_length):
        return "".join(rng.choices("0004455599", k=rng.randint(1, max_length)))

    exponents = ["", "", "", "e1", "E-2", "e+7"]
    raw_ids = [
        f"{rng.choice(['', '', '-'])}{random_digits(20)}.{random_digits(9)}{rng.choice(exponents)}"
        for _ in range(5000)
    ]
    rounded = {raw_id: round(Decimal(raw_id)) for raw_id in raw_ids}
    expected = {
        raw_id: n if -(2**63) <= n < 2**63 else None for raw_id, n in rounded.items()
    }
    assert evaluate_column_function(spark, station_location, raw_ids) == expected


def test_each_trip_is_valid_or_rejected_with_first_failed_rule(spark):
    start = datetime(2024, 3, 10, 1, 30)
    five_hours_later = "2024-03-10 06:30:00"
    cases = [
        ("valid", make_trip(start, 1, ended_at=five_hours_later)),
        ("valid", make_trip(start, 1, ended_at="2024-03-10 01:30:00.000001")),
        ("too_long", make_trip(start, None, ended_at=five_hours_later + ".000001")),
        ("not_positive", make_trip(start, "x", minutes=0)),
        ("not_positive", make_trip(start, 1, minutes=-1)),
        ("missing_time", make_trip(start, None, started_at="junk", ended_at=None)),
        ("bad_time", make_trip(start, None, ended_at="")),
        ("missing_station", make_trip(start, None)),
        ("bad_station", make_trip(start, "")),
    ]
    trips_df = create_local_df(
        spark,
        [{**row, "ride_id": reason} for reason, row in cases],
        schemas.TRIPS_SCHEMA,
    )

    assert collect_sorted_tuples(
        to_clean_trips(trips_df), "ride_id", "duration_us"
    ) == [
        ("valid", 1),
        ("valid", 5 * 3600 * 10**6),
    ]
    expected = sorted((reason, reason) for reason, _ in cases if reason != "valid")
    assert (
        collect_sorted_tuples(get_rejected_trips(trips_df), "ride_id", "reason")
        == expected
    )


def test_clock_functions_handle_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999_999),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59),
    ]

    def build_time_fields(timestamp_col):
        hour_of_week = clock.hour_of_week(clock.to_epoch_hour(timestamp_col))
        formatted = clock.format_timestamp(timestamp_col), clock.format_month(
            timestamp_col
        )
        return struct(clock.floor_hour(timestamp_col), hour_of_week, *formatted)

    for timestamp, actual in evaluate_column_function(
        spark, build_time_fields, timestamps, schemas.TIMESTAMP_NTZ
    ).items():
        assert tuple(actual) == (
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.weekday() * 24 + timestamp.hour,
            timestamp.strftime("%Y-%m-%d %H:%M:%S"),
            timestamp.strftime("%Y%m"),
        )


@pytest.mark.parametrize(
    ("day", "month"), [(date(2024, 1, 15), "202312"), (date(2024, 3, 31), "202402")]
)
def test_previous_month_ends_at_start_of_current_month(day, month):
    assert clock.previous_month(day) == month
    assert clock.month_end(month) == datetime(day.year, day.month, 1)


def test_converts_timezone_aware_run_times_to_naive_utc():
    run_time = datetime(2024, 4, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert clock.to_naive_utc(run_time) == datetime(2024, 3, 31, 23)
    assert clock.to_naive_utc(run_time.astimezone(UTC)) == datetime(2024, 3, 31, 23)


def test_ride_count_clips_and_truncates_scores_and_preserves_nulls(spark):
    expected = {3.9: 3, 0.4: 0, -0.7: 0, 2.0: 2, None: None}
    assert evaluate_column_function(spark, ride_count, expected, DOUBLE) == expected


def test_noise_is_uniform_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_tuples(
            spark.range(0, 5000, 1, n).select("id", uniform_noise("id"))
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    values = [value for _, value in samples[0]]
    assert set(values) == {-2, -1, 0, 1, 2}
    assert all(abs(values.count(value) - 1000) < 120 for value in set(values))
    assert collect_sorted_tuples(
        spark.range(50).select(uniform_noise("id", amplitude=0)).distinct()
    ) == [(0,)]
