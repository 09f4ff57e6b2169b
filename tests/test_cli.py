import pytest

from pedalcast import cli, schemas
from pedalcast.streaming.trips import HOURLY_COUNTS
from tests.builders import (
    make_csv,
    hour,
    make_trip,
    collect_sorted_tuples,
    write_parquet,
    make_zip,
)


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0
    assert name in capsys.readouterr().out


def test_end_to_end_from_zip_archives_to_dashboard(spark, store, sample_dir, tmp_path):
    def run_cli(*args):
        return cli.main([*map(str, args), "--store", store.root])

    trips_csv = make_csv([make_trip(hour(0), 1), make_trip(hour(30), 2)])
    (tmp_path / "202401-trips.zip").write_bytes(make_zip({"trips.csv": trips_csv}))
    run_time_args = ("--run-time", "2024-02-01T01:05:00+01:00")

    assert run_cli("score", *run_time_args) == 1
    assert (
        run_cli(
            "adopt", "--data", sample_dir, "--datasets", "model_registry", "model_trees"
        )
        == 0
    )
    assert run_cli("build-features", "--archives", tmp_path, *run_time_args) == 0
    assert run_cli("score", "--locations", "all", *run_time_args) == 0
    assert run_cli("report", "--output", tmp_path / "page") == 0
    assert run_cli("forecast", "--hours", 3, "--output", tmp_path / "ahead") == 0
    assert spark.read.parquet(str(tmp_path / "ahead")).count() == 2 * 3
    latest_df = spark.read.parquet(str(tmp_path / "page")).filter("panel = 'latest'")
    assert collect_sorted_tuples(latest_df, "item", "prediction_time") == [
        ("1", hour(744, 5)),
        ("2", hour(744, 5)),
    ]


def test_stream_command_exits_after_processing_available_data(store, tmp_path):
    trips_path = write_parquet(
        tmp_path / "trips.parquet", [make_trip(hour(0), 1)], schemas.TRIPS_SCHEMA
    )
    assert (
        cli.main(["stream-counts", "--store", store.root, "--trips", trips_path]) == 0
    )
    assert collect_sorted_tuples(store.table(HOURLY_COUNTS).read()) == [(1, hour(0), 1)]
