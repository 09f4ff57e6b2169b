"""Command-line interface: one subcommand per scheduled job or stream, and one for ad hoc queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pedalcast import schemas
from pedalcast.errors import PedalcastError
from pedalcast.functions.clock import HOURS_PER_DAY, previous_month, to_naive_utc
from pedalcast.functions.serving import NOISE_AMPLITUDE
from pedalcast.models.boosting import Boosting
from pedalcast.models.ensemble import DEMAND_MODEL
from pedalcast.models.forecasting import forecast_ahead
from pedalcast.models.per_location import train_per_location
from pedalcast.operators.series import TOP_LOCATIONS
from pedalcast.plans import cycle, dashboard, features, ingest, scoring, training
from pedalcast.queries.catalog import get_all_queries
from pedalcast.reports.predictions import TREND_LENGTH
from pedalcast.sources.archives import read_zip_files, stream_zip_files
from pedalcast.sources.datasets import stream_parquet
from pedalcast.sources.monthly_csv import read_previous_month
from pedalcast.storage.store import FEATURES, PREDICTIONS, Store
from pedalcast.streaming import features as feature_streams
from pedalcast.streaming import predictions as prediction_streams
from pedalcast.streaming import trips as trip_streams
from pedalcast.streaming.runner import await_all

log = logging.getLogger(__name__)

SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    # Without this, checkpoints from long-running streams accumulate in the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


# Each command accepts the options that match its function's parameter names.
OPTIONS = {
    "archives": {"required": True, "help": "folder of ZIP files"},
    "csv_root": {
        "required": True,
        "help": "folder with one folder of CSV files per month",
    },
    "trips": {"required": True, "help": "Parquet dataset of raw trips"},
    "predictions": {"required": True, "help": "Parquet dataset of predictions"},
    "writes": {"required": True, "help": "Parquet dataset of rows with a write_id"},
    "data": {
        "required": True,
        "help": "folder of <dataset>.parquet files or directories",
    },
    "datasets": {
        "nargs": "+",
        "choices": ingest.BOOTSTRAP_DATASETS,
        "default": ingest.BOOTSTRAP_DATASETS,
    },
    "name": {
        "required": True,
        "choices": sorted(get_all_queries()),
        "metavar": "QUERY",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has an offset",
    },
    "locations": {
        "type": _count_or_all,
        "default": TOP_LOCATIONS,
        "help": "a number, or 'all'",
    },
    "months": {"nargs": "+", "metavar": "YYYYMM", "help": "by default all"},
    "window_size": {
        "type": int,
        "default": schemas.WINDOW_HOURS,
        "help": "lags per window",
    },
    "new_version": {
        "type": int,
        "required": True,
        "help": "version of the feature table to write",
    },
    "step": {"type": int, "default": 1, "help": "hours between windows"},
    "hours": {"type": int, "default": HOURS_PER_DAY, "help": "how far to look ahead"},
    "model": {"default": DEMAND_MODEL, "help": "registered model name"},
    "model_version": {"type": int},
    "trees": {"type": int, "default": Boosting.trees},
    "noise": {
        "type": int,
        "default": NOISE_AMPLITUDE,
        "help": "amplitude; 0 turns it off",
    },
    "location": {"type": int, "help": "location of the trend panel"},
    "trend_length": {
        "type": int,
        "default": TREND_LENGTH,
        "choices": dashboard.TREND_LENGTHS,
    },
    "retrain_after": {
        "type": int,
        "required": True,
        "help": "feature rows per model version",
    },
    "every": {"help": "keep running with this trigger interval, such as '1 minute'"},
}
COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a subcommand. Its function must return a DataFrame, streaming queries or None."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_trips(store: Store, path: str) -> DataFrame:
    return store.spark.read.schema(schemas.TRIPS_SCHEMA).parquet(path)


def _read_trip_stream(store: Store, path: str) -> DataFrame:
    return stream_parquet(store.spark, path, schemas.TRIPS_SCHEMA)


def _read_feature_stream(store: Store, path: str) -> DataFrame:
    return stream_parquet(store.spark, path, schemas.FEATURE_WRITES_SCHEMA)


@command
def adopt(store, data, datasets):
    """Bootstrap the store's tables from existing Parquet datasets."""
    ingest.bootstrap_tables(store, data, datasets)


@command
def land(store, archives):
    """Ingest ZIP archives into the raw trip table."""
    ingest.ingest_archives(store, read_zip_files(store.spark, archives))


@command
def load_month(spark, csv_root, run_time):
    """Read the previous month's extracted CSV files."""
    return read_previous_month(spark, csv_root, run_time)


@command
def load_folders(store, csv_root, months):
    """Load monthly CSV folders into the clean and quarantine tables."""
    return ingest.load_csv_folders(store, csv_root, months)


@command
def quarantine(store, trips):
    """Quarantine trips that fail validation."""
    ingest.quarantine_trips(store, _read_trips(store, trips))


@command
def merge_counts(store, trips):
    """Merge unprocessed months into the stored hourly counts."""
    ingest.merge_monthly_counts(store, _read_trips(store, trips))


@command
def write_features(store, writes):
    """Apply pending writes to the feature table."""
    ingest.apply_pending_writes(store.features, store.spark.read.parquet(writes))


@command
def write_predictions(store, writes):
    """Apply pending writes to the prediction table."""
    ingest.apply_pending_writes(store.predictions, store.spark.read.parquet(writes))


@command
def build_features(store, archives, run_time, locations, window_size, step):
    """Write the latest feature window for the previous month's busiest locations."""
    zip_files = read_zip_files(store.spark, archives, previous_month(run_time))
    return features.run_feature_pipeline(
        store, zip_files, run_time, locations, window_size, step
    )


@command
def catch_up(store, trips, locations):
    """Catch up on missed monthly feature runs."""
    features.catch_up_features(store, _read_trips(store, trips), locations)


@command
def backfill_features(store, trips, window_size, step):
    """Backfill all feature windows for every location."""
    features.backfill_features(store, _read_trips(store, trips), window_size, step)


@command
def repair_features(store, new_version):
    """Rebuild incomplete and missing windows in a new version of the feature table."""
    return features.repair_features(store, new_version)


@command
def compact(store):
    """Compact the feature and prediction tables to avoid merging on read."""
    store.features.compact()
    store.predictions.compact()


@command
def train(store, model, trees):
    """Fit the demand model and publish it as the next version."""
    training.run_training(store, model, Boosting(trees=trees))


@command
def promote(store, model, trees):
    """Train a challenger model and promote it if it outperforms the serving model."""
    return training.challenge_serving_model(store, model, Boosting(trees=trees))


@command
def tune(store):
    """Evaluate four combinations of tree size and learning rate, and publish the best model."""
    return training.tune_hyperparameters(store)


@command
def train_light(store, model, trees):
    """Train and publish a model on only the serving model's ten most used features."""
    return training.train_on_top_features(store, model, settings=Boosting(trees=trees))


@command
def train_locations(store):
    """Fit and save a separate model for every location with enough history."""
    return train_per_location(store)


@command
def export_split(store):
    """Export the train/test split as two tables."""
    return training.export_split(store)


@command
def score(store, run_time, model, model_version, locations, noise):
    """Run inference and write one batch of predictions."""
    return scoring.run_inference(
        store, run_time, model_version, locations, model, noise
    )


@command
def forecast(store, hours, model, model_version):
    """Forecast the hours after each location's latest complete window."""
    return forecast_ahead(
        store.features.read(), store.models.load(model, model_version), hours
    )


@command
def backfill_predictions(store, model, model_version, noise):
    """Backfill the prediction table by scoring every stored window."""
    return scoring.backfill_predictions(store, model_version, model, noise)


@command
def report(store, location, trend_length, model, model_version):
    """Compute all dashboard metrics."""
    return dashboard.build_dashboard(
        store, location, trend_length, model_version, model
    )


@command
def run_cycle(store, trips, run_time, model, trees):
    """Run the feature, training, scoring and leaderboard jobs in sequence."""
    settings = Boosting(trees=trees)
    return cycle.run_forecast_cycle(
        store, _read_trips(store, trips), run_time, model, settings
    )


@command
def stream_validation(store, trips, every):
    """Validate incoming trips and route them to the clean or quarantine table."""
    return trip_streams.start_validation(store, _read_trip_stream(store, trips), every)


@command
def stream_counts(store, trips, every):
    """Update hourly counts from incoming trips."""
    return trip_streams.start_hourly_counts(
        store, _read_trip_stream(store, trips), every
    )


@command
def stream_unique_counts(store, trips, every):
    """Update total and deduplicated hourly counts from incoming trips."""
    return trip_streams.start_unique_ride_counts(
        store, _read_trip_stream(store, trips), every
    )


@command
def stream_windows(store, trips, every):
    """Update each location's latest window from incoming trips."""
    return trip_streams.start_latest_windows(
        store, _read_trip_stream(store, trips), every
    )


@command
def stream_archives(store, archives, every):
    """Update hourly counts from incoming ZIP files."""
    return trip_streams.start_archive_counts(
        store, stream_zip_files(store.spark, archives), every
    )


@command
def stream_features(store, writes, every):
    """Apply incoming feature writes and update each location's latest row."""
    return feature_streams.start_online_features(
        store, _read_feature_stream(store, writes), every
    )


@command
def stream_scores(store, writes, model, model_version, every):
    """Score incoming feature writes."""
    loaded_model = store.models.load(model, model_version)
    return feature_streams.start_scoring(
        store, _read_feature_stream(store, writes), loaded_model, every
    )


@command
def stream_retraining(store, writes, retrain_after, model, trees, every):
    """Score incoming feature writes with a periodically retrained model."""
    stream = _read_feature_stream(store, writes)
    settings = Boosting(trees=trees)
    return feature_streams.start_model_refresh(
        store, stream, retrain_after, model, settings, every
    )


@command
def stream_leaderboard(store, writes, every):
    """Update the leaderboard for the latest prediction batch as writes arrive."""
    write_stream = stream_parquet(store.spark, writes, schemas.PREDICTION_WRITES_SCHEMA)
    return prediction_streams.start_leaderboard(store, write_stream, every)


@command
def stream_errors(store, predictions, trips, every):
    """Update each prediction's forecast error from incoming predictions and trips."""
    prediction_stream = stream_parquet(
        store.spark, predictions, schemas.PREDICTIONS_SCHEMA
    )
    trip_stream = _read_trip_stream(store, trips)
    return prediction_streams.start_forecast_errors(
        store, prediction_stream, trip_stream, every
    )


@command
def unused_folders(store):
    """List folders that are no longer referenced by any table."""
    for folder in store.unused_folders():
        print(folder)


@command
def query(spark, name, data):
    """Run a predefined query on a data folder."""
    return get_all_queries()[name](spark, data)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="pedalcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        context, *parameters = inspect.signature(function).parameters
        if context == "store":
            subparser.add_argument(
                "--store", required=True, help="root folder of the tables"
            )
            subparser.add_argument("--feature-table", default=FEATURES.name)
            subparser.add_argument("--feature-version", type=int, default=1)
            subparser.add_argument("--prediction-table", default=PREDICTIONS.name)
            subparser.add_argument("--prediction-version", type=int, default=1)
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.replace("_", "-"), **OPTIONS[parameter]
            )
        subparser.add_argument(
            "--output", help="new Parquet folder for the rows a command returns"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion."""
    function = COMMANDS[args.command]
    values = {**vars(args), "spark": spark}
    values["run_time"] = to_naive_utc(values.get("run_time") or datetime.now(UTC))
    if "store" in args:
        feature_table = args.feature_table, args.feature_version
        prediction_table = args.prediction_table, args.prediction_version
        values["store"] = Store(spark, args.store, *feature_table, *prediction_table)

    result = function(
        **{name: values[name] for name in inspect.signature(function).parameters}
    )
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        await_all(*(result if isinstance(result, list) else [result]))


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command. Return 1 if it raises a ``PedalcastError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pedalcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"pedalcast {args.command}")
    try:
        run(builder.config(map=SESSION_SETTINGS).getOrCreate(), args)
    except PedalcastError as error:
        log.error("%s", error)
        return 1
    return 0
