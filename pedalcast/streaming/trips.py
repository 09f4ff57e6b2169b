"""Streaming queries over incoming trips and archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from pedalcast import schemas
from pedalcast.functions.clock import dates_in_hour_range, to_epoch_hour
from pedalcast.operators.cleaning import (
    get_rejected_trips,
    to_clean_trips,
    filter_valid_trips,
)
from pedalcast.operators.series import HourlyDemand, count_pickups
from pedalcast.operators.windows import build_last_windows
from pedalcast.plans.ingest import ARCHIVE_PROBLEMS
from pedalcast.runtime import broadcast_if_small, run_concurrently, checkpoint_reliably
from pedalcast.schemas import (
    TIMESTAMP_NTZ,
    FEATURE_KEY,
    HOUR_COL,
    INT,
    LOCATION_COL,
    LONG,
    REQUIRED_TRIP_COLUMNS,
    STRING,
    WINDOW_HOURS,
    build_schema,
)
from pedalcast.sources.archives import count_archived_pickups
from pedalcast.storage.store import Store
from pedalcast.storage.table import FOLD_AFTER, IdempotencyToken, TableSpec
from pedalcast.streaming.runner import start_foreach_batch, create_checkpointed_writer


def _build_hourly_table_spec(name: str, **measures) -> TableSpec:
    schema = build_schema(schemas.HOURLY_COUNTS_SCHEMA, **measures)
    agg_exprs = {measure: f"sum({measure})" for measure in ("rides", *measures)}
    return TableSpec(name, schema, FEATURE_KEY, event_time=HOUR_COL, totals=agg_exprs)


HOURLY_COUNTS = _build_hourly_table_spec("hourly_counts")
ARCHIVE_COUNTS = _build_hourly_table_spec("archive_counts", n_archives=LONG)
UNIQUE_RIDE_COUNTS = _build_hourly_table_spec("unique_ride_counts", unique_rides=LONG)
SEEN_RIDES = TableSpec(
    "seen_rides",
    build_schema(pickup_location_id=LONG, pickup_hour=TIMESTAMP_NTZ, ride_id=STRING),
    event_time=HOUR_COL,
)
ACTIVE_SPANS = TableSpec(
    "active_spans",
    build_schema(pickup_location_id=LONG, first=INT, last=INT),
    (LOCATION_COL,),
    totals={"first": "min(first)", "last": "max(last)"},
)
LATEST_WINDOWS = TableSpec("latest_windows", schemas.FEATURES_SCHEMA, (LOCATION_COL,))

CLEAN_TRIPS = "clean_trips"
QUARANTINED_TRIPS = "quarantined_trips"


def start_validation(
    store: Store, trips: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Start streams that append typed, valid trips to the clean table and quarantine the rest.

    Both tables are append-only, so they use Spark's built-in file sink for exactly-once writes.
    """
    streams_by_table = {
        CLEAN_TRIPS: to_clean_trips(trips, "archive_month"),
        QUARANTINED_TRIPS: get_rejected_trips(trips),
    }
    return [
        create_checkpointed_writer(stream, store, name, every).start(
            store.path(name), format="parquet", partitionBy="archive_month"
        )
        for name, stream in streams_by_table.items()
    ]


def count_validation_outcomes(store: Store) -> DataFrame:
    """Count rows in the clean and quarantine tables by archive month and outcome."""
    reader = store.spark.read
    clean_schema = build_schema(schemas.CLEAN_TRIPS_SCHEMA, archive_month=STRING)
    clean_df = reader.schema(clean_schema).parquet(store.path(CLEAN_TRIPS))
    rejected_df = reader.schema(schemas.REJECTED_TRIPS_SCHEMA).parquet(
        store.path(QUARANTINED_TRIPS)
    )
    return (
        clean_df.select("archive_month", lit("valid").alias("outcome"))
        .unionByName(
            rejected_df.select("archive_month", col("reason").alias("outcome"))
        )
        .groupBy("archive_month", "outcome")
        .agg(count("*").alias("n_rows"))
    )


def start_hourly_counts(
    store: Store, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``hourly_counts``. Late trips are counted by event time."""
    counts_table = store.table(HOURLY_COUNTS).create()

    def upsert_counts(batch_df: DataFrame, token: IdempotencyToken) -> None:
        counts_table.upsert(count_pickups(batch_df), token)

    return start_foreach_batch(
        _select_required_columns(trips), store, HOURLY_COUNTS.name, every, upsert_counts
    )


def start_archive_counts(
    store: Store, archives: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that extracts incoming archives and maintains ``archive_counts``.

    Each archive arrives complete and exactly once, so ``n_archives`` is additive across batches.
    Read failures are recorded in the ``archive_problems`` table.
    """
    counts_table = store.table(ARCHIVE_COUNTS).create()
    problems_table = store.table(ARCHIVE_PROBLEMS).create()

    def upsert_counts(batch_df: DataFrame, token: IdempotencyToken) -> None:
        n_archives = count_distinct("archive_name").alias("n_archives")
        batch_counts, problems = count_archived_pickups(batch_df, n_archives)
        run_concurrently(
            store.spark,
            lambda: counts_table.upsert(batch_counts, token),
            lambda: problems_table.upsert(problems),
        )

    return start_foreach_batch(
        archives, store, ARCHIVE_COUNTS.name, every, upsert_counts
    )


def start_unique_ride_counts(
    store: Store, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``unique_ride_counts``: total and deduplicated pickups.

    Rides are deduplicated by ID, location and hour; rows with a null ID always count as unique.
    Seen IDs are appended to a table, which each batch filters to its own locations and hours.
    """
    counts_table = store.table(UNIQUE_RIDE_COUNTS).create()
    seen_table = store.table(SEEN_RIDES).create()
    dedup_keys = SEEN_RIDES.schema.names

    def upsert_counts(batch_df: DataFrame, token: IdempotencyToken) -> None:
        batch_rides = checkpoint_reliably(
            filter_valid_trips(batch_df)
            .groupBy(dedup_keys)
            .agg(count("*").alias("copies"))
        )
        seen_rides = seen_table.read(seen_table.slices_of(batch_rides)).join(
            get_affected_keys(batch_rides), [*FEATURE_KEY], "semi"
        )
        flagged_rides = checkpoint_reliably(
            batch_rides.join(
                seen_rides.withColumn("is_known", lit(True)), dedup_keys, "left"
            )
        )
        has_id = col("ride_id").isNotNull()
        is_new = col("is_known").isNull()
        unique_count = when(has_id, is_new.cast("long")).otherwise(col("copies"))
        batch_counts = flagged_rides.groupBy(*FEATURE_KEY).agg(
            F.sum("copies").alias("rides"), F.sum(unique_count).alias("unique_rides")
        )
        # Write counts first so that a replayed batch never treats uncounted IDs as already seen.
        counts_table.upsert(batch_counts, token)
        seen_table.append(
            flagged_rides.filter(has_id & is_new).select(dedup_keys), token
        )
        seen_table.compact(FOLD_AFTER)

    return start_foreach_batch(
        _select_required_columns(trips, "ride_id"),
        store,
        UNIQUE_RIDE_COUNTS.name,
        every,
        upsert_counts,
    )


def start_latest_windows(
    store: Store, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``latest_windows``, one feature window per location.

    Windows are built at the latest hour across all locations. The stream stores its own hourly
    counts and each location's first and last active hour, so a refresh reads only the last few
    days of counts.
    """
    counts_table = store.table(HOURLY_COUNTS, "latest_window_counts").create()
    spans_table = store.table(ACTIVE_SPANS).create()
    windows_table = store.table(LATEST_WINDOWS).create()

    def refresh_windows(batch_df: DataFrame, token: IdempotencyToken) -> None:
        batch_counts = checkpoint_reliably(count_pickups(batch_df))
        batch_spans = batch_counts.groupBy(LOCATION_COL).agg(
            to_epoch_hour(F.min(HOUR_COL)).alias("first"),
            to_epoch_hour(F.max(HOUR_COL)).alias("last"),
        )
        run_concurrently(
            store.spark,
            lambda: counts_table.upsert(batch_counts, token),
            lambda: spans_table.upsert(batch_spans, token),
        )
        location_spans = spans_table.read()
        first_hour, last_hour = location_spans.agg(
            F.min("first"), F.max("last")
        ).first()
        if first_hour is not None:
            recent_counts = counts_table.read(
                dates_in_hour_range(last_hour - WINDOW_HOURS, last_hour)
            )
            demand = HourlyDemand(
                recent_counts,
                location_spans.select(LOCATION_COL),
                first_hour,
                last_hour,
            )
            windows_table.replace(build_last_windows(demand))

    return start_foreach_batch(
        _select_required_columns(trips),
        store,
        LATEST_WINDOWS.name,
        every,
        refresh_windows,
    )


def get_affected_keys(batch_df: DataFrame) -> DataFrame:
    """Return a checkpointed batch's (location, hour) keys, to filter stored rows before a shuffle."""
    keys_df = batch_df.select(*FEATURE_KEY).distinct()
    return broadcast_if_small(keys_df, keys_df.count())


def _select_required_columns(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Prune columns on the stream, since projections in ``foreachBatch`` are not pushed down."""
    return trips.select(*REQUIRED_TRIP_COLUMNS, *extra_columns)
