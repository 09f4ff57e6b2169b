"""Jobs that populate the feature table."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pedalcast.functions.clock import (
    timestamp_ntz_literal,
    floor_hour,
    month_end,
    previous_month,
    to_naive_utc,
)
from pedalcast.operators.series import TOP_LOCATIONS, HourlyDemand
from pedalcast.operators.windows import (
    has_wrong_calendar,
    is_intact,
    build_lag_windows,
    build_last_windows,
    recover_windows,
)
from pedalcast.plans.ingest import (
    count_by_delivery,
    list_delivery_months,
    require_usable_archive,
)
from pedalcast.runtime import run_concurrently
from pedalcast.schemas import (
    TIMESTAMP_NTZ,
    FEATURE_KEY,
    HOUR_COL,
    LOCATION_COL,
    LONG,
    STRING,
    WINDOW_HOURS,
    build_schema,
)
from pedalcast.sources.archives import count_archived_pickups, filter_archives_by_month
from pedalcast.storage.store import Store
from pedalcast.storage.table import IdempotencyToken, TableSpec

log = logging.getLogger(__name__)

REPAIR_PROBLEMS = TableSpec(
    "feature_repair_problems",
    build_schema(pickup_location_id=LONG, pickup_hour=TIMESTAMP_NTZ, problem=STRING),
)


def run_feature_pipeline(
    store: Store,
    archives: DataFrame,
    run_time: datetime,
    n_locations: int | None = TOP_LOCATIONS,
    window_size: int = WINDOW_HOURS,
    step: int = 1,
    table_version: int | None = None,
) -> DataFrame:
    """Build and upsert the latest window for the busiest locations from last month's archives.

    Archives are selected by the month in their file name, and only the first CSV member of each is
    read. Unusable archives are recorded in the ``archive_problems`` table; the run fails if no
    usable archive remains. Windows are keyed by the run hour. Returns the stored windows.

    ``table_version`` defaults to the store's version. Each version supports a single window size.
    """
    table = store.feature_windows(window_size, table_version)
    run_time = to_naive_utc(run_time)
    month = previous_month(run_time)
    month_archives = filter_archives_by_month(archives, month)
    counts, problems = count_archived_pickups(month_archives, first_only=True)
    _, demand = run_concurrently(
        store.spark,
        lambda: require_usable_archive(store, month_archives, problems, month),
        lambda: HourlyDemand.from_counts(counts).busiest(n_locations),
    )
    partitions = [run_time.date().isoformat()]
    table.upsert(
        _with_run_hour(build_last_windows(demand, window_size, step), run_time),
        fold=partitions,
    )
    is_current_run = (col(HOUR_COL) == _floor_hour_literal(run_time)) & lit(
        demand.hours > window_size
    )
    return (
        table.read(partitions)
        .filter(is_current_run)
        .join(demand.locations, LOCATION_COL, "semi")
    )


def catch_up_features(
    store: Store, trips: DataFrame, n_locations: int | None = TOP_LOCATIONS
) -> list[str]:
    """Build features for unprocessed delivery months, oldest first, and return those months.

    Each run uses only that month's delivery and keys its windows by midnight at the end of the
    month. The month's idempotency token is committed together with its windows, so a restart skips
    completed months and retries an incomplete one.
    """
    table = store.features.create()
    tokens = {
        month: IdempotencyToken(f"month {month}")
        for month in list_delivery_months(trips)
    }
    pending_months = [
        month for month, token in tokens.items() if not table.holds(token)
    ]
    for month, counts in count_by_delivery(trips, pending_months).items():
        windows = build_last_windows(
            HourlyDemand.from_counts(counts).busiest(n_locations)
        )
        table.upsert(_with_run_hour(windows, month_end(month)), tokens[month])
        log.info("stored the windows of %s", month)
    return pending_months


def backfill_features(
    store: Store,
    trips: DataFrame,
    window_size: int = WINDOW_HOURS,
    step: int = 1,
    table_version: int | None = None,
) -> None:
    """Upsert a window every ``step`` hours for each location, keyed by its actual target hour.

    Matching rows are overwritten in ``table_version``, which defaults to the store's version.
    """
    demand = HourlyDemand.from_trips(trips)
    table = store.feature_windows(window_size, table_version)
    table.upsert(build_lag_windows(demand, window_size, step), fold=demand.days)


def repair_features(store: Store, table_version: int) -> DataFrame:
    """Rebuild the store's feature table from its overlapping windows into a different version.

    The new version has no nulls, and overlapping windows are consistent. The same version of the
    ``feature_repair_problems`` table lists source rows rejected for incorrect calendar features
    (``set_aside``) and source keys that could not be rebuilt (``unrecovered``). Returns the new
    windows with their ``status``: ``added``, ``mended`` or ``kept``.
    """
    if table_version == store.feature_version:
        raise ValueError(
            "the repaired windows need another version than the one they come from"
        )
    source_features = store.features.read()
    target_table = store.feature_windows(version=table_version)
    windows = recover_windows(source_features)
    key_cols = list(FEATURE_KEY)
    target_table.replace(windows.drop("status"))

    rejected = source_features.filter(has_wrong_calendar()).select(
        *key_cols, lit("set_aside").alias("problem")
    )
    # An intact window supplies all of its own counts, so only invalid windows can be unrecovered.
    invalid_windows = source_features.filter(~is_intact())
    unrecovered = invalid_windows.join(target_table.read(), key_cols, "anti").select(
        *key_cols, lit("unrecovered")
    )
    problems_table = store.table(REPAIR_PROBLEMS, version=table_version)
    problems_table.replace(rejected.union(unrecovered))
    log.info(
        "repaired windows are in %s, and what was left out in %s",
        target_table.path,
        problems_table.path,
    )
    return windows


def _floor_hour_literal(timestamp: datetime) -> Column:
    return floor_hour(timestamp_ntz_literal(timestamp))


def _with_run_hour(windows: DataFrame, run_time: datetime) -> DataFrame:
    return windows.withColumn(HOUR_COL, _floor_hour_literal(run_time))
