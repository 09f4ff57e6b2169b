"""Ingestion jobs for archives, rejected trips, monthly counts and pending writes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from pedalcast import schemas
from pedalcast.errors import MissingInputError
from pedalcast.operators.cleaning import (
    first_violated_rule,
    parse_trips,
    get_rejected_trips,
)
from pedalcast.operators.series import count_pickups
from pedalcast.runtime import broadcast_if_small, run_concurrently, checkpoint_reliably
from pedalcast.schemas import (
    TIMESTAMP_NTZ,
    FEATURE_KEY,
    HOUR_COL,
    INT,
    LOCATION_COL,
    LONG,
    STRING,
    WRITE_ID_COL,
    build_schema,
)
from pedalcast.sources.archives import (
    PROBLEMS_SCHEMA,
    archive_month,
    filter_archives_by_month,
    extract_trip_records,
)
from pedalcast.sources.datasets import dataset_path
from pedalcast.sources.monthly_csv import month_folders, read_months
from pedalcast.sources.zipped_csv import UNCLOSED_QUOTE
from pedalcast.storage.store import Store
from pedalcast.storage.table import IdempotencyToken, Table, TableSpec

log = logging.getLogger(__name__)

BOOTSTRAP_DATASETS = ("hourly_features", "predictions", "model_registry", "model_trees")

RAW_TRIPS = TableSpec(
    "raw_trips",
    build_schema(
        build_schema(
            archive_name=STRING,
            csv_no=INT,
            record_no=LONG,
            member_name=STRING,
            archive_month=STRING,
        ),
        schemas.TRIP_FILE_SCHEMA,
    ),
    slice_by="archive_month",
    partition_by=("archive_month",),
)
ARCHIVE_PROBLEMS = TableSpec(
    "archive_problems",
    PROBLEMS_SCHEMA,
    ("archive_name", "csv_no"),
    slice_by="left(archive_name, 6)",
)
REJECTED_TRIPS = TableSpec(
    "rejected_trips",
    schemas.REJECTED_TRIPS_SCHEMA,
    slice_by="archive_month",
    partition_by=("archive_month",),
)
DELIVERED_COUNTS = TableSpec(
    "delivered_counts",
    build_schema(
        schemas.HOURLY_COUNTS_SCHEMA,
        first_rides=LONG,
        first_month=STRING,
        last_month=STRING,
    ),
    FEATURE_KEY,
    event_time=HOUR_COL,
    totals={
        "rides": "sum(rides)",
        "first_rides": "min_by(first_rides, first_month)",
        "first_month": "min(first_month)",
        "last_month": "max(last_month)",
    },
)
LOADED_TRIPS, SET_ASIDE_TRIPS = (
    TableSpec(
        name,
        build_schema(
            schemas.TRIPS_SCHEMA,
            outcome=STRING,
            pickup_location_id=LONG,
            pickup_hour=TIMESTAMP_NTZ,
        ),
        slice_by="archive_month",
        partition_by=("archive_month",),
    )
    for name in ("loaded_trips", "set_aside_trips")
)
QUARANTINED_FILES = TableSpec(
    "set_aside_files",
    build_schema(archive_month=STRING, file_name=STRING),
    slice_by="archive_month",
)


def bootstrap_tables(
    store: Store, data_dir: str, datasets: Sequence[str] = BOOTSTRAP_DATASETS
) -> None:
    """Initialize missing store tables with copies of the datasets in ``data_dir``."""
    tables = store.features, store.predictions, store.models.entries, store.models.trees
    tables_by_dataset = dict(zip(BOOTSTRAP_DATASETS, tables))
    for name in datasets:
        tables_by_dataset[name].create(initial=dataset_path(data_dir, name))


def list_delivery_months(trips: DataFrame) -> list[str]:
    """Return the distinct delivery months in ``trips``, oldest first."""
    return sorted(
        month for (month,) in trips.select("archive_month").distinct().collect()
    )


def ingest_archives(store: Store, archives: DataFrame) -> DataFrame:
    """Extract all trip files into the raw trip table, partitioned by month, and return the table.

    Archives that already have rows in the table are skipped. Unreadable archives and CSV members
    that are not trip files are recorded in ``archive_problems``.
    """
    raw_table = store.table(RAW_TRIPS)
    if raw_table.exists():
        months = raw_table.slices_of(
            archives.withColumn("archive_month", archive_month())
        )
        ingested = checkpoint_reliably(
            raw_table.read(months).select("archive_name").distinct()
        )
        archives = archives.join(
            broadcast_if_small(ingested, ingested.count()), "archive_name", "anti"
        )
    records, problems = extract_trip_records(archives)
    # Write problems first: once an archive's rows are appended, a retry will skip it.
    store.table(ARCHIVE_PROBLEMS).upsert(problems)
    raw_table.append(records)
    return raw_table.read()


def require_usable_archive(
    store: Store, archives: DataFrame, problems: DataFrame, month: str
) -> None:
    """Record problems in the first CSV member of a month's archives, and raise if none is usable."""
    is_unusable = col("problem") != UNCLOSED_QUOTE
    n_archives = archives.count()
    n_problems, n_unusable = problems.agg(count("*"), count_if(is_unusable)).first()
    if n_problems:
        problems_table = store.table(ARCHIVE_PROBLEMS)
        problems_table.upsert(problems)
        log.warning(
            "%d of %d archives have problems, see %s",
            n_problems,
            n_archives,
            problems_table.path,
        )
    if n_unusable == n_archives:
        raise MissingInputError(f"the month {month} has no usable archive")


def scan_month(store: Store, archives: DataFrame, month: str) -> DataFrame:
    """Read the records in the first CSV member of each archive whose name matches ``month``.

    Unusable archives are recorded in ``archive_problems``. Raises if no usable archive remains.
    """
    month_archives = filter_archives_by_month(archives, month)
    records, problems = extract_trip_records(month_archives, first_only=True)
    require_usable_archive(store, month_archives, problems, month)
    return records


def load_csv_folders(
    store: Store, root: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Load monthly CSV folders (by default, all under ``root``) and return the stored rows.

    Valid records are written to ``loaded_trips`` with their pickup location and hour. Invalid ones
    are quarantined in ``set_aside_trips`` with the first violated rule as their ``outcome``. Files
    that are not trip files are recorded in ``set_aside_files``. Reloading a month overwrites it.
    """
    months = sorted(month_folders(store.spark, root) if months is None else months)
    valid_table = store.table(LOADED_TRIPS).create()
    quarantine_table = store.table(SET_ASIDE_TRIPS).create()
    if months:
        delivery = read_months(store.spark, root, months)
        is_valid = col("outcome") == "valid"
        validated_trips = checkpoint_reliably(
            parse_trips(delivery.trips)
            .withColumn("outcome", coalesce(first_violated_rule(), lit("valid")))
            .withColumns(
                {name: when(is_valid, col(name)) for name in (LOCATION_COL, HOUR_COL)}
            )
            .select(*LOADED_TRIPS.schema.names)
        )
        run_concurrently(
            store.spark,
            lambda: store.table(QUARANTINED_FILES).replace(delivery.set_aside, months),
            lambda: valid_table.replace(validated_trips.filter(is_valid), months),
            lambda: quarantine_table.replace(validated_trips.filter(~is_valid), months),
        )
    stored_trips = valid_table.read(months).union(quarantine_table.read(months))
    return stored_trips.select(
        "archive_month", *stored_trips.drop("archive_month").columns
    )


def count_by_delivery(trips: DataFrame, months: Sequence[str]) -> dict[str, DataFrame]:
    """Compute hourly counts for each given delivery month in a single scan of ``trips``."""
    month_col = col("archive_month")
    counts = checkpoint_reliably(
        count_pickups(trips.filter(month_col.isin(*months)), per=["archive_month"])
    )
    return {
        month: counts.filter(month_col == month).drop("archive_month")
        for month in months
    }


def quarantine_trips(store: Store, trips: DataFrame) -> DataFrame:
    """Store invalid trips with their rejection reason and return the quarantine table.

    Redelivering a month overwrites its previously rejected trips.
    """
    quarantine_table = store.table(REJECTED_TRIPS)
    months_to_replace = list_delivery_months(trips) if quarantine_table.exists() else ()
    quarantine_table.replace(get_rejected_trips(trips), months_to_replace)
    return quarantine_table.read()


def merge_monthly_counts(
    store: Store, trips: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Incrementally merge each monthly delivery into the stored hourly counts and return them.

    Late-arriving trips are added to existing hours without rescanning earlier trips. The merge is
    idempotent: a month's token is committed together with its counts, so it is only counted once.
    ``first_rides`` is the ride count from the earliest delivery that contains the hour.
    """
    table = store.table(DELIVERED_COUNTS).create()
    requested_months = sorted(
        set(list_delivery_months(trips) if months is None else months)
    )
    pending_months = [
        month
        for month in requested_months
        if not table.holds(IdempotencyToken(f"month {month}"))
    ]
    for month, counts in count_by_delivery(trips, pending_months).items():
        lineage_cols = {"first_month": lit(month), "last_month": lit(month)}
        updates = counts.withColumns({"first_rides": col("rides"), **lineage_cols})
        table.upsert(updates, IdempotencyToken(f"month {month}"))
    return table.read()


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for writes to ``table`` that have a null key."""
    spec = TableSpec("rejected_writes", table.write_schema, (WRITE_ID_COL,))
    return Table(table.spark, f"{table.path}/{spec.name}", spec)


def apply_pending_writes(table: Table, writes: DataFrame) -> None:
    """Apply sequenced writes to a keyed table with last-write-wins semantics.

    The schema is validated before anything is written. Writes with a null key are quarantined.
    Replaying the same writes leaves both the target and quarantine tables unchanged.
    """
    table.check(writes, table.write_schema)
    quarantine_table = get_quarantine_table(table).create()

    def quarantine_null_keys() -> None:
        null_key_writes = writes.filter(table.lacks_key()).distinct()
        new_rejects = null_key_writes.join(
            quarantine_table.read(), WRITE_ID_COL, "anti"
        )
        if not new_rejects.isEmpty():
            quarantine_table.append(new_rejects)
            log.warning(
                "writes with a null key were set aside in %s", quarantine_table.path
            )

    run_concurrently(
        table.spark,
        quarantine_null_keys,
        lambda: table.apply_writes(writes.filter(~table.lacks_key())),
    )
