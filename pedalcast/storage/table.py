"""Atomic, crash-safe upserts on plain Parquet.

Overwriting partitions in place loses rows if a job fails midway. Instead, each write adds one
folder of Parquet files and then commits a small numbered JSON manifest listing the folders to read.
The write is invisible until that manifest exists. Nothing is deleted, so previously read DataFrames
remain valid. A table supports one writer at a time.

Rows are grouped into logical partitions called *slices*, usually by event date, and a key always
maps to the same slice. A write stores only its own rows, so its cost is proportional to its size
even for late data. Overlapping writes are merged by key on read (merge-on-read) until the slice is
next compacted into one folder.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from pedalcast.errors import InvalidRowsError, MissingInputError
from pedalcast.functions.clock import in_date_range
from pedalcast.operators.ranking import top_n_per_group
from pedalcast.runtime import create_empty_df, spread
from pedalcast.schemas import DATE, LONG, STRING, WRITE_ID_COL, build_schema
from pedalcast.storage.files import HadoopPath
from pedalcast.storage.listing import Listing

# Compact a slice once it spans more than this many folders.
FOLD_AFTER = 32

_DATA_DIR = "data"
_MANIFEST_DIR = "_listings"
_SLICE_COL = "_slice"
_DEFAULT_SLICE = "all"
_INITIAL = "initial"
# Folders are named ``write=<value>``. Values sort in commit order, and the ``_NEW`` marker for
# incoming rows sorts after all of them.
_WRITE = "write"
_NEW = "~"


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and partitioning of a table.

    A row's slice is the date of its ``event_time`` column, or else the string value of the SQL
    expression ``slice_by``; either must be determined by the key. If neither is set, the table has
    a single slice. ``partition_by`` lists the directory partition columns. If ``totals`` maps each
    non-key column to a SQL aggregate, rows with the same key are aggregated instead of replaced.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    event_time: str | None = None
    slice_by: str | None = None
    partition_by: tuple[str, ...] = ()
    totals: Mapping[str, str] = field(default_factory=dict)


class IdempotencyToken(NamedTuple):
    """Marker committed atomically with the rows, recording the last ``number`` from ``source``.

    A write whose token is already committed is skipped, which makes replays idempotent.
    """

    source: str
    number: int = 0


def unused_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List a table's data folders that the latest manifest does not reference."""
    manifest = Listing.latest(HadoopPath(spark, f"{table_path}/{_MANIFEST_DIR}"))
    folders = HadoopPath(spark, f"{table_path}/{_DATA_DIR}").names() if manifest else []
    return [
        f"{table_path}/{_DATA_DIR}/{folder}"
        for folder in folders
        if folder not in manifest.folders
    ]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Table:
    """A single version of a named table, created on first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._listings = HadoopPath(spark, f"{path}/{_MANIFEST_DIR}")
        self._pinned_at: int | None = None
        # Track the highest write ID per key so that a stale write can never replace a newer row.
        has_write_id = WRITE_ID_COL in spec.schema.names
        self.write_schema = (
            spec.schema if has_write_id else build_schema(spec.schema, write_id=LONG)
        )
        self._file_schema = build_schema(
            self.write_schema, **{_SLICE_COL: DATE if spec.event_time else STRING}
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._listings.exists("1.json")

    def create(self, initial: str | None = None) -> "Table":
        """Create the table if it does not exist.

        If ``initial`` is given, seed the table from that Parquet dataset. Rows are copied lazily as
        slices are compacted, so the dataset must remain in place. It is never modified.
        """
        if self.exists():
            return self
        manifest = self._next_listing()
        if initial:
            initial_path = HadoopPath(self.spark, initial)
            if not initial_path.exists():
                raise MissingInputError(f"there is no dataset at {initial}")
            manifest.initial = initial_path.absolute()
        self._publish(manifest)
        return self

    def pinned(self) -> "Table":
        """Return a table handle whose writes fail if another writer commits after this call."""
        table = Table(self.spark, self.path, self.spec)
        table._pinned_at = self._current().number
        return table

    def claim(self) -> None:
        """Make an empty commit to fence off other writers that have pinned the table."""
        self._publish(self._next_listing())

    def read(
        self, slices: Collection[str] | None = None, write_ids: bool = False
    ) -> DataFrame:
        """Read the current rows of ``slices`` (all by default), optionally with ``write_id``."""
        manifest = self._current()
        if not manifest.number:
            raise MissingInputError(f"there is no table at {self.path}")
        if manifest.is_fresh_copy:
            dfs = [self._scan_initial(manifest, slices)]
        else:
            requested_slices = set(
                manifest.folders_per_slice() if slices is None else slices
            )
            dfs = [
                self._stored(manifest, requested_slices.difference(manifest.unfolded))
            ]
            if unmerged_slices := requested_slices.intersection(manifest.unfolded):
                dfs.append(
                    self._resolve(
                        self._in_daily_runs(self._stored(manifest, unmerged_slices))
                    )
                )
        schema = self.write_schema if write_ids else self.spec.schema
        return reduce(DataFrame.union, (df.select(*schema.names) for df in dfs))

    def slices_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct slices that ``rows`` belong to."""
        if not (self.spec.event_time or self.spec.slice_by):
            return [_DEFAULT_SLICE]
        return sorted(
            str(name) for (name,) in rows.select(self._slice()).distinct().collect()
        )

    def progress(self, source: str) -> int | None:
        """Return the sequence number of the last token committed by ``source``, if any."""
        return self._current().receipts.get(source)

    def holds(self, receipt: IdempotencyToken | None) -> bool:
        """Return whether the write with this idempotency token is already committed."""
        last_committed = self.progress(receipt.source) if receipt else None
        return last_committed is not None and last_committed >= receipt.number

    def lacks_key(self) -> Column:
        """Return a predicate matching rows with a null key column, which cannot be stored."""
        return F.expr(
            " OR ".join(["false", *(f"{name} IS NULL" for name in self.spec.key)])
        )

    def check(self, rows: DataFrame, schema: StructType | None = None) -> None:
        """Validate column names and types against the table schema, ignoring column order."""
        expected = _column_types(schema or self.spec.schema)
        actual = _column_types(rows.schema)
        if actual != expected or len(rows.columns) != len(expected):
            raise InvalidRowsError(
                f"rows do not fit {self.path}: missing {sorted(expected.items() - actual.items())}, "
                f"unexpected {sorted(actual.items() - expected.items())}"
            )

    def upsert(
        self,
        rows: DataFrame,
        receipt: IdempotencyToken | None = None,
        fold: Collection[str] = (),
    ) -> None:
        """Upsert rows by key, or add to each key's totals. Fails if ``rows`` has duplicate keys.

        A job that writes about as much data as is already stored should pass its slices in
        ``fold``. They are then compacted in the same pass, so later reads have nothing to merge.
        """
        self.check(rows)
        if not self.holds(receipt):
            self._merge(rows, fold, receipt)
            self.compact(FOLD_AFTER)

    def apply_writes(self, writes_df: DataFrame) -> None:
        """Upsert rows, ignoring those whose key already has an equal or higher ``write_id``."""
        self.check(writes_df, self.write_schema)
        # The deduplicated rows are unique by key and sorted by slice, so skip the second shuffle.
        sliced_df = writes_df.withColumn(_SLICE_COL, self._slice())
        latest_df = top_n_per_group(
            sliced_df, [_SLICE_COL, *self.spec.key], [desc(WRITE_ID_COL)]
        )
        self._merge(latest_df, is_resolved=True)
        self.compact(FOLD_AFTER)

    def append(self, rows: DataFrame, receipt: IdempotencyToken | None = None) -> None:
        """Append rows that are known to be new and therefore need no deduplication."""
        self.replace(rows, slices=(), receipt=receipt)

    def replace(
        self,
        rows: DataFrame,
        slices: Collection[str] | None = None,
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Overwrite the given slices, or the whole table by default, with ``rows``."""
        self.check(rows)
        if self.holds(receipt):
            return
        manifest = self._next_listing()
        manifest.retire(slices)
        self._write(manifest, rows.withColumn(_SLICE_COL, self._slice()))
        self._publish(manifest, receipt)

    def compact(self, max_folders: int = 1) -> None:
        """Compact the slices that span more than ``max_folders`` folders."""
        folder_counts = self._current().folders_per_slice()
        if fragmented_slices := [
            name for name, count in folder_counts.items() if count > max_folders
        ]:
            self._merge(
                create_empty_df(self.spark, self.spec.schema), fragmented_slices
            )

    def _merge(
        self,
        rows: DataFrame,
        fold: Collection[str] = (),
        receipt: IdempotencyToken | None = None,
        is_resolved: bool = False,
    ) -> None:
        """Commit new rows. If ``is_resolved``, they have the slice column and are written as is."""
        manifest = self._next_listing()
        if not is_resolved:
            new_df = rows.withColumns({_SLICE_COL: self._slice(), _WRITE: lit(_NEW)})
            combined_df = self._stored(manifest, set(fold)).unionByName(
                new_df, allowMissingColumns=True
            )
            # A single range shuffle co-locates equal keys, splits skewed days across tasks, and
            # gives each file a narrow date range, which enables data skipping on later reads.
            repartitioned_df = combined_df.repartitionByRange(
                _SLICE_COL, *(self.spec.key or self.spec.schema.names)
            )
            rows = (
                self._resolve(repartitioned_df) if self.spec.key else repartitioned_df
            )
        manifest.retire(fold)
        existing_slices = manifest.folders_per_slice().keys()
        written_slices = self._write(manifest, rows)
        manifest.unfolded = sorted(
            {*manifest.unfolded, *(existing_slices & written_slices)}
        )
        self._publish(manifest, receipt)

    def _in_daily_runs(self, rows: DataFrame) -> DataFrame:
        """Repartition by day and time series, which also co-locates equal keys.

        Consecutive windows share most of their values, so keeping them adjacent greatly improves
        shuffle compression. Including the day limits skew from high-volume series. Tables with
        ``totals`` are not repartitioned, because they use map-side aggregation.
        """
        series_columns = [
            name for name in self.spec.key if name != self.spec.event_time
        ]
        if self.spec.totals or not (self.spec.event_time and series_columns):
            return rows
        return spread(rows, _SLICE_COL, *series_columns)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        """Deduplicate or aggregate rows from multiple writes into one row per key."""
        key_columns = [_SLICE_COL, *self.spec.key]
        is_new = col(_WRITE) == _NEW
        duplicate_key_error = raise_error(lit(f"rows for {self.path} repeat a key"))
        if self.spec.totals:
            agg_exprs = [
                F.expr(expr).alias(name) for name, expr in self.spec.totals.items()
            ]
            is_valid = (
                when(count_if(is_new) > 1, duplicate_key_error)
                .otherwise(True)
                .alias("_is_sound")
            )
            return (
                rows.groupBy(key_columns).agg(*agg_exprs, is_valid).filter("_is_sound")
            )
        key_window = Window.partitionBy(key_columns).orderBy(_WRITE)
        max_prior_write_id = F.max(WRITE_ID_COL).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_last = lead(_WRITE).over(key_window).isNull()
        return (
            rows.withColumn("_highest", max_prior_write_id)
            .filter(coalesce(col(WRITE_ID_COL) > col("_highest"), lit(True)))
            .withColumn(
                "_wins", when(is_new & ~is_last, duplicate_key_error).otherwise(is_last)
            )
            .filter("_wins")
            .withColumn(WRITE_ID_COL, coalesce(WRITE_ID_COL, "_highest"))
        )

    def _write(self, manifest: Listing, rows: DataFrame) -> set[str]:
        """Write rows to a new folder, add it to the manifest and return the slices written."""
        folder = f"{_WRITE}=n{manifest.number:010d}-{uuid.uuid4().hex}"
        columns = [
            column for column in self._file_schema.names if column in rows.columns
        ]
        sorted_df = rows.select(*columns).sortWithinPartitions(
            *self.spec.partition_by, _SLICE_COL
        )
        sorted_df.write.partitionBy(*self.spec.partition_by).parquet(
            self._folder(folder)
        )
        null_key_counts = dict(
            self._scan(folder)
            .groupBy(_SLICE_COL)
            .agg(count_if(self.lacks_key()))
            .collect()
        )
        if any(null_key_counts.values()):
            raise InvalidRowsError(
                f"{sum(null_key_counts.values())} rows for {self.path} have a null key"
            )
        manifest.add(folder, slices := set(map(str, null_key_counts)))
        return slices

    def _stored(self, manifest: Listing, slices: set[str]) -> DataFrame:
        """Read the unmerged rows of ``slices``, using a single scan for all their data folders."""
        dfs = []
        folders = [
            folder for folder in manifest.folders if manifest.live(folder) & slices
        ]
        if _INITIAL in folders:
            folders.remove(_INITIAL)
            dfs.append(self._scan_initial(manifest, manifest.live(_INITIAL) & slices))
        if folders:
            exclusions = [
                f"NOT ({_WRITE} = '{folder.partition('=')[2]}' AND {self._in_slices(replaced_slices)})"
                for folder in folders
                if (
                    replaced_slices := (
                        manifest.written(folder) - manifest.live(folder)
                    )
                    & slices
                )
            ]
            predicate = " AND ".join([self._in_slices(slices), *exclusions])
            dfs.append(self._scan(*folders).filter(predicate))
        if not dfs:
            return create_empty_df(
                self.spark, build_schema(self._file_schema, **{_WRITE: STRING})
            )
        return reduce(DataFrame.unionByName, dfs)

    def _scan_initial(
        self, manifest: Listing, slices: Collection[str] | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self.write_schema).parquet(manifest.initial)
        df = df.withColumns({_SLICE_COL: self._slice(), _WRITE: lit("")})
        if slices and self.spec.event_time:
            # Parquet predicate pushdown works on the timestamp, but not on a date derived from it.
            df = df.filter(
                in_date_range(self.spec.event_time, min(slices), max(slices))
            )
        return df if slices is None else df.filter(self._in_slices(slices))

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(
            build_schema(self._file_schema, **{_WRITE: STRING})
        )
        return reader.option("basePath", self._folder("")).parquet(
            *map(self._folder, folders)
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/{_DATA_DIR}/{name}"

    def _slice(self) -> Column:
        if self.spec.event_time:
            return col(self.spec.event_time).cast("date")
        return F.expr(self.spec.slice_by) if self.spec.slice_by else lit(_DEFAULT_SLICE)

    def _in_slices(self, slices: Collection[str]) -> str:
        type_prefix = "DATE" if self.spec.event_time else ""
        escaped_names = (
            name.replace("\\", r"\\").replace("'", r"\'") for name in sorted(slices)
        )
        literals = ", ".join(f"{type_prefix} '{name}'" for name in escaped_names)
        return f"{_SLICE_COL} IN ({literals or 'NULL'})"

    def _current(self) -> Listing:
        column_types = _column_types(self.spec.schema)
        manifest = Listing.latest(self._listings) or Listing(column_types)
        if manifest.columns != column_types:
            raise InvalidRowsError(
                f"{self.path} was created with other columns; use a new version"
            )
        return manifest

    def _next_listing(self) -> Listing:
        manifest = self._current()
        if manifest.is_fresh_copy:
            manifest.add(_INITIAL, self.slices_of(self._scan_initial(manifest)))
        # Optimistic concurrency: if another writer has committed since the table was pinned, this
        # manifest number already exists and the commit fails.
        manifest.number = 1 + (
            manifest.number if self._pinned_at is None else self._pinned_at
        )
        return manifest

    def _publish(
        self, manifest: Listing, receipt: IdempotencyToken | None = None
    ) -> None:
        if receipt:
            manifest.receipts[receipt.source] = receipt.number
        manifest.save(self._listings)
        if self._pinned_at is not None:
            self._pinned_at = manifest.number
