"""Read ZIP archives of trip data and unpack them on the executors.

Each archive is a row of ``archive_name`` and ``zip_bytes``; its name is prefixed with its
``yyyyMM`` month. An invalid archive never fails the job: it is reported with one of the problem
codes described in :mod:`pedalcast.sources.zipped_csv`. Members are decompressed and streamed in
chunks, so a task holds an archive's compressed bytes but never an entire decompressed file.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pedalcast.operators.cleaning import first_violated_rule, parse_trips
from pedalcast.runtime import checkpoint_reliably, map_batches
from pedalcast.schemas import (
    HOUR_COL,
    INT,
    LOCATION_COL,
    LONG,
    REQUIRED_TRIP_COLUMNS,
    STRING,
    TRIP_ARCHIVES_SCHEMA,
    TRIP_COLUMNS,
    build_schema,
)
from pedalcast.sources.datasets import MICRO_BATCH_BYTES
from pedalcast.sources.zipped_csv import UNCLOSED_QUOTE, Piece, read_archive

Batches = Iterable[pa.RecordBatch]

PROBLEMS_SCHEMA = build_schema(
    archive_name=STRING, csv_no=INT, member_name=STRING, problem=STRING
)
MANIFEST_SCHEMA = build_schema(
    archive_name=STRING,
    size_bytes=LONG,
    status=STRING,
    csv_members=INT,
    first_csv=STRING,
    first_records=LONG,
    other_records=LONG,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BATCH_ROWS = 5_000


def read_zip_files(spark: SparkSession, input_dir: str, month: str = "") -> DataFrame:
    """Read a directory's ``.zip`` files as archives, optionally filtered by ``month`` prefix."""
    return _as_archives(
        spark.read.load(input_dir, "binaryFile", pathGlobFilter=f"{month}*.zip")
    )


def stream_zip_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.zip`` files arriving in a directory as a stream of archives."""
    options = {"pathGlobFilter": "*.zip", "maxBytesPerTrigger": MICRO_BATCH_BYTES}
    return _as_archives(
        spark.readStream.load(input_dir, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    )


def _as_archives(files_df: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    return files_df.select(
        file_name.alias("archive_name"), col("content").alias("zip_bytes")
    )


def archive_month() -> Column:
    """Extract the ``yyyyMM`` month from the archive name."""
    return substring("archive_name", 1, 6)


def filter_archives_by_month(archives_df: DataFrame, month: str) -> DataFrame:
    """Filter archives by their ``yyyyMM`` name prefix, regardless of the trip dates inside."""
    return archives_df.where(col("archive_name").startswith(month))


def unpack_archives(
    archives_df: DataFrame,
    columns: Sequence[str] = TRIP_COLUMNS,
    first_only: bool = False,
) -> DataFrame:
    """Unpack archives into one row per CSV record, plus one row with ``problem`` set per error.

    ``columns`` are matched by header name and kept as strings. ``record_no`` is the 1-based record
    number within a member. With ``first_only``, only the first CSV member of each archive is read.
    """
    schema = build_schema(
        PROBLEMS_SCHEMA, record_no=LONG, **dict.fromkeys(columns, STRING)
    )
    arrow_schema = to_arrow_schema(schema)
    # Each problem is emitted as a single record with null values.
    null_record = pa.table({name: pa.nulls(1, pa.string()) for name in columns})

    def unpack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Buffer chunks from small members to amortize the fixed overhead of each Arrow batch.
        buffer, n_rows = [], 0
        for archive_name, zip_bytes in _iter_rows(batches):
            for chunk in read_archive(zip_bytes, columns, first_only):
                chunk = chunk._replace(records=null_record) if chunk.problem else chunk
                buffer.append((archive_name, chunk))
                n_rows += chunk.records.num_rows
                if n_rows >= _BATCH_ROWS:
                    yield _build_record_batch(buffer, arrow_schema)
                    buffer, n_rows = [], 0
        if n_rows:
            yield _build_record_batch(buffer, arrow_schema)

    return archives_df.select(*TRIP_ARCHIVES_SCHEMA.names).mapInArrow(
        unpack_batches, schema
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows from Arrow batches, converting one at a time because each holds an entire file."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _build_record_batch(
    chunks: list[tuple[str, Piece]], schema: pa.Schema
) -> pa.RecordBatch:
    """Combine (archive name, chunk) pairs into a batch with the :func:`unpack_archives` schema."""
    metadata_columns = zip(
        *((name, c.csv_no, c.member_name, c.problem) for name, c in chunks)
    )
    record_numbers = [
        chunk.first_no + np.arange(chunk.records.num_rows) for _, chunk in chunks
    ]
    chunk_indices = np.repeat(np.arange(len(chunks)), list(map(len, record_numbers)))
    records = pa.concat_tables(chunk.records for _, chunk in chunks)
    columns = [
        *(pa.array(column).take(chunk_indices) for column in metadata_columns),
        np.concatenate(record_numbers),
        *(column.combine_chunks() for column in records.columns),
    ]
    return pa.record_batch(columns, schema=schema)


def extract_trip_records(
    archives_df: DataFrame, first_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return trip records with their ``archive_month``, and problem rows, unpacking only once."""
    df = checkpoint_reliably(unpack_archives(archives_df, first_only=first_only))
    has_problem = isnotnull("problem")
    lineage_columns = "archive_name", "csv_no", "record_no", "member_name"
    columns = *lineage_columns, archive_month().alias("archive_month"), *TRIP_COLUMNS
    return df.where(~has_problem).select(*columns), df.where(has_problem).select(
        PROBLEMS_SCHEMA.names
    )


def describe_archives(archives_df: DataFrame) -> DataFrame:
    """Summarize each archive: its first CSV's status, and record counts for it and the rest."""

    def describe_batches(batches: Batches) -> Iterator[tuple]:
        for archive_name, zip_bytes in _iter_rows(batches):
            first_chunk, record_counts = None, Counter()
            for chunk in read_archive(
                zip_bytes, REQUIRED_TRIP_COLUMNS[:1], first_only=False
            ):
                first_chunk = first_chunk or chunk
                record_counts[chunk.csv_no] += (
                    0 if chunk.problem else chunk.records.num_rows
                )
            n_first = record_counts[1]
            stats = (
                max(record_counts),
                first_chunk.member_name,
                n_first,
                record_counts.total() - n_first,
            )
            if first_chunk.problem == "unreadable":
                stats = [None] * len(stats)
            status = (
                "ok"
                if first_chunk.problem in (None, UNCLOSED_QUOTE)
                else first_chunk.problem
            )
            yield archive_name, len(zip_bytes), status, *stats

    return map_batches(
        archives_df.select(*TRIP_ARCHIVES_SCHEMA.names),
        describe_batches,
        MANIFEST_SCHEMA,
    )


def count_archived_pickups(
    archives_df: DataFrame, *agg_exprs: Column, first_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return hourly counts of valid trips per location, and problem rows, unpacking only once.

    Problem rows pass through the aggregation as separate groups, so both results can be derived
    from a checkpoint of the aggregates rather than of the individual trips.
    """
    has_problem = col("problem").isNotNull()
    problem_report = when(has_problem, struct(*PROBLEMS_SCHEMA.names)).alias("report")
    aggregated_df = checkpoint_reliably(
        parse_trips(unpack_archives(archives_df, REQUIRED_TRIP_COLUMNS, first_only))
        .where(has_problem | first_violated_rule().isNull())
        .groupBy(LOCATION_COL, HOUR_COL, problem_report)
        .agg(count("*").alias("rides"), *agg_exprs)
    )
    counts_df = aggregated_df.where(col("report").isNull()).drop("report")
    return counts_df, aggregated_df.where(col("report").isNotNull()).select("report.*")
