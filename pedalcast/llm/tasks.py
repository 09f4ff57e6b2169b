"""Helpers for running NumPy functions on bounded-size Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast.llm.ragged import slice_by_weight
from pedalcast.runtime import spread

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Word-level operations allocate about 30x the text size in temporary arrays, and run fastest when
# those fit in CPU cache. Operations that benefit from duplicates within a slice use wider slices.
SLICE_BYTES = 2**19
WIDE_SLICE_BYTES = 2**21


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. Schema columns missing from its output are set to null."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (_to_batch(columns, arrow_schema) for columns in func(batches))
        # Python workers are reused across tasks and would otherwise retain peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``max_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, text_slices(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key_cols: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply an expensive ``func`` to each group of rows. The caller must bound the group size."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_batch(columns, arrow_schema)])

    return (
        spread(df, *key_cols)
        .groupBy(*key_cols)
        .applyInArrow(process_group, spark_schema)
    )


def text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``text``; an oversized text gets its own slice."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``min_rows`` rows. The last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns, keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def _parse_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark_schema, to_arrow_schema(spark_schema)


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        pa.array(columns.get(field.name, pa.nulls(n_rows)), field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
