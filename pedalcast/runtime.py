"""Spark runtime utilities: shared scratch space, checkpoints, broadcasts and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast.errors import PedalcastError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Lookup tables are narrow, so this many rows take up tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_OUTPUT_BATCH_ROWS = 2_000


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, visible to every executor, that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise PedalcastError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pedalcast-")
    shared_dir = shared_dir.rstrip("/")
    # Spark reports the checkpoint directory as a fully qualified URI with a subdirectory appended.
    if (
        not current_checkpoint_dir
        or f"{urlsplit(shared_dir).path}/" not in f"{current_checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss.

    Spark deletes the files once the DataFrame is garbage collected, if the session was started with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``. Long-running streams require this setting.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it is within ``MAX_BROADCAST_ROWS``.

    ``n_rows`` is an upper bound on its row count. Larger tables are left to a shuffle join.
    """
    return broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` at full parallelism before a step that is expensive or explodes rows.

    Adaptive query execution considers only data size and would coalesce to one or two partitions.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *key)


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer prunes from unions and joins."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def map_batches(
    rows: DataFrame,
    convert: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: StructType,
    batch_rows: int = _OUTPUT_BATCH_ROWS,
) -> DataFrame:
    """Apply ``convert`` to each partition's Arrow batches and return the yielded tuples as rows."""
    arrow_schema = to_arrow_schema(schema)

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(convert(batches), batch_rows):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(convert_partition, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
