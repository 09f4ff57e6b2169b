"""Helpers for running streaming queries that checkpoint to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pedalcast.storage.store import Store
from pedalcast.storage.table import IdempotencyToken


def create_checkpointed_writer(
    stream: DataFrame, store: Store, name: str, every: str | None
) -> DataStreamWriter:
    """Create a writer that resumes from the named stream's checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. Otherwise it
    processes the available data and stops, which suits scheduled jobs.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", store.stream_checkpoint(name)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    every: str | None,
    batch_handler: Callable[[DataFrame, IdempotencyToken], None],
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its idempotency token to ``batch_handler``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, IdempotencyToken(f"stream {name}", batch_id))

    return (
        create_checkpointed_writer(stream, store, name, every)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
