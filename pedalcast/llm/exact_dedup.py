"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the blocks gives equal ones the same integer
name, and different ones different names. Each two neighbouring names are then named in the same
way, level by level, until one name is left of a document. Only bytes and integers are compared, so
two documents end with the same name at the same level if and only if their texts are equal.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from pedalcast.llm import corpus
from pedalcast.llm.tasks import Batches, Columns, batch_to_columns, map_partitions
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably

# A name is the number of its partition, followed by this many bits for its rank there.
_RANK_BITS = 36
_RANKED_PARTS_SCHEMA = (
    "doc_id long, position long, n_parts long, name long, border_part binary"
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group the documents whose texts are equal once each run of white space is one space.

    Returns every document: ``doc_id``, ``keep_id`` (the smallest id of its group), ``group_size``
    and ``kept``. Null and empty texts form one group. White space at either end is not trimmed.
    Rows without an id are ignored, and a repeated id counts once.
    """
    identified = assign_content_ids(docs, block_bytes)
    groups = identified.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Read from a checkpoint, the groups are an ordinary join side, so a huge one can be split.
    copied = checkpoint_reliably(groups.filter("group_size > 1"))
    keep_id = coalesce("keep_id", "doc_id")
    return identified.join(copied, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id`` with the ``level`` and ``name`` that stand for its single-spaced text."""
    parts = _split_into_blocks(corpus.select_texts(docs), block_bytes)
    finished = []
    for level in count():
        named, unfinished = _assign_part_ids(parts)
        whole = named.filter("n_parts = 1")
        finished.append(whole.select("doc_id", lit(level).alias("level"), "name"))
        if not unfinished:
            return reduce(DataFrame.unionByName, finished)
        parts = _pair_adjacent_parts(named.filter("n_parts > 1"))


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    n_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1))
    start = col("position") * block_bytes + 1
    return (
        texts.select(
            "doc_id", corpus.normalize_whitespace("text").cast("binary").alias("bytes")
        )
        .withColumn("n_parts", n_blocks)
        .withColumn("position", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumn("part", substring("bytes", start, block_bytes))
        .drop("bytes")
    )


def _pair_adjacent_parts(named: DataFrame) -> DataFrame:
    """The next level's parts: names 0 and 1, 2 and 3 and so on, with a last odd one alone."""
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    return named.groupBy(
        "doc_id",
        expr("position div 2").alias("position"),
        expr("(n_parts + 1) div 2").alias("n_parts"),
    ).agg(concat_ws(" ", left, right).cast("binary").alias("part"))


def _range_partition_key(part: str) -> Column:
    """Where a part is sorted to. Parts that share a route still get different names."""
    return xxhash64(part)


def _assign_part_ids(parts: DataFrame) -> tuple[DataFrame, bool]:
    """Replace each ``part`` by its ``name``, and tell whether any document has several.

    The sort ranges include the document, so a very common part is spread over many tasks. Each
    names it on its own, and the few names that meet at the borders of tasks are then made one.
    """
    in_order = (
        parts.withColumn("route", _range_partition_key("part"))
        .repartitionByRange("route", "doc_id", "position")
        .sortWithinPartitions("route", "part")
    )
    ranked = checkpoint_reliably(
        map_partitions(in_order, _rank_sorted_parts, _RANKED_PARTS_SCHEMA)
    )
    n_borders, most_parts = ranked.agg(F.count("border_part"), F.max("n_parts")).first()
    agreed = ranked.filter("border_part IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("border_part")).alias("agreed")
    )
    named = (
        ranked.filter("border_part IS NULL")
        .join(broadcast_if_small(agreed, n_borders), "name", "left")
        .select(
            "doc_id", "position", "n_parts", coalesce("agreed", "name").alias("name")
        )
    )
    return named, (most_parts or 0) > 1


def _rank_sorted_parts(batches: Batches) -> Iterator[Columns]:
    """Name the sorted parts of a task, then list the distinct parts of its first and last route."""
    name = TaskContext.get().partitionId() << _RANK_BITS
    previous = borders = None
    for batch in batches:
        parts = batch["part"]
        before = pa.concat_arrays([pa.array([previous], parts.type), parts[:-1]])
        is_new = (
            pc.not_equal(parts, before).fill_null(True).to_numpy(zero_copy_only=False)
        )
        names = name + np.cumsum(is_new)
        yield batch_to_columns(batch) | {"name": names}

        previous, name = parts[-1].as_py(), names[-1]
        distinct = pa.table(
            {"route": batch["route"], "part": parts, "name": names}
        ).filter(is_new)
        borders = distinct if borders is None else pa.concat_tables([borders, distinct])
        routes = borders["route"].to_numpy()
        borders = borders.filter((routes == routes[0]) | (routes == routes[-1]))
    if borders is not None:
        yield {
            "name": borders["name"].to_numpy(),
            "border_part": borders["part"].combine_chunks(),
        }
