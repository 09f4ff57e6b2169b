"""Bin packing of document pieces into training sequences, with an optimality certificate.

Pieces are hashed into bounded-size partitions, each packed by best-fit decreasing. A partition
whose sequence count meets its lower bound is optimal and final. The others keep their full
sequences and reshuffle the rest into new partitions, which are packed and checked the same way.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pedalcast.errors import InvalidRowsError
from pedalcast.llm.bin_packing import best_fit_decreasing, lower_bound
from pedalcast.llm.tasks import Columns, batch_to_columns, map_groups
from pedalcast.runtime import checkpoint_reliably

_PIECE_KEY = ["doc_id", "piece"]
_RESULT_COLUMNS = ["sequence_id", "offset", "certified"]
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, partition long, "
    "sequence_id long, offset long, certified boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    n_exchanges: int = 3,
) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` into sequences of at most ``capacity`` tokens.

    Returns all input columns plus ``sequence_id``, the piece's contiguous ``offset`` within it, and
    ``certified`` (the sequence is full, or its partition meets its lower bound). These overwrite
    any columns with the same names. Pieces of equal length are placed in id order. ``doc_id`` and
    ``piece`` must form a unique key. Raises ``InvalidRowsError`` on a null key or invalid length.
    """
    pieces = checkpoint_reliably(pieces.drop(*_RESULT_COLUMNS))
    is_valid = col("length").between(1, capacity) & expr(
        "doc_id IS NOT NULL AND piece IS NOT NULL"
    )
    n_pending, n_valid = pieces.agg(count("*"), count_if(is_valid)).first()
    if n_valid < n_pending:
        raise InvalidRowsError(
            f"every piece needs a key and a length from 1 to {capacity}"
        )

    pending = pieces.select(*_PIECE_KEY, "length")
    partition_cols = _PIECE_KEY
    finalized, partition_offset = [], 0
    for exchange in range(n_exchanges + 1):
        n_partitions = max(math.ceil(n_pending / partition_pieces), 1)
        partition = partition_offset + pmod(
            xxhash64(*partition_cols, lit(exchange)), n_partitions
        )
        partitioned = pending.withColumn("partition", partition)
        placements = checkpoint_reliably(
            map_groups(
                partitioned,
                ["partition"],
                partial(_pack_partition, capacity),
                _PLACEMENT_SCHEMA,
            )
        )

        pending = placements.filter("NOT certified")
        partition_cols = ["sequence_id"]
        pending_counts = pending.groupBy("partition").count()
        n_pending_partitions, n_pending = pending_counts.agg(
            count("*"), F.sum("count")
        ).first()
        if n_pending_partitions < 2 or exchange == n_exchanges:
            break
        finalized.append(placements.filter("certified"))
        partition_offset += n_partitions
    return pieces.join(
        reduce(DataFrame.union, finalized, placements).select(
            *_PIECE_KEY, *_RESULT_COLUMNS
        ),
        _PIECE_KEY,
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble training sequences from packed pieces, which must include the ``ids`` column.

    Returns one row per ``sequence_id`` with its unpadded ``ids``, in the pieces' binary format, and
    its ``pieces`` (``offset``, ``doc_id`` and ``piece``) for building attention masks.
    """
    # The collected list is bounded: a sequence has at most as many pieces as tokens.
    sorted_pieces = sort_array(
        collect_list(struct("offset", *_PIECE_KEY, "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _pack_partition(capacity: int, partition: pa.RecordBatch) -> Columns:
    """Pack one partition, keeping existing placements unless repacking uses fewer sequences."""
    partition = partition.sort_by([(name, "ascending") for name in _PIECE_KEY])
    columns = batch_to_columns(partition)
    lengths = partition["length"].to_numpy().astype(np.int64)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if "sequence_id" not in columns or bins.max() + 1 < len(
        partition["sequence_id"].unique()
    ):
        partition_id = partition["partition"][0].as_py()
        columns |= {"sequence_id": partition_id << 32 | bins, "offset": offsets}

    sequence_ids, bins = np.unique(columns["sequence_id"], return_inverse=True)
    is_full = np.bincount(bins, lengths) == capacity
    return columns | {
        "certified": is_full[bins]
        | (len(sequence_ids) == lower_bound(lengths, capacity))
    }
