"""A sharded count-min sketch that scales with the data.

Each key hashes to a shard and to one counter per row of that shard. Tasks build local sketches and
shuffle the nonzero counters by shard, where they are merged and then queried. Nothing is collected
to the driver, and no task holds more than one shard at a time. Counters saturate at two.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from pedalcast.llm import ragged
from pedalcast.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_partitions,
    coalesce_batches,
)
from pedalcast.llm.words import mix64

_KEYS_PER_SHARD = 1_000_000
_ITEMS_PER_SKETCH = 250_000
_SKETCH_SCHEMA = "key long, shard int, cells array<int>, counts array<byte>"


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``n_shards`` shards, each with ``depth`` rows of ``width`` counters."""

    n_shards: int
    width: int
    depth: int = 2

    @classmethod
    def sized_for(
        cls, n_keys: int, min_shards: int, counters_per_key: int = 24
    ) -> "CountMin":
        """Size a sketch for ``n_keys`` keys, with a default false positive rate of about 1 in 600."""
        n_shards = max(math.ceil(n_keys / _KEYS_PER_SHARD), min_shards)
        return cls(n_shards, counters_per_key * (n_keys // n_shards + 1))

    def estimated_repeats(
        self,
        source: DataFrame,
        extract_items: Callable[[Batches], Batches],
        output_schema: str,
    ) -> DataFrame:
        """Return items whose 64-bit ``key`` is estimated to repeat, projected to ``output_schema``.

        ``extract_items`` generates the items for a partition of ``source``. Both must have a
        deterministic order, so that a retried task routes every item to the same shard. The sketch
        never underestimates, so every item with a duplicate key is returned.
        """
        shuffle_schema = f"{output_schema}, {_SKETCH_SCHEMA}"
        sketches_first = (
            map_partitions(
                source,
                lambda batches: self._sketch_partition(extract_items(batches)),
                shuffle_schema,
            )
            .repartition("shard")
            .sortWithinPartitions("shard", col("cells").isNull())
            # Arrow's Java writer takes quadratic time on consecutive null lists.
            .withColumns(
                {name: coalesce(name, array()) for name in ("cells", "counts")}
            )
        )
        return map_partitions(sketches_first, self._merge_and_estimate, output_schema)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's counter index for every sketch row, relative to its shard."""
        indices = [
            mix64(keys, row + 1) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.array(indices).view(np.int64)

    def _sketch_partition(self, batches: Batches) -> Iterator[Columns]:
        """Yield the partition's local sketches and its items, each tagged with a target shard.

        Items that the local sketch already flags as duplicates get a null key and are spread
        evenly across shards, so that hot keys do not cause skew.
        """
        shard_size = self.depth * self.width
        for batch in coalesce_batches(batches, _ITEMS_PER_SKETCH):
            keys = batch["key"].to_numpy()
            shards = (mix64(keys) % self.n_shards).view(np.int64)
            cells = (shards * shard_size + self._cells(keys)).ravel()
            unique_cells, inverse, counts = np.unique(
                cells, return_inverse=True, return_counts=True
            )
            unique_shards, lengths = np.unique(
                unique_cells // shard_size, return_counts=True
            )
            yield {
                "shard": unique_shards,
                "cells": ragged.to_lists(unique_cells % shard_size, lengths),
                "counts": ragged.to_lists(np.minimum(counts, 2), lengths),
            }
            is_local_duplicate = counts[inverse].reshape(self.depth, -1).min(axis=0) > 1
            yield batch_to_columns(batch) | {
                "key": pa.array(keys, mask=is_local_duplicate),
                "shard": (shards + is_local_duplicate * np.arange(len(keys)))
                % self.n_shards,
            }

    def _merge_and_estimate(self, batches: Batches) -> Iterator[Columns]:
        current_shard = counters = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, stop in pairwise([*ragged.find_run_starts(shards), len(shards)]):
                if shards[start] != current_shard:
                    current_shard = shards[start]
                    counters = np.zeros(self.depth * self.width, np.int8)
                shard_batch = batch[start:stop]
                n_sketches = np.count_nonzero(shard_batch["cells"].value_lengths())
                for cells, counts in zip(
                    shard_batch["cells"][:n_sketches], shard_batch["counts"]
                ):
                    cells = cells.values.to_numpy()
                    counters[cells] = np.minimum(
                        counters[cells] + counts.values.to_numpy(), 2
                    )
                items = shard_batch[n_sketches:]
                estimates = counters[
                    self._cells(items["key"].fill_null(0).to_numpy())
                ].min(axis=0)
                is_local_duplicate = (
                    items["key"].is_null().to_numpy(zero_copy_only=False)
                )
                yield batch_to_columns(
                    items.filter(is_local_duplicate | (estimates > 1))
                )
