"""Cross-document deduplication of blocks of lines, using pairwise alignment.

Overlapping documents are detected by a shared *run*: either just enough consecutive lines to form
a block, or a single boilerplate line. Each document containing a run is paired with the first one
that contains it, so the number of pairs is linear rather than quadratic in line frequency. Pairs
are aligned by patience diff on their line digests. An alignment preserves order and uses each line
once, so any runs it skips are compared directly. The text is only needed for the final deletion.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    md5,
    min_by,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from pedalcast.llm import corpus, ragged
from pedalcast.llm.patience import find_common_blocks
from pedalcast.llm.tasks import Columns, batch_to_columns, map_partitions
from pedalcast.llm.words import GOLDEN_RATIO_64
from pedalcast.runtime import checkpoint_reliably

_POSTINGS_SCHEMA = "doc_id long, run long, start int, stop int, is_block boolean"
_ALIGNED_SCHEMA = "doc_id long, earlier_id long, positions array<int>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for removing duplicate lines.

    Consecutive lines shared by two documents are removed if they total at least ``min_block_chars``
    characters. Shorter matches may be coincidental, but a line found in ``boilerplate_holders`` or
    more documents is removed regardless of length. Blank lines are only removed as part of a block.
    """

    min_block_chars: int = 50
    boilerplate_holders: int = 10


def remove_repeated_lines(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. All alignments
    use the original input, so the first document containing a line keeps it. Returns one row per
    document: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, the zero-based
    ``removed_lines`` and the ``earlier_ids`` they were found in.

    A null or empty text is returned as an empty string with no lines. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    texts = corpus.select_texts(docs)
    fingerprints = checkpoint_reliably(_fingerprint_lines(texts))
    earlier_digests = fingerprints.selectExpr(
        "doc_id AS earlier_id", "digests AS earlier"
    )
    pairs = (
        _find_candidate_pairs(fingerprints, overlap)
        .join(fingerprints, "doc_id")
        .join(earlier_digests, "earlier_id")
    )
    align = partial(_align_lines, min_block_chars=overlap.min_block_chars)
    deletions = (
        map_partitions(pairs, partial(map, align), _ALIGNED_SCHEMA)
        .select("doc_id", "earlier_id", explode("positions").alias("position"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("position")).alias("removed_lines"),
            sort_array(collect_set("earlier_id")).alias("earlier_ids"),
        )
    )
    return _delete_marked_lines(texts.join(deletions, "doc_id", "left"))


def _split_lines(text_col: str) -> Column:
    return when(col(text_col) == "", array()).otherwise(split(text_col, "\n"))


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Compute the 128-bit ``digests`` and the ``lengths`` of each document's trimmed lines."""
    trimmed = transform(
        _split_lines("text"), lambda line: btrim(line, lit(corpus.WHITE_SPACE))
    )
    return texts.select("doc_id", trimmed.alias("lines")).select(
        "doc_id",
        transform("lines", lambda line: unhex(md5(line))).alias("digests"),
        transform("lines", lambda line: length(line)).alias("lengths"),
    )


def _find_candidate_pairs(outlines: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Pair each ``doc_id`` with every ``earlier_id`` in which some of its ``runs`` first appear."""
    build_postings = partial(_build_postings, min_block_chars=overlap.min_block_chars)
    postings = map_partitions(outlines, partial(map, build_postings), _POSTINGS_SCHEMA)
    run_stats = (
        postings.groupBy("run", "is_block", "doc_id")
        .agg(F.min("start").alias("start"))
        .groupBy("run", "is_block")
        .agg(
            F.min("doc_id").alias("earlier_id"),
            min_by("start", "doc_id").alias("earlier_start"),
            count("*").alias("count"),
        )
    )
    min_doc_count = when(col("is_block"), 2).otherwise(overlap.boilerplate_holders)
    return (
        postings.join(
            checkpoint_reliably(run_stats.filter(col("count") >= min_doc_count)),
            ["run", "is_block"],
        )
        .filter("doc_id > earlier_id")
        .groupBy("doc_id", "earlier_id")
        .agg(collect_list(array("start", "stop", "earlier_start")).alias("runs"))
    )


def _build_postings(outlines: pa.RecordBatch, min_block_chars: int) -> Columns:
    """Return the hash and the start and stop positions of every run in each document."""
    lengths, n_lines = ragged.from_lists(outlines["lengths"])
    char_offsets = ragged.lengths_to_offsets(lengths.to_numpy())
    starts, stops = _runs(char_offsets, min_block_chars)
    doc_indices, doc_offsets = ragged.owners(n_lines)[
        starts
    ], ragged.lengths_to_offsets(n_lines)
    in_one_document = stops <= doc_offsets[doc_indices + 1]
    starts, stops, doc_indices = (
        values[in_one_document] for values in (starts, stops, doc_indices)
    )
    return {
        "doc_id": outlines["doc_id"].take(doc_indices),
        "run": _hash_runs(outlines["digests"].flatten(), starts, stops),
        "start": starts - doc_offsets[doc_indices],
        "stop": stops - doc_offsets[doc_indices],
        "is_block": char_offsets[stops] - char_offsets[starts] >= min_block_chars,
    }


def _runs(
    char_offsets: np.ndarray, min_block_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of short lines and of the minimal blocks starting or ending at each line.

    Every block is covered by the minimal blocks inside it. Using only those that start at each
    line would miss a short tail.
    """
    line_indices = np.arange(len(char_offsets) - 1)
    min_chars = max(min_block_chars, 1)
    stops = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    starts = np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    tail_lines = line_indices[(starts >= 0) & (stops[starts] <= line_indices)]
    short_lines = line_indices[(stops > line_indices + 1) & (np.diff(char_offsets) > 0)]
    return (
        np.r_[line_indices, starts[tail_lines], short_lines],
        np.r_[stops, tail_lines + 1, short_lines + 1],
    )


def _hash_runs(digests: pa.Array, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes from prefix sums, in constant time per run regardless of length."""
    values = ragged.from_binaries(digests)[0].view(np.uint64)[::2]
    powers = np.cumprod(np.full(len(values), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    prefix_sums = np.r_[np.uint64(0), np.cumsum(values * powers)]
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _align_lines(pairs: pa.RecordBatch, min_block_chars: int) -> Columns:
    """Align each pair and return the positions of the lines to remove from the later document."""
    digests, n_lines = ragged.from_lists(
        pa.concat_arrays([pairs["digests"], pairs["earlier"]])
    )
    line_codes = ragged.factorize(digests)
    doc_offsets = ragged.lengths_to_offsets(n_lines)
    lengths = pairs["lengths"].flatten().to_numpy()

    def find_duplicate_lines(pair_index: int) -> list[int]:
        later_slice, earlier_slice = (
            slice(doc_offsets[i], doc_offsets[i + 1])
            for i in (pair_index, pair_index + pairs.num_rows)
        )
        later = line_codes[later_slice].tolist()
        earlier = line_codes[earlier_slice].tolist()
        char_counts = lengths[later_slice].tolist()
        runs = pairs["runs"][pair_index].as_py()
        single_line_runs = {start for start, stop, _ in runs if stop == start + 1}
        is_duplicate = np.zeros(len(later), bool)
        for block in find_common_blocks(earlier, later):
            non_blank = {i for i in block if char_counts[i]}
            if non_blank and (
                non_blank <= single_line_runs
                or sum(char_counts[i] for i in non_blank) >= min_block_chars
            ):
                is_duplicate[block.start : block.stop] = True
        for start, stop, earlier_start in runs:
            if (
                not is_duplicate[start:stop].all()
                and later[start:stop]
                == earlier[earlier_start : earlier_start + stop - start]
            ):
                is_duplicate[start:stop] = True
        return np.flatnonzero(is_duplicate).tolist()

    return batch_to_columns(pairs) | {
        "positions": [find_duplicate_lines(i) for i in range(pairs.num_rows)]
    }


def _delete_marked_lines(marked_texts: DataFrame) -> DataFrame:
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("removed_lines", "earlier_ids")
    }
    remaining_indices = array_except(
        transform("lines", lambda _, i: i), "removed_lines"
    )
    return marked_texts.withColumns(
        {"lines": _split_lines("text"), **non_null_arrays}
    ).select(
        "doc_id",
        array_join(transform(remaining_indices, lambda i: col("lines")[i]), "\n").alias(
            "text"
        ),
        size("lines").cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "earlier_ids",
    )
