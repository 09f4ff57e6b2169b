"""Remove passages that appear in an earlier document, using a count-min sketch as a prefilter.

The first pass counts all word windows in a count-min sketch. Each window is keyed by its anchor
(minimizer): the smallest hash among its n-grams of half the window length. Identical windows have
the same anchor, so counts are never underestimated. Adjacent windows usually share an anchor too,
so a run of about a dozen windows needs only one update and one lookup.

The second pass groups only the candidate duplicate windows, by a 128-bit fingerprint of all their
words, and finds the earliest document in each group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, octet_length, struct
from pyspark.sql.types import StructType

from pedalcast.llm import corpus, ragged
from pedalcast.llm.count_min import CountMin
from pedalcast.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_partitions,
    map_texts,
    coalesce_batches,
    text_slices,
)
from pedalcast.llm.words import Words, rolling_hashes
from pedalcast.runtime import get_parallelism

# Average size of a word of prose, including its space. Only used to size the sketch.
_BYTES_PER_WORD = 6
_WINDOWS_PER_BATCH = 500_000
_RUNS_SCHEMA = "doc_id long, start int, n_windows int"
_WINDOWS_SCHEMA = "high long, low long, doc_id long, starts array<int>"
_REPORT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, n_words: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sketch: CountMin | None = None
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a document are ignored. Returns every document with all its
    columns, with the duplicate words and their trailing whitespace removed from ``text``. Adds
    ``n_words``, ``n_removed`` and the ``removed`` word spans, replacing any columns of those names.

    Null texts and texts shorter than a window are returned unchanged. Rows with a null id are
    dropped, and the rest are deduplicated by id. If no ``sketch`` is given, one is sized for the
    corpus; an undersized sketch is slower but does not change the result.
    """
    report_schema = StructType.fromDDL(_REPORT_SCHEMA)
    docs = corpus.deduplicate_by_doc_id(docs.drop(*report_schema.names))
    texts = docs.select("doc_id", "text").sortWithinPartitions("doc_id")

    def find_runs(batches: Batches) -> Batches:
        return (_find_anchored_runs(batch, window) for batch in text_slices(batches))

    candidate_runs = (
        (sketch or _create_sketch(docs, window))
        .estimated_repeats(texts, find_runs, _RUNS_SCHEMA)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_windows")).alias("removed"))
    )
    # Both joins use full rows so they reuse one shuffle of the texts. Sorting by id means a task
    # sees each window's earliest document first, and keeps pre-aggregation deterministic on retry.
    candidates = docs.join(candidate_runs, "doc_id").sortWithinPartitions("doc_id")
    windows = map_partitions(
        candidates, partial(_preaggregate_windows, window=window), _WINDOWS_SCHEMA
    )
    flagged = docs.join(_find_repeated_starts(windows), "doc_id", "left")
    return map_texts(
        flagged,
        partial(_remove_spans, window=window),
        StructType([*docs.schema, *report_schema]),
    )


def _create_sketch(docs: DataFrame, window: int) -> CountMin:
    n_words = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD
    # A sliding minimum over n values changes with probability 2 / (n + 1) at each step.
    return CountMin.sized_for(
        2 * n_words // (window // 2 + 2), get_parallelism(docs.sparkSession)
    )


def _find_anchored_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Group all windows into runs of consecutive windows with the same anchor."""
    words = Words(batch["text"])
    anchors = rolling_hashes(words.hashes(), n_covered := (window + 1) // 2)
    n_ngrams = 1
    while n_covered < window:
        step = min(n_ngrams, window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_ngrams = n_ngrams + step
        n_covered = n_covered + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    doc_indices = ragged.owners(n_windows)
    starts = ragged.concat_ranges(0, n_windows)
    anchors = anchors[words.bounds[doc_indices] + starts]
    run_starts = ragged.find_run_starts(doc_indices, anchors)
    runs = {
        "key": anchors[run_starts].view(np.int64),
        "doc_id": batch["doc_id"].take(doc_indices[run_starts]),
        "start": starts[run_starts],
        "n_windows": np.diff(run_starts, append=len(anchors)),
    }
    return pa.record_batch(runs)


def _fingerprint_candidate_windows(
    batch: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Compute a 128-bit fingerprint (``high``, ``low``) for each window in the candidate runs."""
    words = Words(batch["text"])
    runs, n_runs = ragged.from_lists(batch["removed"])
    lengths = runs.field("n_windows").to_numpy()
    doc_indices = np.repeat(ragged.owners(n_runs), lengths)
    starts = ragged.concat_ranges(runs.field("start").to_numpy(), lengths)
    word_indices = words.bounds[doc_indices] + starts
    hashes = {
        name: rolling_hashes(words.hashes(seed), window)[word_indices].view(np.int64)
        for seed, name in enumerate(("high", "low"), 1)
    }
    return pa.record_batch(
        {**hashes, "doc_id": batch["doc_id"].take(doc_indices), "start": starts}
    )


def _preaggregate_windows(batches: Batches, window: int) -> Iterator[Columns]:
    """Pre-aggregate a task's windows before the shuffle, so frequent windows do not cause skew.

    Only a window's earliest document is emitted under its fingerprint, with all its ``starts``.
    Windows in later documents are known duplicates; each document gets one row for these, with a
    null ``high``.
    """
    fingerprinted = (
        _fingerprint_candidate_windows(batch, window) for batch in text_slices(batches)
    )
    for batch in coalesce_batches(fingerprinted, _WINDOWS_PER_BATCH):
        high, low, doc_ids, starts = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((low, high))
        run_starts = ragged.find_run_starts(high[order], low[order])
        first_ids = np.repeat(
            doc_ids[order[run_starts]], np.diff(run_starts, append=len(order))
        )
        is_duplicate = doc_ids[order] > first_ids
        yield _group_starts_by_key(
            {"high": high, "low": low, "doc_id": doc_ids}, starts, order[~is_duplicate]
        )
        yield _group_starts_by_key(
            {"low": doc_ids, "doc_id": doc_ids}, starts, np.sort(order[is_duplicate])
        )


def _group_starts_by_key(
    key: dict[str, np.ndarray], starts: np.ndarray, indices: np.ndarray
) -> Columns:
    """Collect the ``starts`` at ``indices`` into one row per key. Equal keys must be adjacent."""
    run_starts = ragged.find_run_starts(*(values[indices] for values in key.values()))
    lists = ragged.to_lists(starts[indices], np.diff(run_starts, append=len(indices)))
    return {name: values[indices[run_starts]] for name, values in key.items()} | {
        "starts": lists
    }


def _find_repeated_starts(windows: DataFrame) -> DataFrame:
    first_doc_id = F.min("doc_id").over(Window.partitionBy("low", "high"))
    return (
        windows.withColumn("first", first_doc_id)
        .filter("high IS NULL OR doc_id > first")
        .select("doc_id", explode("starts").alias("start"))
        .groupBy("doc_id")
        .agg(collect_list("start").alias("removed"))
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    """Merge duplicate windows into spans and remove those spans from the texts."""
    words = Words(batch["text"])
    starts, n_starts = ragged.from_lists(batch["removed"])
    doc_indices = ragged.owners(n_starts)
    starts = np.sort(words.bounds[doc_indices] + starts.to_numpy())
    run_starts = ragged.find_run_starts(
        doc_indices, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    first = starts[run_starts]
    end = np.maximum.reduceat(starts, run_starts) + window
    doc_indices = doc_indices[run_starts]

    # Byte ranges alternate between retained text and removed text (spans and the trailing space).
    text_ends = words.text_bounds[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], text_ends[doc_indices]
    )
    offsets = np.sort(
        np.concatenate(
            [words.text_bounds, text_ends, words.starts[first], span_byte_ends]
        )
    )
    retained = ragged.to_binaries(words.data, offsets).take(
        np.arange(0, len(offsets) - 1, 2)
    )
    n_spans = np.bincount(doc_indices, minlength=batch.num_rows)
    texts = pc.binary_join(ragged.to_lists(retained.cast(pa.string()), n_spans + 1), "")

    spans = pa.record_batch(
        {"start": first - words.bounds[doc_indices], "n_words": end - first}
    )
    return batch_to_columns(batch) | {
        "text": pc.if_else(batch["text"].is_null(), None, texts),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_indices, end - first, batch.num_rows).astype(
            np.int64
        ),
        "removed": ragged.to_lists(spans.to_struct_array(), n_spans),
    }
