import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pedalcast.errors import InvalidRowsError
from pedalcast.llm import pieces, queries
from pedalcast.llm.bin_packing import best_fit_decreasing, lower_bound
from pedalcast.llm.packing import pack_pieces, build_sequences
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    make_documents_table,
    text,
    write_tables,
)
from tests.llm.test_bpe import TEXT_FRAGMENTS


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pieces, "_CACHED_WORDS", 50)
        yield pieces._WordEncoder(
            *pieces._load_tokenizer(queries.tokenizer_file("byte_bpe_50k.json"))
        )


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [idx for idx, load in enumerate(loads) if load + first <= capacity]
    candidates = [
        (*loads[:idx], loads[idx] + first, *loads[idx + 1 :]) for idx in feasible_bins
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in [*candidates, (*loads, first)]
    )


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    spans_by_sequence = defaultdict(list)
    for row in rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(spans_by_sequence)


def make_chunks_df(spark, lengths):
    columns = {
        "doc_id": range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
    }
    return spark.createDataFrame(pa.table(columns))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    bins, _ = best_fit_decreasing(np.array(lengths), 20)
    assert np.bincount(bins, lengths).max() <= 20
    assert (
        lower_bound(np.array(lengths), 20)
        <= optimal_bin_count(lengths, 20)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
@example(["one\n\n", "two\n\nthree's."])
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, ids_of, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_packing_covers_each_token_once_with_little_padding(
    spark, sample_dir, tmp_path, ids_of
):
    boundary_texts = [" a" * n for n in (1022, 1023, 1024, 2047)]
    texts = [
        *read_sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        text(40_000, 0),
    ]
    expected = []
    for doc_id, ids in enumerate(np.array([*ids_of(text), 2], "<u4") for text in texts):
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for chunk_idx, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append((doc_id, chunk_idx, start, len(chunk), zlib.crc32(chunk)))

    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))
    rows = queries.best_fit_packing(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert count_sequences(rows, 1024) <= 1.02 * sum(row.length for row in rows) / 1024


def test_sequences_concatenate_chunk_token_ids_in_order(spark):
    docs_df = make_documents_df(spark, [" a" * 5, None])
    tokenizer_path = queries.tokenizer_file("byte_bpe_50k.json")
    sequences = build_sequences(
        pack_pieces(pieces.tokenize_into_pieces(docs_df, tokenizer_path, 4, 50256), 4)
    ).collect()
    assert sorted(
        (np.frombuffer(row.ids, "<u4").tolist(), row.pieces) for row in sequences
    ) == [
        ([257, 257, 257, 50256], [(0, 0, 1)]),
        ([257, 257, 50256], [(0, 0, 0), (2, 1, 0)]),
    ]


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 45, 1200)
    without_exchanges, with_exchanges = (
        pack_pieces(
            make_chunks_df(spark, lengths), 100, partition_pieces=40, n_exchanges=n
        ).collect()
        for n in (0, 2)
    )
    assert sorted(row.doc_id for row in with_exchanges) == list(range(1200))
    n_sequences = count_sequences(with_exchanges, 100)
    assert (
        lower_bound(lengths, 100)
        <= n_sequences
        < count_sequences(without_exchanges, 100)
    )


def test_packing_is_certified_only_when_it_meets_lower_bound(spark):
    optimal, suboptimal = (
        pack_pieces(make_chunks_df(spark, lengths), 10).collect()
        for lengths in ([6] * 3, [4, 3, 3] * 2)
    )
    assert {row.certified for row in optimal} == {True}
    assert {row.certified for row in suboptimal} == {False}
    with pytest.raises(InvalidRowsError):
        pack_pieces(make_chunks_df(spark, [11]), 10)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        pieces._load_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))
