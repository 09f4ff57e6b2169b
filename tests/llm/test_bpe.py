import sys
from hashlib import sha256
from itertools import batched

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import bpe, queries
from tests.builders import collect_sorted_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    make_documents_table,
    text,
    write_tables,
)

TEXT_FRAGMENTS = [
    *" \n\t'aA0.=é日😀\xa0",
    "'ll",
    "the",
    "ing",
    "aaaaaaa",
    "=" * 9,
    "000",
    "    ",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode_whole(ranks):
    encoding_kwargs = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def tree_of(ranks):
    encoder = bpe._build_piece_encoder(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}

    def encode_piece(piece):
        return encoder.encode_ordinary(piece.decode("latin-1"))

    pretokenize = regex.compile(bpe.SPLIT_PATTERN).findall
    return lambda text, leaf_bytes: bpe.SpanTree(
        pretokenize(text), encode_piece, token_lengths, leaf_bytes
    )


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 20),
)
def test_span_tree_matches_tiktoken_for_any_leaf_size(
    tree_of, encode_whole, text, leaf_bytes
):
    assert tree_of(text, leaf_bytes).encode() == encode_whole(text)


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 60), st.integers(0, 60))
def test_join_is_associative_with_empty_span_as_identity(tree_of, offset_a, offset_b):
    tree, (first, second) = tree_of("a" * 41 + " internationalising", 99), sorted(
        [offset_a, offset_b]
    )
    a = tree.encode(0, first)
    b = tree.encode(first, second)
    c = tree.encode(second)
    left_associated = tree.join(tree.join(a, first, b), second, c)
    assert (
        left_associated == tree.join(a, first, tree.join(b, second, c)) == tree.encode()
    )


def test_token_ids_match_tiktoken_and_round_trip(
    spark, sample_dir, tmp_path, encode_whole
):
    long_texts = [
        text(50_000, 0),
        "a" * 30_001,
        " " * 20_000 + "x",
        text(9_000, 1).replace(" ", ""),
    ]
    texts = [*read_sample_texts(sample_dir), *EDGE_CASE_TEXTS, *long_texts]
    result_df = queries.bpe_round_trip(
        spark, write_tables(tmp_path, documents=make_documents_table(texts))
    )

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    encoded = [(text or "", encode_whole(text or "")) for text in texts]
    assert collect_sorted_tuples(result_df) == [
        (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(text))
        for doc_id, (text, ids) in enumerate(encoded)
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    spark, ranks, encode_whole
):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Cs}\p{Co}]", all_chars)
    # A contraction stays one token after a letter or number, and is split after anything else.
    texts = ["'s".join(chunk) for chunk in batched(assigned_chars, 5_000)]
    rows = collect_sorted_tuples(
        bpe.Codec(spark, ranks).encode(make_documents_df(spark, texts))
    )
    assert [
        doc_id for doc_id, ids in rows if ids == encode_whole(texts[doc_id])
    ] == list(range(len(texts)))


def test_alternate_vocabulary_round_trips_with_small_leaf_size(spark):
    ranks = bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    codec = bpe.Codec(spark, ranks, leaf_size=2)
    decoded = collect_sorted_tuples(
        codec.decode(codec.encode(make_documents_df(spark, EDGE_CASE_TEXTS))),
        "doc_id",
        "decoded",
    )
    assert decoded == [
        (doc_id, (text or "").encode()) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_decode_returns_empty_for_null_ids_and_raises_on_unknown_ids(spark, ranks):
    def decode(ids_sql):
        encoded_df = spark.sql(f"SELECT {ids_sql}::array<int> AS ids")
        return bpe.Codec(spark, ranks).decode(encoded_df).first().decoded

    assert decode("NULL") == b""
    with pytest.raises(Exception, match="-1"):
        decode("array(-1)")
