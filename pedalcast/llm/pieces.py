"""Tokenization of documents into pieces that fit in a training sequence."""

from collections.abc import Iterator
from itertools import batched, chain
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from pedalcast.llm import corpus, ragged
from pedalcast.llm.tasks import (
    WIDE_SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    text_slices,
)

_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 256
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_OTHER, _SPACE, _BREAK, _MARK, _ALPHANUMERIC = range(5)
_CHAR_CLASS_MEMBERS = ("", " ", "\t\n\v\f\r", punctuation, ascii_letters + digits)
_CHAR_CLASS_BY_BYTE = {
    ord(char): char_class
    for char_class, members in enumerate(_CHAR_CLASS_MEMBERS)
    for char in members
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASS_BY_BYTE.get(byte, _OTHER) for byte in range(256))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each document with a byte-level BPE, append ``end_id``, and split it into pieces.

    Only documents over ``capacity`` tokens are split; every piece after the first is full length.
    Returns ``doc_id``, the zero-based ``piece``, its ``start`` in the document, its ``length``, and
    its ``ids`` as little-endian unsigned 32-bit integers. Special tokens that appear in the text
    are encoded as ordinary text. A null or empty text yields only ``end_id``. Rows with a null id
    are dropped, and the rest are deduplicated by id.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_path)
    )

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encoder = _WordEncoder(*tokenizer_broadcast.value)
        for batch in text_slices(batches, WIDE_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_indices = ragged.owners(n_pieces)
            piece_indices = ragged.concat_ranges(0, n_pieces)
            ends = (
                n_tokens[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": ends - lengths,
                "length": lengths,
                "ids": ragged.to_binaries(
                    ids, ids.itemsize * ragged.lengths_to_offsets(lengths)
                ),
            }

    return map_partitions(corpus.select_texts(docs), tokenize_partition, _PIECES_SCHEMA)


def _load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """Load and validate the tokenizer, and return it with the byte length of each token."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        raise ValueError(f"{path} is not a byte-level BPE that takes texts as they are")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return tokenizer, np.array([len(token) for token in tokens])


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets where the tokenizer always splits and both sides tokenize independently.

    Only ASCII is considered. Split points fall before whitespace adjacent to a visible character,
    after non-space whitespace that precedes one, and between an alphanumeric and punctuation.
    """
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    previous = char_classes[:-2]
    current = char_classes[1:-1]
    following = char_classes[2:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-2] = (
        ((current == _SPACE) | (current == _BREAK))
        & ((previous >= _MARK) | (following >= _MARK))
        | (previous == _BREAK) & (current >= _MARK)
        | (previous == _ALPHANUMERIC) & (current == _MARK)
    )
    # The lookahead is invalid at a text's last byte, since the next byte belongs to another text.
    is_split_point[text_offsets - 1] = False
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


class _WordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        data, text_offsets = ragged.from_binaries(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = ragged.to_binaries(data, split_points).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        token_counts = self._bounds[cache_indices + 1] - starts
        token_offsets = ragged.lengths_to_offsets(token_counts)[
            np.searchsorted(split_points, text_offsets)
        ]
        return self._ids[ragged.concat_ranges(starts, token_counts)], token_offsets

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any new ones."""
        cached_words = self._words[:_CACHED_WORDS]
        offsets = self._bounds[: _CACHED_WORDS + 1]
        cache_indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))

        ids = np.fromiter(chain.from_iterable(self._ask(new_words)), "<u4")
        byte_ends = ragged.from_binaries(new_words)[1][1:]
        token_ends = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]), byte_ends
        )
        self._words = pa.concat_arrays([cached_words, new_words])
        self._ids = np.concatenate([self._ids[: offsets[-1]], ids])
        self._bounds = np.concatenate([offsets, offsets[-1] + token_ends])
        return cache_indices

    def _ask(self, words: pa.Array) -> Iterator[list[int]]:
        for word_batch in batched(
            words.view(pa.large_string()).to_numpy(False), _WORDS_PER_CALL
        ):
            yield self._tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
