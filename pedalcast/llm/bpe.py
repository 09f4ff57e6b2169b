"""Byte-level BPE as a tree reduction over a monoid of encoded spans.

Text is recursively split in half into short spans, which are encoded independently and then joined
bottom-up. The join is associative because it always yields the encoding of the concatenated bytes.

Why a join can stop early: a token sequence is the encoding of its bytes if and only if every
adjacent pair is unchanged when re-encoded in isolation. (The first merge across a token boundary
would also occur in that pair alone.) A join therefore re-encodes a window of tokens around the span
boundary. If the window's first and last tokens are unchanged, every adjacent pair in the result
comes from a valid encoding of the left span, the window or the right span, so no token outside the
window can change.
"""

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from pedalcast.llm import corpus, ragged
from pedalcast.llm.splitting import Splitter
from pedalcast.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_partitions,
    text_slices,
)

# GPT-2 pre-tokenization pattern. Tokens never cross the boundaries of the resulting pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 2**17
_DECODE_BATCH_SIZE = 2**20
_ENCODED_SCHEMA = "doc_id long, ids array<int>"

MergeFn = Callable[[bytes], tuple[int, ...]]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Codec:
    """BPE encoder and decoder that broadcasts its vocabulary to the executors once.

    There are no special tokens. ``leaf_size`` is the maximum number of bytes or ids processed
    without further splitting; it does not affect the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = 1024,
    ):
        tokens = np.full(max(ranks.values()) + 1, None)
        tokens[list(ranks.values())] = np.array(list(ranks), object)
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._merger = spark.sparkContext.broadcast(_build_piece_encoder(ranks))
        self._splitter = Splitter(pattern)
        self._leaf_size = leaf_size

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning its ``doc_id`` and token ``ids``.

        Null or empty text yields no tokens. Null document ids are dropped and duplicates removed.
        """
        return map_partitions(corpus.select_texts(docs), self._encode, _ENCODED_SCHEMA)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's token ``ids`` into a binary ``decoded`` column.

        Null ``ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
        """
        encoded = encoded.drop("decoded")
        schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])
        return map_partitions(encoded, self._decode, schema)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` using a single Python worker per task."""

        def encode_and_decode(batches: Batches) -> Iterator[Columns]:
            return self._decode(map(pa.record_batch, self._encode(batches)))

        return map_partitions(
            corpus.select_texts(docs),
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, decoded binary",
        )

    def _encode(self, batches: Batches) -> Iterator[Columns]:
        encoder = self._merger.value
        token_sizes = [len(token or b"") for token in self._tokens.value]

        @lru_cache(_PIECE_CACHE_SIZE)
        def encode_piece(piece: bytes) -> tuple[int, ...]:
            return tuple(encoder.encode_ordinary(piece.decode("latin-1")))

        for batch in text_slices(batches):
            doc_pieces = self._splitter.split(batch["text"])
            ids = [
                SpanTree(pieces, encode_piece, token_sizes, self._leaf_size).encode()
                for pieces in doc_pieces
            ]
            yield {
                "doc_id": batch["doc_id"],
                "ids": pa.array(ids, pa.list_(pa.int32())),
            }

    def _decode(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in ragged.slice_by_weight(
                ragged.from_lists(batch["ids"])[1], _DECODE_BATCH_SIZE
            ):
                ids, lengths = ragged.from_lists(batch["ids"][row_slice])
                ids_per_row = np.split(
                    ids.cast("uint32").to_numpy(), np.cumsum(lengths)[:-1]
                )
                yield batch_to_columns(batch[row_slice]) | {
                    "decoded": list(map(self._concatenated, ids_per_row))
                }

    def _concatenated(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf_size:
            return b"".join(self._tokens.value[ids].tolist())
        return self._concatenated(ids[: len(ids) // 2]) + self._concatenated(
            ids[len(ids) // 2 :]
        )


class SpanTree:
    """Recursive encoder for byte spans of one text. Spans may split pieces and characters."""

    def __init__(
        self,
        pieces: list[str],
        merge_fn: MergeFn,
        token_sizes: list[int],
        leaf_bytes: int,
    ):
        self._pieces = list(map(str.encode, pieces))
        self._borders = [0, *accumulate(map(len, self._pieces))]
        self._data = b"".join(self._pieces)
        self._merge = merge_fn
        self._token_sizes = token_sizes
        self._leaf_bytes = leaf_bytes

    def encode(self, start: int = 0, end: int | None = None) -> list[int]:
        """Return the token ids of a byte span, which defaults to the whole text."""
        end = len(self._data) if end is None else end
        if end - start <= self._leaf_bytes:
            return self._encode_directly(start, end)
        mid = (start + end) // 2
        return self.join(self.encode(start, mid), mid, self.encode(mid, end))

    def join(self, left: list[int], boundary: int, right: list[int]) -> list[int]:
        """Combine the encodings of two adjacent spans that meet at byte offset ``boundary``."""
        if not left or not right:
            return left + right
        n_left = n_right = 4
        while True:
            left_tail = left[-n_left:]
            right_head = right[:n_right]
            window = self._encode_directly(
                boundary - self._size(left_tail), boundary + self._size(right_head)
            )
            left_stable = n_left >= len(left) or window[0] == left_tail[0]
            right_stable = n_right >= len(right) or window[-1] == right_head[-1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _size(self, tokens: list[int]) -> int:
        return sum(map(self._token_sizes.__getitem__, tokens))

    def _encode_directly(self, start: int, end: int) -> list[int]:
        first = bisect_right(self._borders, start)
        last = bisect_left(self._borders, end) - 1
        if first > last:
            return list(self._merge(self._data[start:end]))
        head = self._data[start : self._borders[first]]
        tail = self._data[self._borders[last] : end]
        return list(
            chain.from_iterable(
                map(self._merge, [head, *self._pieces[first:last], tail])
            )
        )


def _build_piece_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a single-piece BPE encoder. It takes bytes as Latin-1 to allow partial characters."""
    latin1_ranks = {
        token.decode("latin-1").encode(): rank for token, rank in ranks.items()
    }
    return tiktoken.Encoding(
        "piece", pat_str="(?s).+", mergeable_ranks=latin1_ranks, special_tokens={}
    )
