"""Pre-tokenization: split texts into pieces that no token may span, exactly as ``tiktoken`` does.

``tiktoken`` does not expose its pieces, so they are computed with ``regex``. The two may support
different Unicode versions, in which case only ``regex`` recognises a recently added letter. Such
characters are masked with a permanently unassigned code point, matching how ``tiktoken`` sees them.
"""

import sys
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_NEVER_ASSIGNED = "\uffff"
_SURROGATES = range(0xD800, 0xE000)


class Splitter:
    """A regex pre-tokenizer. The pattern's matches must cover every character of a text."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._too_recent = f"[{_NEVER_ASSIGNED}{_find_chars_unknown_to_tiktoken()}]"

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pieces for each text."""
        masked_texts = pc.replace_substring_regex(
            texts, self._too_recent, _NEVER_ASSIGNED
        )
        for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
            pieces = self._pattern.findall(masked_text, concurrent=False)
            if masked_text != text:
                offsets = accumulate(map(len, pieces), initial=0)
                pieces = [text[start:end] for start, end in pairwise(offsets)]
            yield pieces


@cache
def _find_chars_unknown_to_tiktoken() -> str:
    """Return character class ranges for code points assigned in ``regex`` but not ``tiktoken``."""
    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    assigned = regex.sub(r"\p{Cn}+", "", "".join(map(chr, code_points)))
    # An encoding skips text that its pattern does not match; this one emits matches as raw bytes.
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    unknown = set(map(ord, bytes(probe.encode_ordinary(assigned)).decode()))
    range_starts = sorted(
        code_point for code_point in unknown if code_point - 1 not in unknown
    )
    range_ends = sorted(
        code_point for code_point in unknown if code_point + 1 not in unknown
    )
    return "".join(
        f"{chr(first)}-{chr(last)}" for first, last in zip(range_starts, range_ends)
    )
