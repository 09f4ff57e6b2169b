"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def find_common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[range]:
    """Return the index ranges of ``later`` that align with a block of ``earlier``, in order."""
    blocks: list[range] = []
    previous = None
    for i, j in sorted(_align(earlier, later)):
        start = blocks.pop().start if previous == (i - 1, j - 1) else j
        blocks.append(range(start, j + 1))
        previous = i, j
    return blocks


def _align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Match the common prefix and suffix, anchor on in-order unique items, and repeat per gap."""
    matches = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a_start == a_end or b_start == b_end:
            continue
        unique_a, unique_b = _find_unique_items(a, a_start, a_end), _find_unique_items(
            b, b_start, b_end
        )
        if anchors := _longest_increasing_subsequence(
            [(i, unique_b[x]) for x, i in unique_a.items() if x in unique_b]
        ):
            matches += anchors
            gap_bounds = pairwise(
                [(a_start - 1, b_start - 1), *anchors, (a_end, b_end)]
            )
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in gap_bounds
            ]
    return matches


def _find_unique_items(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each item that occurs exactly once in ``items[start:end]`` to its position, in order."""
    positions: dict[Hashable, int] = {}
    for i in range(start, end):
        positions[items[i]] = -1 if items[i] in positions else i
    return {item: i for item, i in positions.items() if i >= 0}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of matches with increasing second index, by patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        top_nodes[pile : pile + 1] = [(match, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
