"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The half-open range ``[start, end)``, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Merge positive-scoring segments, given in order, into maximal segments.

    A maximal segment outscores all its proper subsegments and is not contained in a longer segment
    with that property. Negative scores between the inputs are captured by the cumulative scores,
    so they add no processing time.
    """
    segments: list[Segment] = []
    # Index of the nearest earlier segment with a lower starting score. Searches skip those between.
    prev_lower: list[int] = []
    for segment in positive_segments:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].before >= segment.before:
                index = prev_lower[index]
            if index < 0 or segments[index].after >= segment.after:
                break
            segment = segments[index]._replace(end=segment.end, after=segment.after)
            merge_start, index = index, prev_lower[index]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(segment)
        prev_lower.append(index)
    return segments
