"""Maximal repeats from the longest common prefix (LCP) intervals of a sparse enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
The array is sparse: it holds only the suffixes that start at anchors, each with its left context.
A repeat may therefore start before its suffixes, at the point where their left contexts diverge.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A substring of ``left`` bytes before and ``right`` bytes after the anchors of ``members``."""

    left: int
    right: int
    members: list[int]


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the depth, start and stop of each internal node of the interval tree in post-order.

    Scans the LCP array once, using a stack to track open intervals.
    """
    lcp_array = [common_prefix_length(*pair) for pair in pairwise(sorted_strings)]
    stack = [(-1, 0)]
    for stop, depth in enumerate([*lcp_array, -1], start=1):
        start = stop - 1
        while stack[-1][0] > depth:
            closed_depth, start = stack.pop()
            yield closed_depth, start, stop
        if stack[-1][0] < depth:
            stack.append((depth, start))


def maximal_repeats(
    segments: Sequence[tuple[bytes, int]], min_bytes: int
) -> Iterator[Repeat]:
    """Yield maximal repeats of at least ``min_bytes`` around the anchors, with all occurrences.

    Each segment is a pair of bytes and anchor offset. The suffixes in an LCP interval share a
    prefix as long as its depth, and are extended to the left while they match. A set of suffixes
    forms a maximal repeat where their left contexts diverge; subsets that still match are extended
    further.
    """
    suffixes = [data[anchor:] for data, anchor in segments]
    left_contexts = [data[:anchor][::-1] for data, anchor in segments]
    suffix_array = sorted(range(len(segments)), key=suffixes.__getitem__)
    for right, start, stop in lcp_intervals([suffixes[i] for i in suffix_array]):
        candidates = [
            i
            for i in suffix_array[start:stop]
            if len(left_contexts[i]) + right >= min_bytes
        ]
        candidates.sort(key=left_contexts.__getitem__)
        for left, group_start, group_stop in lcp_intervals(
            [left_contexts[i] for i in candidates]
        ):
            if left + right < min_bytes:
                continue
            members = candidates[group_start:group_stop]
            next_bytes = {suffixes[i][right : right + 1] for i in members}
            # If all members share the next byte, a child interval has already reported them.
            if len(next_bytes) > 1 or b"" in next_bytes:
                yield Repeat(left, right, members)
