"""Split text into overlapping segments so that identical windows share the same anchor.

A window's anchor is its minimizer: the start position of the k-gram with the smallest hash
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's bytes.
A segment is a run of windows with the same anchor, so every window is in exactly one segment.
"""

from typing import NamedTuple

import numpy as np

MIN_WINDOW_BYTES = 8
# Process long texts in tiles of this many windows to bound the memory of intermediate arrays.
_TILE_WINDOWS = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Parallel arrays with one element for each segment of a text.

    ``anchor`` is an offset from ``start``, and ``bucket`` is the k-gram hash at that position. In
    periodic text, consecutive identical segments are run-length encoded, with ``copies`` as the
    run length.
    """

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray
    copies: np.ndarray


def _kgram_size(window: int) -> int:
    """Return a power of two near a third of the window, balancing selectivity and anchor count."""
    return 1 << (max(window // 3, MIN_WINDOW_BYTES).bit_length() - 1)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER


def _kgram_hashes(data: bytes, k: int) -> np.ndarray:
    """Hash the ``k`` bytes at every offset by iteratively combining the hashes of both halves."""
    hashes = _mix_hashes(
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _HASH_MULTIPLIER
    )
    span = 8
    while span < k:
        hashes = _mix_hashes(hashes[:-span] * _HASH_MULTIPLIER + hashes[span:])
        span *= 2
    return hashes


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin, by upper 32 bits, of each sliding window of ``width`` hashes."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_32_MASK).view(np.int64)


def _tile_segments(data: bytes, window: int, offset: int) -> Segments:
    k = _kgram_size(window)
    hashes = _kgram_hashes(data, k)
    anchors = _minimizer_positions(hashes, window - k + 1)
    bounds = np.concatenate(
        [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
    )
    start = bounds[:-1]
    stop = bounds[1:] + (window - 1)
    bucket = hashes[anchors[start]].view(np.int64)

    is_run_start = np.ones(len(bounds), bool)
    for i in np.flatnonzero(bucket[1:] == bucket[:-1]).tolist():
        is_run_start[i + 1] = (
            data[start[i] : stop[i]] != data[start[i + 1] : stop[i + 1]]
        )
    run_starts = np.flatnonzero(is_run_start)
    copies = run_starts[1:] - run_starts[:-1]
    run_starts = run_starts[:-1]
    start = start[run_starts]
    return Segments(
        start + offset,
        bounds[run_starts + 1] - start,
        anchors[start] - start,
        bucket[run_starts],
        copies,
    )


def compute_segments(data: bytes, window: int) -> Segments:
    """Split ``data`` into segments. The input must be at least ``window`` bytes long."""
    tiles = [
        _tile_segments(
            data[offset : offset + _TILE_WINDOWS + window - 1], window, offset
        )
        for offset in range(0, len(data) - window + 1, _TILE_WINDOWS)
    ]
    return Segments(*(np.concatenate(column) for column in zip(*tiles, strict=True)))
