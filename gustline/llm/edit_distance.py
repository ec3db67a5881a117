"""Bounded edit distance: a cheap sketch for prefiltering, and the exact Levenshtein distance."""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gustline.llm.arrays import lengths_to_offsets

# An edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4

_SLICE_BITS = 1 << 20
_AFFIX_CHARS_PER_EDIT = 2
_COUNTER_BITS = 8
_SPARE_BITS = _COUNTER_BITS + 9

# (shorter text, longer text, edit distance limit)
Comparison = tuple[str, str, int]


def compute_sketches(lines: list[str]) -> np.ndarray:
    """Return a 64-bit sketch of each line, in which every character bigram toggles one bit.

    Lines must be non-empty.
    """
    chars = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    hashes = (chars[:-1] * np.uint32(0x01000193) + chars[1:]) * np.uint32(0x9E3779B1)
    prefix_xor = np.zeros(len(chars), np.int64)
    np.bitwise_xor.accumulate(
        np.int64(1) << (hashes >> 26).astype(np.int64), out=prefix_xor[1:]
    )
    offsets = lengths_to_offsets([len(line) for line in lines])
    return prefix_xor[offsets[1:] - 1] ^ prefix_xor[offsets[:-1]]


def banded_distance(short: str, long: str, limit: int) -> int:
    """Return the edit distance, or ``limit + 1`` if it exceeds ``limit``.

    Uses the banded bit-parallel algorithm (Hyyrö, 2003). Each column of the diagonal band is stored
    as two bit vectors of vertical deltas, and shifts down one row per character of ``short``.
    ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and
    ``d0`` marks zero diagonal deltas.
    """
    distance = len(long) - len(short)
    if distance > limit:
        return limit + 1
    bottom_bit = 1 << (2 * limit)
    final_diagonal = 1 << (limit + distance)
    band_mask = 2 * bottom_bit - 1
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Map each character to its match bitmask in the band and the column where it was last updated.
    match_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(short)):
        if column + limit < len(long):
            bits, last_col = match_masks.get(long[column + limit], (0, column))
            match_masks[long[column + limit]] = (
                bits >> (column - last_col)
            ) | bottom_bit, column
        if column < 0:
            continue
        bits, last_col = match_masks.get(short[column], (0, column))
        match_mask = bits >> (column - last_col)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & final_diagonal:
            distance += 1
            if distance > limit:
                break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vn = (d0 >> 1) & hp
        vp = (hn | ~((d0 >> 1) | hp)) & band_mask
    return distance


class _TextPairs(NamedTuple):
    """A columnar batch of text pairs stored in a shared code point buffer.

    ``shorts`` and ``longs`` are start offsets, ``sizes`` the lengths of the shorter texts, ``gaps``
    the length differences, and ``limits`` the edit distance limits.
    """

    shorts: np.ndarray
    longs: np.ndarray
    sizes: np.ndarray
    gaps: np.ndarray
    limits: np.ndarray

    def only(self, indices: np.ndarray) -> Self:
        return self._make(values[indices] for values in self)

    def mirrored(self, buffer_size: int) -> Self:
        """Return the pairs with their texts reversed. The buffer must be a palindrome."""
        end = buffer_size - self.sizes
        return self._replace(
            shorts=end - self.shorts, longs=end - self.gaps - self.longs
        )


def _group_by_magnitude(indices: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Split ``indices`` into groups whose ``sizes`` differ by less than a factor of two."""
    magnitudes = np.frexp(sizes[indices])[1]
    return (indices[magnitudes == magnitude] for magnitude in np.unique(magnitudes))


def _strip_common_prefixes(chars: np.ndarray, pairs: _TextPairs) -> _TextPairs:
    """Strip the longest common prefix (LCP) from each pair."""
    lcp = pairs.sizes.copy()
    for group in _group_by_magnitude(np.flatnonzero(lcp), pairs.sizes):
        windows = sliding_window_view(chars, lcp[group].max() + 1)
        mismatches = windows[pairs.shorts[group]] != windows[pairs.longs[group]]
        mismatches[np.arange(len(group)), lcp[group]] = True
        lcp[group] = mismatches.argmax(axis=1)
    return _TextPairs(
        pairs.shorts + lcp, pairs.longs + lcp, pairs.sizes - lcp, *pairs[3:]
    )


def trimmed_distance(short: str, long: str, limit: int) -> int:
    """Compute ``banded_distance`` after stripping the common prefix and suffix."""
    return int(trimmed_distances([(short, long, limit)])[0])


def trimmed_distances(comparisons: Iterable[Comparison]) -> np.ndarray:
    """Compute ``trimmed_distance`` for a batch of pairs, much faster than one call per pair.

    Texts that only share a passage exceed their limit near one end, so prefixes and suffixes are
    checked first to prune them. This is safe because removing the same number of characters from
    the other end of both texts cannot increase the distance.
    """
    if not (comparisons := list(comparisons)):
        return np.zeros(0, np.int64)
    shorts, longs, limits = zip(*comparisons, strict=True)
    offsets = lengths_to_offsets(list(map(len, shorts + longs)))
    sizes, long_sizes = np.diff(offsets).reshape(2, -1)
    pairs = _TextPairs(
        *offsets[:-1].reshape(2, -1), sizes, long_sizes - sizes, np.array(limits)
    )
    chars = np.frombuffer("".join(shorts + longs).encode("utf-32-le"), np.uint32)
    chars = chars.astype(np.min_scalar_type(chars.max(initial=0)))
    # Pad the buffer because a band extends slightly past both ends of its texts.
    padding = np.zeros(2 * long_sizes.max() + _SPARE_BITS, chars.dtype)
    chars = np.concatenate([padding, chars, chars[::-1], padding])
    pairs = pairs._replace(
        shorts=pairs.shorts + len(padding), longs=pairs.longs + len(padding)
    )

    pairs = _strip_common_prefixes(
        chars, _strip_common_prefixes(chars, pairs).mirrored(len(chars))
    )
    pairs = pairs._replace(limits=np.minimum(pairs.limits, pairs.sizes + pairs.gaps))
    result = pairs.limits + 1
    affix_sizes = _AFFIX_CHARS_PER_EDIT * pairs.limits
    is_candidate = pairs.gaps <= pairs.limits
    for side in (pairs, pairs.mirrored(len(chars))):
        affixes = side._replace(sizes=affix_sizes)
        prefilter_indices = np.flatnonzero(
            is_candidate & (pairs.sizes > 2 * affix_sizes)
        )
        for group in _group_by_magnitude(prefilter_indices, affix_sizes):
            is_candidate[group] = (
                _batch_banded_distance(chars, affixes.only(group)) < result[group]
            )
    for group in _group_by_magnitude(np.flatnonzero(is_candidate), pairs.sizes):
        result[group] = np.minimum(
            result[group], _batch_banded_distance(chars, pairs.only(group))
        )
    return result


def _pad_texts(
    chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Zero-pad texts to ``length``, one per row, and flatten them in column-major order."""
    rows = sliding_window_view(chars, length)[starts]
    rows *= np.arange(length, dtype=np.int32) < sizes.astype(np.int32)[:, None]
    return rows.T.ravel()


def _match_bitmasks(
    shorts: np.ndarray, longs: np.ndarray, count: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per column marking where each long text matches its short text's character.

    Each bitmask packs ``count`` pairs into lanes of ``width`` bits.
    """
    diagonals = sliding_window_view(longs, len(shorts))[: width * count : count]
    step = (_SLICE_BITS // (width * count) + 1) * count
    for chunk in (slice(start, start + step) for start in range(0, len(shorts), step)):
        packed = np.zeros((width // 8, len(shorts[chunk])), np.uint8)
        for bit in reversed(range(8)):
            packed += packed
            packed += np.equal(diagonals[bit::8, chunk], shorts[chunk], order="C").view(
                np.uint8
            )
        for column in packed.T.ravel().view(f"V{width // 8 * count}").tolist():
            yield int.from_bytes(column, "little")


def _batch_banded_distance(chars: np.ndarray, pairs: _TextPairs) -> np.ndarray:
    """Run the ``banded_distance`` recurrence on many pairs, each in a lane of one big integer.

    A band covers only the diagonals that can reach the final cell within the limit. Both texts of
    a pair get the same padding, which preserves their distance. Exits early once every pair has
    exceeded its limit.
    """
    count = len(pairs.gaps)
    columns = int(pairs.sizes.max())
    diagonals = int(pairs.limits.max()) + 1
    # Each lane has spare bits for the addition carry and a counter of zero diagonal deltas.
    width = 8 * ((diagonals + _COUNTER_BITS) // 8 + 1)
    n_upper = (pairs.limits - pairs.gaps) // 2
    final_bits = n_upper + pairs.gaps
    bits = np.broadcast_to(np.arange(width), (count, width))
    band_mask, final_diagonals, vn = (
        int.from_bytes(np.packbits(is_set, bitorder="little"), "little")
        for is_set in (
            bits < diagonals,
            bits == final_bits[:, None],
            bits < n_upper[:, None],
        )
    )
    vp, distances = band_mask ^ vn, pairs.gaps.copy()
    byte_offsets, bit_offsets = np.divmod(width * np.arange(count) + final_bits, 8)
    shorts = _pad_texts(chars, pairs.shorts, pairs.sizes, columns)
    longs = _pad_texts(
        chars, pairs.longs - n_upper, pairs.sizes + final_bits, columns + width
    )
    match_masks = _match_bitmasks(shorts, longs, count, width)
    while columns and (distances <= pairs.limits).any():
        steps = min(columns, (1 << _COUNTER_BITS) - 1)
        packed_counters = 0
        for match_mask in islice(match_masks, steps):
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            packed_counters += d0 & final_diagonals
            hp = vn | band_mask ^ (d0 | vp)
            hn = d0 & vp
            d0_shifted = d0 >> 1 & band_mask
            vn = d0_shifted & hp
            vp = hn | band_mask ^ (d0_shifted | hp)
        counters = np.frombuffer(
            packed_counters.to_bytes(width // 8 * count, "little"), np.uint8
        )
        counters = (
            sliding_window_view(counters, 2)[byte_offsets].view("<u2")[:, 0]
            >> bit_offsets
        )
        distances += steps - counters % (1 << _COUNTER_BITS)
        columns -= steps
    return distances
