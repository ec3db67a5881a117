"""Edit-distance similarity join for long lines, where the threshold scales with line length.

An edit affects at most one of a line's disjoint segments. A line within k edits therefore contains
all but k of any subset of them, even counting only segments with no more edits than segments on
either side. The closer such a segment is to one end of the line, the less it can shift relative to
that end. Each task indexes the rarest segments of lines of similar length and counts how many of
them each probe line contains at a valid position. An n-gram count filter prunes the remaining
candidate pairs, which are then verified by exact edit distance. Neither filter has false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, pairwise, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from gustline.llm.arrays import lengths_to_offsets, row_ranges, run_bounds
from gustline.llm.edit_distance import trimmed_distances
from gustline.llm.length_tiles import tile_passes
from gustline.sources.tables import create_empty_df
from gustline.sources.workspace import ScratchSpace

# Length groups with more characters than this are split into tiles, each indexed by its own task.
INDEX_CHARACTERS = 48 << 20

_SLICE_CHARACTERS = 1 << 22
_SLICE_HITS = 1 << 22
_COMPARISON_BATCH_CHARS = 1 << 20
_CACHED_HASHES = 1 << 15
_CACHED_BYTES = 1 << 17
_SPARE_SLOT_BITS = 4
_FREQUENCY_BITS = 18
# Index two more segments than a line's edit threshold, plus one extra per this many edits.
_EDITS_PER_SPARE = 32
_STEP, _SPREAD = 0x85EBCA6B, 0x9E3779B1
_EDGE_ARROW_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "distance": pa.int32()}
)
_EDGE_SCHEMA = "a long, b long, distance int"
_UNLINKED = -1


class _Candidates(NamedTuple):
    """A probe line, an indexed line in its component (if known), and its candidate matches."""

    line_id: int
    text: str
    linked: int
    lines: np.ndarray


def _enumerate_group_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position in the group, given contiguous group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - lengths_to_offsets(counts)[groups]


def _encode_texts(texts: pa.Array, padding: int) -> np.ndarray:
    """Concatenate ``texts`` as one byte per character, with ``padding`` zeros at each end.

    Only the last UTF-8 byte of each character is kept, which can never make lines less similar.
    """
    data = np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.int8)
    data = np.pad(data, (padding, padding + 1))
    # As signed integers, UTF-8 continuation bytes are the values below -64.
    return data[:-1][data[1:] >= -64].view(np.uint8)


def _extract_affixes(rows: pa.RecordBatch, affix_len: int) -> np.ndarray:
    """Return ``affix_len``-character prefixes and reversed suffixes, shaped (side, position, line)."""
    offsets = lengths_to_offsets(rows["length"].to_numpy())
    affixes = np.empty((2, affix_len, len(rows)), np.uint8)
    for chunk in row_ranges(offsets, _CACHED_BYTES):
        windows = sliding_window_view(
            _encode_texts(rows["line"][chunk], affix_len), affix_len
        )
        bounds = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
        affixes[0, :, chunk] = windows[bounds[:-1] + affix_len].T
        affixes[1, ::-1, chunk] = windows[bounds[1:]].T
    return affixes


def _ngram_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of length ``width`` along the first axis into the high bits of a uint32."""
    hashes = codes.astype(np.uint32, order="C")
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        scaled = hashes[:-step] * np.uint32(pow(_STEP, covered, 1 << 32))
        hashes = np.add(scaled, hashes[step:], out=scaled)
        covered = covered + step
    return np.multiply(hashes, np.uint32(_SPREAD), out=hashes)


class _NgramProfiles:
    """Per-line histograms of hashed character n-grams of length ``width``.

    Histograms are computed lazily because most lines are in no candidate pair. Counts wrap on
    overflow, which can only underestimate the difference between two histograms.
    """

    def __init__(self, rows: pa.RecordBatch, bits: int) -> None:
        self._texts = rows["line"]
        self._lengths = rows["length"].to_numpy()
        self.bits = bits
        self.width = min(bits // 2 - 1, 4)
        self._counts = np.empty((len(rows), 1 << bits), np.int8)
        self._counted = np.zeros(len(rows), bool)

    def _count(self, lines: np.ndarray) -> None:
        missing = np.unique(lines[~self._counted[lines]])
        for chunk in row_ranges(
            lengths_to_offsets(self._lengths[missing]), _CACHED_BYTES
        ):
            indices = missing[chunk]
            lengths = self._lengths[indices]
            size = len(indices) << self.bits
            hashes = _ngram_hashes(
                _encode_texts(self._texts.take(indices), self.width - 1), self.width
            )
            bins = np.repeat(np.arange(0, size, 1 << self.bits), lengths)
            bins += hashes[self.width - 1 :][: len(bins)] >> (32 - self.bits)
            bins[lengths_to_offsets(lengths)[1:, None] - np.arange(1, self.width)] = (
                size
            )
            self._counts[indices] = (
                np.bincount(bins)[:size].astype(np.int8).reshape(len(indices), -1)
            )
        self._counted[missing] = True

    def gaps(
        self, lines: np.ndarray, other: Self, other_lines: np.ndarray
    ) -> np.ndarray:
        """Return the L1 histogram distance for each pair of ``lines`` and ``other_lines``."""
        self._count(lines)
        other._count(other_lines)
        distances = np.empty(len(lines), np.uint32)
        step = _CACHED_BYTES >> self.bits
        for chunk in (
            slice(start, start + step) for start in range(0, len(lines), step)
        ):
            diffs = self._counts.take(lines[chunk], 0) - other._counts.take(
                other_lines[chunk], 0
            )
            distances[chunk] = np.abs(diffs).view(np.uint8).sum(axis=1, dtype=np.uint32)
        return distances


class _Postings:
    """Inverted index from hash slots to ``owners``. Most slots are empty; a bitmap marks the rest."""

    def __init__(self, hashes: np.ndarray, owners: np.ndarray) -> None:
        self._shift = 32 - min(max(len(hashes).bit_length() + _SPARE_SLOT_BITS, 5), 31)
        keys = np.sort((hashes >> self._shift).astype(np.int64) << 32 | owners)
        self.owners = keys.astype(np.uint32)
        slots = (keys >> 32).astype(np.uint32)
        bounds = run_bounds(slots)
        self._starts = bounds.astype(np.int32)
        slots = slots.take(bounds[:-1])
        # Each bitmap word covers 32 slots and has an inclusive cumulative popcount for rank queries.
        self._words = np.zeros(1 << (27 - self._shift), np.uint32)
        np.add.at(self._words, slots >> 5, 1 << (slots & 31))
        self._used_so_far = np.cumsum(np.bitwise_count(self._words), dtype=np.uint32)

    def _in_use(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slot ranks of hashes in occupied slots. Overwrites ``hashes``."""
        hashes >>= self._shift
        word_idx = (hashes >> 5).astype(np.intp)
        hashes &= 31
        shifted = np.right_shift(
            self._words.take(word_idx, mode="wrap"), hashes, out=hashes
        )
        hits = np.flatnonzero((shifted.astype(np.uint8) & 1).view(bool))
        popcounts = np.bitwise_count(shifted.take(hits, mode="wrap"))
        return (
            hits,
            self._used_so_far.take(word_idx.take(hits, mode="wrap"), mode="wrap")
            - popcounts,
        )

    def find(self, codes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Look up the distinct occupied slots for the n-grams in each column of ``codes``.

        Returns the column index, start offset in ``owners`` and posting count for each hit.
        """
        n_columns = codes.shape[1]
        step = _CACHED_HASHES // len(codes) + 1
        keys = []
        dtype = _sort_dtype_for(len(self._starts) * n_columns)
        for offset in range(0, n_columns, step):
            hashes = _ngram_hashes(codes[:, offset : offset + step], width)
            hits, ranks = self._in_use(hashes.ravel())
            hits = hits.astype(np.uint32)
            hits -= hits // hashes.shape[1] * hashes.shape[1]
            keys.append(ranks.astype(dtype, copy=False) * n_columns + (hits + offset))
        keys = np.concatenate(keys)
        keys.sort()
        keys = np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])
        ranks = keys // n_columns
        keys -= ranks * n_columns
        ranks = ranks.astype(np.intp)
        starts = self._starts.take(ranks, mode="wrap")
        return keys, starts, self._starts[1:].take(ranks, mode="wrap") - starts


def _sort_dtype_for(bound: int) -> type[np.integer]:
    """Return the fastest dtype for sorting integers below ``bound``."""
    return np.uint32 if bound <= 1 << 32 else np.int64


def _cells(width: int, n_segments: int) -> Iterator[tuple[slice, slice]]:
    """Yield character ranges from one end of a line, with the segments that can shift into each.

    Segment n from that end shifts by at most n. Positions where no segment can start are skipped.
    """
    segment_ids = np.arange(n_segments)
    min_starts = (width - 1) * segment_ids
    max_starts = (width + 1) * segment_ids
    start = 0
    while start <= max_starts[-1]:
        first = int(np.searchsorted(max_starts, start))
        start = max(start, int(min_starts[first]))
        stop = min(start + 2 * first, int(max_starts[-1])) + 1
        yield slice(start, stop + width - 1), slice(
            first, int(np.searchsorted(min_starts, stop))
        )
        start = stop


def _select_rarest_segments(
    hashes: np.ndarray, segment_counts: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return a (side, segment, line) mask selecting each line's ``k`` rarest complete segments."""
    _, n_segments, n_lines = hashes.shape
    segment_ids = np.arange(2 * n_segments).reshape(n_segments, 2).T.reshape(-1, 1)
    bins = hashes.reshape(-1, n_lines) >> (32 - _FREQUENCY_BITS)
    mask = segment_ids < segment_counts
    frequencies = np.zeros(1 << _FREQUENCY_BITS, np.int32)
    np.add.at(frequencies, bins[mask], np.int32(1))
    for chunk in row_ranges(lengths_to_offsets(segment_counts), _CACHED_BYTES):
        counts = np.where(
            mask[:, chunk], frequencies.take(bins[:, chunk]), np.int64(bins.size)
        )
        keys = counts << 32 | segment_ids
        cutoff = np.take_along_axis(np.sort(keys, axis=0), k[None, chunk] - 1, axis=0)
        mask[:, chunk] &= keys <= cutoff
    return mask.reshape(hashes.shape)


class _SegmentIndex:
    """Positional inverted index from segments to lines. Input lines must be sorted by length.

    Each cell (range of positions) has its own postings, which stay in the CPU cache while a batch
    of probes is looked up.
    """

    def __init__(self, rows: pa.RecordBatch, characters_per_edit: int) -> None:
        self._rows, self._texts = rows, rows["line"]
        self._ids = rows["line_id"].to_numpy()
        self._lengths = rows["length"].to_numpy()
        self._edits = self._lengths // characters_per_edit
        self._longest = self._lengths + self._edits
        self._width = width = int((self._lengths // (self._edits + 2)).min())
        segment_counts = self._lengths // width
        self._needed = np.minimum(
            segment_counts - self._edits, 2 + self._edits // _EDITS_PER_SPARE
        )
        self._parents = np.arange(len(rows))
        # Longer lines need more bins and longer n-grams, or any two in a language would look similar.
        self._profiles = _NgramProfiles(
            rows, min(max(round(math.log2(self._lengths[0])), 7), 14)
        )

        n_segments = (int(segment_counts.max()) + 1) // 2
        self._reach = (width + 1) * n_segments - 1
        chunks = row_ranges(lengths_to_offsets(self._lengths), _SLICE_CHARACTERS)
        self._own_ends = [
            (chunk, _extract_affixes(rows[chunk], self._reach)) for chunk in chunks
        ]
        hashes = np.empty((2, n_segments, len(rows)), np.uint32)
        for (chunk, affixes), side in product(self._own_ends, range(2)):
            segments = affixes[side, : n_segments * width].reshape(
                n_segments, width, -1
            )
            hashes[side, :, chunk] = _ngram_hashes(segments.swapaxes(0, 1), width)[0]
        selected = _select_rarest_segments(
            hashes, segment_counts, self._edits + self._needed
        )
        owners = np.broadcast_to(np.arange(len(rows)), hashes.shape)
        self._cells = []
        for side, (positions, segment_ids) in product(
            range(2), _cells(width, n_segments)
        ):
            entries = (
                values[side, segment_ids][selected[side, segment_ids]]
                for values in (hashes, owners)
            )
            self._cells.append(((side, positions), _Postings(*entries)))

    def _hits(self, affixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield encoded (probe, line) pairs, one per shared segment, in chunks of probes."""
        n_probes = affixes.shape[-1]
        n_lines = len(self._ids)
        hits = [
            postings.find(affixes[cell], self._width) for cell, postings in self._cells
        ]
        totals = sum(np.bincount(probe, counts, n_probes) for probe, _, counts in hits)
        for chunk in row_ranges(lengths_to_offsets(totals), _SLICE_HITS):
            pairs = np.empty(
                int(totals[chunk].sum()), _sort_dtype_for(n_probes * n_lines)
            )
            write_pos = 0
            for (_, postings), (probe, starts, counts) in zip(
                self._cells, hits, strict=True
            ):
                if chunk != slice(0, n_probes):
                    in_chunk = np.flatnonzero(
                        (chunk.start <= probe) & (probe < chunk.stop)
                    )
                    probe, starts, counts = (
                        probe[in_chunk],
                        starts[in_chunk],
                        counts[in_chunk],
                    )
                offsets = lengths_to_offsets(counts)
                entries = np.repeat(starts - offsets[:-1], counts)
                entries += np.arange(len(entries))
                cell_pairs = pairs[write_pos : write_pos + len(entries)]
                cell_pairs[:] = postings.owners.take(entries, mode="wrap")
                cell_pairs += np.repeat(probe.astype(pairs.dtype) * n_lines, counts)
                write_pos += len(entries)
            yield pairs

    def _sharing(self, affixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and line indices of pairs that share enough segments, sorted by probe."""
        min_overlap = int(self._needed.min())
        for pairs in self._hits(affixes):
            pairs.sort()
            shifted = pairs[min_overlap - 1 :]
            pairs = shifted[shifted == pairs[: len(shifted)]]
            runs = run_bounds(pairs)
            probe, line = np.divmod(pairs[runs[:-1]].astype(np.int64), len(self._ids))
            meets_threshold = np.diff(runs) + min_overlap - 1 >= self._needed.take(line)
            yield probe[meets_threshold], line[meets_threshold]

    def _candidates(
        self, probes: pa.RecordBatch, affixes: np.ndarray, first: int | None
    ) -> Iterator[_Candidates]:
        """Yield candidates for ``probes``. ``first`` is their index offset, or None if not indexed."""
        texts, ids, lengths = probes["line"], *(
            probes[n].to_numpy() for n in ("line_id", "length")
        )
        profiles = (
            _NgramProfiles(probes, self._profiles.bits)
            if first is None
            else self._profiles
        )
        for probe, line in self._sharing(affixes):
            eligible = lengths[probe] <= self._longest[line]
            if first is not None:
                eligible &= line < first + probe
            probe, line = probe[eligible], line[eligible]
            l1_distances = self._profiles.gaps(line, profiles, probe + (first or 0))
            # A single edit replaces at most ``profiles.width`` n-grams.
            similar = np.flatnonzero(
                l1_distances <= 2 * profiles.width * self._edits[line]
            )
            similar = similar[np.lexsort((l1_distances[similar], probe[similar]))]
            probe, line = probe[similar], line[similar]
            for start, stop in pairwise(run_bounds(probe).tolist()):
                probe_idx = int(probe[start])
                linked = _UNLINKED if first is None else first + probe_idx
                yield _Candidates(
                    ids[probe_idx], texts[probe_idx].as_py(), linked, line[start:stop]
                )

    def candidates(
        self, probe_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_Candidates]:
        """Yield candidates, most similar first, for the indexed lines and then ``probe_batches``."""
        for chunk, affixes in self._own_ends:
            yield from self._candidates(self._rows[chunk], affixes, chunk.start)
        for rows in probe_batches:
            yield from self._candidates(rows, _extract_affixes(rows, self._reach), None)

    def _roots(self, lines: np.ndarray) -> np.ndarray:
        roots = self._parents[lines]
        while not np.array_equal(roots, parents := self._parents[roots]):
            self._parents[roots] = roots = self._parents[parents]
        self._parents[lines] = roots
        return roots

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while not np.array_equal(*(roots := self._roots(np.stack([left, right])))):
            np.minimum.at(self._parents, roots.max(axis=0), roots.min(axis=0))

    def _distances(
        self, texts: Sequence[str], probe: np.ndarray, line: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(line), np.int32)
        for chunk in row_ranges(
            lengths_to_offsets(self._lengths[line]), _COMPARISON_BATCH_CHARS
        ):
            indexed_texts = self._texts.take(line[chunk]).to_numpy(zero_copy_only=False)
            probe_texts = (texts[i] for i in probe[chunk].tolist())
            max_edits = self._edits[line[chunk]].tolist()
            distances[chunk] = trimmed_distances(
                zip(indexed_texts, probe_texts, max_edits, strict=True)
            )
        return distances

    def links(
        self, candidates: list[_Candidates], every_pair: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield edges for matching candidates, verified in rounds as an early match may prune the rest."""
        ids, texts, linked, lines = zip(*candidates, strict=True)
        ids = np.array(ids)
        linked = np.array(linked)
        line = np.concatenate(lines)
        probe, rank = _enumerate_group_items(np.array([len(group) for group in lines]))
        rank_limit = 1
        while len(probe):
            if not every_pair:
                disconnected = self._roots(linked)[probe] != self._roots(line)
                disconnected |= linked[probe] == _UNLINKED
                probe = probe[disconnected]
                line = line[disconnected]
                rank = rank[disconnected]
            active = rank < rank_limit
            distances = self._distances(texts, probe[active], line[active])
            is_match = distances <= self._edits[line[active]]
            src = probe[active][is_match]
            dst = line[active][is_match]
            endpoints = np.sort([ids[src], self._ids[dst]], axis=0)
            yield pa.record_batch([*endpoints, distances[is_match]], _EDGE_ARROW_SCHEMA)
            linked[src] = np.where(linked[src] == _UNLINKED, dst, linked[src])
            self._connect(linked[src], dst)
            probe = probe[~active]
            line = line[~active]
            rank = rank[~active]
            rank_limit = 2 * rank_limit


def _batch_candidates(candidates: Iterator[_Candidates]) -> Iterator[list[_Candidates]]:
    """Group ``candidates`` into batches bounded by combined text length and pair count."""
    batch, size = [], 0
    for entry in candidates:
        batch.append(entry)
        size += len(entry.text) + len(entry.lines)
        if size >= _COMPARISON_BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices, each with a single ``tile`` and ``indexed`` value."""
    for batch in batches:
        bounds = np.union1d(
            *(run_bounds(np.asarray(batch[n])) for n in ("tile", "indexed"))
        )
        for start, stop in pairwise(bounds):
            rows = batch[start:stop]
            for chunk in row_ranges(
                lengths_to_offsets(rows["length"].to_numpy()), _SLICE_CHARACTERS
            ):
                yield rows[chunk]


def _find_tile_edges(
    slices: Iterator[pa.RecordBatch], characters_per_edit: int, every_pair: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of one tile. Indexed lines must come first; only they are held in memory."""
    indexed = []
    for rows in slices:
        if not rows["indexed"][0].as_py():
            slices = chain([rows], slices)
            break
        indexed.append(rows)
    if not indexed:
        return
    indexed = pa.Table.from_batches(indexed).combine_chunks().to_batches()[0]
    index = _SegmentIndex(indexed, characters_per_edit)
    for candidates in _batch_candidates(index.candidates(slices)):
        yield from index.links(candidates, every_pair)


def find_long_line_edges(
    lines: DataFrame,
    characters_per_edit: int,
    min_length: int,
    every_pair: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ids ``a < b`` and ``distance`` of matching lines of at least ``min_length`` characters.

    Unless ``every_pair`` is set, a task skips pairs that its other edges already connect.
    Each pass's edges are materialized, which frees its shuffle data before the next pass starts.
    """

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(
            _slice_batches(batches), lambda rows: rows["tile"][0].as_py()
        ):
            yield from _find_tile_edges(slices, characters_per_edit, every_pair)

    rows = lines.select("line_id", "line", "length")
    edges_by_pass = [
        scratch.write(tiles.mapInArrow(join_tiles, _EDGE_SCHEMA), "long-links")
        for tiles in tile_passes(
            rows, characters_per_edit, min_length, INDEX_CHARACTERS
        )
    ]
    return reduce(
        DataFrame.union,
        edges_by_pass,
        create_empty_df(lines.sparkSession, _EDGE_SCHEMA),
    )
