"""Helpers for viewing variable-length Arrow arrays in NumPy and slicing them into bounded batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets of a string or binary array, which must not contain nulls."""
    return lengths_to_offsets(pc.binary_length(texts).to_numpy())


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the element offsets of a list array, which must not contain null lists."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a NumPy array. Numeric nulls become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress a numeric array that Spark only passes between tasks.

    Grouping bytes by their position within each value creates long, compressible runs of zeros.
    """
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def decompress_array(data: bytes, dtype: type[np.number]) -> np.ndarray:
    """Decode the output of ``compress_array`` into an array of ``dtype``."""
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def row_ranges(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of whole rows with up to ``size`` elements. A larger row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        candidate_stop = (
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        )
        stop = max(candidate_stop, start + 1)
        yield slice(start, stop)
        start = stop
