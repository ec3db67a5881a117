"""Co-locate lines whose lengths allow a match, with bounded memory and disk usage.

Lines are partitioned by length into tiles that each fit in one task. A line is indexed in its own
tile and replicated to the earlier tiles where it may have a match. The tile count grows with the
input, so tiles are processed in passes, none of which shuffles much more than one copy of the text.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gustline.llm.arrays import lengths_to_offsets, row_ranges

# Shuffle budget per pass: this many copies of the text or this many characters, whichever is more.
PASS_REPLICATION_FACTOR = 1.1
PASS_CHARACTERS = 64 << 20

# Maximum length spread within a tile, as a multiple of the length difference allowed in a match.
_REACHES = 2


def _assign_tile_ranges(
    lengths: np.ndarray,
    char_counts: np.ndarray,
    characters_per_edit: int,
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last tile for each length. They differ if its lines overflow one tile."""
    last, remaining_capacity, max_length = -1, 0, 0
    for length, char_count in zip(lengths.tolist(), char_counts.tolist(), strict=True):
        first = last
        if char_count > remaining_capacity or length > max_length:
            first = last + 1
            last = last + min(math.ceil(char_count / capacity), char_count // length)
            remaining_capacity = capacity
            max_length = length + _REACHES * length // characters_per_edit
        remaining_capacity -= char_count
        yield first, last


def _plan_passes(
    earliest: np.ndarray, last: np.ndarray, char_counts: np.ndarray
) -> Iterator[slice]:
    """Group tiles into passes, given the ``char_counts`` sent to tiles ``earliest`` to ``last``."""
    load_deltas = np.zeros(last[-1] + 2, np.int64)
    np.add.at(load_deltas, earliest, char_counts)
    np.subtract.at(load_deltas, last + 1, char_counts)
    budget = max(PASS_CHARACTERS, int(PASS_REPLICATION_FACTOR * char_counts.sum()))
    return row_ranges(lengths_to_offsets(np.cumsum(load_deltas[:-1])), budget)


def tile_passes(
    lines: DataFrame, characters_per_edit: int, min_length: int, capacity: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass, replicating lines of at least ``min_length`` to their tiles.

    Each ``tile`` is one partition. Its ``indexed`` lines come first, sorted by ``length``, and total
    at most about ``capacity`` characters. The probe lines that follow are at least as long.
    Only the line count for each distinct length is collected to the driver.
    """
    length_counts = lines.groupBy("length").count().toArrow().sort_by("length")
    lengths, counts = (column.to_numpy() for column in length_counts.columns)
    lengths, char_counts = (
        lengths[lengths >= min_length],
        (lengths * counts)[lengths >= min_length],
    )
    if not len(lengths):
        return
    first, last = np.array(
        [*_assign_tile_ranges(lengths, char_counts, characters_per_edit, capacity)]
    ).T
    earliest = first[
        np.searchsorted(lengths, lengths - lengths // (characters_per_edit + 1))
    ]
    tile_plan = pa.table(
        {"length": lengths, "earliest": earliest, "first": first, "last": last}
    )

    tile = col("tile")
    index_tile = col("first") + pmod(
        xxhash64("line_id"), col("last") - col("first") + 1
    )
    for tiles in _plan_passes(earliest, last, char_counts):
        pass_plan = tile_plan.filter((earliest < tiles.stop) & (last >= tiles.start))
        start = greatest("earliest", lit(tiles.start))
        end = least(index_tile, lit(tiles.stop - 1))
        yield (
            lines.filter(
                col("length").between(
                    *(pass_plan["length"][n].as_py() for n in (0, -1))
                )
            )
            .join(broadcast(lines.sparkSession.createDataFrame(pass_plan)), "length")
            .filter(start <= end)
            .withColumn("tile", explode(sequence(start, end)))
            .select(tile, (tile == index_tile).alias("indexed"), *lines.columns)
            .repartitionById(tiles.stop - tiles.start, (tile - tiles.start).cast("int"))
            .sortWithinPartitions(when(col("indexed"), col("length")).asc_nulls_last())
        )
