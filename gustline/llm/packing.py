"""Pack documents into training sequences using best-fit bin packing with conflicts.

Two pieces conflict if they share a source or a duplicate cluster. Separating them keeps each
sequence diverse and prevents a text from being predicted from its own duplicate. Pieces are
hash-partitioned into bounded-size shards, which spreads a dominant source or cluster evenly. Each
shard is packed independently, longest piece first.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gustline.llm.bpe import encode, read_vocabulary
from gustline.llm.bpe_codec import Vocabulary
from gustline.llm.buckets import find_skewed_buckets
from gustline.llm.corpus import with_optimizer_barrier, read_corpus, text_bytes
from gustline.operators.joins import lookup_join
from gustline.sources.workspace import materialize

MAX_SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 4096

_PIECE_COLUMNS = ["doc_id", "source", "cluster_id", "token_start", "n_tokens"]
_PLACEMENT_SCHEMA = (
    "doc_id long, source string, cluster_id long, token_start long, n_tokens long, "
    "bin_id long, bin_offset long"
)


def _label_bitmasks(labels: Sequence[Hashable]) -> list[int]:
    """Return a one-hot bitmask per label. Equal labels share a bit, and null maps to 0."""
    positions: dict[Hashable, int] = {}
    return [
        0 if label is None else 1 << positions.setdefault(label, len(positions))
        for label in labels
    ]


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign each piece a bin and an offset within it, in input order.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and scans forward until it finds one whose bitmasks show no conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    placements, n_bins = [], 0
    for size, source, cluster in zip(
        sizes, _label_bitmasks(sources), _label_bitmasks(clusters), strict=True
    ):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[index]
            if not (bin_sources & source or bin_clusters & cluster):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            bin_sources = 0
            bin_clusters = 0
            n_bins += 1
        placements.append((bin_id, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    bin_sources | source,
                    bin_clusters | cluster,
                ),
            )
    return placements


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by(
        [("n_tokens", "descending"), *((n, "ascending") for n in _PIECE_COLUMNS[:-1])]
    )
    columns = (shard[name].to_pylist() for name in ("n_tokens", "source", "cluster_id"))
    local_ids, offsets = zip(*best_fit(*columns, capacity), strict=True)
    base_id = shard["bucket"][0].as_py() << 32
    return (
        shard.select(_PIECE_COLUMNS)
        .append_column(
            "bin_id",
            pa.array([base_id + local_id for local_id in local_ids], pa.int64()),
        )
        .append_column("bin_offset", pa.array(offsets, pa.int64()))
    )


def _split_into_pieces(items: DataFrame, capacity: int) -> DataFrame:
    """Split items into ``capacity``-token pieces plus a remainder, each with a unique ``row`` id."""
    normalized = items.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster_id").cast("long"),
        with_optimizer_barrier(greatest(col("n_tokens").cast("long"), lit(0))).alias(
            "total"
        ),
    )
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(capacity))
    size = least(col("total") - col("token_start"), lit(capacity))
    pieces = normalized.withColumn("token_start", explode(starts)).withColumn(
        "n_tokens", size
    )
    return pieces.select(*_PIECE_COLUMNS, monotonically_increasing_id().alias("row"))


def pack(
    items: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack items with ``doc_id``, ``source``, ``cluster_id`` and ``n_tokens`` into bins.

    Each output row is a piece: ``n_tokens`` tokens of an item starting at ``token_start``, placed at
    ``bin_offset`` in bin ``bin_id``. Only items longer than ``capacity`` are split. No bin contains
    two pieces from the same source or cluster; nulls never conflict.

    An item of size 0 or null produces one row with no bin. Duplicate rows are each packed, and ids
    may be null. Equal-size pieces are placed in id order, and best-fit ties go to the oldest bin.
    Empty input produces empty output, and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    pieces = materialize(_split_into_pieces(items, capacity), "pieces")
    non_empty = pieces.filter("n_tokens > 0")
    n_shards = max(math.ceil(non_empty.count() / shard_pieces), 1)

    bucketed = non_empty.withColumn("bucket", pmod(xxhash64(*_PIECE_COLUMNS), n_shards))
    # Only large numbers of identical rows can skew a shard, so redistribute those by row id.
    skewed = materialize(find_skewed_buckets(bucketed, 2 * shard_pieces), "crowded")
    shard = when(isnull("pieces"), col("bucket")).otherwise(
        pmod(xxhash64("row"), n_shards)
    )
    sharded = lookup_join(bucketed, skewed, ["bucket"], "left").select(
        *_PIECE_COLUMNS, shard.alias("bucket")
    )
    packed = sharded.groupBy("bucket").applyInArrow(
        lambda s: _pack_shard(s, capacity), _PLACEMENT_SCHEMA
    )
    return packed.unionByName(
        pieces.filter("n_tokens = 0").drop("row"), allowMissingColumns=True
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_TOKENS
) -> DataFrame:
    """Pack documents by BPE token count, treating identical texts as one duplicate cluster."""
    items = encode(docs, vocabulary).select(
        "doc_id",
        "source",
        xxhash64(text_bytes()).alias("cluster_id"),
        F.size("token_ids").alias("n_tokens"),
    )
    return pack(items, capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in 2,048-token training sequences."""
    return pack_documents(read_corpus(spark, data_dir), read_vocabulary(spark))
