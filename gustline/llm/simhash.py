"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

If two fingerprints differ in d bits, at least one of their m segments differs in at most d // m
bits. Each segment has a hash table. For each fingerprint, the search probes the tables within that
Hamming radius of its segments and verifies the candidates on all 64 bits (Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Two 32-bit segments keep the
tables sparse up to billions of documents. Fingerprints are deduplicated before the search.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    shiftright,
    size,
    struct,
    xxhash64,
)

from gustline.llm.arrays import list_offsets, list_values, row_ranges
from gustline.llm.buckets import (
    find_skewed_buckets,
    label_components,
    salt_skewed_buckets,
)
from gustline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    nest_with_document_key,
    with_optimizer_barrier,
    read_corpus,
    text_bytes,
    unnest_row,
)
from gustline.operators.components import EDGES_PER_TASK, make_component_labeller
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.sources.workspace import ScratchSpace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Maximum fingerprints per hash table row. Larger buckets are split across several rows.
MAX_BUCKET_FINGERPRINTS = 512

_SEGMENTS = 2
_SEGMENT_BITS = 64 // _SEGMENTS
_SHINGLE_BATCH_SIZE = 60_000


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(shingle_size)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.select(
        "doc_id", *document_key(), simhash(text_bytes()).alias("fingerprint")
    )


def _bucket_by_segment(fingerprints: DataFrame) -> DataFrame:
    """Explode to one row per hash table, with ``bucket`` encoding the table index and segment."""
    table_size = 1 << _SEGMENT_BITS
    buckets = (
        shiftright("fingerprint", i * _SEGMENT_BITS).bitwiseAND(table_size - 1)
        + i * table_size
        for i in range(_SEGMENTS)
    )
    return fingerprints.withColumn("bucket", explode(array(*buckets)))


def _hamming_ball(radius: int) -> Column:
    """Return all XOR masks that flip up to ``radius`` bits of a segment."""
    flips = (
        bits
        for n in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), n)
    )
    return lit([sum(1 << bit for bit in bits) for bits in flips])


def _spanning_edges(neighbours: DataFrame) -> DataFrame:
    """Contract each chunk of ``near`` adjacency lists to one edge per node, keeping connectivity."""
    labeller = make_component_labeller()

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_ranges(list_offsets(batch["near"]), EDGES_PER_TASK):
                src = batch["fingerprint"][rows].to_numpy()
                dst = batch["near"][rows]
                edges = np.stack(
                    [np.repeat(src, np.diff(list_offsets(dst))), list_values(dst)]
                )
                yield pa.record_batch(list(labeller(edges)), ["a", "b"])

    return neighbours.mapInArrow(contract_edges, "a long, b long").filter("a != b")


def _find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all near-duplicate pairs."""
    entries = _bucket_by_segment(fingerprints)
    expanded = entries.withColumn(
        "flips", explode(_hamming_ball(max_distance // _SEGMENTS))
    )
    probe_key = col("bucket").bitwiseXOR(col("flips"))
    # Hamming distance is symmetric, so only buckets with an equal or lower key need to be probed.
    probes = expanded.filter(probe_key <= col("bucket")).select(
        "fingerprint", probe_key.alias("bucket")
    )
    skewed_buckets = scratch.write(
        find_skewed_buckets(entries, max_bucket_size), "crowded"
    )
    probes, entries = salt_skewed_buckets(
        probes, entries, skewed_buckets, "fingerprint"
    )

    def is_near_duplicate(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        )

    tables = entries.groupBy("bucket", "piece").agg(
        collect_list("fingerprint").alias("held")
    )
    candidates = shuffle_join(
        probes, scratch.write(tables, "tables"), ["bucket", "piece"]
    )
    neighbours = candidates.select(
        "fingerprint",
        with_optimizer_barrier(F.filter("held", is_near_duplicate)).alias("near"),
    )
    return scratch.write(_spanning_edges(neighbours.filter(size("near") > 0)), "links")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``leads`` per row.

    Text is tokenized on ASCII whitespace, with A to Z lower-cased, and is never truncated. A text
    shorter than a shingle forms a single shingle. Null or blank text has fingerprint 0 and is
    matched like any other. Fingerprints within ``max_distance`` bits are connected, and
    ``component_id`` is the minimum id in the connected component. ``leads`` flags that canonical
    document: null ids sort last, and a hash of the text breaks ties. Duplicate rows are preserved
    and empty input gives empty output. Other columns are ignored; join on ``DOCUMENT_KEY`` to
    recover them.
    """
    fingerprinted = materialize(
        _fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(*DOCUMENT_KEY, "doc_id")
    with ScratchSpace(docs.sparkSession) as scratch:
        aggregated = fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("size")
        )
        deduplicated = scratch.write(aggregated, "different-fingerprints")
        edges = _find_near_duplicate_edges(
            deduplicated.select("fingerprint"), max_distance, max_bucket_size, scratch
        )
        components = label_components(edges).withColumnRenamed("node", "fingerprint")
        totals = lookup_join(deduplicated, components, ["fingerprint"]).groupBy(
            "component"
        )
        totals = totals.agg(
            F.min("leader").alias("leader"), F.sum("size").alias("size")
        )
        near_matches = lookup_join(
            components, totals, ["component"], bounded_by=components
        )
        exact_matches = lookup_join(
            deduplicated.filter("size > 1"), components, ["fingerprint"], "anti"
        )
        groups = materialize(
            exact_matches.unionByName(near_matches.drop("component")), "groups"
        )
    canonical_key = coalesce("leader", sort_key)
    return lookup_join(fingerprinted, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("leads"),
        *DOCUMENT_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = materialize(
        groups.select(*DOCUMENT_KEY, "leads").distinct(), "verdicts"
    )
    unique_docs = lookup_join(
        nest_with_document_key(docs), duplicate_keys, DOCUMENT_KEY, "anti"
    )
    canonical_docs = lookup_join(
        nest_with_document_key(docs),
        duplicate_keys.filter("leads"),
        DOCUMENT_KEY,
        "semi",
    )
    selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unnest_row(
        unique_docs.unionByName(canonical_docs.groupBy(*DOCUMENT_KEY).agg(selected_row))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its near-duplicate group's minimum id and size."""
    return near_duplicate_groups(read_corpus(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )
