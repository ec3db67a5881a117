"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are hash-partitioned by text, and each bucket that fits is loaded into an open-addressing
hash table that compares full texts. An oversized bucket, usually caused by one heavily duplicated
text, is salted into sub-buckets. These are deduplicated independently and spilled to the shared
directory, and the remaining records are repartitioned with a new hash until every bucket fits.
Hashes only route records; equality is always checked on the bytes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gustline.llm.buckets import find_skewed_buckets
from gustline.llm.corpus import read_corpus, text_bytes, unnest_row
from gustline.operators.joins import lookup_join
from gustline.session import shuffle_partitions
from gustline.sources.counting import has_rows
from gustline.sources.workspace import materialize, staged

# A hash table accepts at least this many records regardless of text size, so that every recursion
# level shrinks a duplicate group.
_MIN_RECORDS = 8
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HashTableLimits:
    """Capacity limits for a single hash table."""

    records: int = 1024
    text_bytes: int = 16 << 20

    def share(self) -> Column:
        """Return the fraction of a hash table's capacity that a record uses."""
        fraction = greatest(
            octet_length("text") / self.text_bytes, lit(1 / self.records)
        )
        return least(fraction, lit(1 / _MIN_RECORDS))


def find_first_occurrences(texts: list[bytes], hashes: list[int]) -> list[int]:
    """Return the index of each text's first occurrence, using linear probing."""
    slots: list[int | None] = [None] * (2 * len(texts))
    first_indices = []
    for index, (text, text_hash) in enumerate(zip(texts, hashes, strict=True)):
        slot = (text_hash >> 32) % len(slots)
        while slots[slot] is not None and texts[slots[slot]] != text:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices


def _mark_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    bucket = bucket.sort_by([("doc_id", "descending"), ("tie", "ascending")])
    texts = bucket["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    first_indices = np.array(find_first_occurrences(texts, bucket["hash"].to_pylist()))
    group_sizes = np.zeros(len(texts), np.int64)
    np.add.at(group_sizes, first_indices, bucket["copies"].to_numpy())
    rows_back = np.arange(len(texts)) - first_indices
    return (
        bucket.select(["payload", "doc_id", "text", "tie"])
        .append_column("keep_id", bucket["doc_id"].take(first_indices))
        .append_column("group_size", pa.array(group_sizes[first_indices]))
        .append_column("kept", pa.array(rows_back == 0))
        .append_column("rows_back", pa.array(rows_back))
    )


def _mark_duplicates_by_bucket(records: DataFrame, *bucket: str) -> DataFrame:
    """Mark duplicates within each bucket. ``rows_back`` is the offset back to the kept record."""
    base_schema = records.select("payload", "doc_id", "text", "tie").schema
    dedup_schema = StructType.fromDDL(
        "keep_id long, group_size long, kept boolean, rows_back long"
    )
    schema = StructType(base_schema.fields + dedup_schema.fields)
    return records.groupBy(*bucket).applyInArrow(_mark_bucket_duplicates, schema)


def _hash_partition(
    records: DataFrame, table: HashTableLimits, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records with this level's ``hash`` and ``bucket``, and the skewed buckets."""
    hashed = records.withColumn("hash", xxhash64(lit(level), text_bytes()))
    with staged(
        hashed.select("hash", table.share().alias("share")), "shares"
    ) as shares:
        tables_needed = shares.agg(F.sum("share")).first()[0] or 0
        min_buckets = _BUCKETS_PER_TASK * shuffle_partitions(records.sparkSession)
        bucket = pmod("hash", max(math.ceil(2 * tables_needed), min_buckets))
        skewed = find_skewed_buckets(
            shares.withColumn("bucket", bucket), 1, col("share")
        )
        return hashed.withColumn("bucket", bucket), materialize(skewed, "crowded")


def _spill(overflow: DataFrame, level: int) -> DataFrame:
    """Salt skewed buckets, mark duplicates within each sub-bucket and materialize the result.

    ``survivor`` is a unique id for each distinct text in each sub-bucket.
    """
    # Fully identical input rows can only be told apart by their source partition.
    salt_key = spark_partition_id() if level == 0 else col("payload")
    salted = overflow.withColumn("piece", pmod(xxhash64("tie", salt_key), "pieces"))
    survivor_id = monotonically_increasing_id() - col("rows_back")
    marked = _mark_duplicates_by_bucket(salted, "bucket", "piece").withColumn(
        "survivor", survivor_id
    )
    return materialize(marked, "spill")


def _mark_record_duplicates(
    records: DataFrame, table: HashTableLimits, level: int = 0
) -> DataFrame:
    """Mark duplicates, recursing on skewed buckets. Each record represents ``copies`` rows."""
    records, skewed = _hash_partition(records, table, level)
    if not has_rows(skewed):
        return _mark_duplicates_by_bucket(records, "bucket")
    unskewed = _mark_duplicates_by_bucket(
        lookup_join(records, skewed, ["bucket"], "anti"), "bucket"
    )

    spilled = _spill(lookup_join(records, skewed, ["bucket"]), level)
    survivors = spilled.filter("kept").selectExpr(
        "survivor AS payload", "doc_id", "text", "tie", "group_size AS copies"
    )
    marked = _mark_record_duplicates(survivors, table, level + 1).selectExpr(
        "payload AS survivor", "keep_id", "group_size", "kept AS survives"
    )
    resolved = lookup_join(
        spilled.drop("keep_id", "group_size"),
        materialize(marked, "verdicts"),
        ["survivor"],
    ).withColumn("kept", col("kept") & col("survives"))
    return unskewed.unionByName(resolved.select(*unskewed.columns))


def mark_exact_duplicates(
    docs: DataFrame, table: HashTableLimits = HashTableLimits()
) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows are duplicates if their texts are byte-identical, with null treated as empty. Exactly one
    row per group is ``kept``: the one with the largest ``doc_id``, which is the group's
    ``keep_id``. Null ids sort last, and ties are broken by a hash of the remaining columns. Texts
    are compared in full regardless of length, empty input gives empty output, and existing columns
    with these three names are replaced.
    """
    payload = struct("*").dropFields("text")
    records = docs.select(
        payload.alias("payload"),
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        xxhash64(payload.cast("string"), isnull("text")).alias("tie"),
        lit(1).cast("long").alias("copies"),
    )
    fields = (
        name if name.lower() == "text" else col("payload")[name].alias(name)
        for name in docs.columns
    )
    marked = _mark_record_duplicates(records, table).withColumn("row", struct(*fields))
    return unnest_row(
        marked, **{name: col(name) for name in ("keep_id", "group_size", "kept")}
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep_id``, duplicate group size, ``kept`` flag and text SHA-256."""
    marked = mark_exact_duplicates(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)
