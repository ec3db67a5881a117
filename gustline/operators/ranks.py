"""Exact bottom-N selection for any N, without sorting or shuffling the table.

``orderBy().limit(n)`` sends all n rows through a single task. Instead, a few histogram passes over
the key columns locate the key of the n-th row, and a filter then keeps the rows up to that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
)

MAX_SORTED_KEYS = 50_000

# A histogram has at most about 2 ** 12 buckets, or 5,600 for the first pass over the bigint range.
_HISTOGRAM_BITS = 12
_BUCKETS_PER_LOG_UNIT = 64


def _bucket_by_magnitude(key: str) -> Column:
    """Assign order-preserving, log-scale buckets to a key whose range is not yet known."""
    value = col(key).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _bucket_by_leading_bits(key: str, low: int, high: int) -> Column:
    shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
    return shiftright(col(key).cast("long"), shift)


def _find_bucket_at_rank(
    keys_df: DataFrame, bucket: Column, rank: int
) -> tuple[Row, int]:
    """Return the row count and key ranges of the bucket holding ``rank``, and the rank within it."""
    key_ranges = [array(F.min(key), F.max(key)).alias(key) for key in keys_df.columns]
    histogram = keys_df.groupBy(bucket.alias("_bucket")).agg(
        count("*").alias("_rows"), *key_ranges
    )
    for bucket_stats in sorted(histogram.collect(), key=lambda row: row["_bucket"]):
        if rank <= bucket_stats["_rows"]:
            return bucket_stats, rank
        rank -= bucket_stats["_rows"]
    raise ValueError("the table has fewer rows than were asked for")


def find_key_at_rank(
    rows: DataFrame, keys: Sequence[str], rank: int
) -> tuple[int, ...]:
    """Return the key of the row at the 1-based ``rank``. Keys must be non-null integer columns."""
    candidates = rows.select(*keys)
    split_key = keys[0]
    bucket = _bucket_by_magnitude(keys[0])
    while True:
        bucket_stats, rank = _find_bucket_at_rank(candidates, bucket, rank)
        varying_keys = [
            key for key in keys if bucket_stats[key][0] < bucket_stats[key][1]
        ]
        if not varying_keys:
            return tuple(bucket_stats[key][0] for key in keys)
        candidates = candidates.filter(col(split_key).between(*bucket_stats[split_key]))
        if bucket_stats["_rows"] <= MAX_SORTED_KEYS:
            return tuple(candidates.orderBy(*keys).offset(rank - 1).first())
        split_key = varying_keys[0]
        bucket = _bucket_by_leading_bits(split_key, *bucket_stats[split_key])


def build_bottom_n_filter(rows: DataFrame, keys: Sequence[str], n: int) -> Column:
    """Build a predicate matching exactly the ``n`` lowest rows. Keys must uniquely identify rows."""
    if n == 0:
        return lit(False)
    bounds = find_key_at_rank(rows, keys, n)
    condition = lit(True)
    for key, bound in reversed(list(zip(keys, bounds, strict=True))):
        condition = (col(key) < bound) | ((col(key) == bound) & condition)
    return condition
