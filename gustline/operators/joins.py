"""Join helpers that decide whether to broadcast a table based on its row count.

By default Spark decides by file size, and keys compress so well that it would broadcast tens of
millions of them.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gustline.session import shuffle_partitions
from gustline.sources.counting import has_rows
from gustline.sources.tables import create_local_df
from gustline.sources.workspace import staged

# Lookup rows hold a key and a code, a path or a few numbers, so this is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Number of hash slots for counting keys. Bounds the size of the count's shuffle and its result.
KEY_SLOTS = 1 << 16


def fits_broadcast(lookup: DataFrame) -> bool:
    """Check whether ``lookup`` has at most ``MAX_BROADCAST_ROWS`` rows, stopping once exceeded."""
    return not has_rows(lookup, more_than=MAX_BROADCAST_ROWS)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-tolerant inner, left, semi or anti join against a lookup table.

    A lookup that passes the size check is broadcast to avoid shuffling ``rows``; a larger one
    falls back to ``skew_join``. If given, ``bounded_by`` is checked instead of ``lookup``. It
    should be cheaper to count and must have at least as many rows.
    """
    if fits_broadcast(lookup if bounded_by is None else bounded_by):
        return rows.join(broadcast(lookup), list(keys), how)
    return skew_join(rows, lookup, keys, how)


def _find_skewed_slots(rows: DataFrame, slot: Column) -> list[tuple[int, int]]:
    """Return (slot ID, salt count) for each hash slot that exceeds the target rows per task."""
    counts = rows.groupBy(slot.alias("slot")).count().toArrow().to_pydict()
    rows_per_task = sum(counts["count"]) / min(
        shuffle_partitions(rows.sparkSession), KEY_SLOTS // 2
    )
    return [
        (slot_id, math.ceil(2 * count / rows_per_task))
        for slot_id, count in zip(counts["slot"], counts["count"], strict=True)
        if count > rows_per_task
    ]


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join, salting the skewed keys of ``rows``.

    Keys are counted first to detect skew. Only lookup rows for skewed keys are replicated, once
    per salt value, and each partition of ``rows`` joins one replica. A stream cannot be counted,
    so it is joined without salting; its micro-batch size bounds the task size.
    """
    slot = pmod(
        xxhash64(*(col(k).cast(rows.schema[k].dataType) for k in keys)), KEY_SLOTS
    )
    skewed_slots = [] if rows.isStreaming else _find_skewed_slots(rows, slot)
    if not skewed_slots:
        return shuffle_join(rows, lookup, list(keys), how)
    salt_counts = broadcast(
        create_local_df(rows.sparkSession, skewed_slots, "_slot long, _salts int")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = (
            df.withColumn("_slot", slot)
            .join(salt_counts, "_slot", "left")
            .fillna({"_salts": 1})
        )
        return joined.withColumn("_salt", salt).drop("_slot", "_salts")

    salted_rows = with_salt(rows, spark_partition_id() % col("_salts"))
    salted_lookup = with_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return shuffle_join(salted_rows, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def shuffle_join(
    rows: DataFrame, other: DataFrame, on: list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the data and have few rows per join key."""
    return rows.join(other.hint("merge"), on, how)


@contextmanager
def unseen_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the ``rows`` whose unique ``keys`` do not occur in ``existing``.

    Use the result only inside the ``with`` block. Only the key columns are anti-joined against
    ``existing``. Wide rows, such as whole files, are then semi-joined to the small set of new
    keys, which usually avoids shuffling them.
    """
    if not has_rows(existing):
        yield rows
        return
    with staged(
        shuffle_join(rows.select(*keys), existing, list(keys), "anti"), "keys"
    ) as new_keys:
        yield lookup_join(rows, new_keys, keys, "semi")
