"""Shared helpers for hash-based operators: bucket skew handling and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gustline.operators.components import with_component
from gustline.operators.joins import lookup_join


def find_skewed_buckets(
    df: DataFrame, capacity: float, weight: Column | None = None
) -> DataFrame:
    """Return each ``bucket`` whose total row weight exceeds ``capacity``.

    ``pieces`` is the number of sub-buckets needed to fill each to half capacity. ``weight``
    defaults to 1 per row.
    """
    totals = df.groupBy("bucket").agg(
        F.sum(lit(1) if weight is None else weight).alias("total")
    )
    return totals.filter(col("total") > capacity).select(
        "bucket", ceil(2 * col("total") / capacity).alias("pieces")
    )


def salt_skewed_buckets(
    probe_df: DataFrame,
    build_df: DataFrame,
    skewed_buckets: DataFrame,
    build_id_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``piece`` to both sides of a join on ``bucket``.

    In a skewed bucket, each build row is hashed to one salt value and each probe row is replicated
    across all of them, so every pair of rows is joined exactly once.
    """

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = lookup_join(df, skewed_buckets, ["bucket"], "left").fillna(
            {"pieces": 1}
        )
        return joined.withColumn("piece", salt).drop("pieces")

    return (
        with_salt(probe_df, explode(sequence(lit(0), col("pieces") - 1))),
        with_salt(build_df, pmod(xxhash64(build_id_col), "pieces")),
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``."""
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    return with_component(nodes, edges)
