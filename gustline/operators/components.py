"""Connected components of a graph of any size and diameter, by randomised contraction.

Each iteration rehashes the node IDs, labels the components within each edge partition, and merges
nodes with the same minimum label. The graph shrinks by a constant factor
in expectation (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from gustline.operators.joins import lookup_join
from gustline.sources.counting import RowCounter
from gustline.sources.workspace import ScratchSpace, materialize

EDGES_PER_TASK = 500_000


def make_component_labeller() -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function mapping a 2-by-n edge array to its nodes and each one's minimum reachable node.

    It is a closure, so executors do not need this package installed.
    """

    def label_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes, endpoints = np.unique(edges, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while not np.array_equal(*(roots := parent[endpoints])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        return nodes, nodes[parent]

    return label_components


def _compute_partition_labels(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``name`` and its minimum ``label`` across all edge partitions."""
    label_components = make_component_labeller()

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            yield pa.record_batch(
                list(label_components(np.concatenate(edge_arrays, axis=1))),
                ["name", "label"],
            )

    local_labels_df = edges_df.mapInArrow(label_partition, "name long, label long")
    return local_labels_df.groupBy("name").agg(F.min("label").alias("label"))


def _relabel(
    rows: DataFrame, column: str, labels_df: DataFrame, iteration: int
) -> DataFrame:
    """Replace each node ID in ``column`` with its label, or with its hashed ID if it has none."""
    hashed_df = rows.withColumn("name", xxhash64(lit(iteration), column))
    labelled_df = lookup_join(hashed_df, labels_df, ["name"], "left")
    return labelled_df.withColumn(column, coalesce("label", "name")).select(
        *rows.columns
    )


def with_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component``, the numeric ID of the connected component containing each row's ``node``.

    ``edges_df`` has the bigint columns ``a`` and ``b`` and is read only during the call. Hashing a
    single bigint is a bijection, so rehashing the node IDs in each iteration cannot cause collisions.
    """
    nodes_df = nodes_df.withColumn("component", col("node"))
    with ScratchSpace(nodes_df.sparkSession) as scratch:
        for iteration in itertools.count():
            normalised_df = edges_df.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edge_counter = RowCounter(normalised_df.distinct())
            edges_df = scratch.write(edge_counter.rows, "edges")
            scratch.keep_only(nodes_df, edges_df)
            partition_count = math.ceil(edge_counter.count / EDGES_PER_TASK)
            if partition_count == 0:
                break

            partitioned_df = (
                edges_df.repartitionByRange(partition_count, "a", "b")
                if partition_count > 1
                else edges_df.coalesce(1)
            )
            hashed_df = partitioned_df.select(
                *(xxhash64(lit(iteration), column).alias(column) for column in "ab")
            )
            labels_df = scratch.write(_compute_partition_labels(hashed_df), "labels")
            nodes_df = _relabel(nodes_df, "component", labels_df, iteration)
            if partition_count == 1:
                break

            nodes_df = scratch.write(nodes_df, "nodes")
            edges_df = _relabel(
                _relabel(edges_df, "a", labels_df, iteration), "b", labels_df, iteration
            )
        return materialize(nodes_df, "components")
