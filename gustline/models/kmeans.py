"""K-means with multiple restarts that share each pass over the data.

K-means needs restarts to be reliable, and each takes dozens of passes. Here one pass updates the
centres of all restarts, and each task emits only a few partial sums per centre. The partition
functions are closures, so executors do not need this package installed.
"""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, xxhash64

log = logging.getLogger(__name__)

NUM_RESTARTS = 10
MAX_STEPS = 100

# A restart has converged when an iteration reduces its inertia by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3

Batches = Iterator[pa.RecordBatch]


def _make_distance_fn(
    centres: np.ndarray,
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """Build a function returning a batch's points and (restart, centre, point) squared distances."""

    def compute_distances(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
        dims = range(points.shape[1])
        return points, sum(
            (centres[:, :, dim, None] - points[:, dim]) ** 2 for dim in dims
        )

    return compute_distances


def _sample_next_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sample one point per restart in proportion to weight times squared distance (k-means++).

    Each point gets an exponentially distributed key with that rate, and the smallest is selected.
    """
    compute_distances = _make_distance_fn(centres)
    centre_count = centres.shape[1]

    def sample_candidates(batches: Batches) -> Batches:
        for batch in batches:
            _, distances = compute_distances(batch)
            rates = batch["weight"].to_numpy() * (
                distances.min(axis=1) if centre_count else 1
            )
            random_bits = (
                batch["luck"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(batch.num_rows, -1)
                .T
            )
            with np.errstate(divide="ignore"):
                keys = -np.log(((random_bits >> 12) + 0.5) / 2**52) / rates
            candidates = batch["point"].take(keys.argmin(axis=1))
            yield pa.record_batch(
                {
                    "restart": np.arange(len(keys)),
                    "wait": keys.min(axis=1),
                    "point": candidates,
                }
            )

    hashes = array(
        *(xxhash64(lit(centre_count), lit(n), "point") for n in range(len(centres)))
    )
    candidates_df = points.withColumn("luck", hashes).mapInArrow(
        sample_candidates, "restart long, wait double, point array<double>"
    )
    sampled_df = candidates_df.groupBy("restart").agg(
        F.min(struct("wait", "point"))["point"]
    )
    return np.array([point for _, point in sorted(sampled_df.collect())])


def _run_lloyd_iteration(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each restart's inertia for ``centres``, and the cluster means as updated centres."""
    compute_distances = _make_distance_fn(centres)
    restart_count, centre_count, dim_count = centres.shape

    def aggregate_partition(batches: Batches) -> Batches:
        sums = np.zeros((restart_count, centre_count, dim_count + 2))
        for batch in batches:
            coordinates, distances = compute_distances(batch)
            for restart, restart_distances in enumerate(distances):
                terms = np.column_stack(
                    [
                        coordinates,
                        restart_distances.min(axis=0),
                        np.ones(batch.num_rows),
                    ]
                )
                membership = np.arange(centre_count)[
                    :, None
                ] == restart_distances.argmin(axis=0)
                sums[restart] += (membership * batch["weight"].to_numpy()) @ terms
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    sums_df = (
        points.mapInArrow(aggregate_partition, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(sums_df.collect())]).reshape(
        restart_count, centre_count, -1
    )
    weights = sums[:, :, -1:]
    new_centres = np.divide(
        sums[:, :, :dim_count], weights, out=centres.copy(), where=weights > 0
    )
    return sums[:, :, dim_count].sum(axis=1), new_centres


def fit_centres(points: DataFrame, centre_count: int, dim_count: int) -> np.ndarray:
    """Fit ``centre_count`` centres to ``point`` and ``weight`` rows and return the best restart's.

    The input must not be empty. With fewer distinct points than centres, some centres are duplicates.
    Logs a warning if any restart has not converged after ``MAX_STEPS`` iterations.
    """
    centres = np.empty((NUM_RESTARTS, 0, dim_count))
    for _ in range(centre_count):
        centres = np.concatenate(
            [centres, _sample_next_centres(points, centres)[:, None]], axis=1
        )

    inertias = np.full(NUM_RESTARTS, np.inf)
    for _ in range(MAX_STEPS):
        previous_inertias, (inertias, centres) = inertias, _run_lloyd_iteration(
            points, centres
        )
        unconverged = previous_inertias - inertias > _CONVERGENCE_TOLERANCE * inertias
        if not unconverged.any():
            break
    else:
        log.warning(
            "%d k-means restarts have not converged in %d steps",
            unconverged.sum(),
            MAX_STEPS,
        )
    return centres[inertias.argmin()]
