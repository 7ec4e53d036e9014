"""k-means with several restarts that share each pass over the data.

Unlike MLlib's implementation, the result is independent of partitioning: initial centres are sampled
using hashes of the row IDs, and means use fixed-point sums. Only centres and per-cluster totals are
collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from spokeflow.plans.chunks import map_chunks

logger = logging.getLogger(__name__)

_FIXED_POINT = 2.0**40

# Vectors are wide, so they are processed in chunks small enough to fit in the CPU cache.
_map_vectors = partial(map_chunks, chunk_rows=10_000)


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    Rows are assigned to the nearest of ``centres``; ``means`` and ``sizes`` describe the resulting clusters.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Replace ``vector`` with its ``cluster`` and its ``squared_distance`` from that cluster's mean."""
        schema = (
            df.drop("vector")
            .selectExpr("*", "0 AS cluster", "0D AS squared_distance")
            .schema
        )
        return _map_vectors(
            df,
            partial(_assign_clusters, self.centres, self.means),
            schema.simpleString(),
        )


def fit_kmeans(
    df: DataFrame, key: str, k: int, restarts: int = 10, tolerance: float = 0.005
) -> Clustering:
    """Cluster a ``vector`` column of proportions that sum to 1, with ``key`` identifying the rows.

    Iteration stops when the fraction of rows that would change cluster in the best restart is at most ``tolerance``.
    """
    previous = centres = _init_centroids(df, key, k, restarts)
    if not centres.size:
        return Clustering(centres[0], centres[0], np.zeros(0))
    previous_sizes = None
    while True:
        totals = _cluster_totals(df, previous, centres)
        sums = totals[..., :-3]
        sizes = totals[..., -3]
        errors = totals[..., -2]
        reassignments = totals[..., -1]
        best = errors.sum(axis=1).argmin()
        logger.info("The best restart has a squared error of %.6g", errors[best].sum())
        if (
            previous_sizes is not None
            and reassignments[best].sum() <= tolerance * sizes[best].sum()
        ):
            return Clustering(previous[best], centres[best], previous_sizes[best])
        means = np.where(
            sizes[..., None] > 0, sums / np.maximum(sizes[..., None], 1), centres
        )
        previous = centres
        previous_sizes = sizes
        centres = means


def _init_centroids(df: DataFrame, key: str, k: int, restarts: int) -> np.ndarray:
    """Initialise with k-means++, sampling rows in proportion to their squared distance from the nearest centre."""
    centres = np.zeros((restarts, 0, 0))
    for cluster_id in range(k):
        hashes = expr(
            f"transform(sequence(1, {restarts}), restart -> xxhash64({key}, restart, {cluster_id}))"
        )
        hashed = df.select("vector", hashes.alias("lots"))
        candidates = _map_vectors(
            hashed,
            partial(_sample_centroid_candidates, centres),
            "restart bigint, wait double, vector array<double>",
        )
        selected = sorted(
            candidates.groupBy("restart")
            .agg(F.min(struct("wait", "vector")).vector)
            .collect()
        )
        if not selected:
            break
        new_centres = np.array([vector for _, vector in selected])[:, None]
        centres = (
            np.concatenate([centres, new_centres], axis=1)
            if cluster_id
            else new_centres
        )
    return centres


def _cluster_totals(
    df: DataFrame, previous: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the vector sum, row count, squared error and reassignment count, in order, per restart and cluster."""
    subtotals = _map_vectors(
        df.select("vector"),
        partial(_partial_cluster_totals, previous, centres),
        "slot bigint, total bigint",
    )
    totals = sorted(
        subtotals.groupBy("slot")
        .agg(F.sum(col("total").cast("decimal(28, 0)")))
        .collect()
    )
    return (
        np.array([float(total) for _, total in totals]).reshape(*centres.shape[:2], -1)
        / _FIXED_POINT
    )


def _sample_centroid_candidates(centres: np.ndarray, chunk: pa.Table) -> pa.Table:
    """Sample one row per restart by taking the smallest exponentially distributed key.

    Each row's rate is its squared distance from the nearest centre, or 1 if there are no centres yet.
    """
    vectors = _to_matrix(chunk, "vector")
    sample_keys = -np.log((_to_matrix(chunk, "lots").view(np.uint64) + 1.0) / 2.0**64).T
    if centres.size:
        sample_keys = sample_keys / np.maximum(
            [_squared_distances(vectors, seeds).min(axis=0) for seeds in centres],
            1e-300,
        )
    candidates = vectors[sample_keys.argmin(axis=1)]
    return pa.table(
        {
            "restart": np.arange(len(sample_keys)),
            "wait": sample_keys.min(axis=1),
            "vector": candidates.tolist(),
        }
    )


def _partial_cluster_totals(
    previous: np.ndarray, centres: np.ndarray, chunk: pa.Table
) -> pa.Table:
    vectors, totals = _to_matrix(chunk, "vector"), []
    for previous_centres, current_centres in zip(previous, centres):
        distances = _squared_distances(vectors, current_centres)
        labels = distances.argmin(axis=0)
        reassigned = labels != _squared_distances(vectors, previous_centres).argmin(
            axis=0
        )
        values = np.column_stack(
            [vectors, np.ones(len(vectors)), distances.min(axis=0), reassigned]
        )
        fixed_point_values = np.rint(values * _FIXED_POINT).astype(np.int64)
        totals += [
            fixed_point_values[labels == cluster_id].sum(axis=0)
            for cluster_id in range(len(current_centres))
        ]
    flat_totals = np.concatenate(totals)
    return pa.table({"slot": np.arange(len(flat_totals)), "total": flat_totals})


def _assign_clusters(
    centres: np.ndarray, means: np.ndarray, chunk: pa.Table
) -> pa.Table:
    vectors = _to_matrix(chunk, "vector")
    labels = _squared_distances(vectors, centres).argmin(axis=0)
    assigned = chunk.drop_columns("vector").append_column(
        "cluster", pa.array(labels, pa.int32())
    )
    return assigned.append_column(
        "squared_distance", pa.array(((vectors - means[labels]) ** 2).sum(axis=1))
    )


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([((vectors - centre) ** 2).sum(axis=1) for centre in centres])


def _to_matrix(chunk: pa.Table, column: str) -> np.ndarray:
    return (
        chunk[column].combine_chunks().flatten().to_numpy().reshape(chunk.num_rows, -1)
    )
