"""A factorisation machine (Rendle 2010) over sparse rows, with its gradient for the logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeflow.llm.blocks import lengths_to_offsets, ranges
from spokeflow.llm.training import sigmoid

SPARSE_ROW = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row r consists of ``features[bounds[r]:bounds[r + 1]]`` and the corresponding slice of ``values``.
    Each row has at least one feature and no duplicate features.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ListArray) -> SparseRows:
        features, values = (column.to_numpy() for column in rows.flatten().flatten())
        return cls(
            lengths_to_offsets(pc.list_value_length(rows).to_numpy()),
            features.astype(np.intp),
            values,
        )

    def to_arrow(self) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [self.features.astype(np.int32), self.values], ["feature", "value"]
        )
        return pa.ListArray.from_arrays(self.bounds, entries)

    def take(self, indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = ranges(self.bounds[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def dot(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.features) * self.values**power, self.bounds[:-1]
        )


class FactorizationMachine:
    """A view over flat ``parameters``: the linear weights, then each latent factor, with one value per feature."""

    def __init__(self, parameters: np.ndarray, feature_count: int):
        self._table = parameters.reshape(-1, feature_count)
        self.weights, self.factors = self._table[0], self._table[1:]

    @staticmethod
    def initial_parameters(feature_count: int, rank: int) -> np.ndarray:
        factors = np.random.default_rng(0).normal(0, 0.01, rank * feature_count)
        return np.append(np.zeros(feature_count), factors).astype(np.float32)

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss, in the same flat layout as the parameters."""
        log_odds, sums = self._forward(rows)
        errors = (sigmoid(log_odds) - labels) / len(labels)
        lengths = np.diff(rows.bounds)

        def sum_by_feature(row_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows.features,
                np.repeat(row_weights, lengths) * values,
                len(self.weights),
            )

        gradient = np.array(
            [sum_by_feature(errors * factor, rows.values) for factor in (1, *sums)],
            self._table.dtype,
        )
        gradient[1:] -= self.factors * sum_by_feature(errors, rows.values**2).astype(
            gradient.dtype
        )
        return gradient.ravel()

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and per-factor sums.

        Pairwise interactions are computed in linear time as 0.5 * (square of the sum - sum of the squares).
        """
        sums = np.array([rows.dot(factor) for factor in self.factors])
        squares = rows.dot((self.factors**2).sum(0), power=2)
        return rows.dot(self.weights) + 0.5 * ((sums**2).sum(0) - squares), sums
