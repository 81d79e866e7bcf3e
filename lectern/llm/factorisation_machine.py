"""A factorisation machine for sparse rows (Rendle, "Factorization machines", 2010).

Every feature has a weight and a short vector of latent factors; two features interact through the
dot product of their factors. The sum over all pairs takes linear time, because it equals half of
``|sum(v * x)|^2 - sum(|v * x|^2)``.
"""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lectern.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)

BATCH_SIZE = 32
# Small datasets train for extra epochs to reach about this many batches.
MIN_BATCHES = 400
LEARNING_RATE = 0.1
WEIGHT_PENALTY = 1e-3
FACTOR_PENALTY = 5e-2


class SparseRows(NamedTuple):
    """Rows in CSR format. Row ``i`` starts at ``offsets[i]`` and has no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        indices = concat_ranges(self.offsets[row_indices], counts)
        return SparseRows(
            self.features[indices], self.values[indices], counts_to_offsets(counts)
        )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, each entry's scaled factors, and their per-row sums."""
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        pooled = segment_sums(scaled, rows.offsets)
        entry_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        pair_terms = np.einsum("ij,ij->i", pooled, pooled) / 2
        return (
            self.bias
            + segment_sums(entry_terms.astype(np.float64), rows.offsets)
            + pair_terms,
            scaled,
            pooled,
        )

    def descend(
        self, rows: SparseRows, labels: np.ndarray, accumulator: np.ndarray
    ) -> None:
        """Take one AdaGrad step on the log loss, adding squared gradients to ``accumulator``."""
        logits, scaled, pooled = self._forward(rows)
        row_ids = segment_ids(rows.offsets)
        weight_grads = (_sigmoid(logits) - labels).astype(np.float32)[
            row_ids
        ] * rows.values
        entry_grads = np.column_stack(
            [weight_grads, weight_grads[:, None] * (pooled[row_ids] - scaled)]
        )
        order = np.argsort(rows.features)
        feature_offsets = run_offsets(rows.features[order])
        active_features = rows.features[order[feature_offsets[:-1]]]
        gradient = segment_sums(entry_grads[order], feature_offsets)
        gradient[:, 0] += WEIGHT_PENALTY * self.weights[active_features]
        gradient[:, 1:] += FACTOR_PENALTY * self.factors[active_features]
        accumulator[active_features] += gradient**2
        step = LEARNING_RATE * gradient / np.sqrt(accumulator[active_features])
        self.weights[active_features] -= step[:, 0]
        self.factors[active_features] -= step[:, 1:]


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int,
    epochs: int,
    seed: int = 0,
) -> FactorisationMachine:
    """Fit a model to 0/1 labels over ``width`` features. With no rows, it always predicts 0.5.

    10% of the rows are held out for validation to select the best epoch. Unseen features keep
    zero weights and factors.
    """
    rng = np.random.default_rng(seed)
    factors = np.zeros((width, rank), np.float32)
    seen_features = np.unique(rows.features)
    factors[seen_features] = rng.normal(0, 0.02, (len(seen_features), rank))
    odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    best_model = model = FactorisationMachine(
        float(np.log(odds)), np.zeros(width, np.float32), factors
    )
    if not len(labels):
        return model

    val_indices, train_indices = np.split(
        rng.permutation(len(labels)), [len(labels) // 10]
    )
    val_rows = rows.take(val_indices)
    signs = 1.0 - 2.0 * labels[val_indices]
    num_batches = -(-len(train_indices) // BATCH_SIZE)
    accumulator = np.full((width, rank + 1), 0.1, np.float32)
    best_loss = np.inf
    for _ in range(max(epochs, MIN_BATCHES // num_batches)):
        for batch in np.array_split(rng.permutation(train_indices), num_batches):
            model.descend(rows.take(batch), labels[batch], accumulator)
        if (loss := np.logaddexp(0, signs * model.logits(val_rows)).sum()) <= best_loss:
            best_model, best_loss = deepcopy(model), loss
    return best_model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
