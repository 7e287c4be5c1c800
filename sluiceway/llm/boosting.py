"""Gradient-boosted trees over binary features, scored with a native column expression.

Spark aggregates the training examples into counts per distinct feature set, and the trees are
trained on those counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.llm.arrays import nested_literal

_RIDGE = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class FeatureSetCounts:
    """Distinct feature bitmasks, with the number of positive and negative examples for each."""

    features: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, with one row of `splits` and `leaves` per tree.

    `splits` holds the feature bit indices in level order, and `leaves` holds the leaf values.
    The predicted probability is `sigmoid(slope * margin + shift)`, where the margin is the sum of the tree outputs.
    """

    splits: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @property
    def depth(self) -> int:
        """The number of splits from a root to a leaf."""
        return self.splits.shape[1].bit_length()

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for a feature bitmask, which should be a column or lambda variable."""

        def score_tree(tree: Column) -> Column:
            levels = F.sequence(F.lit(1), F.lit(self.depth))
            node = F.aggregate(
                levels,
                F.lit(0),
                lambda idx, _: 2 * idx + 1 + F.getbit(features, tree["splits"][idx]),
            )
            return tree["leaves"][node - self.splits.shape[1]]

        trees = [
            {"splits": bits, "leaves": values}
            for bits, values in zip(self.splits.tolist(), self.leaves.tolist())
        ]
        ensemble = nested_literal(
            trees, "array<struct<splits: array<int>, leaves: array<double>>>"
        )
        margin = F.aggregate(
            ensemble, F.lit(0.0), lambda acc, tree: acc + score_tree(tree)
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.shift)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return predicted probabilities for in-memory bitmasks. This is the NumPy equivalent of `probability`."""
        return _sigmoid(self.slope * self._margins(features) + self.shift)

    def calibrated(self, held_out: FeatureSetCounts) -> BoostedTrees:
        """Return a copy with `slope` and `shift` fitted on held-out examples (Platt scaling)."""
        design = np.column_stack(
            (self._margins(held_out.features), np.ones(len(held_out.features)))
        )
        identity_params = np.array([1.0, 0.0])
        params = identity_params.copy()
        for _ in range(_NEWTON_STEPS):
            gradient, curvature = _compute_loss_derivatives(held_out, design @ params)
            hessian = design.T * curvature @ design + _RIDGE * np.eye(2)
            step = np.linalg.solve(
                hessian, design.T @ gradient + _RIDGE * (params - identity_params)
            )
            params -= step / max(1.0, 10 * np.abs(step).max())
        return replace(self, slope=float(params[0]), shift=float(params[1]))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(features))
        for bits, values in zip(self.splits, self.leaves):
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features >> bits[node] & 1)
            margins += values[node - len(bits)]
        return margins


def fit_boosted_trees(
    examples: FeatureSetCounts,
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially to minimize the logistic loss, taking one damped Newton step per tree."""
    feature_matrix = (examples.features[:, None] >> np.arange(63) & 1).astype(
        np.float64
    )
    margins = np.zeros(len(feature_matrix))
    splits = []
    leaves = []
    for _ in range(num_trees):
        derivatives = np.stack(_compute_loss_derivatives(examples, margins))
        node, bits = np.zeros(len(feature_matrix), np.int64), []
        for level in range(depth):
            best_splits = np.array(
                [
                    _find_best_split(
                        derivatives[:, node == idx], feature_matrix[node == idx]
                    )
                    for idx in range(2**level)
                ]
            )
            node = 2 * node + (examples.features >> best_splits[node] & 1)
            bits.extend(best_splits)
        gradient, curvature = (
            np.bincount(node, values, 2**depth) for values in derivatives
        )
        splits.append(bits)
        leaves.append(np.round(-learning_rate * gradient / (curvature + _RIDGE), 6))
        margins += leaves[-1][node]
    return BoostedTrees(np.array(splits), np.array(leaves))


def _find_best_split(derivatives: np.ndarray, feature_matrix: np.ndarray) -> int:
    right_sums = derivatives @ feature_matrix
    left_sums = derivatives.sum(axis=1, keepdims=True) - right_sums
    gain = right_sums[0] ** 2 / (right_sums[1] + _RIDGE) + left_sums[0] ** 2 / (
        left_sums[1] + _RIDGE
    )
    return int(np.argmax(np.round(gain, 6)))


def _compute_loss_derivatives(
    examples: FeatureSetCounts, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    predicted = _sigmoid(margins)
    count = examples.positives + examples.negatives
    return count * predicted - examples.positives, count * predicted * (1 - predicted)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
