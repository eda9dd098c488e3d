"""Gradient-boosted trees that score PII candidates, with calibrated thresholds, compiled to SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelcast.llm.pii_candidates import MAX_FEATURE_VALUE
from panelcast.llm.spans import let

_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1
_DEFAULT_THRESHOLD = 0.5


class Split(NamedTuple):
    """A tree node: ``low`` applies if the feature is at most ``limit``. Leaves are log-odds."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


class Examples(NamedTuple):
    """Labelled candidates: their kinds, feature matrix and boolean PII labels."""

    kinds: np.ndarray
    features: np.ndarray
    personal: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        """Filter the examples by a boolean mask."""
        return Examples(*(values[mask] for values in self))


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble with Platt scaling coefficients and a decision threshold per kind."""

    trees: Sequence[Split | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training: Examples,
        holdout: Examples,
        n_trees: int,
        max_depth: int,
        miss_cost: float,
    ) -> "PiiModel":
        """Fit boosted trees with logistic loss, then calibrate on the holdout set."""
        trees = []
        margins = np.zeros(len(training.personal))
        for _ in range(n_trees):
            probs = _sigmoid(margins)
            residuals = training.personal - probs
            hessians = probs * (1 - probs)
            trees.append(_grow_tree(training.features, residuals, hessians, max_depth))
            margins += _predict(trees[-1], training.features)
        margins = sum(_predict(tree, holdout.features) for tree in trees)
        slope, intercept = _fit_platt_scaling(margins, holdout.personal)
        probs = _sigmoid(slope * margins + intercept)
        kind_masks = {
            str(kind): holdout.kinds == kind for kind in np.unique(holdout.kinds)
        }
        thresholds = {
            kind: _min_cost_threshold(probs[mask], holdout.personal[mask], miss_cost)
            for kind, mask in kind_masks.items()
        }
        return cls(trees, slope, intercept, thresholds)

    def probability_sql(self, features: str) -> str:
        """Build SQL that computes the calibrated probability from a feature array."""
        margin = " + ".join(map(_tree_sql, self.trees))
        log_odds = f"{self.slope!r}D * ({margin}) + {self.intercept!r}D"
        return let(f"1 / (1 + exp(-({log_odds})))", x=features)

    def threshold_sql(self, kind: str) -> str:
        """Build SQL for the minimum probability at which a span of the given kind is redacted."""
        cases = " ".join(
            f"WHEN '{name}' THEN {value!r}D" for name, value in self.thresholds.items()
        )
        return f"CASE {kind} {cases} ELSE {_DEFAULT_THRESHOLD}D END"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
):
    """Fit a regression tree whose leaf values are regularised Newton steps."""

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    def accumulate_bins(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(feature, values, MAX_FEATURE_VALUE + 1)
            for feature in features.T
        ]
        return np.cumsum(histograms, axis=1)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if max_depth:
        left_residual = accumulate_bins(residuals)
        left_hessian = accumulate_bins(hessians)
        scores = score_node(left_residual, left_hessian) + score_node(
            residual_sum - left_residual, hessian_sum - left_hessian
        )
        feature, threshold = map(int, np.unravel_index(scores.argmax(), scores.shape))
        if (
            scores[feature, threshold]
            > score_node(residual_sum, hessian_sum) + _MIN_GAIN
        ):
            is_left = features[:, feature] <= threshold
            children = (
                _grow_tree(features[m], residuals[m], hessians[m], max_depth - 1)
                for m in (is_left, ~is_left)
            )
            return Split(feature, threshold, *children)
    return float(_LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY))


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left = _predict(tree.low, features)
    right = _predict(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.limit, left, right)


def _tree_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF(x[{tree.feature}] <= {tree.limit}, {_tree_sql(tree.low)}, {_tree_sql(tree.high)})"


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins, with smoothed targets as in Platt (1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost.

    Ties are broken by distance to the Bayes-optimal threshold.
    """

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        cost = miss_cost * (labels & ~predicted).sum() + (predicted & ~labels).sum()
        return cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=compute_cost)
