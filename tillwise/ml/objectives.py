"""Multiclass training objectives for gradient boosting and AdaBoost.

Given the current raw scores, each objective computes per-row weights and targets for split finding, plus terms
whose per-leaf sums determine the leaf values. All are additive over rows, so they can be aggregated across tasks.
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np

# Quantized terms sum without rounding error, so trees do not depend on row or task order.
SPLIT_GRID, LEAF_GRID = 2.0**-12, 2.0**-22
# Smaller residuals are ignored in split finding, which keeps each row sparse regardless of the number of classes.
MIN_RESIDUAL = 2.0**-7
# Cap on a leaf's Newton step, which would otherwise be huge for a low-probability class.
MAX_STEP = 10.0
# Lower bound on AdaBoost's class probabilities and error rate, which keeps their logarithms finite.
MIN_CLASS_SHARE = 1e-6


def _quantize(terms: np.ndarray, step: float) -> np.ndarray:
    return np.ascontiguousarray(np.rint(terms / step) * step)


def _softmax_derivatives(
    raw_scores: np.ndarray, y_true: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # Column-major order makes summing across a few classes several times faster.
    raw_scores = np.asfortranarray(raw_scores)
    probabilities = np.exp(raw_scores - raw_scores.max(axis=1, keepdims=True))
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    residuals = -probabilities
    residuals[np.arange(len(y_true)), y_true] += 1
    return residuals, probabilities * (1 - probabilities)


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting of the softmax loss, with one multi-output tree per round.

    A row's weight is the trace of its Hessian. Columns and rows are resampled for each tree.
    With ``overlap``, trees are pipelined: each starts one level behind the previous one, which saves most passes.
    """

    rounds: int = 30
    rate: float = 0.1
    max_depth: int = 8
    min_leaf_weight: int = 1
    min_split_gain: float = 0.0
    column_share: float = 1.0
    row_share: float = 1.0
    overlap: bool = True
    smoothing: ClassVar[float] = 1.0

    def terms(
        self, raw_scores: np.ndarray, y_true: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-row split terms (weight and class residuals) and leaf terms (class residuals and Hessians)."""
        residuals, hessians = _softmax_derivatives(raw_scores, y_true)
        sparse_residuals = residuals * (np.abs(residuals) >= MIN_RESIDUAL)
        split_terms = _quantize(
            np.column_stack([hessians.sum(axis=1), sparse_residuals]), SPLIT_GRID
        )
        return split_terms, _quantize(np.hstack([residuals, hessians]), LEAF_GRID)

    def leaf_votes(self, sums: np.ndarray) -> np.ndarray:
        """Compute each node's per-class output values from its summed leaf terms."""
        residuals, hessians = np.hsplit(sums, 2)
        return self.rate * np.clip(
            residuals / (hessians + self.smoothing), -MAX_STEP, MAX_STEP
        )


@dataclass(frozen=True)
class AdaBoost:
    """Decision stumps boosted with 'SAMME' or 'SAMME.R' (Zhu, Zou, Rosset and Hastie, "Multi-class AdaBoost", 2009).

    In both variants a row's weight reduces to ``exp(-score)``, using the raw score of its true class.
    """

    rounds: int = 20
    variant: str = "SAMME"
    max_depth: ClassVar[int] = 1
    min_leaf_weight: ClassVar[float] = 1e-300
    min_split_gain: ClassVar[float] = 0.0
    column_share: ClassVar[float] = 1.0
    row_share: ClassVar[float] = 1.0
    overlap: ClassVar[bool] = False
    smoothing: ClassVar[float] = 1e-300

    def terms(
        self, raw_scores: np.ndarray, y_true: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return split and leaf terms as weighted one-hot labels. Split terms prepend the weight to give the Gini gain."""
        true_class_idx = np.arange(len(y_true)), y_true
        weights = np.zeros(raw_scores.shape)
        weights[true_class_idx] = np.exp(-raw_scores[true_class_idx].astype(float))
        return np.column_stack([weights.sum(axis=1), weights]), weights

    def leaf_votes(self, sums: np.ndarray) -> np.ndarray:
        """Compute each node's per-class output values from its total weight per class."""
        num_classes = sums.shape[1]
        if self.variant == "SAMME.R":
            log_probs = np.log(
                np.maximum(
                    sums / (sums.sum(axis=1, keepdims=True) + self.smoothing),
                    MIN_CLASS_SHARE,
                )
            )
            return log_probs - log_probs.mean(axis=1, keepdims=True)
        error = np.clip(
            1 - sums.max(axis=1).sum() / (sums.sum() + self.smoothing),
            MIN_CLASS_SHARE,
            1 - MIN_CLASS_SHARE,
        )
        return (
            max(np.log((1 - error) / error * (num_classes - 1)), 0)
            * np.eye(num_classes)[sums.argmax(axis=1)]
        )


Boosting = GradientBoosting | AdaBoost

# Hyperparameter search spaces: four greedy stages, a single grid for short models, and the AdaBoost grid.
BOOSTING_STAGES = (
    {"max_depth": (8, 10, 12), "min_leaf_weight": (1, 3, 5)},
    {"min_split_gain": (0.0, 0.1, 0.2)},
    {"column_share": (0.6, 0.7, 0.8, 0.9), "row_share": (0.6, 0.7, 0.8, 0.9)},
    {"rate": (0.01, 0.05, 0.1)},
)
SHORT_BOOSTING_GRID = {
    "min_split_gain": (0.0, 0.1, 0.2, 0.3, 0.4),
    "max_depth": (7, 10),
    "min_leaf_weight": (1, 5),
}
ADABOOST_GRID = {"rounds": (5, 20), "variant": ("SAMME", "SAMME.R")}
