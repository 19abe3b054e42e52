"""Tests for reusing leaf histograms across fits in a hyperparameter grid."""

import numpy as np
import pyarrow as pa

from tests.scale.boosted_rows import BINS, TRUE_LABELS
from tillwise.ml import boosting, histograms
from tillwise.ml.ensembles import FitSpec
from tillwise.ml.objectives import GradientBoosting


def test_leaf_histogram_is_computed_once_for_fits_with_same_sampling_and_split_candidates(
    monkeypatch,
):
    compatible = [{}, {"min_split_gain": 0.4}, {"max_depth": 10, "min_leaf_weight": 5}]
    incompatible = [{"max_depth": 4}, {"row_share": 0.5}, {"column_share": 0.5}]
    states = [
        boosting._FitState(
            FitSpec("y", GradientBoosting(**params)), [0, 1, 2], slice(3)
        )
        for params in compatible + incompatible
    ]
    for state in states:
        state.start_tree(BINS.shape[1])
    table = pa.table({"y": TRUE_LABELS, "hash": np.arange(len(TRUE_LABELS))})

    def compute_packed_sums(cache: list | None) -> list[bytes]:
        return [
            sums.packed()
            for state in states
            for *_, sums in state.sums(table, BINS, None, cache)
        ]

    expected = compute_packed_sums(None)
    calls = []
    original_sums_by_cut = histograms._sums_by_cut
    monkeypatch.setattr(
        histograms,
        "_sums_by_cut",
        lambda *args: calls.append(1) or original_sums_by_cut(*args),
    )
    assert compute_packed_sums([]) == expected and len(calls) == 1 + len(incompatible)
