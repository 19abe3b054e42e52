"""Boosting computes gradient terms once per group of equivalent rows, and its sums match row-by-row aggregation."""

import numpy as np
import pyarrow as pa
import pytest

from tests.scale.boosted_rows import BINS, TRUE_LABELS
from tillwise.ml import boosting
from tillwise.ml.ensembles import FitSpec, reached_nodes
from tillwise.ml.objectives import GradientBoosting


@pytest.mark.parametrize("share", [1.0, 0.8])
def test_terms_are_computed_per_group_and_match_per_row_sums(monkeypatch, share):
    settings = GradientBoosting(
        rounds=3, max_depth=5, column_share=share, row_share=share
    )
    hashes = np.random.default_rng(0).integers(2**64, size=len(BINS), dtype=np.uint64)
    folds = np.arange(len(BINS)) % 3
    table = pa.table({"y": TRUE_LABELS, "fold_y": folds, "hash": hashes.view(np.int64)})
    input_sizes = []
    original_terms = GradientBoosting.terms
    monkeypatch.setattr(
        GradientBoosting,
        "terms",
        lambda *args: input_sizes.append(len(args[1])) or original_terms(*args),
    )

    state = boosting._FitState(FitSpec("y", settings, 0), [0, 1, 2], slice(0, 3))
    while state.finished < settings.rounds:
        state.start_tree(BINS.shape[1])
        split_terms, leaf_terms = original_terms(
            settings, state.votes(BINS, None), TRUE_LABELS
        )
        for round_no, _, sums in list(state.sums(table, BINS, None)):
            tree = state.growing[round_no]
            is_sampled = (folds != 0) & (hashes * tree.row_mixer <= share * 2**64)
            leaves = np.where(
                is_sampled, reached_nodes(tree.nodes, BINS).astype(int), -1
            )
            for key, actual in zip(*sums):
                if len(tree.open_leaves):
                    in_leaf = leaves == tree.open_leaves[key >> 32]
                    goes_left = (
                        BINS[in_leaf][:, None, tree.columns] <= tree.cuts()[key >> 32]
                    ).reshape(in_leaf.sum(), -1)
                    expected = split_terms[in_leaf, key & 0xFFFFFFFF] @ np.column_stack(
                        [goes_left, np.ones(in_leaf.sum())]
                    )
                else:
                    expected = leaf_terms[leaves == key].sum(axis=0, dtype=float)
                np.testing.assert_array_equal(actual, expected)
            tree_update = (
                tree.best_splits(sums)
                if len(tree.open_leaves)
                else tree.leaf_votes(sums)
            )
            state.advance(round_no, tree_update.tobytes())
    assert input_sizes[0] == 3 and max(input_sizes) < len(BINS) / 4
