"""Boosting bundles a customer's near-identical snapshots into one row and produces the same trees as row-by-row training."""

import numpy as np
import pyarrow as pa
import pytest

from tests.scale.boosted_rows import BINS, make_training_set
from tillwise.ml import boosting
from tillwise.ml.bundles import Neighbours
from tillwise.ml.ensembles import FitSpec
from tillwise.ml.histograms import pad_to_words
from tillwise.ml.objectives import AdaBoost, GradientBoosting


def make_snapshots() -> tuple[pa.Table, np.ndarray]:
    """Generate runs of 1 to 12 rows in which only the first and last features vary. The label depends on both."""
    rng = np.random.default_rng(3)
    bins = BINS[:, :20].repeat(rng.integers(1, 13, len(BINS)), axis=0)
    indices = np.arange(len(bins))
    bins[:, 0], bins[:, -1] = bins[:, 0] // 2 + indices % 12, indices % 7 * 9
    labels = (bins[:, 1] > 40).astype(int) + (bins[:, 0] > 35 + bins[:, -1] // 20)
    labels[rng.random(len(bins)) < 0.002] = 0
    return pa.table(
        {"y": labels, "fold_y": indices // 100 % 3, "hash": indices}
    ), pad_to_words(bins)


@pytest.mark.parametrize("depth, held_out", [(6, None), (6, 1), (2, None)])
def test_bundling_reduces_row_count_and_preserves_sums(depth, held_out):
    table, bins = make_snapshots()
    spec = FitSpec("y", GradientBoosting(rounds=4, max_depth=depth), held_out)
    state = boosting._FitState(spec, [0, 1, 2], slice(0, 3))
    stored_votes = None
    while state.finished < spec.settings.rounds:
        state.start_tree(20)
        if len(state.recent) == 2:
            stored_votes, state.recent = state.votes(bins, stored_votes), []
        bundles = boosting._select_bundles(
            Neighbours.among(bins), table, stored_votes, [state]
        )
        assert bundles.sizes.sum() == len(bins) > 2 * len(bundles.sizes)
        expected = list(state.sums(table, bins, stored_votes))
        np.testing.assert_equal(
            list(state.sums(table, bins, stored_votes, bundles=bundles)), expected
        )
        for round_no, _, sums in expected:
            tree = state.growing[round_no]
            tree_update = (
                tree.best_splits(sums)
                if len(tree.open_leaves)
                else tree.leaf_votes(sums)
            )
            state.advance(round_no, tree_update.tobytes())


@pytest.mark.parametrize("settings", [GradientBoosting(row_share=0.8), AdaBoost()])
def test_bundling_is_skipped_when_it_would_change_sums(settings):
    table, bins = make_snapshots()
    state = boosting._FitState(FitSpec("y", settings), [0, 1, 2], slice(0, 3))
    assert (
        boosting._select_bundles(Neighbours.among(bins), table, None, [state]) is None
    )


def test_dissimilar_rows_are_not_bundled():
    assert (
        Neighbours.among(np.random.default_rng(0).permutation(make_snapshots()[1]))
        is None
    )


def test_training_rows_are_packed_into_batches(spark):
    assert (
        boosting.BoostingLearner(make_training_set(spark), partitions=2)._rows.count()
        == 2
    )
