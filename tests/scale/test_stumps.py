"""Tests for the cost of AdaBoost decision stumps, which evaluate every threshold of every feature."""

import tracemalloc

import numpy as np

from tests.scale.boosted_rows import BINS, TRUE_LABELS, make_training_set
from tillwise.ml.boosting import BoostingLearner
from tillwise.ml.ensembles import FitSpec
from tillwise.ml.histograms import Block, GrowingTree
from tillwise.ml.objectives import AdaBoost


def test_stump_histograms_cover_all_thresholds_with_bounded_memory():
    terms, _ = AdaBoost().terms(
        np.random.default_rng(0).normal(size=(len(BINS), 3)), TRUE_LABELS
    )
    tree = GrowingTree(AdaBoost(), 0, BINS.shape[1])
    block = Block(BINS, np.zeros(len(BINS), np.uint64))
    tracemalloc.start()
    (sums,) = tree.histograms(block, terms)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * 2**20
    expected = np.column_stack(
        [*(terms.T @ (BINS <= threshold) for threshold in range(63)), terms.sum(axis=0)]
    )
    np.testing.assert_allclose(sums.values, expected, rtol=1e-12)


def test_shorter_fit_reuses_first_trees_of_longer_fit(spark, monkeypatch):
    learner = BoostingLearner(make_training_set(spark))
    trained_specs = []
    short_spec = FitSpec("y", AdaBoost(1))
    long_spec = FitSpec("y", AdaBoost(2))
    ((standalone_tree,),), original_boost = [
        ensemble.trees for ensemble in learner.fit([short_spec])
    ], learner._boost
    monkeypatch.setattr(
        learner,
        "_boost",
        lambda specs: trained_specs.extend(specs) or original_boost(specs),
    )
    (_, _), (reused_tree,) = [
        ensemble.trees for ensemble in learner.fit([long_spec, short_spec])
    ]
    assert trained_specs == [long_spec]
    assert (reused_tree.nodes.tolist(), reused_tree.votes.tolist()) == (
        standalone_tree.nodes.tolist(),
        standalone_tree.votes.tolist(),
    )
