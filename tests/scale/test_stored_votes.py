"""Tests for when boosting checkpoints per-row votes, which are far larger than the row itself with hundreds of classes."""

import pytest

from tests.scale.boosted_rows import make_training_set
from tillwise.ml import boosting
from tillwise.ml.ensembles import FitSpec
from tillwise.ml.objectives import GradientBoosting


def test_fit_with_few_trees_skips_vote_checkpoint_regardless_of_pass_count(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(
        boosting, "_store_votes", lambda *_: pytest.fail("The votes were stored.")
    )
    (ensemble,) = boosting.BoostingLearner(make_training_set(spark)).fit(
        [FitSpec("y", GradientBoosting(rounds=2, max_depth=2))]
    )
    assert len(ensemble.trees) == 2
