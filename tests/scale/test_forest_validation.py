"""Tests for predicting with multiple forests pruned from the same base forest."""

from tests.scale.boosted_rows import BINS, make_training_set
from tillwise.ml import ensembles
from tillwise.ml.forests import Forest, ForestLearner


def test_each_base_tree_is_traversed_once_for_all_settings(spark, monkeypatch):
    param_grid = [
        Forest(trees=4, max_depth=depth, min_split=size)
        for depth in (1, 2, 6)
        for size in (2, 40, 999)
    ]
    forests = ForestLearner(make_training_set(spark)).fit(
        [ensembles.FitSpec("y", settings) for settings in param_grid]
    )
    features = BINS[:, :3].astype(float)
    traversals = []
    original_reached_nodes = ensembles.reached_nodes
    expected = [forest.predict(features).tolist() for forest in forests]
    monkeypatch.setattr(
        ensembles,
        "reached_nodes",
        lambda *args: traversals.append(1) or original_reached_nodes(*args),
    )
    assert [
        predictions.tolist()
        for predictions in ensembles.predict_each(forests, features)
    ] == expected
    assert len(traversals) == 4 and len(set(map(tuple, expected))) > 2
