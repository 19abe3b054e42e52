"""Tests that compare the learners with reference implementations, MLlib and each other."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from tillwise.ml import boosting
from tillwise.ml.boosting import BoostingLearner
from tillwise.ml.ensembles import Ensemble, FitSpec, reached_nodes, sum_votes
from tillwise.ml.forests import Forest, ForestLearner
from tillwise.ml.histograms import Block, GrowingTree
from tillwise.ml.inputs import Scaling
from tillwise.ml.objectives import AdaBoost, GradientBoosting
from tillwise.ml.splits import TrainingSet
from tillwise.ml.tuning import search, get_best_params
from tillwise.scratch import materialize

# Synthetic data with three noisy classes. The features have low cardinality, so binning is lossless.
_rng = np.random.default_rng(5)
INPUTS = _rng.integers(0, 9, size=(600, 5)).astype(float)
TRUE_LABELS = np.digitize(
    INPUTS[:, 0] + INPUTS[:, 1] / 2 + _rng.normal(0, 1.5, 600), [4, 8]
)
CLASSES = [10, 30, 40]
FOLDS = np.arange(600) % 3
CANDIDATE_SPLITS = [
    INPUTS[:, feature] <= threshold for threshold in range(8) for feature in range(5)
]


@pytest.fixture(scope="module")
def training(spark):
    train_rows = [
        (0, n, CLASSES[TRUE_LABELS[n]], False, int(FOLDS[n]), INPUTS[n].tolist())
        for n in range(600)
    ]
    schema = "snapshot_date int, customer_id long, y int, is_test boolean, fold_y int, vector array<double>"
    mislabelled_test_rows = [
        (0, 600 + n, 99, True, None, INPUTS[n].tolist()) for n in range(300)
    ]
    df = materialize(spark.createDataFrame(train_rows + mislabelled_test_rows, schema))
    return TrainingSet(
        df,
        Scaling("abcde", [0] * 5, [1] * 5),
        {"y": dict(zip(CLASSES, np.bincount(TRUE_LABELS)))},
        3,
        None,
    )


def reference_adaboost(rounds: int, variant: str) -> np.ndarray:
    weights, votes, targets = (
        np.full(600, 1 / 600),
        np.zeros((600, 3)),
        np.eye(3)[TRUE_LABELS],
    )

    def class_probs(mask: np.ndarray) -> np.ndarray:
        return np.average(targets[mask], axis=0, weights=weights[mask])

    for _ in range(rounds):
        left = min(
            CANDIDATE_SPLITS,
            key=lambda left: sum(
                weights[mask].sum() * (1 - class_probs(mask) @ class_probs(mask))
                for mask in (left, ~left)
            ),
        )
        probs = np.where(left[:, None], class_probs(left), class_probs(~left))
        if variant == "SAMME":
            misclassified = probs.argmax(axis=1) != TRUE_LABELS
            alpha = np.log(
                (1 - weights @ misclassified) / (weights @ misclassified)
            ) + np.log(2)
            votes += alpha * np.eye(3)[probs.argmax(axis=1)]
            weights = weights * np.exp(alpha * misclassified)
        else:
            log_probs = np.log(np.maximum(probs, 1e-6))
            votes += 2 * (log_probs - log_probs.mean(axis=1, keepdims=True))
            weights = weights * np.exp(
                -2 / 3 * (np.where(targets == 1, 1, -1 / 2) * log_probs).sum(axis=1)
            )
        weights /= weights.sum()
    return np.take(CLASSES, votes.argmax(axis=1))


def test_adaboost_matches_reference_implementation(training):
    specs = [FitSpec("y", AdaBoost(8, variant)) for variant in ("SAMME", "SAMME.R")]
    for spec, ensemble in zip(specs, BoostingLearner(training).fit(specs)):
        assert (
            ensemble.predict(INPUTS).tolist()
            == reference_adaboost(8, spec.settings.variant).tolist()
        )


def test_gradient_boosting_takes_newton_steps_on_best_splits(training):
    logits = np.zeros((600, 3))
    for _ in range(4):
        probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        residuals, hessians = np.eye(3)[TRUE_LABELS] - probs, probs * (1 - probs)
        split_scores = [
            sum(
                (residuals[mask].sum(axis=0) ** 2).sum() / (hessians[mask].sum() + 1)
                for mask in (left, ~left)
            )
            for left in CANDIDATE_SPLITS
        ]
        left = CANDIDATE_SPLITS[np.argmax(split_scores)]
        for mask in (left, ~left):
            logits[mask] += (
                0.5 * residuals[mask].sum(axis=0) / (hessians[mask].sum(axis=0) + 1)
            )
    params = GradientBoosting(rounds=4, rate=0.5, max_depth=1, overlap=False)
    (ensemble,) = BoostingLearner(training).fit([FitSpec("y", params)])
    np.testing.assert_allclose(sum_votes(ensemble.trees, INPUTS, 3), logits, atol=1e-4)


def test_trees_are_invariant_to_partitioning_fan_in_batching_and_checkpointing(
    training, monkeypatch
):
    params = GradientBoosting(rounds=5, max_depth=5)
    specs = [
        FitSpec("y", params),
        FitSpec("y", replace(params, row_share=0.7, column_share=0.6), 1),
        FitSpec("y", AdaBoost(2), 0),
    ]
    single_partition_models = BoostingLearner(training, partitions=1).fit(specs)
    for name, value in {
        "FAN_IN": 3,
        "PASSES_PER_CHECKPOINT": 4,
        "VOTES_PER_ROW": 6,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    for expected, actual in zip(
        single_partition_models,
        BoostingLearner(training, partitions=8).fit(specs),
        strict=True,
    ):
        for (expected_nodes, expected_votes), (nodes, votes) in zip(
            expected.trees, actual.trees, strict=True
        ):
            assert (
                nodes[["feature", "threshold"]].tolist()
                == expected_nodes[["feature", "threshold"]].tolist()
            )
            np.testing.assert_allclose(votes, expected_votes, atol=1e-6)


def test_histograms_contain_exactly_the_observed_classes():
    labels = np.arange(600) % 7 * 50
    terms, _ = GradientBoosting().terms(np.zeros((600, 400), np.float32), labels)
    tree = GrowingTree(GradientBoosting(), 0, 5)
    bins = (7 * INPUTS).astype(np.uint8)
    (sums,) = tree.histograms(Block(bins, np.zeros(600, np.uint64)), terms)
    assert sums.keys.tolist() == [0, *(1 + np.unique(labels))]
    masks = [
        bins[:, feature] <= threshold
        for threshold in (15, 31, 47)
        for feature in range(5)
    ] + [slice(None)]
    np.testing.assert_array_equal(
        sums.values.T,
        [terms[mask].sum(axis=0, dtype=float)[sums.keys] for mask in masks],
    )


def test_overlapping_and_sequential_trees_have_comparable_loss(training):
    def log_loss(ensemble: Ensemble) -> float:
        logits = sum_votes(ensemble.trees, INPUTS, 3)
        return np.mean(
            (np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(600), TRUE_LABELS])[
                FOLDS == 0
            ]
        )

    specs = [
        FitSpec("y", GradientBoosting(rounds=12, max_depth=4, overlap=overlap), 0)
        for overlap in (False, True)
    ]
    sequential, overlapping = BoostingLearner(training).fit(specs)
    assert len(overlapping.trees) == 12
    assert log_loss(overlapping) <= 1.05 * log_loss(sequential) < 0.75 * np.log(3)


def test_boosting_regularization_limits_tree_growth(training):
    limits = [{}, {"max_depth": 2}, {"min_leaf_weight": 40}, {"min_split_gain": 1e6}]
    ensembles = BoostingLearner(training).fit(
        [FitSpec("y", GradientBoosting(rounds=1, **limit)) for limit in limits]
    )
    unconstrained, depth_limited, weight_limited, gain_limited = (
        np.unique_counts(reached_nodes(ensemble.trees[0].nodes, INPUTS)).counts
        for ensemble in ensembles
    )
    assert (
        len(unconstrained) > 20
        and len(depth_limited) == 4
        and weight_limited.min() >= 60
        and len(gain_limited) == 1
    )


def test_forest_matches_mllib_and_stricter_params_prune_trees(training):
    param_sets = [
        Forest(trees=5, max_depth=6),
        Forest(trees=5, max_depth=2),
        Forest(trees=5, max_depth=6, min_split=2 * len(INPUTS)),
    ]
    unpruned, shallow, unsplit = ForestLearner(training).fit(
        [FitSpec("y", params) for params in param_sets]
    )
    train_df = training.training_rows().selectExpr(
        "*", "double(int(y > 10) + int(y > 30)) AS label"
    )
    train_df = train_df.withColumn("features", array_to_vector("vector"))
    model = RandomForestClassifier(
        numTrees=5, maxDepth=6, featureSubsetStrategy="sqrt", seed=0
    ).fit(train_df)
    expected = [
        row.rawPrediction.toArray()
        for row in model.transform(train_df).orderBy("customer_id").collect()
    ]
    np.testing.assert_allclose(
        sum_votes(unpruned.trees, INPUTS, 3), expected, atol=1e-5
    )
    assert (
        max(len(set(reached_nodes(tree.nodes, INPUTS))) for tree in shallow.trees) == 4
    )
    assert unpruned.importances(5).argmax() == 0 and not unsplit.importances(5).any()


class StubLearner:
    """Learner stub whose models always predict the class at index (rounds + max_depth) % 3."""

    def __init__(self):
        self.asked = []

    def fit(self, specs):
        self.asked += specs
        return [
            Ensemble([CLASSES[(spec.settings.rounds + spec.settings.max_depth) % 3]])
            for spec in specs
        ]


def test_search_carries_best_params_forward_and_breaks_ties_by_candidate_order(
    training,
):
    learner = StubLearner()
    base_params = GradientBoosting(max_depth=0)
    trials = search(
        training,
        learner,
        base_params,
        [{"rounds": (0, 1, 2, 4)}, {"max_depth": (1, 3, 0)}],
    )["y"]
    assert np.bincount(TRUE_LABELS).argmax() == 1
    assert [(trial.stage, trial.candidate) for trial in trials if trial.is_best] == [
        (1, 2),
        (2, 2),
    ]
    assert get_best_params(trials, base_params) == GradientBoosting(
        rounds=1, max_depth=3
    )
    assert trials[0].cv_accuracy == pytest.approx(
        np.mean([(TRUE_LABELS[FOLDS == fold] == 0).mean() for fold in range(3)])
    )
    assert len(learner.asked) == len(set(learner.asked)) == 6 * 3
