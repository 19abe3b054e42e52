"""Cross-validated hyperparameter tuning in greedy stages. A plain grid search is a single stage."""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.ml.arrays import to_matrix
from tillwise.ml.ensembles import Ensemble, FitSpec, Learner, predict_each
from tillwise.ml.splits import TrainingSet

ParamGrid = Mapping[str, Sequence]


class Trial(NamedTuple):
    """The result for one candidate in one stage (both 1-based). Accuracy is None if there are too few rows for folds."""

    stage: int
    candidate: int
    settings: Hashable
    cv_accuracy: float | None
    is_best: bool


def compute_fold_accuracies(
    training_set: TrainingSet, models: Mapping[FitSpec, Ensemble]
) -> dict[FitSpec, float]:
    """Compute each model's accuracy on its held-out fold. All models for a fold are evaluated in one pass."""

    def evaluate_fold(fold_key: tuple[str, int]) -> dict[FitSpec, float]:
        label, fold = fold_key
        specs = [spec for spec in models if (spec.label, spec.held_out) == fold_key]
        ensembles = [models[spec] for spec in specs]

        def count_correct(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features, y_true = to_matrix(batch["vector"]), batch[label].to_numpy()
                correct = [
                    int((y_pred == y_true).sum())
                    for y_pred in predict_each(ensembles, features)
                ]
                yield pa.record_batch(
                    {
                        "model": range(len(correct)),
                        "hits": correct,
                        "size": [len(batch)] * len(correct),
                    }
                )

        validation_df = training_set.rows.filter(f"fold_{label} = {fold}").select(
            "vector", label
        )
        counts = validation_df.mapInArrow(
            count_correct, "model long, hits long, size long"
        ).groupBy("model")
        return {
            specs[index]: accuracy
            for index, accuracy in counts.agg(F.expr("sum(hits) / sum(size)")).collect()
        }

    fold_keys = dict.fromkeys((spec.label, spec.held_out) for spec in models)
    return {
        spec: accuracy
        for fold_accuracies in map_concurrently(
            training_set.rows.sparkSession, evaluate_fold, fold_keys
        )
        for spec, accuracy in fold_accuracies.items()
    }


def search(
    training_set: TrainingSet,
    learner: Learner,
    base_params: Hashable,
    stages: Sequence[ParamGrid],
) -> dict[str, list[Trial]]:
    """Tune hyperparameters independently for each label, starting from ``base_params``.

    Each stage applies every combination in its grid (the first key varying slowest) on top of the best
    parameters so far. It selects the highest mean accuracy across folds; ties go to the earliest candidate.
    """
    trials = {label: [] for label in training_set.class_sizes}
    accuracies = {}
    for stage, grid in enumerate(stages, 1):
        overrides = [dict(zip(grid, values)) for values in product(*grid.values())]
        candidates = {
            label: [
                replace(get_best_params(history, base_params), **override)
                for override in overrides
            ]
            for label, history in trials.items()
        }
        specs_by_candidate = {
            (label, params): [
                FitSpec(label, params, fold)
                for fold in training_set.usable_folds(label)
            ]
            for label in candidates
            for params in candidates[label]
        }
        pending_specs = [
            spec
            for fold_specs in specs_by_candidate.values()
            for spec in fold_specs
            if spec not in accuracies
        ]
        accuracies |= compute_fold_accuracies(
            training_set, dict(zip(pending_specs, learner.fit(pending_specs)))
        )
        for label, label_candidates in candidates.items():
            cv_scores = [
                [accuracies[spec] for spec in specs_by_candidate[label, params]]
                for params in label_candidates
            ]
            mean_scores = [
                fmean(fold_scores) if fold_scores else None for fold_scores in cv_scores
            ]
            best_index = max(
                range(len(label_candidates)), key=lambda index: mean_scores[index] or 0
            )
            trials[label] += [
                Trial(
                    stage, index + 1, label_candidates[index], mean, index == best_index
                )
                for index, mean in enumerate(mean_scores)
            ]
    return trials


def get_best_params(trials: Sequence[Trial], base_params: Hashable) -> Hashable:
    """Return the best parameters from the last stage, or ``base_params`` if there are no trials."""
    return next(
        (trial.settings for trial in reversed(trials) if trial.is_best), base_params
    )
