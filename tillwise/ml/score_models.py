"""Train the score classifiers and serve prediction requests.

The classifiers score a small set of customers from their own invoices, without ranking the full population.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp
from tillwise.ml.boosting import BoostingLearner
from tillwise.ml.ensembles import Ensemble, FitSpec, with_predictions
from tillwise.ml.evaluation import holdout_accuracy
from tillwise.ml.forests import Forest, ForestLearner
from tillwise.ml.inputs import MODEL_INPUTS, Scaling, assemble_finite_features
from tillwise.ml.objectives import BOOSTING_STAGES, Boosting, GradientBoosting
from tillwise.ml.splits import TrainingSet, prepare_training_set
from tillwise.ml.tuning import ParamGrid, Trial, search, get_best_params
from tillwise.operators.invoices import (
    enrich_ledger,
    build_request_windows,
    get_requested_customers,
)
from tillwise.operators.joins import lookup
from tillwise.operators.ordering import sample_rows
from tillwise.operators.profiles import (
    FULL_MEASURES,
    optimize_money_measures,
    get_measure_fields,
    summarize_customers,
)
from tillwise.operators.scoring import with_population_metrics
from tillwise.operators.snapshots import labelled_snapshots
from tillwise.schemas import (
    INVOICES_SCHEMA,
    MONEY_TYPE,
    PANEL_KEY,
    SCORE_COLUMNS,
    conform_to_schema,
)
from tillwise.scratch import materialize

PREDICTION_SCHEMA = {
    "file_no": "bigint",
    "customer_id": "bigint",
    "found": "boolean",
    "recency": "int",
    "frequency": "bigint",
    "spent_sum": MONEY_TYPE,
    "trained_at": "timestamp_ntz",
    **dict.fromkeys(SCORE_COLUMNS, "int"),
}


class NotTrainedError(RuntimeError):
    """Raised when predictions are requested before the models have been trained on any data."""


@dataclass(frozen=True)
class ScoreModels:
    """One classifier per label, their feature scaling, and the latest invoice timestamp they were trained on."""

    ensembles: Mapping[str, Ensemble]
    scaling: Scaling
    trained_at: datetime | None

    def predict(self, profiles: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Add a ``<prefix><label>`` prediction column per label. The feature columns may be in any order."""
        features_df = profiles.select(
            "*", assemble_finite_features(self.scaling.columns)
        )
        models_by_column = {
            f"{prefix}{label}": ensemble for label, ensemble in self.ensembles.items()
        }
        return with_predictions(features_df, models_by_column, self.scaling)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run: the models, plus each label's selected hyperparameters and tuning trials."""

    training: TrainingSet
    models: ScoreModels
    settings: Mapping[str, Forest | Boosting]
    trials: Mapping[str, Sequence[Trial]]

    def predictions(self) -> DataFrame:
        """Return all training and test rows with their labels and ``pred_<label>`` columns."""
        models_by_column = {
            f"pred_{label}": ensemble
            for label, ensemble in self.models.ensembles.items()
        }
        return with_predictions(
            self.training.rows, models_by_column, self.training.pending_scaling()
        )

    def accuracy(self) -> DataFrame:
        """Return the per-label and average accuracy on the held-out customers."""
        return holdout_accuracy(self.predictions(), self.training.class_sizes)


def train_score_models(
    training_set: TrainingSet,
    params: Forest | Boosting,
    stages: Sequence[ParamGrid] = (),
) -> TrainingResult:
    """Tune the forest or boosting ``params`` for each label over ``stages``, then fit on all training rows."""
    learner = (
        ForestLearner(training_set)
        if isinstance(params, Forest)
        else BoostingLearner(training_set)
    )
    trials = search(training_set, learner, params, stages)
    best_params = {
        label: get_best_params(label_trials, params)
        for label, label_trials in trials.items()
    }
    ensembles = dict(
        zip(best_params, learner.fit([FitSpec(*item) for item in best_params.items()]))
    )
    return TrainingResult(
        training_set,
        ScoreModels(ensembles, training_set.scaling, training_set.latest_invoice),
        best_params,
        trials,
    )


def train_on_ledger(
    invoices: DataFrame, tune: bool = False, sample_size: int | None = None
) -> TrainingResult:
    """Train gradient-boosted classifiers for the five scores on the stored ledger's last week of snapshots.

    Uses all snapshot rows by default. Set ``sample_size`` for a quick run on a sample of that many rows.
    """
    statistic_cols = list(get_measure_fields(FULL_MEASURES))
    statistics_expr = f"array({', '.join(f'coalesce(double({name}), 0)' for name in statistic_cols)}) AS statistics"
    panel = labelled_snapshots(invoices, layout=[statistics_expr])
    if sample_size is not None:
        panel = materialize(sample_rows(panel, sample_size, PANEL_KEY))
    training_set = prepare_training_set(
        panel,
        folds=3 if tune else 0,
        raw=_build_feature_array(statistic_cols),
        store_vectors=tune,
    )
    return train_score_models(
        training_set, GradientBoosting(), BOOSTING_STAGES if tune else ()
    )


def _build_feature_array(statistic_cols: Sequence[str]) -> Column:
    """Build a snapshot's feature array. ``statistic_cols`` are always finite, so they are sliced from ``statistics``."""
    segments = []
    for is_statistic, group in groupby(
        MODEL_INPUTS, lambda name: name in statistic_cols
    ):
        names = list(group)
        if is_statistic:
            segments.append(
                F.slice("statistics", statistic_cols.index(names[0]) + 1, len(names))
            )
        else:
            segments.append(assemble_finite_features(names))
    return F.concat(*segments)


def predict_for_requests(
    requests: DataFrame, invoices: DataFrame, models: ScoreModels
) -> DataFrame:
    """Predict scores for each request's customers; ``found`` is false for those without recent invoices.

    Requests are independent: each one's window and recency end at the latest invoice among its own customers.
    Only the requested customers' invoices are shuffled.
    """
    customers = get_requested_customers(requests)
    customer_invoices = materialize(
        lookup(
            invoices.select(*INVOICES_SCHEMA),
            customers.select("customer_id"),
            ["customer_id"],
            "left_semi",
        )
    )
    measures = optimize_money_measures(FULL_MEASURES, customer_invoices)
    summaries = summarize_customers(
        build_request_windows(enrich_ledger(customer_invoices), customers),
        measures,
        ["file_no"],
    )
    if models.trained_at is None and not summaries.isEmpty():
        raise NotTrainedError(
            "The score models are not trained: the ledger gave no snapshot to learn from."
        )
    trained_at = timestamp(models.trained_at)
    profiles = (
        with_population_metrics(summaries, ["file_no"])
        .drop("c")
        .withColumn("weekday", F.weekday(trained_at))
    )
    predictions = customers.join(
        models.predict(profiles, prefix=""), ["file_no", "customer_id"], "left"
    )
    return conform_to_schema(
        predictions.withColumns(
            {"found": F.expr("frequency IS NOT NULL"), "trained_at": trained_at}
        ),
        PREDICTION_SCHEMA,
    )
