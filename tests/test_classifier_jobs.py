"""Tests for the classifier jobs, evaluated on a holdout set of customers."""

import pandas as pd
import pytest

from tillwise.concurrency import map_concurrently
from tillwise.ml.inputs import MODEL_INPUTS
from tillwise.ml.splits import split_customers_stratified, prepare_training_set
from tillwise.plans import models
from tillwise.schemas import SCORE_COLUMNS
from tillwise.sources.tables import read_table

SCORE_JOBS = [
    models.forest_score_models,
    models.boosted_score_models,
    models.bagged_score_trees,
]
JOBS = [
    *SCORE_JOBS,
    models.segment_code_classifier,
    models.adaboost_spend_classifier,
    models.boosted_staged_search,
    models.boosted_grid_search,
    models.forest_grid_search,
    models.accuracy_report,
    models.confusion_matrices,
    models.forest_confusion_matrices,
    models.feature_importances,
    models.boosted_feature_importances,
    models.model_backup_restore,
    models.customer_holdout,
]


def run_jobs(spark, jobs, data_dir) -> dict:
    return dict(
        zip(
            jobs,
            map_concurrently(
                spark, lambda job: job(spark, data_dir).toArrow().to_pandas(), jobs
            ),
        )
    )


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    return run_jobs(spark, JOBS, medium_dir)


@pytest.fixture(scope="module")
def panel(medium_dir, results):
    split_pdf = results[models.customer_holdout][["customer_id", "is_test"]]
    return pd.read_parquet(f"{medium_dir}/customer_panel.parquet").merge(split_pdf)


def holdout_accuracy(pdf: pd.DataFrame, label: str) -> float:
    return (pdf[label] == pdf[f"pred_{label}"])[pdf.is_test].mean()


def baseline(pdf: pd.DataFrame, label: str) -> float:
    return (pdf[label][pdf.is_test] == pdf[label][~pdf.is_test].mode()[0]).mean()


def test_holdout_is_stratified_by_each_score(results, panel):
    customers = results[models.customer_holdout].set_index("customer_id").sort_index()
    earliest_scores = (
        panel.sort_values("snapshot_date")
        .groupby("customer_id")[list(SCORE_COLUMNS)]
        .first()
    )
    assert customers[list(SCORE_COLUMNS)].equals(earliest_scores)
    assert customers.panel_rows.equals(panel.groupby("customer_id").size())
    assert customers.is_test.equals(customers.filter(like="drawn_").any(axis=1))
    for score in SCORE_COLUMNS:
        strata = customers.groupby(score)[f"drawn_{score}"]
        assert strata.sum().tolist() == (strata.size() * 28 // 500).tolist()


def test_split_ignores_row_order_and_scaling_excludes_test_rows(spark, awkward_dir):
    panel_df = read_table(spark, awkward_dir, "customer_panel")
    customers = split_customers_stratified(panel_df).collect()
    assert sorted(customers) == sorted(
        split_customers_stratified(panel_df.repartition(5, "recency")).collect()
    )
    train_pdf = (
        panel_df.toPandas()
        .set_index("customer_id")
        .loc[[row.customer_id for row in customers if not row.is_test]]
    )
    scaling = prepare_training_set(panel_df).scaling
    assert scaling.means[0] == pytest.approx(train_pdf.recency.mean())
    assert scaling.deviations[0] == pytest.approx(train_pdf.recency.std(ddof=0))


@pytest.mark.parametrize("job", SCORE_JOBS)
def test_score_classifiers_meet_holdout_accuracy_thresholds(results, panel, job):
    predictions = results[job]
    assert len(predictions.merge(panel)) == len(predictions) == len(panel)
    accuracies = [holdout_accuracy(predictions, score) for score in SCORE_COLUMNS]
    assert min(accuracies) >= 0.8 and sum(accuracies) / 5 >= 0.9


@pytest.mark.parametrize(
    "job, label",
    [
        (models.adaboost_spend_classifier, "m"),
        (models.segment_code_classifier, "rfmdc"),
    ],
)
def test_single_label_classifiers_beat_majority_class_baseline(results, job, label):
    predictions = results[job]
    assert holdout_accuracy(predictions, label) >= baseline(predictions, label) + 0.25
    assert set(predictions[f"pred_{label}"]) <= set(
        predictions[label][~predictions.is_test]
    )


@pytest.mark.parametrize(
    "job, size", [(models.forest_grid_search, 24), (models.boosted_grid_search, 20)]
)
def test_grid_search_evaluates_only_best_candidate_on_test_set(results, job, size):
    param_cols = list(results[job].columns[:3])
    trials = results[job].sort_values(
        ["cv_accuracy", *param_cols], ascending=[False, True, True, True]
    )
    assert len(trials.drop_duplicates(param_cols)) == size
    assert (
        trials.is_best.tolist()
        == trials.test_accuracy.notna().tolist()
        == [True] + [False] * (size - 1)
    )
    assert min(trials.cv_accuracy.iloc[0], trials.test_accuracy.iloc[0]) >= 0.8


def test_staged_search_carries_best_params_forward(results):
    trials = results[models.boosted_staged_search]
    assert trials.groupby("stage").size().tolist() == [9, 3, 16, 3]
    best_trials = trials[trials.is_best].set_index("stage")
    for stage, tuned_params in {
        1: ["max_depth", "min_leaf_weight"],
        2: ["min_split_gain"],
        3: ["column_share", "row_share"],
    }.items():
        assert (
            trials[trials.stage > stage][tuned_params]
            == best_trials.loc[stage, tuned_params]
        ).all(axis=None)
    assert best_trials.cv_accuracy[4] >= 0.9


def test_evaluation_reports_match_predictions(results, panel):
    predictions = results[models.boosted_score_models]
    report = results[models.accuracy_report].set_index(["model", "score"])
    assert len(report) == 12 and set(report.test_rows) == {panel.is_test.sum()}
    assert report.accuracy["boosted", "mean"] == pytest.approx(
        report.accuracy["boosted"][list(SCORE_COLUMNS)].mean()
    )
    for score in SCORE_COLUMNS:
        assert report.accuracy["boosted", score] == pytest.approx(
            holdout_accuracy(predictions, score)
        )
        assert report.baseline["forest", score] == pytest.approx(baseline(panel, score))
    for model, job in {
        "boosted": models.confusion_matrices,
        "forest": models.forest_confusion_matrices,
    }.items():
        confusion = results[job]
        assert len(confusion) == 73 and set(
            confusion.groupby("score").row_count.sum()
        ) == {panel.is_test.sum()}
        correct_count = confusion[
            confusion.actual == confusion.predicted
        ].row_count.sum()
        assert correct_count / confusion.row_count.sum() == pytest.approx(
            report.accuracy[model, "mean"]
        )


@pytest.mark.parametrize(
    "job", [models.feature_importances, models.boosted_feature_importances]
)
def test_feature_importances_identify_predictive_features(results, panel, job):
    ranked = results[job].sort_values("importance_rank").set_index("feature")
    assert (
        set(ranked.index) == set(MODEL_INPUTS)
        and ranked.mean_importance.is_monotonic_decreasing
    )
    assert [
        ranked[f"importance_{score}"].sum() for score in SCORE_COLUMNS
    ] == pytest.approx([1] * 5)
    assert (
        ranked.importance_r.idxmax() == "recency"
        and "frequency" in ranked.importance_f.nlargest(5)
    )
    assert not ranked.mean_importance[
        [name for name in panel if panel[name].nunique() == 1]
    ].any()


def test_restored_models_give_identical_predictions(results, panel):
    predictions = results[models.model_backup_restore]
    assert (
        predictions.filter(like="before_").to_numpy()
        == predictions.filter(like="after_").to_numpy()
    ).all()
    assert set(predictions.trained_at) == {panel.last_invoice_ts.max()} and set(
        predictions.input_count
    ) == {107}
    assert (predictions.merge(panel).eval("after_m == m")).mean() >= 0.9


def test_handles_single_class_missing_classes_and_non_finite_features(
    spark, awkward_dir
):
    for predictions in run_jobs(
        spark, [models.boosted_score_models, models.bagged_score_trees], awkward_dir
    ).values():
        assert set(predictions.pred_f) == {3} and set(predictions.pred_m) <= {1, 4}
        assert (
            min(holdout_accuracy(predictions, score) for score in SCORE_COLUMNS) >= 0.9
        )


def test_empty_panel_returns_no_predictions(spark, empty_dir):
    jobs = [
        models.forest_score_models,
        models.adaboost_spend_classifier,
        models.model_backup_restore,
    ]
    assert all(
        predictions.empty for predictions in run_jobs(spark, jobs, empty_dir).values()
    )
