"""Jobs that split the labelled panel, and tune, train and evaluate classifiers on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.functions.dates import timestamp
from tillwise.ml.boosting import BoostingLearner
from tillwise.ml.evaluation import confusion_counts, rank_feature_importances
from tillwise.ml.forests import BAGGED_TREES, FOREST_GRID, Forest
from tillwise.ml.inputs import MODEL_INPUTS
from tillwise.ml.objectives import (
    ADABOOST_GRID,
    BOOSTING_STAGES,
    SHORT_BOOSTING_GRID,
    AdaBoost,
    GradientBoosting,
)
from tillwise.ml.score_models import TrainingResult, train_score_models
from tillwise.ml.splits import (
    TrainingSet,
    assign_folds,
    split_customers_stratified,
    prepare_training_set,
    with_test_flag,
)
from tillwise.ml.tuning import Trial, search
from tillwise.operators.statistics import union_tables
from tillwise.plans.panels import training_panel_export
from tillwise.schemas import PANEL_KEY, SCORE_COLUMNS, Fields, create_small_df
from tillwise.scratch import resolve_output_dir
from tillwise.sources.exports import write_parquet
from tillwise.sources.model_store import load_models, save_models
from tillwise.sources.tables import read_exported_panel, read_table

_FRACTION_TYPE = "decimal(3,2)"


def _load_training_set(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = SCORE_COLUMNS,
    folds: int = 0,
) -> TrainingSet:
    return prepare_training_set(
        read_table(spark, data_dir, "customer_panel"), labels, folds
    )


def _report_predictions(trained: TrainingResult, output_dir: str | None) -> DataFrame:
    """Write the test accuracies, and return each row's labels, test flag and predictions."""
    write_parquet(
        trained.accuracy(),
        f"{resolve_output_dir(trained.training.rows.sparkSession, output_dir)}/accuracy",
    )
    return trained.predictions().select(
        *PANEL_KEY,
        *trained.settings,
        "is_test",
        *[f"pred_{label}" for label in trained.settings],
    )


def _build_trials_df(
    spark: SparkSession, trials: Sequence[Trial], shown: Fields
) -> DataFrame:
    """Return one row per trial, with a column for each hyperparameter in ``shown``."""
    rows = [
        (
            stage,
            candidate,
            *(getattr(params, name) for name in shown),
            cv_accuracy,
            is_best,
        )
        for stage, candidate, params, cv_accuracy, is_best in trials
    ]
    schema = {
        "stage": "int",
        "candidate": "int",
        **shown,
        "cv_accuracy": "double",
        "is_best": "boolean",
    }
    return create_small_df(spark, rows, schema)


def _build_grid_search_results(
    spark: SparkSession, trained: TrainingResult, shown: Fields
) -> DataFrame:
    """Return the trials of a single-label grid search, with the refitted best model's holdout accuracy."""
    (trials,) = trained.trials.values()
    test_accuracy = F.when(
        F.col("is_best"), F.lit(trained.accuracy().first().accuracy).cast("double")
    )
    return (
        _build_trials_df(spark, trials, shown)
        .drop("stage", "candidate")
        .withColumn("test_accuracy", test_accuracy)
    )


def customer_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split customers into train and test sets, stratified on every score, and write the panel partitioned by ``is_test``."""
    output_path = resolve_output_dir(spark, output_dir)
    panel = read_table(spark, data_dir, "customer_panel")
    customers = write_parquet(
        split_customers_stratified(panel), f"{output_path}/customers"
    )
    write_parquet(
        with_test_flag(panel, customers),
        f"{output_path}/panel",
        partition_by=["is_test"],
    )
    return customers


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each panel row to one of three stratified folds for each score."""
    return assign_folds(read_table(spark, data_dir, "customer_panel"))


def forest_score_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, fit and evaluate a random forest for each score, and predict every panel row."""
    return _report_predictions(
        train_score_models(
            _load_training_set(spark, data_dir, folds=3), Forest(), [FOREST_GRID]
        ),
        output_dir,
    )


def orders_to_forests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the last week's snapshots from raw order lines, then tune and evaluate a random forest for each score."""
    output_path = resolve_output_dir(spark, output_dir)
    training_panel_export(spark, data_dir, output_path)
    panel = read_exported_panel(spark, f"{output_path}/training_panel")
    return _report_predictions(
        train_score_models(
            prepare_training_set(panel, folds=3), Forest(), [FOREST_GRID]
        ),
        output_path,
    )


def bagged_score_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and evaluate an untuned baseline of five bagged trees for each score, and predict every panel row."""
    return _report_predictions(
        train_score_models(_load_training_set(spark, data_dir), BAGGED_TREES),
        output_dir,
    )


def boosted_score_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and evaluate 30 boosted trees for each score, and predict every panel row."""
    return _report_predictions(
        train_score_models(_load_training_set(spark, data_dir), GradientBoosting()),
        output_dir,
    )


def adaboost_spend_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the spend class with AdaBoost, tuning the number of rounds and the variant by 5-fold cross-validation."""
    trained = train_score_models(
        _load_training_set(spark, data_dir, ["m"], folds=5), AdaBoost(), [ADABOOST_GRID]
    )
    best_params = trained.settings["m"]
    return _report_predictions(trained, output_dir).withColumns(
        {"rounds": F.lit(best_params.rounds), "variant": F.lit(best_params.variant)}
    )


def segment_code_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the five-digit segment code as one multiclass label, using ten boosted trees of cross-validated depth."""
    trained = train_score_models(
        _load_training_set(spark, data_dir, ["rfmdc"], folds=3),
        GradientBoosting(rounds=10),
        [{"max_depth": (6, 10)}],
    )
    return _report_predictions(trained, output_dir).withColumn(
        "max_depth", F.lit(trained.settings["rfmdc"].max_depth)
    )


def forest_grid_search(
    spark: SparkSession, data_dir: str, score: str = "r"
) -> DataFrame:
    """Cross-validate 24 random forest configurations for one score, and report the best model's test accuracy."""
    trained = train_score_models(
        _load_training_set(spark, data_dir, [score], folds=3), Forest(), [FOREST_GRID]
    )
    return _build_grid_search_results(
        spark,
        trained,
        {"max_depth": "int", "max_features": "string", "min_split": "int"},
    )


def boosted_grid_search(
    spark: SparkSession, data_dir: str, score: str = "m"
) -> DataFrame:
    """Cross-validate 20 configurations of ten boosted trees, and report the best model's test accuracy."""
    trained = train_score_models(
        _load_training_set(spark, data_dir, [score], folds=3),
        GradientBoosting(rounds=10),
        [SHORT_BOOSTING_GRID],
    )
    return _build_grid_search_results(
        spark,
        trained,
        {
            "min_split_gain": _FRACTION_TYPE,
            "max_depth": "int",
            "min_leaf_weight": "int",
        },
    )


def boosted_staged_search(
    spark: SparkSession, data_dir: str, score: str = "r"
) -> DataFrame:
    """Tune boosted trees for one score in four stages, carrying the best parameters forward, and return all 31 trials."""
    training_set = _load_training_set(spark, data_dir, [score], folds=3)
    trials = search(
        training_set, BoostingLearner(training_set), GradientBoosting(), BOOSTING_STAGES
    )[score]
    fraction_fields = dict.fromkeys(
        ["min_split_gain", "column_share", "row_share", "rate"], _FRACTION_TYPE
    )
    return _build_trials_df(
        spark, trials, {"max_depth": "int", "min_leaf_weight": "int", **fraction_fields}
    )


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forests and boosted trees with a majority-class baseline by accuracy on the same holdout set."""
    training_set = _load_training_set(spark, data_dir)
    models = {"forest": Forest(), "boosted": GradientBoosting()}
    reports = map_concurrently(
        spark,
        lambda params: train_score_models(training_set, params).accuracy(),
        models.values(),
    )
    return union_tables(
        *(
            report.selectExpr(f"'{name}' AS model", "*")
            for name, report in zip(models, reports)
        )
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the boosted classifiers on the holdout customers."""
    return confusion_counts(
        train_score_models(
            _load_training_set(spark, data_dir), GradientBoosting()
        ).predictions()
    )


def forest_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the random forests on the holdout customers."""
    return confusion_counts(
        train_score_models(_load_training_set(spark, data_dir), Forest()).predictions()
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the impurity reduction across the five random forests."""
    return rank_feature_importances(
        spark,
        train_score_models(
            _load_training_set(spark, data_dir), Forest()
        ).models.ensembles,
        MODEL_INPUTS,
    )


def boosted_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their share of the split gain across the five boosted classifiers."""
    return rank_feature_importances(
        spark,
        train_score_models(
            _load_training_set(spark, data_dir), GradientBoosting()
        ).models.ensembles,
        MODEL_INPUTS,
    )


def model_backup_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the boosted classifiers, and return predictions from before and after the round trip.

    The reloaded models receive the columns in reverse order, since a downstream job may order them differently.
    """
    model_dir = f"{resolve_output_dir(spark, output_dir)}/models"
    panel = read_table(spark, data_dir, "customer_panel")
    trained = train_score_models(prepare_training_set(panel), GradientBoosting())
    save_models(trained, model_dir)
    restored_models = load_models(spark, model_dir)
    before_df = trained.models.predict(
        panel.withColumn("weekday", F.weekday("snapshot_date")), "before_"
    )
    return restored_models.predict(
        before_df.select(*reversed(before_df.columns)), "after_"
    ).select(
        *PANEL_KEY,
        timestamp(restored_models.trained_at).alias("trained_at"),
        F.lit(len(restored_models.scaling.columns)).alias("input_count"),
        *[
            f"{prefix}_{score}"
            for prefix in ("before", "after")
            for score in SCORE_COLUMNS
        ],
    )
