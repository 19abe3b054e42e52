"""Classifier evaluation: accuracy and confusion matrices on held-out customers, and feature importances."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.ml.ensembles import Ensemble
from tillwise.schemas import SCORE_CLASS_COUNTS, create_small_df


def holdout_accuracy(
    predictions: DataFrame, class_sizes: Mapping[str, Mapping[int, int]]
) -> DataFrame:
    """Return the test accuracy and a baseline for each label, plus a 'mean' row.

    The baseline always predicts the majority class of the training set.
    """
    metric_exprs = {}
    for label, sizes in class_sizes.items():
        majority_class = min(
            sizes, key=lambda value: (-sizes[value], value), default="NULL"
        )
        metric_exprs[label] = (
            f"avg(int(pred_{label} = {label}))",
            f"avg(int({label} = {majority_class}))",
        )
    metric_exprs["mean"] = tuple(
        f"({' + '.join(terms)}) / {len(terms)}" for terms in zip(*metric_exprs.values())
    )
    structs_sql = ", ".join(
        f"""struct('{score}' AS score, count(DISTINCT customer_id) AS test_customers, count(*) AS test_rows,
            {accuracy} AS accuracy, {baseline} AS baseline)"""
        for score, (accuracy, baseline) in metric_exprs.items()
    )
    return (
        predictions.filter("is_test")
        .selectExpr(f"array({structs_sql}) AS scores")
        .selectExpr("inline(scores)")
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count test rows by score, actual class and predicted class, including class pairs with no rows."""
    stack_args = ", ".join(
        f"'{score}', {score}, pred_{score}" for score in SCORE_CLASS_COUNTS
    )
    key_schema = {"score": "string", "actual": "int", "predicted": "int"}
    counts_df = (
        predictions.filter("is_test")
        .selectExpr(
            f"stack({len(SCORE_CLASS_COUNTS)}, {stack_args}) AS ({', '.join(key_schema)})"
        )
        .groupBy(*key_schema)
        .agg(F.expr("count(*) AS row_count"))
    )
    cells = [
        (score, *pair)
        for score, count in SCORE_CLASS_COUNTS.items()
        for pair in product(range(1, count + 1), repeat=2)
    ]
    return (
        create_small_df(predictions.sparkSession, cells, key_schema)
        .join(counts_df, list(key_schema), "left")
        .fillna({"row_count": 0})
    )


def rank_feature_importances(
    spark: SparkSession, ensembles: Mapping[str, Ensemble], feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's gain-based importance per model, its mean importance and its rank by that mean."""
    importances = np.column_stack(
        [ensemble.importances(len(feature_names)) for ensemble in ensembles.values()]
    )
    rows = [
        (name, *values.tolist(), float(values.mean()))
        for name, values in zip(feature_names, importances)
    ]
    rows.sort(key=lambda row: (-row[-1], row[0]))
    fields = {
        "feature": "string",
        **{f"importance_{label}": "double" for label in ensembles},
        "mean_importance": "double",
    }
    return create_small_df(
        spark,
        [(*row, rank) for rank, row in enumerate(rows, 1)],
        {**fields, "importance_rank": "int"},
    )
