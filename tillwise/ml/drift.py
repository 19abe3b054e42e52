"""Measure model drift by comparing stored classifiers' predictions with the current rank-based scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp
from tillwise.ml.score_models import ScoreModels
from tillwise.operators.invoices import build_active_ledger
from tillwise.operators.profiles import (
    FULL_MEASURES,
    optimize_money_measures,
    summarize_customers,
)
from tillwise.operators.scoring import with_scores
from tillwise.schemas import SCORE_COLUMNS

_PREDICTION_COLUMNS = [f"pred_{score}" for score in SCORE_COLUMNS]


def compute_scores_and_predictions(
    invoices: DataFrame, models: ScoreModels
) -> DataFrame:
    """Score each active customer from the stored ledger and add predictions, which are null for untrained models."""
    scored_df = with_scores(
        summarize_customers(
            build_active_ledger(invoices),
            optimize_money_measures(FULL_MEASURES, invoices),
        )
    )
    scored_df = scored_df.withColumn("trained_at", timestamp(models.trained_at))
    if models.trained_at is None:
        predictions_df = scored_df.withColumns(
            dict.fromkeys(_PREDICTION_COLUMNS, F.lit(None).cast("int"))
        )
    else:
        predictions_df = models.predict(
            scored_df.withColumn("weekday", F.weekday("trained_at"))
        )
    return predictions_df.select(
        "customer_id", "trained_at", "valid_at", *SCORE_COLUMNS, *_PREDICTION_COLUMNS
    )


def compute_agreement(predictions: DataFrame) -> DataFrame:
    """Return, per score, the customer count and the fraction whose prediction matches their current class."""
    matches_df = predictions.selectExpr(
        *[f"int({score} = pred_{score}) AS {score}" for score in SCORE_COLUMNS]
    )
    by_score = matches_df.unpivot([], list(SCORE_COLUMNS), "score", "hit").groupBy(
        "score"
    )
    return by_score.agg(
        F.expr("count(*) AS customers"), F.expr("avg(hit) AS agreement")
    )
