"""Scores for recency, frequency, monetary value, discount and cancellation (r, f, m, d, c).

The first four are quartiles within the scored population, 1 being the most recent, most frequent,
highest spending and least discounted. ``by`` groups customers into separate populations, such as snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.amounts import safe_divide
from tillwise.functions.dates import full_days_between
from tillwise.operators.invoices import ACTIVE_WINDOW_DAYS, filter_trailing_window
from tillwise.operators.joins import join_group_summary
from tillwise.operators.profiles import (
    SCORING_MEASURES,
    get_measure_fields,
    summarize_customers,
)
from tillwise.operators.ranking import (
    apply_bucket_boundaries,
    compute_bucket_boundaries,
)
from tillwise.schemas import SCORE_LISTING_SCHEMA, SCORE_COLUMNS

# Customer summary columns required for scoring.
SCORING_COLUMNS = (
    "last_invoice_ts",
    "frequency",
    *get_measure_fields(SCORING_MEASURES),
)
RANKED_SCORE_MEASURES = {
    "r": "recency",
    "f": "frequency",
    "m": "spent_sum",
    "d": "savings_sum",
}
NUM_SCORE_CLASSES = 4
# Inclusive lower bounds of cancellation classes 2 and 3, as a percentage of net spend.
CANCEL_RATIO_THRESHOLDS = (2, 8)
# Number of evenly spaced percentiles used to approximate the quartiles.
SKETCH_POINTS = 1000


def with_cancellation_score(summaries_df: DataFrame) -> DataFrame:
    """Add ``cancel_ratio`` and its class ``c``, both null if net spend is zero. Thresholds are compared exactly."""
    cancelled_expr = "if(spent_sum > 0, -cancelled_sum, cancelled_sum)"
    thresholds_met_expr = " + ".join(
        f"int({cancelled_expr} * 100 >= abs(spent_sum) * {threshold})"
        for threshold in CANCEL_RATIO_THRESHOLDS
    )
    cancellation_cols = {
        "cancel_ratio": safe_divide("cancelled_sum", "spent_sum"),
        "c": F.expr(f"if(spent_sum = 0, NULL, 1 + {thresholds_met_expr})"),
    }
    return summaries_df.withColumns(cancellation_cols)


def with_population_metrics(
    summaries_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics that depend on population aggregates but need no ranking.

    ``valid_at`` is the population's latest invoice timestamp and ``recency`` the number of full days up to it.
    ``cancel_ratio`` is cancelled amount over net spend, and ``c`` its class. A customer whose cancellations
    leave zero net spend gets the population's highest ratio; one with neither gets a null ratio and class 3.
    """
    customers_df = (
        summaries_df
        if "cancel_ratio" in summaries_df.columns
        else with_cancellation_score(summaries_df)
    )
    population_stats_df = customers_df.groupBy(*by).agg(
        F.expr("max(last_invoice_ts) AS valid_at"),
        F.expr("max(cancel_ratio) AS top_ratio"),
        F.expr("min(c) AS top_class"),
    )
    metric_cols = {
        "recency": full_days_between("last_invoice_ts", "valid_at"),
        "cancel_ratio": F.expr(
            "coalesce(cancel_ratio, if(cancelled_sum = 0, NULL, top_ratio))"
        ),
        "c": F.expr("coalesce(c, if(cancelled_sum = 0, NULL, top_class), 3)"),
    }
    return (
        join_group_summary(customers_df, population_stats_df, by)
        .withColumns(metric_cols)
        .drop("top_ratio", "top_class")
    )


def _approximate_quartile_boundaries(
    profiles_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate quartile boundaries in one pass using mergeable sketches, with a rank error of at most 0.3%.

    The mid-rank rule is applied to a fine grid of percentiles so that it still holds for tied values.
    """
    probabilities = ", ".join(
        str((point + 0.5) / SKETCH_POINTS) for point in range(SKETCH_POINTS)
    )
    percentile_exprs = [
        f"percentile_approx({name}, array({probabilities}), {SKETCH_POINTS}) AS {name}"
        for name in RANKED_SCORE_MEASURES.values()
    ]
    boundary_exprs = []
    for measure in RANKED_SCORE_MEASURES.values():
        for boundary in range(1, NUM_SCORE_CLASSES):
            position = SKETCH_POINTS * boundary // NUM_SCORE_CLASSES
            cutoff = f"{measure}[{position}]"
            mid_rank = f"size(filter({measure}, x -> x < {cutoff})) + size(filter({measure}, x -> x <= {cutoff}))"
            boundary_exprs += [
                f"{cutoff} AS {measure}_cut_{boundary}",
                f"{mid_rank} > {2 * position} AS {measure}_above_{boundary}",
            ]
    return (
        profiles_df.groupBy(*by)
        .agg(*map(F.expr, percentile_exprs))
        .selectExpr(*by, *boundary_exprs)
    )


def with_scores(
    summaries_df: DataFrame, by: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    """Add the population metrics, the five scores and their five-digit code ``rfmdc`` to customer summaries."""
    profiles_df = with_population_metrics(summaries_df, by)
    boundaries_df = (
        _approximate_quartile_boundaries(profiles_df, by)
        if approximate
        else compute_bucket_boundaries(
            profiles_df, list(RANKED_SCORE_MEASURES.values()), NUM_SCORE_CLASSES, by
        )
    )
    reversed_scores = {
        score: F.expr(f"{NUM_SCORE_CLASSES + 1} - {score}") for score in ("f", "m", "d")
    }
    scored_df = apply_bucket_boundaries(
        profiles_df, boundaries_df, RANKED_SCORE_MEASURES, NUM_SCORE_CLASSES, by
    ).withColumns(reversed_scores)
    return scored_df.withColumn(
        "rfmdc", F.expr("r * 10000 + f * 1000 + m * 100 + d * 10 + c")
    )


def score_listing(
    invoices: DataFrame, days: int = ACTIVE_WINDOW_DAYS, approximate: bool = False
) -> DataFrame:
    """Score every customer with an invoice in the last ``days`` days of the materialized ``invoices``."""
    summaries_df = summarize_customers(
        filter_trailing_window(invoices, days), SCORING_MEASURES
    )
    return with_scores(summaries_df, approximate=approximate).select(
        *SCORE_LISTING_SCHEMA
    )


def count_class_transitions(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Count customers per score and class transition between two listings; class 0 means not scored."""
    prefixed_df = earlier_df.selectExpr(
        "customer_id", *[f"{score} AS earlier_{score}" for score in SCORE_COLUMNS]
    )
    stack_args = ", ".join(
        f"'{score}', coalesce(earlier_{score}, 0), coalesce({score}, 0)"
        for score in SCORE_COLUMNS
    )
    return (
        prefixed_df.join(later_df, "customer_id", "full")
        .selectExpr(
            f"stack({len(SCORE_COLUMNS)}, {stack_args}) AS (score, from_class, to_class)"
        )
        .groupBy("score", "from_class", "to_class")
        .agg(F.expr("count(*) AS customers"))
    )
