"""Train/test splitting by customer and cross-validation fold assignment for a panel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import repartition_across_cores, run_concurrently
from tillwise.ml.inputs import MODEL_INPUTS, Scaling, assemble_finite_features
from tillwise.operators.joins import lookup
from tillwise.operators.ordering import with_group_position
from tillwise.operators.ranking import unpivot_measures
from tillwise.schemas import LABEL_COLUMNS, PANEL_KEY, SCORE_COLUMNS
from tillwise.scratch import checkpoint, materialize

# Maximum percentage of customers held out for testing, divided equally among the scores.
TEST_PERCENT = 28
# Each task receives whole models and returns statistics for whole trees; on fewer rows that overhead dominates.
MIN_ROWS_PER_TASK = 8_000


def split_customers_stratified(
    panel: DataFrame, test_percent: int = TEST_PERCENT, seed: int = 0
) -> DataFrame:
    """Return one row per customer with the labels of their oldest snapshot and an ``is_test`` flag.

    Sampling is stratified by each score's classes, so rare classes are tested too. The split is by customer
    because a customer's snapshots are nearly identical. The per-score samples are hash-based and may overlap.
    """
    oldest_snapshot = F.min(
        F.struct(F.col("snapshot_date").alias("oldest_date"), *SCORE_COLUMNS)
    ).alias("oldest")
    customers = panel.groupBy("customer_id").agg(
        oldest_snapshot, F.expr("count(*) AS panel_rows")
    )
    unpivoted_df = customers.select("*", "oldest.*").unpivot(
        customers.columns, list(SCORE_COLUMNS), "score", "class"
    )
    sample_hash = F.xxhash64(F.lit(seed), "score", "customer_id")
    is_sampled = (
        f"position < group_size * {test_percent} div {100 * len(SCORE_COLUMNS)}"
    )
    flag_exprs = [
        f"bool_or(score = '{score}' AND {is_sampled}) AS drawn_{score}"
        for score in SCORE_COLUMNS
    ]
    return (
        with_group_position(
            unpivoted_df, ["score", "class"], [sample_hash, "customer_id"]
        )
        .groupBy(
            "customer_id",
            *[f"oldest.{name}" for name in ("oldest_date", *SCORE_COLUMNS)],
            "panel_rows",
        )
        .agg(*map(F.expr, [*flag_exprs, f"bool_or({is_sampled}) AS is_test"]))
    )


def assign_folds(
    panel: DataFrame, labels: Sequence[str] = SCORE_COLUMNS, folds: int = 3
) -> DataFrame:
    """Assign a stratified ``fold_<label>`` by splitting each class, newest snapshot first, into even contiguous folds."""
    unpivoted_df = panel.unpivot(list(PANEL_KEY), list(labels), "label", "class")
    ranked_df = with_group_position(
        unpivoted_df, ["label", "class"], [F.desc("snapshot_date"), "customer_id"]
    )
    size = f"(group_size div {folds})"
    remainder = f"(group_size % {folds})"
    fold_expr = f"int(if(position < {remainder} * ({size} + 1), position div ({size} + 1), (position - {remainder}) div {size}))"
    fold_cols = [
        F.expr(f"max({fold_expr}) FILTER (WHERE label = '{label}') AS fold_{label}")
        for label in labels
    ]
    return ranked_df.groupBy(*PANEL_KEY).agg(*fold_cols)


@dataclass(frozen=True)
class TrainingSet:
    """A panel prepared for training. The scaling and class sizes are computed from training rows only.

    ``rows`` contains the keys, the labels, ``is_test``, the standardized ``vector`` and, if there are folds,
    ``fold_<label>`` on the training rows. If it also contains ``raw``, ``vector`` is derived rather than stored.
    """

    rows: DataFrame
    scaling: Scaling
    class_sizes: Mapping[str, Mapping[int, int]]
    folds: int
    latest_invoice: datetime | None

    def training_rows(self) -> DataFrame:
        """Return the rows of customers outside the test set."""
        return self.rows.filter("NOT is_test")

    def pending_scaling(self) -> Scaling | None:
        """Return the scaling if rows are stored unscaled, in which case it is faster for tasks to scale ``raw``."""
        return self.scaling if "raw" in self.rows.columns else None

    def size(self) -> int:
        """Return the number of training rows."""
        return int(max(sum(sizes.values()) for sizes in self.class_sizes.values()))

    def classes(self, label: str) -> list[int]:
        """Return the label's distinct values in the training rows, in ascending order."""
        return sorted(self.class_sizes[label])

    def usable_folds(self, label: str) -> range:
        """Return the non-empty folds that leave rows to train on. Very small classes fill only the first folds."""
        num_nonempty = min(self.folds, max(self.class_sizes[label].values(), default=0))
        return range(num_nonempty if num_nonempty > 1 else 0)


def with_test_flag(panel: DataFrame, customer_split: DataFrame) -> DataFrame:
    """Add ``is_test`` to every panel row from a materialized result of ``split_customers_stratified``."""
    test_customers = customer_split.filter("is_test").select("customer_id", "is_test")
    return lookup(panel, test_customers, ["customer_id"], "left").withColumn(
        "is_test", F.expr("is_test IS NOT NULL")
    )


def _count_rows_per_class(
    df: DataFrame, labels: Sequence[str]
) -> dict[str, dict[int, int]]:
    class_sizes = {label: {} for label in labels}
    for label, value, count in (
        unpivot_measures(df, labels).groupBy("measure", "value").count().collect()
    ):
        class_sizes[label][value] = count
    return class_sizes


def prepare_training_set(
    panel: DataFrame,
    labels: Sequence[str] = SCORE_COLUMNS,
    folds: int = 0,
    raw: Column | None = None,
    store_vectors: bool = True,
) -> TrainingSet:
    """Hold out test customers, standardize features using the training rows and assign those to ``folds``, if any.

    ``raw`` supplies the finite feature array when the panel does not have a column per feature. If ``store_vectors``
    is false, the standardized vectors are not checkpointed, which suits a single round of fitting.
    """
    spark = panel.sparkSession
    raw = assemble_finite_features(MODEL_INPUTS) if raw is None else raw.alias("raw")
    panel_with_weekday = repartition_across_cores(panel, *PANEL_KEY).withColumn(
        "weekday", F.weekday("snapshot_date")
    )
    customer_split, latest_invoice = run_concurrently(
        spark,
        lambda: materialize(split_customers_stratified(panel)),
        lambda: panel.agg(F.max("last_invoice_ts")).first()[0],
    )
    features_df = checkpoint(
        with_test_flag(
            panel_with_weekday.select(*PANEL_KEY, *LABEL_COLUMNS, raw), customer_split
        )
    )
    training_labels = with_test_flag(
        panel.select(*PANEL_KEY, *labels), customer_split
    ).filter("NOT is_test")
    scaling, class_sizes, fold_assignments = run_concurrently(
        spark,
        lambda: Scaling.fit(features_df.filter("NOT is_test"), MODEL_INPUTS),
        lambda: _count_rows_per_class(training_labels, labels),
        lambda: (
            materialize(assign_folds(training_labels, labels, folds)) if folds else None
        ),
    )
    if fold_assignments is not None:
        features_df = lookup(features_df, fold_assignments, PANEL_KEY, "left")
    scaled_df = features_df.select("*", scaling.vector())
    if store_vectors:
        scaled_df = checkpoint(scaled_df.drop("raw"))
    num_partitions = 1 + sum(class_sizes[labels[0]].values()) // MIN_ROWS_PER_TASK
    return TrainingSet(
        scaled_df.coalesce(num_partitions), scaling, class_sizes, folds, latest_invoice
    )
