"""Assemble profile columns into standardized feature vectors."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import repartition_across_cores
from tillwise.ml.arrays import VECTORS_PER_TASK
from tillwise.operators.profiles import FEATURES
from tillwise.schemas import PANEL_KEY, SCORE_COLUMNS

# Classifier features exclude ids and scores. Clustering features include the scores.
MODEL_INPUTS = (*FEATURES, "weekday")
CLUSTER_INPUTS = (*FEATURES, *SCORE_COLUMNS)


def assemble_finite_features(columns: Iterable[str]) -> Column:
    """Assemble the columns into a ``raw`` array of doubles, replacing null, NaN and infinite values with 0."""
    casts = ", ".join(f"double({column})" for column in columns)
    return F.expr(
        f"transform(array({casts}), x -> if(abs(x) < double('Infinity'), x, 0)) AS raw"
    )


def _array_literal(values: Sequence[float]) -> str:
    return f"array({', '.join(f'double({str(value)!r})' for value in values)})"


@dataclass(frozen=True)
class Scaling:
    """A model's ordered feature columns, with the mean and population standard deviation of each."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit on ``raw``, which holds ``columns``, in one pass. If ``df`` is empty, all are treated as constant."""
        moments = Summarizer.metrics("count", "mean", "variance").summary(
            array_to_vector("raw")
        )
        summary_rows = df.groupBy(F.lit(True)).agg(moments.alias("moments")).collect()
        if not summary_rows:
            return cls(list(columns), [0.0] * len(columns), [0.0] * len(columns))
        count, means, variances = summary_rows[0].moments
        return cls(
            list(columns),
            means.tolist(),
            [sqrt(variance * (count - 1) / count) for variance in variances.tolist()],
        )

    def vector(self) -> Column:
        """Standardize ``raw`` into the ``vector`` array column. Constant features map to 0."""
        z_score = f"coalesce(try_divide(x - {_array_literal(self.means)}[i], {_array_literal(self.deviations)}[i]), 0)"
        return F.expr(f"transform(raw, (x, i) -> {z_score}) AS vector")

    def standardised(self, raw: np.ndarray) -> np.ndarray:
        """Apply the same scaling as ``vector`` in NumPy, which is much cheaper when a task already has the rows."""
        return (raw - self.means) / [std or np.inf for std in self.deviations]

    def unscaled(self, name_col: str, value: str) -> Column:
        """Convert a standardized ``value`` back to the original units of the feature named in ``name_col``."""
        index = f"int(array_position(array({', '.join(map(repr, self.columns))}), {name_col})) - 1"
        return F.expr(
            f"{value} * {_array_literal(self.deviations)}[{index}] + {_array_literal(self.means)}[{index}]"
        )


def build_cluster_vectors(
    panel: DataFrame, keep: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Return the panel keys and ``keep`` columns, with features and scores as ``raw`` and standardized as ``vector``."""
    return fit_scaling_and_vectorize(panel, keep)[1]


def fit_scaling_and_vectorize(
    panel: DataFrame, keep: Sequence[str] = SCORE_COLUMNS
) -> tuple[Scaling, DataFrame]:
    """Fit a scaling on the panel and return it with the DataFrame described in ``build_cluster_vectors``.

    Vectors are ten times the size of their source files, so a large stored panel is repartitioned by row count.
    A customer's snapshots stay in one partition because they are nearly identical and compress well.
    """
    features_df = repartition_across_cores(panel, *PANEL_KEY).select(
        *PANEL_KEY, *keep, assemble_finite_features(CLUSTER_INPUTS)
    )
    scaling = Scaling.fit(features_df, CLUSTER_INPUTS)
    num_partitions = ceil(panel.count() / VECTORS_PER_TASK)
    if num_partitions > 1:
        features_df = features_df.repartition(
            max(num_partitions, panel.sparkSession.sparkContext.defaultParallelism),
            "customer_id",
        )
    return scaling, features_df.select("*", scaling.vector())
