"""Quantile binning of training rows, storing each feature as a one-byte bin index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.ml.arrays import to_matrix, pack_matrix
from tillwise.ml.inputs import Scaling
from tillwise.schemas import PANEL_KEY

NUM_BINS = 64


def compute_bin_edges(df: DataFrame, scaling: Scaling | None = None) -> np.ndarray:
    """Return the upper edges of all bins except the last, for each feature in ``vector``.

    If ``scaling`` is given, ``raw`` is read instead. Scaling is monotonic, so only the edges need to be scaled.
    """
    percentiles = ", ".join(str(edge / NUM_BINS) for edge in range(1, NUM_BINS))
    values_df = df.select(
        F.posexplode("raw" if scaling else "vector").alias("input", "value")
    )
    quantile_rows = (
        values_df.groupBy("input")
        .agg(F.expr(f"percentile_approx(value, array({percentiles}), 1000)"))
        .collect()
    )
    edges = np.array([quantiles for _, quantiles in sorted(quantile_rows)])
    return scaling.standardised(edges.T).T if scaling and quantile_rows else edges


def bin_features(
    df: DataFrame,
    edges: np.ndarray,
    num_partitions: int,
    scaling: Scaling | None = None,
) -> DataFrame:
    """Replace each row's feature vector with ``bins`` and its key with ``hash``, repartitioning by customer."""

    @F.arrow_udf("binary")
    def to_bins(vectors: pa.Array) -> pa.Array:
        features = (
            scaling.standardised(to_matrix(vectors)) if scaling else to_matrix(vectors)
        )
        return pack_matrix(
            np.array(
                [np.searchsorted(*pair) for pair in zip(edges, features.T)], np.uint8
            ).T
        )

    binned_df = df.withColumns(
        {
            "bins": to_bins("raw" if scaling else "vector"),
            "hash": F.xxhash64(*PANEL_KEY),
        }
    )
    return (
        binned_df.drop("raw", "vector", "is_test")
        .repartition(num_partitions, "customer_id")
        .drop(*PANEL_KEY)
    )
