"""Synthetic training data with three classes determined by two features."""

import numpy as np
import pyarrow as pa

from tillwise.ml.inputs import Scaling
from tillwise.ml.splits import TrainingSet

BINS = np.random.default_rng(7).integers(0, 64, size=(3000, 107), dtype=np.uint8)
TRUE_LABELS = (BINS[:, 0] > 15).astype(int) + (BINS[:, 1] > 47)


def make_training_set(spark, reported_size: int = 200) -> TrainingSet:
    """Build a training set from the first 200 rows and three features that reports ``reported_size`` rows."""
    table = pa.table(
        {
            "customer_id": range(200),
            "y": TRUE_LABELS[:200],
            "vector": BINS[:200, :3].astype(float).tolist(),
        }
    )
    df = (
        spark.createDataFrame(table)
        .coalesce(1)
        .selectExpr("*", "0 AS snapshot_date", "false AS is_test")
    )
    class_counts = {"y": dict.fromkeys(range(3), reported_size // 3)}
    return TrainingSet(df, Scaling("abc", [0] * 3, [1] * 3), class_counts, 0, None)
