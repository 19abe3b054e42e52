"""Stored models standardize features per batch as part of prediction."""

import numpy as np

from tillwise.ml.ensembles import NODE_DTYPE, Ensemble, Tree, with_predictions
from tillwise.ml.inputs import Scaling, assemble_finite_features
from tillwise.ml.score_models import ScoreModels


def make_stump(feature: int, threshold: float) -> Ensemble:
    nodes = np.array(
        [(feature, threshold, 1, 2, 1), (0, 0, 1, 1, 0), (0, 0, 2, 2, 0)], NODE_DTYPE
    )
    return Ensemble([1, 2], [Tree(nodes, np.float32([[0, 0], [1, 0], [0, 1]]))])


def test_predict_avoids_sql_scaling_and_gives_same_results(spark, capsys):
    values = [None, float("nan"), float("inf"), 0.7, float(np.nextafter(0.7, 1)), 5.0]
    profiles_df = spark.createDataFrame(
        [(n, x, 9.0) for n, x in enumerate(values)], "id int, x double, constant double"
    )
    scaling = Scaling(["x", "constant"], [0.4, 1.0], [0.3, 0.0])
    ensembles = {"r": make_stump(0, (0.7 - 0.4) / 0.3), "f": make_stump(1, 0.0)}
    predictions_df = ScoreModels(ensembles, scaling, None).predict(
        profiles_df, prefix=""
    )
    predictions_df.explain("extended")
    assert "try_divide" not in capsys.readouterr().out
    assert predictions_df.columns == [*profiles_df.columns, "r", "f"]

    vectors_df = profiles_df.select(
        "id", assemble_finite_features(scaling.columns)
    ).select("id", scaling.vector())
    expected = [(n, 1 if n < 4 else 2, 1) for n in range(6)]
    assert (
        predictions_df.select("id", "r", "f").collect()
        == with_predictions(vectors_df, ensembles).collect()
        == expected
    )
