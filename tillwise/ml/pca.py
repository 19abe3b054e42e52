"""Principal component analysis of standardized vectors using MLlib."""

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smaller explained variance ratios are floating-point noise from linearly dependent columns.
MIN_VARIANCE_SHARE = 1e-9


def _fit_pca(features_df: DataFrame, num_components: int) -> PCAModel | None:
    """Fit a PCA model, or return None for fewer than two rows, where covariance is undefined."""
    if features_df.select(F.lit(1)).limit(2).count() < 2:
        return None
    return PCA(k=num_components, inputCol="features", outputCol="projected").fit(
        features_df
    )


def explained_variance_ratios(df: DataFrame, num_features: int) -> np.ndarray:
    """Return each component's explained variance ratio for ``vector``, largest first; all 0 if the data is constant."""
    model = _fit_pca(
        df.select(array_to_vector("vector").alias("features")), num_features
    )
    ratios = (
        np.nan_to_num(model.explainedVariance.toArray())
        if model
        else np.zeros(num_features)
    )
    return np.where(ratios < MIN_VARIANCE_SHARE, 0, ratios)


def with_principal_coordinates(df: DataFrame, num_components: int) -> DataFrame:
    """Add ``coordinates``: the centered ``vector`` projected onto the top components, whose signs are arbitrary."""
    features_df = df.withColumn("features", array_to_vector("vector"))
    model = _fit_pca(features_df, num_components)
    if model is None:
        return df.withColumn("coordinates", F.array_repeat(F.lit(0.0), num_components))
    return model.transform(features_df).select(
        *df.columns, vector_to_array("projected").alias("coordinates")
    )
