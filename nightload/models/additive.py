"""Additive linear models with a coefficient for each category of each feature.

Examples with identical feature values are aggregated into one weighted row before fitting, so the cost
of a solver iteration scales with the number of distinct combinations rather than the number of examples.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

_NUM_HASHED_FEATURES = 2**15

# L2 regularization strength, in pseudo-examples with zero effect. Limits overfitting on rare categories.
_SHRINKAGE = 1.5


def fit_additive_model(
    estimator: LinearRegression | LogisticRegression,
    training_df: DataFrame,
    features: Sequence[str],
    num_examples: int,
) -> PipelineModel:
    """Fit on rows with ``label`` and ``weight`` columns. Null or unseen categories are ignored and drop no rows."""
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    estimator.setParams(
        weightCol="weight",
        regParam=_SHRINKAGE / max(num_examples, 1),
        standardization=False,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training_df)
