"""Assemble feature vectors and convert fitted linear models to column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns into a vector column named ``features``."""
    values = F.array(*(F.col(name).cast("double") for name in feature_cols))
    return array_to_vector(values).alias("features")


def linear_term(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the linear predictor as an expression that scores rows without building vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * F.col(name).cast("double")
        for name, weight in zip(feature_cols, weights)
    )
    return sum(terms, F.lit(model.intercept))
