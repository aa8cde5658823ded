"""Linear models trained with MLlib and evaluated as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


def fit_score_expression(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
) -> Column:
    """Fit the estimator and return its linear predictor as a column expression. ``features`` must be non-null.

    The expression runs in generated code, so no model object has to be sent to the executors.
    """
    feature_cols = [feature.cast("double") for feature in features]
    model = estimator.fit(
        train_df.select(
            label.alias("label"),
            array_to_vector(array(*feature_cols)).alias("features"),
        )
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(
            model.coefficients.toArray(), feature_cols, strict=True
        )
    )
    return sum(terms, lit(model.intercept))
