"""Training utilities shared by several models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

# Light regularisation keeps a fit solvable with constant features or perfectly separable classes.
L2_REG_PARAM = 1e-3
# Round predictions for reproducibility: task completion order affects the last digits of a fit.
PREDICTION_DIGITS = 6


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the Spark ML ``features`` vector column, replacing nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*values)).alias("features")


def with_risk_score(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str, fallback: Column
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add its ``risk`` score to ``scoring_df``.

    Iteratively reweighted least squares takes about ten iterations and uses no randomness. If the
    training data does not contain both classes, no model is fitted and the risk is ``fallback``.
    """
    labelled = train_df.select("features", col(label_col).cast("double").alias("label"))
    if not labelled.agg(F.min("label") < F.max("label")).first()[0]:
        return scoring_df.withColumn(
            "risk", F.round(fallback.cast("double"), PREDICTION_DIGITS)
        )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=L2_REG_PARAM, tol=1e-4
    ).fit(labelled)
    return model.transform(scoring_df).withColumn(
        "risk", F.round("prediction", PREDICTION_DIGITS)
    )
