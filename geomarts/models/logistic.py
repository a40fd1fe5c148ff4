"""Logistic regression over named columns, scored as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, exp, lit

from geomarts.models.storage import read_parameters, write_parameters
from geomarts.sources.scratch import materialize

_INTERCEPT = "(intercept)"
_REGULARISATION = 0.01


def train_logistic(
    examples: DataFrame, features: Sequence[str], label: str, path: str
) -> None:
    """Fit and store a weight per feature. All weights are zero unless both classes are present."""
    train_df = examples.select(col(label).cast("double").alias("label"), *features)
    train_df = materialize(train_df, "examples")
    weights = [0.0] * (len(features) + 1)
    if 0 < (train_df.agg(avg("label")).first()[0] or 0) < 1:
        vectors = train_df.withColumn("features", array_to_vector(array(*features)))
        model = LogisticRegression(regParam=_REGULARISATION).fit(vectors)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    parameters = {"feature": [_INTERCEPT, *features], "weight": weights}
    write_parameters(examples.sparkSession, path, parameters)


def logistic_score(spark: SparkSession, path: str) -> Column:
    """Return the stored model's predicted probability as an expression over its feature columns."""
    weights = dict(read_parameters(spark, path))
    intercept = lit(weights.pop(_INTERCEPT))
    margin = sum((weight * col(name) for name, weight in weights.items()), intercept)
    return 1 / (1 + exp(-margin))
