"""Shared logistic regression pipeline for binary classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tidevault.storage.scratch import materialize

# Feature hashing keeps the model size fixed, and gives null and unseen categories no weight instead of raising errors.
_HASHED_FEATURES = 4096
_REGULARIZATION = 0.003
# Further digits are floating-point noise that depends on task completion order.
_PROBABILITY_DIGITS = 6


def with_probability(
    scoring_data: DataFrame,
    training_data: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a binary classifier on `training_data` and add the positive-class `probability` to `scoring_data`.

    The label must be boolean, and string features are treated as categorical. If either class is missing from the
    training data, every row gets the Laplace-smoothed base rate.
    """
    examples = materialize(
        training_data.select(
            *feature_cols, col(label_col).cast("double").alias("label")
        )
    )
    example_count, positive_count = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, example_count):
        return scoring_data.withColumn(
            "probability", lit((positive_count + 1) / (example_count + 2))
        )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=_REGULARIZATION, tol=1e-4),
    ]
    probability = F.round(vector_to_array(col("probability"))[1], _PROBABILITY_DIGITS)
    predictions = Pipeline(stages=stages).fit(examples).transform(scoring_data)
    return predictions.select(*scoring_data.columns, probability.alias("probability"))
