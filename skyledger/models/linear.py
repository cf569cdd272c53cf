"""Fit a linear model on the rows marked ``is_training`` and score the remaining rows.

Rows have a numeric ``label`` and string ``features``. Feature hashing avoids a pass to build a
vocabulary, and null or unseen values have no effect. Regularization shrinks the estimates for rare
values towards the mean. Rows with identical features are first aggregated into one weighted row,
so the optimizer iterates over the distinct combinations instead of the full dataset.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

_HASH_BUCKETS = 2**13
_ESTIMATOR_PARAMS = {
    "featuresCol": "vector",
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}

# Regularization strength, expressed as pseudo-observations at the mean for each feature value.
_PRIOR_WEIGHT = 3.0


def build_examples(
    df: DataFrame,
    keep: Sequence[str],
    label: str,
    is_training: str,
    features: Mapping[str, str],
) -> DataFrame:
    """Build model input rows from a mapping of feature names to SQL expressions."""
    feature_exprs = ", ".join(
        f"'{name}=' || string({expr})" for name, expr in features.items()
    )
    return df.selectExpr(
        *keep,
        f"double({label}) AS label",
        f"{is_training} AS is_training",
        f"array_compact(array({feature_exprs})) AS features",
    )


def predict_probabilities(examples: DataFrame) -> DataFrame:
    """Return the non-training rows, with the probability of a label of 1 as ``estimate``."""
    return _fit_and_score(
        examples, LogisticRegression, vector_to_array(F.col("probability"))[1]
    )


def predict_values(examples: DataFrame) -> DataFrame:
    """Return the non-training rows, with the predicted label as ``estimate``."""
    return _fit_and_score(examples, LinearRegression, F.col("prediction"))


def _fit_and_score(
    examples: DataFrame, estimator_cls: type, estimate_col: Column
) -> DataFrame:
    passthrough_cols = [
        name
        for name in examples.columns
        if name not in ("label", "is_training", "features")
    ]
    hasher = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=_HASH_BUCKETS
    )
    examples = materialize(examples)
    scoring_df = examples.filter("NOT is_training")
    training_df = examples.filter("is_training AND label IS NOT NULL")
    class_col = F.col("label") if estimator_cls is LogisticRegression else F.lit(True)
    weighted_df = materialize(
        training_df.groupBy("features", class_col.alias("class")).agg(
            F.expr("avg(label) AS label"), F.expr("count(*) AS weight")
        )
    )
    num_examples, min_label, max_label = weighted_df.selectExpr(
        "sum(weight)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return scoring_df.select(
            *passthrough_cols, F.lit(min_label or 0.0).alias("estimate")
        )
    model = estimator_cls(
        regParam=_PRIOR_WEIGHT / num_examples, **_ESTIMATOR_PARAMS
    ).fit(hasher.transform(weighted_df))
    return model.transform(hasher.transform(scoring_df)).select(
        *passthrough_cols, estimate_col.alias("estimate")
    )
