"""Fit MLlib linear models on column expressions.

Categorical features are hashed into a fixed number of buckets, so no vocabulary has to be collected
and null or unseen categories need no special handling. A fitted model is applied as a column
expression, which avoids building feature vectors at scoring time.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import array_literal, collect_aggregates
from tallystar.scratch import checkpoint_frame

_NUM_HASH_BUCKETS = 1024
_HASH_BUCKET_METADATA = {"ml_attr": {"type": "nominal", "num_vals": _NUM_HASH_BUCKETS}}
_SOLVER_PARAMS = {"maxIter": 60, "tol": 1e-5, "regParam": 0.001}


@dataclass(frozen=True)
class FeatureSpec:
    """Named numeric and categorical features. Numeric values must be finite and non-null."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column] = field(default_factory=dict)

    def examples(self, rows: DataFrame, label: Column) -> DataFrame:
        """Build a checkpointed training set with `features` and `label` columns."""
        examples_df = rows.select(
            label.cast("double").alias("label"),
            *(value.cast("double").alias(name) for name, value in self.numbers.items()),
            *(
                _hash_bucket(value).alias(
                    f"{name}_slot", metadata=_HASH_BUCKET_METADATA
                )
                for name, value in self.categories.items()
            ),
        )
        for name in self.categories:
            encoder = OneHotEncoder(
                inputCol=f"{name}_slot", outputCol=name, dropLast=False
            )
            examples_df = encoder.fit(examples_df).transform(examples_df)
        input_cols = [*self.numbers, *self.categories]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return checkpoint_frame(
            assembler.transform(examples_df).select("features", "label")
        )

    def apply(self, model: LinearRegressionModel | LogisticRegressionModel) -> Column:
        """Return the model's linear predictor over these features as a column expression."""
        weights = iter(model.coefficients.toArray().tolist())
        terms = [value * next(weights) for value in self.numbers.values()]
        for value in self.categories.values():
            terms.append(
                F.get(
                    array_literal(islice(weights, _NUM_HASH_BUCKETS), "double"),
                    _hash_bucket(value),
                )
            )
        return sum(terms, F.lit(model.intercept))


def _hash_bucket(category: Column) -> Column:
    return F.pmod(F.hash(category), F.lit(_NUM_HASH_BUCKETS))


def fit_logistic_regression(
    training_df: DataFrame, label: Column, features: FeatureSpec
) -> Column:
    """Fit a logistic regression on a boolean `label` and return the predicted probability column.

    If either class is missing from the training data, every row gets the smoothed base rate.
    """
    examples_df = features.examples(training_df, label)
    label_counts = collect_aggregates(
        examples_df, rows=F.count("*"), hits=F.count_if(F.col("label") == 1)
    )
    if label_counts.hits in (0, label_counts.rows):
        return F.lit((label_counts.hits + 1) / (label_counts.rows + 2))
    return 1 / (
        1
        + F.exp(-features.apply(LogisticRegression(**_SOLVER_PARAMS).fit(examples_df)))
    )


def fit_log_linear_regression(
    training_df: DataFrame, target: Column, features: FeatureSpec
) -> Column:
    """Regress the log of a positive `target` and return predictions on the original scale.

    Predictions are clamped to the range seen in training. With no training data they are 0.
    """
    examples_df = features.examples(training_df, F.log(target))
    label_range = collect_aggregates(
        examples_df, least=F.min("label"), most=F.max("label")
    )
    if label_range.least is None:
        return F.lit(0.0)
    log_prediction = features.apply(
        LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS).fit(examples_df)
    )
    return F.exp(
        F.greatest(
            F.lit(label_range.least), F.least(F.lit(label_range.most), log_prediction)
        )
    )
