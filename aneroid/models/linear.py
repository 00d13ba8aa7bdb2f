"""Linear and logistic regression models, fitted with MLlib and scored as column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE_PENALTY = 1e-5


def steady(value: float | None) -> float:
    """Round to eight significant digits to remove run-to-run floating-point noise in sums."""
    return float(f"{value:.7e}") if value and abs(value) > 1e-10 else 0.0


@dataclass(frozen=True)
class LinearModel:
    """An ``intercept`` plus a weighted sum of features centred on their training means.

    Null features are imputed with the mean, so the prediction is never null.
    """

    intercept: float
    means: Mapping[str, float]
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = [
            f"{weight!r}D * coalesce(`{name}` - {self.means[name]!r}D, 0)"
            for name, weight in self.weights.items()
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Return the positive-class probability of a logistic model."""
        return 1 / (1 + F.exp(-self.predict()))


def fit(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    *,
    logistic: bool = False,
    untrained: float = 0.0,
) -> LinearModel:
    """Fit a regression of ``label_col`` on the numeric ``feature_cols``.

    With no training rows, return a constant model with intercept ``untrained``. Least squares
    takes one pass over the data; logistic regression takes several.
    """
    columns = [*feature_cols, label_col]
    summary = train_df.agg(
        *[F.avg(name).alias(name) for name in columns],
        F.array(*[F.min(name) < F.max(name) for name in columns]).alias("_varies"),
    ).first()
    means = {name: steady(summary[name]) for name in columns}
    non_constant_cols = [
        name for name, varies in zip(columns, summary["_varies"]) if varies
    ]
    input_cols = [name for name in non_constant_cols if name != label_col]
    if summary[label_col] is None:
        return LinearModel(untrained, {}, {})
    if label_col not in non_constant_cols or not input_cols:
        return LinearModel(
            _log_odds(means[label_col]) if logistic else means[label_col], {}, {}
        )

    centred_df = train_df.selectExpr(
        *[f"coalesce(`{name}` - {means[name]!r}D, 0) `{name}`" for name in input_cols],
        f"double(`{label_col}`) label",
    )
    estimator = GeneralizedLinearRegression(
        family="binomial" if logistic else "gaussian", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = estimator.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            centred_df
        )
    )
    return LinearModel(
        steady(model.intercept),
        means,
        dict(zip(input_cols, map(steady, model.coefficients))),
    )


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return math.log(probability / (1 - probability))
