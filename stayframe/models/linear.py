"""Ridge regression models of an outcome, fitted with MLlib and then stored and scored as plain weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import field_name, literal, aliased_exprs
from stayframe.models.preparation import (
    Term,
    fit_categorical_terms,
    fit_numeric_terms,
    term_array,
)
from stayframe.models.scaling import dot_product
from stayframe.operators.missing import Completeness
from stayframe.session import run_concurrently
from stayframe.workspace import materialize, create_small_table

# The penalty doesn't scale with the row count, so it regularises small cohorts and has little effect on large ones.
RIDGE = 10.0

Link = Literal["logit", "log"]

_MODEL_SCHEMA = """link string, low double, high double, intercept double, weights array<double>,
    terms array<struct<column_name string, level string, low double, centre double, high double>>"""


@dataclass(frozen=True)
class OutcomeModel:
    """A linear model that applies the inverse of `link` and clips predictions to the training outcome range.

    A model fitted on no rows has no such range and predicts null.
    """

    link: Link
    low: float | None
    high: float | None
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    terms: tuple[Term, ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Rows may contain nulls and unseen categories."""
        if self.low is None:
            return df.withColumn(output_col, F.expr("double(NULL)"))
        linear_predictor = (
            f"{literal(self.intercept)} + {dot_product('_terms', self.weights)}"
        )
        prediction = (
            f"1 / (1 + exp(-({linear_predictor})))"
            if self.link == "logit"
            else f"expm1({linear_predictor})"
        )
        clipped = F.expr(
            f"least(greatest({prediction}, {literal(self.low)}), {literal(self.high)})"
        )
        return (
            df.withColumn("_terms", term_array(self.terms))
            .withColumn(output_col, clipped)
            .drop("_terms")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its preprocessing parameters as one Parquet row. `path` must not already exist."""
        row = (
            self.link,
            self.low,
            self.high,
            self.intercept,
            self.weights,
            [term._asdict() for term in self.terms],
        )
        create_small_table(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        *scalars, weights, terms = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(*scalars, tuple(weights), tuple(Term(*term) for term in terms))


def fit_outcome_model(
    train_df: DataFrame,
    predictors: Sequence[str],
    outcome: str,
    link: Link,
    missing_threshold: float,
) -> OutcomeModel:
    """Fit a model for a binary outcome (link "logit") or a non-negative, skewed one (link "log").

    Column pruning, clipping, imputation and scaling are all fitted on `train_df` and stored in the model.
    """
    outcome_aggs = aliased_exprs(
        low=f"double(min({outcome}))",
        high=f"double(max({outcome}))",
        mean=f"avg({outcome})",
    )
    stats = train_df.agg(*Completeness.metrics(predictors), *outcome_aggs).first()
    if stats.low == stats.high:
        return OutcomeModel(link, stats.low, stats.high)

    completeness = Completeness.from_metrics(predictors, stats.asDict())
    feature_cols = completeness.kept(missing_threshold)
    dtypes = dict(train_df.dtypes)
    string_cols = [
        name for name in feature_cols if dtypes[field_name(name)] == "string"
    ]
    numeric_terms, categorical_terms = run_concurrently(
        train_df.sparkSession,
        lambda: fit_numeric_terms(
            train_df,
            [name for name in feature_cols if name not in string_cols],
            completeness.rows,
        ),
        lambda: fit_categorical_terms(train_df, string_cols, completeness.rows),
    )
    terms = (*numeric_terms, *categorical_terms)
    if not terms:
        intercept = (
            math.log(stats.mean / (1 - stats.mean))
            if link == "logit"
            else math.log1p(stats.mean)
        )
        return OutcomeModel(link, stats.low, stats.high, intercept)

    # Iteratively reweighted least squares needs only a few passes over the data, while gradient descent needs dozens.
    label, family = (
        (outcome, "binomial") if link == "logit" else (f"log1p({outcome})", "gaussian")
    )
    examples = materialize(
        train_df.select(
            term_array(terms).alias("terms"), *aliased_exprs(label=f"double({label})")
        )
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE / completeness.rows, tol=1e-3
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("terms")))
    weights = tuple(model.coefficients.tolist())
    return OutcomeModel(link, stats.low, stats.high, model.intercept, weights, terms)
