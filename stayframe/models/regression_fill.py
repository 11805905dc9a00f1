"""Regression imputation: predict each value in a table from the other columns of its row.

Each column gets its own ridge regression on all the others, fitted on the rows where it is non-null.
One pass accumulates the normal equations for all the regressions, and a second pass computes the predictions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayframe.functions.expressions import field, aliased_exprs, string_array_sql
from stayframe.models.preparation import Term, fit_numeric_terms, term_array
from stayframe.operators.reshape import unpivot_numeric

# Terms are scaled to a range of about 1, so this penalty carries roughly the weight of ten rows.
RIDGE = 0.5


def _build_normal_equations(df: DataFrame, num_terms: int) -> np.ndarray:
    """For each column, compute the Gram matrix of all terms and an intercept over the rows where it is non-null."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_terms, num_terms + 1, num_terms + 1))
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, num_terms)
            design = np.column_stack([terms, np.ones(len(terms))])
            not_null = (
                batch["cells"]
                .flatten()
                .is_valid()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_terms)
            )
            for target in range(num_terms):
                observed_rows = design[not_null[:, target]]
                sums[target] += observed_rows.T @ observed_rows
        yield pa.record_batch({"entry": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = df.select("terms", "cells").mapInArrow(
        aggregate_partition, "entry bigint, amount double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(*aliased_exprs(amount="sum(amount)"))
        .toArrow()
        .sort_by("entry")
    )
    return totals["amount"].to_numpy().reshape(num_terms, num_terms + 1, num_terms + 1)


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Return the weights, with one column per target and intercepts in the last row. A target's own weight is 0."""
    num_terms = len(equations)
    weights = np.zeros((num_terms + 1, num_terms))
    penalty = np.diag([RIDGE] * (num_terms - 1) + [0.0])
    for target, gram in enumerate(equations):
        predictors = np.delete(np.arange(num_terms + 1), target)
        weights[predictors, target] = np.linalg.solve(
            gram[np.ix_(predictors, predictors)] + penalty, gram[predictors, target]
        )
    return weights


def _with_estimates(
    df: DataFrame, terms: Sequence[Term], weights: np.ndarray
) -> DataFrame:
    """Replace the `terms` column with `estimates`, the predicted values in each column's original units."""
    low, centre, high, scale = np.array(
        [(term.low, term.centre, term.high, term.unit) for term in terms]
    ).T

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["terms"].flatten().to_numpy().reshape(-1, len(scale))
            estimates = np.clip(
                (values @ weights[:-1] + weights[-1]) * scale + centre, low, high
            )
            estimate_lists = pa.FixedSizeListArray.from_arrays(
                estimates.ravel(), len(scale)
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "cells": batch["cells"],
                    "estimates": estimate_lists,
                }
            )

    return df.mapInArrow(
        predict_partition, "id bigint, cells array<double>, estimates array<double>"
    )


def predict_cells(
    df: DataFrame, id_col: str, columns: Sequence[str], row_count: int
) -> DataFrame:
    """For each row and `feature_name`, return the `observed` value and the value `predicted` from the other columns."""
    terms = fit_numeric_terms(df, columns, row_count)
    if not terms:
        empty_df = unpivot_numeric(df, [id_col], [], "feature_name")
        return empty_df.selectExpr(
            id_col, "feature_name", "value AS observed", "value AS predicted"
        )

    feature_names = [term.column_name for term in terms]
    cells_expr = f"cast(array({', '.join(map(field, feature_names))}) AS array<double>)"
    features_df = df.select(
        *aliased_exprs(id=id_col, cells=cells_expr), term_array(terms).alias("terms")
    )
    weights = _solve_normal_equations(_build_normal_equations(features_df, len(terms)))
    return (
        _with_estimates(features_df, terms, weights)
        .selectExpr(
            "*",
            f"posexplode({string_array_sql(feature_names)}) AS (place, feature_name)",
        )
        .selectExpr(
            f"id AS {id_col}",
            "feature_name",
            "cells[place] AS observed",
            "estimates[place] AS predicted",
        )
    )
