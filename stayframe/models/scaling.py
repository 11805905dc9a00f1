"""Standardisation of non-null feature columns into vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import field, literal, aliased_exprs, quoted
from stayframe.operators.reshape import unpivot_numeric
from stayframe.operators.statistics import MIN_SPREAD

# Floating-point sums vary in their last bits with row order. Rounding to this grid keeps vectors deterministic.
_GRID = 2.0**32


class FeatureStats(NamedTuple):
    """The mean and population standard deviation used to scale one feature."""

    feature_name: str
    mean: float
    deviation: float


@dataclass(frozen=True)
class FeatureScaler:
    """Scales each non-constant feature to mean 0 and standard deviation 1."""

    axes: tuple[FeatureStats, ...]

    def vector(self) -> Column:
        """Return the scaled features as an array column, or the constant vector [0.0] if there are no features."""
        scaled_exprs = [
            f"rint(({field(name)} - {literal(mean)}) * {literal(_GRID / stddev)}) * {literal(1 / _GRID)}"
            for name, mean, stddev in self.axes
        ]
        return F.expr(f"array({', '.join(scaled_exprs) or '0D'})")


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> FeatureScaler:
    """Fit a scaler on `columns`, excluding those that are constant or large enough to overflow."""
    moments = (
        unpivot_numeric(df, [], columns, "feature_name")
        .groupBy("feature_name")
        .agg(*aliased_exprs(mean="avg(value)", deviation="stddev_pop(value)"))
        .filter(f"deviation >= {literal(MIN_SPREAD)} AND deviation < double('inf')")
    )
    return FeatureScaler(tuple(sorted(FeatureStats(*row) for row in moments.collect())))


def dot_product(vector_col: str, weights: Sequence[float]) -> str:
    """Build SQL for the dot product of an array column and fixed weights. Unlike `aggregate`, it supports codegen."""
    return (
        " + ".join(
            f"{quoted(vector_col)}[{i}] * {literal(weight)}"
            for i, weight in enumerate(weights)
        )
        or "0D"
    )
