"""Preprocessing that converts raw columns with nulls, outliers and rare categories into linear model terms."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import field, literal, aliased_exprs
from stayframe.functions.text import MISSING_CATEGORY, to_category
from stayframe.operators.missing import meets_min_fraction
from stayframe.operators.quantiles import discrete_quantile, median, rank_values
from stayframe.operators.reshape import unpivot_mixed, unpivot_numeric

# Clip values to these quantiles so that an outlier, such as a misplaced decimal point, can't dominate a coefficient.
CLIP_QUANTILES = (0.025, 0.975)

# Minimum fraction of rows that a category needs to get a term. This also bounds the number of terms.
MIN_LEVEL_FREQUENCY = 0.01


class Term(NamedTuple):
    """A model input: either a one-hot indicator for `level` of a string column, or a scaled numeric column.

    Numeric values are clipped to [`low`, `high`], centred on the median (`centre`) and divided by the
    clipping range. Nulls are imputed with the median and therefore map to 0.
    """

    column_name: str
    level: str | None = None
    low: float | None = None
    centre: float | None = None
    high: float | None = None

    @property
    def unit(self) -> float:
        return self.high - self.low or 1.0

    def sql(self) -> str:
        column = field(self.column_name)
        if self.level is not None:
            return f"double(coalesce({column}, {literal(MISSING_CATEGORY)}) = {literal(self.level)})"
        low, centre, high = map(literal, (self.low, self.centre, self.high))
        return f"(least(greatest(coalesce({column}, {centre}), {low}), {high}) - {centre}) * {literal(1 / self.unit)}"


def term_array(terms: Sequence[Term]) -> Column:
    """Assemble the terms into an array column with no null elements."""
    return F.expr(
        f"cast(array({', '.join(term.sql() for term in terms)}) AS array<double>)"
    )


def fit_numeric_terms(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> list[Term]:
    """Fit a term for each column that isn't entirely null, sorted by name. Exact quantiles keep this deterministic."""
    values = unpivot_numeric(df, [], columns, "column_name").filter("value IS NOT NULL")
    column_quantiles = (
        rank_values(values, ["column_name"], "value", max_group_rows=row_count)
        .groupBy("column_name")
        .agg(
            discrete_quantile(CLIP_QUANTILES[0]),
            median(),
            discrete_quantile(CLIP_QUANTILES[1]),
        )
    )
    return [
        Term(name, None, *quantiles)
        for name, *quantiles in sorted(column_quantiles.collect())
    ]


def fit_categorical_terms(
    df: DataFrame, columns: Sequence[str], row_count: int
) -> list[Term]:
    """Fit a term for each frequent category in the string `columns`. Rare and unseen categories share the intercept."""
    frequent_levels = (
        unpivot_mixed(df, [], columns)
        .groupBy("column_name", to_category("text_value").alias("level"))
        .agg(*aliased_exprs(rows="count(*)"))
        .filter(meets_min_fraction("rows", str(row_count), MIN_LEVEL_FREQUENCY))
    )
    return [Term(name, level) for name, level, _ in sorted(frequent_levels.collect())]
