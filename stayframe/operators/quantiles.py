"""Exact quantiles for groups of any size.

Spark's exact `percentile` holds all of a group's distinct values in one task's memory. This module
instead counts each distinct value, computes cumulative counts across tasks, and derives a quantile
from the one or two rows that span its rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.operators.ordered import RunningAggregate, ordered_groups


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group and distinct `value`, including null, as input to the quantile aggregates below.

    `frequency` counts the rows with that value, `below` the rows with a smaller value, and `present`
    the group's rows with a non-null value.
    """
    counts_df = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        *aliased_exprs(frequency="count(*)")
    )
    non_null_count = "if(value IS NULL, 0, frequency)"
    groups = ordered_groups(counts_df, keys, ["value"], max_group_rows=max_group_rows)
    return groups.add(
        below=RunningAggregate("sum", non_null_count, "before"),
        present=RunningAggregate("sum", non_null_count, "all"),
    ).frame


def _value_at_rank(rank_expr: str) -> str:
    """Return a SQL aggregate that selects the value at a 0-based rank."""
    return f"min(value) FILTER (WHERE below + frequency > {rank_expr})"


def interpolated_quantile(share: float) -> Column:
    """Return the quantile at position `share` * (count - 1), linearly interpolated between the two nearest values."""
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    lower = (
        f"double({_value_at_rank(f'(present - 1) * {numerator} div {denominator}')})"
    )
    upper = f"double({_value_at_rank(f'((present - 1) * {numerator} + {denominator - 1}) div {denominator}')})"
    weight = f"((max(present) - 1) * {numerator} % {denominator} / {denominator}D)"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def median() -> Column:
    """Return the exact median, averaging the two middle values when the count is even."""
    return interpolated_quantile(0.5)


def discrete_quantile(share: float) -> Column:
    """Return the smallest value whose cumulative relative frequency is at least `share`."""
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    return F.expr(
        f"min(value) FILTER (WHERE (below + frequency) * {denominator} >= present * {numerator})"
    )
