"""Measure completeness, drop sparse columns and impute missing values."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import (
    field,
    field_name,
    literal,
    aliased_exprs,
    quoted,
)
from stayframe.functions.text import MISSING_CATEGORY
from stayframe.operators.quantiles import median, rank_values
from stayframe.operators.reshape import unpivot_mixed, unpivot_numeric
from stayframe.workspace import create_small_table, store

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class Completeness:
    """A table's row count (`rows`) and per-column non-null counts (`present`), in column order."""

    rows: int
    present: Mapping[str, int]

    def missing(self, column: str) -> int:
        return self.rows - self.present[column]

    def is_sparse(self, column: str, threshold: float) -> bool:
        """Return whether the column's null fraction is at least `threshold`. Always false for an empty table."""
        return self.rows > 0 and Fraction(self.missing(column), self.rows) >= Fraction(
            str(threshold)
        )

    def sparse(self, threshold: float) -> list[str]:
        return [column for column in self.present if self.is_sparse(column, threshold)]

    def kept(self, threshold: float) -> list[str]:
        return [
            column for column in self.present if not self.is_sparse(column, threshold)
        ]

    @staticmethod
    def metrics(columns: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions whose results `from_metrics` expects."""
        count_exprs = ", ".join(
            ["count(*)", *[f"count({field(column)})" for column in columns]]
        )
        return aliased_exprs(counts=f"array({count_exprs})")

    @classmethod
    def from_metrics(
        cls, columns: Sequence[str], metrics: Mapping[str, Sequence[int]]
    ) -> Completeness:
        row_count, *non_null_counts = metrics["counts"]
        return cls(row_count, dict(zip(columns, non_null_counts, strict=True)))


def measure_completeness(df: DataFrame, columns: Sequence[str]) -> Completeness:
    """Count the non-null values of all `columns` in a single pass."""
    return Completeness.from_metrics(
        columns, df.agg(*Completeness.metrics(columns)).first().asDict()
    )


def meets_min_fraction(count_expr: str, total_expr: str, min_fraction: float) -> Column:
    """Check that `count_expr` is at least `min_fraction` of `total_expr`, using integers to avoid rounding error."""
    ratio = Fraction(str(min_fraction)).limit_denominator()
    return F.expr(
        f"({count_expr}) * {ratio.denominator}L >= ({total_expr}) * {ratio.numerator}L"
    )


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an array of the names of the `columns` that are null in each row, in the given order."""
    name_exprs = [
        "string(NULL)",
        *[
            f"if({field(column)} IS NULL, {literal(column)}, NULL)"
            for column in columns
        ],
    ]
    return F.expr(f"array_compact(array({', '.join(name_exprs)}))")


def exact_medians(
    df: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Compute the exact `median` per `column_name`, ignoring nulls. `row_count` is the size of `df`, if known."""
    long_df = unpivot_numeric(df, [], columns, "column_name")
    ranked = rank_values(long_df, ["column_name"], "value", max_group_rows=row_count)
    return ranked.groupBy("column_name").agg(median().alias("median"))


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `exact_medians` in a single pass that shuffles only quantile sketches."""
    long_df = unpivot_numeric(df, [], columns, "column_name")
    return long_df.groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median")
    )


class ColumnFill(NamedTuple):
    """A column's fill value, with its non-null and null counts at fit time."""

    column_name: str
    kind: str
    fill_number: float | None
    fill_text: str | None
    present_count: int
    filled_count: int

    def sql(self) -> str:
        column = field(self.column_name)
        if self.kind == "categorical":
            return f"coalesce(string({column}), {literal(self.fill_text)}) AS {column}"
        return f"coalesce(double({column}), {literal(self.fill_number)}) AS {column}"


_FILL_SCHEMA = """column_no int, column_name string, kind string, fill_number double, fill_text string,
                  present_count bigint, filled_count bigint"""


@dataclass(frozen=True)
class Imputation:
    """A fitted imputer: the retained columns and their fill values, applicable to any table with those columns."""

    fills: tuple[ColumnFill, ...]

    @property
    def columns(self) -> list[str]:
        return [fill.column_name for fill in self.fills]

    def apply(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        *,
        complete: Collection[str] = (),
    ) -> DataFrame:
        """Select `passthrough_cols`, such as ids, followed by the retained columns with nulls imputed.

        Imputed numeric columns are cast to double. Columns in `complete` are known to have no nulls and
        keep their type.
        """
        columns = [
            field(fill.column_name) if fill.column_name in complete else fill.sql()
            for fill in self.fills
        ]
        return df.selectExpr(*map(quoted, passthrough_cols), *columns)

    def filled_cells(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the result of `apply` in long format, with `was_missing` marking the imputed values."""
        passthrough_cols = [*id_cols, "_gaps"]
        imputed_df = self.apply(
            df.withColumn("_gaps", null_column_names(self.columns)), passthrough_cols
        )
        long_df = unpivot_mixed(imputed_df, passthrough_cols, self.columns)
        return long_df.withColumn(
            "was_missing", F.expr("array_contains(_gaps, column_name)")
        ).drop("_gaps", "column_no")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark,
            [(index, *fill) for index, fill in enumerate(self.fills, start=1)],
            _FILL_SCHEMA,
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the fill values to a new path and return the stored table."""
        return store(self.to_frame(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Imputation:
        rows = spark.read.schema(_FILL_SCHEMA).parquet(path).collect()
        return cls(
            tuple(
                ColumnFill(*row[1:])
                for row in sorted(rows, key=lambda row: row.column_no)
            )
        )


def fit_imputation(
    df: DataFrame,
    completeness: Completeness,
    threshold: float,
    *,
    categorical: Collection[str] = (),
    exact: bool = True,
) -> Imputation:
    """Fit fill values on `df` for the columns in `completeness` that aren't sparse.

    String columns and those in `categorical` are filled with `MISSING_CATEGORY`, the rest with their median.
    """
    retained_cols = completeness.kept(threshold)
    dtypes = dict(df.dtypes)
    numeric_cols = [
        name
        for name in retained_cols
        if dtypes[field_name(name)] != "string" and name not in categorical
    ]
    medians_df = (
        exact_medians(df, numeric_cols, completeness.rows)
        if exact
        else approx_medians(df, numeric_cols)
    )
    medians = dict(medians_df.collect())

    def build_fill(name: str) -> ColumnFill:
        counts = completeness.present[name], completeness.missing(name)
        if name in numeric_cols:
            return ColumnFill(name, "numeric", medians.get(name), None, *counts)
        return ColumnFill(name, "categorical", None, MISSING_CATEGORY, *counts)

    return Imputation(tuple(map(build_fill, retained_cols)))
