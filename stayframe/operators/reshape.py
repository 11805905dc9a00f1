"""Pivot and unpivot between long format (one row per value) and wide format (one column per feature).

Wide tables use the `field_name` encoding of each column name, while long tables use the original name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayframe.functions.expressions import (
    field,
    field_name,
    literal,
    aliased_exprs,
    string_array_sql,
)


def to_wide_table(table: DataFrame) -> DataFrame:
    """Rename each column to its `field_name`, as used in wide tables."""
    return table.toDF(*map(field_name, table.columns))


def pivot_values(
    long_df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    names: Sequence[str],
) -> DataFrame:
    """Pivot a table with one row per key and name into one row per key, with a column for each of `names`.

    Uses filtered aggregates because they support code generation, unlike those of `pivot`. Repartitions before
    aggregating, since each task would otherwise shuffle a full wide row even for keys where it has only one value.
    """
    if not names:
        return long_df.select(*keys).distinct()
    indexed_df = long_df.selectExpr(
        *keys,
        f"array_position({string_array_sql(names)}, {name_col}) AS _place",
        f"{value_col} AS _value",
    )
    agg_exprs = {
        field_name(column): f"max(_value) FILTER (WHERE _place = {position})"
        for position, column in enumerate(names, 1)
    }
    return indexed_df.repartition(*keys).groupBy(*keys).agg(*aliased_exprs(**agg_exprs))


def unpivot_numeric(
    wide_df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot `columns` into rows of `id_cols`, the column name in `name_col`, and a double `value`, keeping nulls."""
    if not columns:
        return wide_df.limit(0).selectExpr(
            *id_cols, f"string(NULL) AS {name_col}", "double(NULL) AS value"
        )
    pairs = ", ".join(
        f"{literal(column)}, double({field(column)})" for column in columns
    )
    return wide_df.selectExpr(
        *id_cols, f"stack({len(columns)}, {pairs}) AS ({name_col}, value)"
    )


def unpivot_mixed(
    wide_df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` of mixed types into a fixed schema, with one row per input row and column.

    `column_no` is the column's 1-based position in `wide_df`. String values go in `text_value` and all
    others in `num_value`.
    """
    output_cols = "column_name, column_no, num_value, text_value"
    if not columns:
        return wide_df.limit(0).selectExpr(
            *id_cols, f"stack(1, '', 0, 0D, '') AS ({output_cols})"
        )
    dtypes = dict(wide_df.dtypes)
    column_order = wide_df.columns

    def build_stack_args(name: str) -> str:
        is_string = dtypes[field_name(name)] == "string"
        value_exprs = (
            f"double(NULL), {field(name)}"
            if is_string
            else f"double({field(name)}), string(NULL)"
        )
        return f"{literal(name)}, {column_order.index(field_name(name)) + 1}, {value_exprs}"

    stack_args = list(map(build_stack_args, columns))
    return wide_df.selectExpr(
        *id_cols,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({output_cols})",
    )
