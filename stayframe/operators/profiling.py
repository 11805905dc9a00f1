"""Table profiling and key integrity checks.

Ids are pre-aggregated in each task before any join or shuffle, so hot keys cost no more than other keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, aliased_exprs, quoted
from stayframe.operators.missing import meets_min_fraction
from stayframe.operators.rows import union_all
from stayframe.sources.schemas import LINE_NO
from stayframe.workspace import (
    materialize,
    materialize_with_metrics,
    create_small_table,
)


def preview(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, ascending with nulls last, with a 1-based `row_no`.

    Each task keeps only its own top `n` rows, so the full table is never sorted or shuffled.
    """
    sort_keys = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    top_df = df.orderBy(*map(F.asc_nulls_last, order_by)).limit(n)
    return top_df.selectExpr(f"row_number() OVER (ORDER BY {sort_keys}) AS row_no", "*")


def table_shapes(
    tables: Mapping[str, DataFrame], id_cols: Mapping[str, str]
) -> DataFrame:
    """Return `row_count`, `column_count` and exact distinct id counts for each `table_name`.

    `id_cols` maps each output column to the id column it counts. The count is null for tables without that column.
    """
    ids_df = union_all(
        df.selectExpr(
            f"{index} AS table_no",
            *[
                name if name in df.columns else f"NULL AS {name}"
                for name in id_cols.values()
            ],
        )
        for index, df in enumerate(tables.values())
    )
    counts_df = (
        ids_df.groupBy("table_no", *id_cols.values())
        .agg(*aliased_exprs(copies="count(*)"))
        .groupBy("table_no")
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                **{alias: f"count(DISTINCT {name})" for alias, name in id_cols.items()},
            )
        )
    )
    metadata_df = create_small_table(
        counts_df.sparkSession,
        [(index, name, df.columns) for index, (name, df) in enumerate(tables.items())],
        "table_no int, table_name string, names array<string>",
    )
    return metadata_df.join(counts_df, "table_no", "left").selectExpr(
        "table_name",
        "coalesce(row_count, 0) AS row_count",
        "size(names) AS column_count",
        *[
            f"if(array_contains(names, '{name}'), coalesce({alias}, 0), NULL) AS {alias}"
            for alias, name in id_cols.items()
        ],
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and (for strings) characters per `table_name` and `column_name`."""
    columns = [
        (table_name, name, dtype)
        for table_name, df in tables.items()
        for name, dtype in df.dtypes
    ]

    def cast_to_string(name: str, dtype: str) -> str:
        # Adding zero normalizes -0.0 to 0.0.
        return (
            f"string({quoted(name)} + 0D)"
            if dtype == "double"
            else f"string({quoted(name)})"
        )

    def unpivot_table(table_name: str) -> DataFrame:
        pairs = [
            f"{index}, {cast_to_string(*column[1:])}"
            for index, column in enumerate(columns)
            if column[0] == table_name
        ]
        return tables[table_name].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_no, value)"
        )

    counts_df = (
        union_all(map(unpivot_table, tables))
        .groupBy("column_no", "value")
        .agg(*aliased_exprs(copies="count(*)"))
        .groupBy("column_no")
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                null_count="sum(copies) FILTER (WHERE value IS NULL)",
                distinct_count="count(value)",
                char_count="sum(copies * length(value))",
            )
        )
    )
    metadata_df = create_small_table(
        counts_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, kind string",
    )
    return (
        metadata_df.join(counts_df, "column_no", "left")
        .fillna(0)
        .withColumn("char_count", F.expr("if(kind = 'string', char_count, NULL)"))
        .drop("column_no", "kind")
    )


class ForeignKey(NamedTuple):
    """An id column in a child table that references the column of the same name in a parent table."""

    child_table: str
    column_name: str
    parent_table: str


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """For each foreign key, count child rows, rows with a null id, and the rows and ids with no match in the parent."""

    def select_ids(table_attr: str) -> DataFrame:
        return union_all(
            tables[getattr(fk, table_attr)].selectExpr(
                f"{index} AS link_no", f"{fk.column_name} AS id"
            )
            for index, fk in enumerate(foreign_keys)
        )

    child_ids_df = (
        select_ids("child_table")
        .groupBy("link_no", "id")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    parent_ids_df = (
        select_ids("parent_table").distinct().withColumn("known", F.lit(True))
    )
    counts_df = (
        child_ids_df.join(parent_ids_df, ["link_no", "id"], "left")
        .groupBy("link_no")
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                null_rows="sum(copies) FILTER (WHERE id IS NULL)",
                orphan_rows="sum(copies) FILTER (WHERE id IS NOT NULL AND known IS NULL)",
                orphan_ids="count(id) FILTER (WHERE known IS NULL)",
            )
        )
    )
    metadata_df = create_small_table(
        counts_df.sparkSession,
        [(index, *fk) for index, fk in enumerate(foreign_keys)],
        "link_no int, child_table string, column_name string, parent_table string",
    )
    return metadata_df.join(counts_df, "link_no", "left").drop("link_no").fillna(0)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, plus rare false positives from hash collisions.

    Only key hashes are shuffled to detect duplicates, which lets expensive aggregations skip unique rows.
    """
    hashed_df = df.selectExpr(
        "*", f"xxhash64({', '.join(map(quoted, keys))}) AS _digest"
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_digest").count().filter("count > 1").drop("count")
    )
    return hashed_df.join(duplicate_hashes_df, "_digest", "left_semi").drop("_digest")


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicated `entity_id` with its row count, first and last line, and differing columns."""

    def name_if_differing(name: str) -> str:
        column = quoted(name)
        return f"if(min({column}) < max({column}) OR count({column}) NOT IN (0, count(*)), {literal(name)}, NULL)"

    diff_exprs = map(name_if_differing, sorted(set(df.columns) - {key, LINE_NO}))
    return (
        find_duplicate_candidates(df.filter(f"{key} IS NOT NULL"), [key])
        .groupBy(*aliased_exprs(entity_id=key))
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                first_line=f"min({LINE_NO})",
                last_line=f"max({LINE_NO})",
                differing_columns=f"array_compact(array({', '.join(diff_exprs)}))",
            )
        )
        .filter("row_count > 1")
    )


def find_hot_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return keys that account for at least `min_fraction` of non-null-key rows, with `row_count` and `total_rows`."""
    counts_df, metrics = materialize_with_metrics(
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_exprs(row_count="count(*)")),
        *aliased_exprs(rows="coalesce(sum(row_count), 0)"),
    )
    with_total_df = counts_df.selectExpr(
        "*", f"bigint({metrics['rows']}) AS total_rows"
    )
    return with_total_df.filter(
        meets_min_fraction("row_count", "total_rows", min_fraction)
    )
