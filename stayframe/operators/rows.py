"""Union, deduplication, join and diff helpers for keyed DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per key by the SQL sort expressions in `order_by`, numbered from 1 in `rank_col`.

    Spark plans this with a partial window group limit: each task keeps at most `n` rows per key
    before the shuffle, so a hot key's rows never all end up in one task.
    """
    window_spec = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(order_by)}"
    )
    return df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS {rank_col}"
    ).filter(f"{rank_col} <= {n}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by the SQL sort expressions in `order_by`. Drops rows with a null key."""
    non_null_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    return top_n_per_key(non_null_df, keys, order_by, 1, "_place").drop("_place")


def join_many_to_one(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left_df`, whose keys may be heavily skewed, to `right_df`, which has one row per key.

    Adaptive query execution splits a skewed partition only if the join shuffles both sides itself and
    nothing depends on its output partitioning. An aggregation on the same keys directly before or after
    the join prevents this, so the partitioning of `right_df` and of the result is hidden from the planner.
    """
    return _clear_partitioning(
        left_df.join(_clear_partitioning(right_df), list(keys), how)
    )


def _clear_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more than the current number of partitions moves no data.
    return df.coalesce(2**31 - 1)


def join_with_suffix(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    suffix: str,
    how: str = "inner",
) -> DataFrame:
    """Like `join_many_to_one`, but append `suffix` to non-key columns of `right_df` that also exist in `left_df`."""
    renames = {
        name: name + suffix
        for name in right_df.columns
        if name in left_df.columns and name not in keys
    }
    return join_many_to_one(left_df, right_df.withColumnsRenamed(renames), keys, how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either input, with the new values, or the old values for deleted keys.

    `action` is insert, delete, update or keep, and `changed_columns` is the sorted list of columns
    changed by an update. Values are compared with null-safe equality.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    struct_expr = f"struct({', '.join(map(quoted, value_cols))})"
    joined_df = old_df.selectExpr(*keys, f"{struct_expr} AS _old").join(
        new_df.selectExpr(*keys, f"{struct_expr} AS _new"), list(keys), "full"
    )
    diff_exprs = ", ".join(
        f"if(_old.{quoted(name)} <=> _new.{quoted(name)}, NULL, {literal(name)})"
        for name in sorted(value_cols)
    )
    return joined_df.selectExpr(
        *keys,
        *[
            f"coalesce(_new, _old).{quoted(name)} AS {quoted(name)}"
            for name in value_cols
        ],
        """CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete'
                WHEN _old <=> _new THEN 'keep' ELSE 'update' END AS action""",
        f"if(_old IS NULL OR _new IS NULL, array(), array_compact(array({diff_exprs}))) AS changed_columns",
    )
