"""Running sums, minimums and maximums over ordered groups of any size.

A window function sorts each group in a single task. To avoid that, groups with more than `block_rows` rows
are range-partitioned into blocks of consecutive rows. One window runs within each block, a second runs
over the per-block aggregates, and the two results are combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs, quoted
from stayframe.operators.rows import join_null_safe
from stayframe.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_count,
)

BLOCK_ROWS_SETTING = "spark.stayframe.blockRows"
DEFAULT_BLOCK_ROWS = 500_000

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A sum, minimum or maximum of a SQL expression over the preceding, following or all rows of a group.

    The "before" and "after" frames exclude the current row. An empty frame gives 0 for sum and null for min and max.
    """

    function: Literal["sum", "min", "max"]
    expression: str
    over: Literal["before", "after", "all"]

    def windowed(self, keys: Sequence[str], order_by: Sequence[str]) -> str:
        window_spec = f"PARTITION BY {', '.join(map(quoted, keys))}"
        if self.over != "all":
            # Spark recomputes a frame ending at UNBOUNDED FOLLOWING for every row, so reverse the sort order instead.
            direction = "ASC" if self.over == "before" else "DESC"
            window_spec += f" ORDER BY {', '.join(f'{quoted(name)} {direction}' for name in order_by)}"
            window_spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window_expr = f"{self.function}({self.expression}) OVER ({window_spec})"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def combined(self, within_block: str, across_blocks: str) -> str:
        """Return the SQL expression for the whole group's result. `across_blocks` is null for unsplit groups."""
        if self.over == "all":
            return f"coalesce({across_blocks}, {within_block})"
        if self.function == "sum":
            return f"{within_block} + coalesce({across_blocks}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({within_block}, {across_blocks})"


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with grouping keys and a sort order within each group. Create one with `ordered_groups`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.rows.drop(_BLOCK_COLUMN)

    def add(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate. Later calls can reference columns added by earlier ones."""
        if _BLOCK_COLUMN not in self.rows.columns:
            window_exprs = {
                name: agg.windowed(self.keys, self.order)
                for name, agg in aggregates.items()
            }
            return replace(
                self, rows=self.rows.select("*", *aliased_exprs(**window_exprs))
            )

        block_keys = [*self.keys, _BLOCK_COLUMN]
        block_exprs = {}
        carry_exprs = {}
        result_exprs = {}
        for name, agg in aggregates.items():
            block_exprs[name] = f"{agg.function}({agg.expression})"
            carry_exprs[f"_carried_{name}"] = replace(agg, expression=name).windowed(
                self.keys, [_BLOCK_COLUMN]
            )
            result_exprs[name] = agg.combined(
                agg.windowed(block_keys, self.order), f"_carried_{name}"
            )
        blocks_df = (
            self.rows.filter(f"{_BLOCK_COLUMN} IS NOT NULL")
            .groupBy(*block_keys)
            .agg(*aliased_exprs(**block_exprs))
        )
        joined_df = join_null_safe(
            self.rows,
            materialize_lookup_table(
                blocks_df.select(*block_keys, *aliased_exprs(**carry_exprs))
            ),
            block_keys,
            "left",
        )
        return replace(
            self,
            rows=joined_df.select("*", *aliased_exprs(**result_exprs)).drop(
                *carry_exprs
            ),
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    max_group_rows: int | None = None,
) -> OrderedGroups:
    """Prepare `df` for running aggregates grouped by `keys` and sorted by `order_by`, ascending with nulls first.

    The session setting `spark.stayframe.blockRows` limits how many rows of one group a single task sorts.
    Pass a known upper bound as `max_group_rows` to skip the job that measures group sizes if it is within that limit.
    """
    block_rows = int(
        df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    if max_group_rows is not None and max_group_rows <= block_rows:
        return OrderedGroups(df, keys, order_by)

    materialized_df, row_count = materialize_with_count(df)
    if row_count <= block_rows:
        return OrderedGroups(materialized_df, keys, order_by)

    large_keys_df = materialize_lookup_table(
        materialized_df.groupBy(*keys)
        .agg(*aliased_exprs(_size="count(*)"))
        .filter(f"_size > {block_rows}")
    )
    large_row_count = large_keys_df.agg(F.sum("_size")).first()[0]
    if not large_row_count:
        return OrderedGroups(materialized_df, keys, order_by)

    # Range boundaries are sampled, so materialize the blocks to give every consumer the same partitioning.
    blocks_df = materialize(
        join_null_safe(materialized_df, large_keys_df, keys, "left_semi")
        .repartitionByRange(
            2 * math.ceil(large_row_count / block_rows), *keys, *order_by
        )
        .withColumn(_BLOCK_COLUMN, F.spark_partition_id())
    )
    small_groups_df = join_null_safe(materialized_df, large_keys_df, keys, "left_anti")
    return OrderedGroups(
        small_groups_df.unionByName(blocks_df, allowMissingColumns=True), keys, order_by
    )
