"""Exact frequent itemset mining with a maximum itemset size.

Implements the level-wise Apriori search of Agrawal and Srikant (1994). MLlib's FP-growth has no size
limit, so a few identical large baskets would make it enumerate all of their subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayframe.functions.expressions import aliased_exprs
from stayframe.operators.rows import union_all
from stayframe.workspace import materialize_lookup_table, materialize


def find_frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int, max_size: int
) -> DataFrame:
    """Return all itemsets of up to `max_size` items that occur in at least `min_baskets` baskets.

    `item_set` is a sorted, comma-separated list, so items must not contain commas. Infrequent items
    are pruned from baskets, identical baskets are counted together, and candidates are generated only
    by extending frequent itemsets.
    """
    basket_items = materialize(
        df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item_set").distinct()
    )
    frequent = materialize_lookup_table(
        basket_items.groupBy("item_set")
        .agg(*aliased_exprs(basket_count="count(item_set)"))
        .filter(f"basket_count >= {min_baskets}")
    )
    baskets = materialize(
        basket_items.join(frequent, "item_set", "left_semi")
        .groupBy("basket")
        .agg(*aliased_exprs(items="sort_array(collect_list(item_set))"))
        .groupBy("items")
        .agg(*aliased_exprs(copies="count(*)"))
    )

    levels = [frequent.selectExpr("*", "1 AS set_size")]
    candidates = baskets.selectExpr("*", "posexplode(items) AS (last, item_set)")
    for size in range(2, max_size + 1):
        candidates = (
            candidates.filter("last + 1 < size(items)")
            .selectExpr(
                "items",
                "copies",
                "item_set",
                "explode(sequence(last + 1, size(items) - 1)) AS added",
            )
            .selectExpr(
                "items",
                "copies",
                "added AS last",
                "concat(item_set, ',', items[added]) AS item_set",
            )
        )
        support_counts = candidates.groupBy("item_set").agg(
            *aliased_exprs(basket_count="sum(copies)")
        )
        frequent = materialize_lookup_table(
            support_counts.filter(f"basket_count >= {min_baskets}")
        )
        levels.append(frequent.selectExpr("*", f"{size} AS set_size"))
        candidates = candidates.join(frequent, "item_set", "left_semi")
    return union_all(levels)
