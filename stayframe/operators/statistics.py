"""Feature and cohort statistics: correlation, ROC AUC, group profiles and case-control matching."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import field, literal, aliased_exprs
from stayframe.operators.ordered import RunningAggregate, ordered_groups
from stayframe.operators.reshape import unpivot_numeric
from stayframe.operators.rows import union_all
from stayframe.workspace import create_small_table

# Features whose values vary by less than this are treated as constant.
MIN_SPREAD = 1e-6

# Means that differ only by floating-point summation order must tie when ranked.
_TIE_DECIMALS = 8


def pairwise_correlations(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair over the `stay_count` rows where both are non-null.

    The correlation is null for fewer than three rows or a constant column. Exploded value pairs feed
    directly into the partial aggregation, so each task shuffles only one row per column pair.
    """
    names = sorted(columns)
    values_expr = f"cast(array({', '.join(map(field, names))}) AS array<double>)"
    is_non_constant = (
        f"least(max(x) - min(x), max(y) - min(y)) >= {literal(MIN_SPREAD)}"
    )
    correlations_df = (
        wide_df.selectExpr(f"{values_expr} AS cells")
        .selectExpr("cells", "posexplode(cells) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode(cells) AS (b, y)")
        .filter("a < b AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            *aliased_exprs(
                stays="count(*)",
                correlation=f"if(count(*) >= 3 AND {is_non_constant}, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)), NULL)",
            )
        )
    )
    pairs_df = create_small_table(
        wide_df.sparkSession,
        [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)],
        "a int, b int, feature_a string, feature_b string",
    )
    return pairs_df.join(correlations_df, ["a", "b"], "left").selectExpr(
        "feature_a", "feature_b", "coalesce(stays, 0) AS stay_count", "correlation"
    )


def compute_auc(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label_col: str,
    *,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute class counts, mean scores and the exact `auc` per group, with label 1 positive and label 0 negative.

    The area under the ROC curve is the fraction of positive-negative pairs in which the positive scores
    higher, with ties counting as half. It is derived from a running count of negatives ordered by score.
    """
    positive_filter = f"FILTER (WHERE {label_col} = 1)"
    negative_filter = f"FILTER (WHERE {label_col} = 0)"
    score_counts_df = df.groupBy(
        *keys, *aliased_exprs(level=f"round({score_col}, {_TIE_DECIMALS})")
    ).agg(
        *aliased_exprs(
            positives=f"count({score_col}) {positive_filter}",
            negatives=f"count({score_col}) {negative_filter}",
            positive_sum=f"sum({score_col}) {positive_filter}",
            negative_sum=f"sum({score_col}) {negative_filter}",
        )
    )
    ranked = ordered_groups(
        score_counts_df, keys, ["level"], max_group_rows=max_group_rows
    ).add(beaten=RunningAggregate("sum", "negatives", "before"))
    return ranked.frame.groupBy(*keys).agg(
        *aliased_exprs(
            positive_count="sum(positives)",
            negative_count="sum(negatives)",
            positive_mean="try_divide(sum(positive_sum), sum(positives))",
            negative_mean="try_divide(sum(negative_sum), sum(negatives))",
            auc="try_divide(sum(positives * (beaten + negatives / 2)), double(sum(positives)) * sum(negatives))",
        )
    )


def profile_groups(
    wide_df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per group and `feature_name`, with group-level and overall statistics.

    Group-level: `stay_count`, `present_count` and `mean_value`. Overall: `all_stays`, `all_present`, `all_mean`
    and the population standard deviation `all_deviation`. `rest_mean` is the mean over all other groups.
    """
    group_stats_df = (
        unpivot_numeric(wide_df, [group_col], columns, "feature_name")
        .groupBy(group_col, "feature_name")
        .agg(
            *aliased_exprs(
                stay_count="count(*)",
                present_count="count(value)",
                mean_value="avg(value)",
                var="var_pop(value)",
            )
        )
    )
    feature_window = Window.partitionBy("feature_name")
    all_present = F.sum("present_count").over(feature_window)
    # Sum the other groups directly: subtracting from the total risks catastrophic cancellation with one huge value.
    rest_windows = [
        feature_window.orderBy(sort_fn(group_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for sort_fn in (F.asc, F.desc)
    ]
    sum_before, sum_after = (
        F.coalesce(F.sum(F.expr("mean_value * present_count")).over(w), F.lit(0.0))
        for w in rest_windows
    )
    totals_df = group_stats_df.withColumns(
        {
            "all_stays": F.sum("stay_count").over(feature_window),
            "all_present": all_present,
            "all_mean": F.try_divide(
                F.sum(F.expr("mean_value * present_count")).over(feature_window),
                all_present,
            ),
            "rest_mean": F.try_divide(
                sum_before + sum_after, all_present - F.col("present_count")
            ),
        }
    )
    sum_of_squares = F.sum(
        F.expr("present_count * (var + pow(mean_value - all_mean, 2))")
    ).over(feature_window)
    return totals_df.withColumn(
        "all_deviation", F.sqrt(F.try_divide(sum_of_squares, "all_present"))
    ).drop("var")


def match_within_strata(
    cases_df: DataFrame, controls_df: DataFrame, strata: Sequence[str], id_col: str
) -> DataFrame:
    """Match each case to a `control_id` in the same stratum without replacement, or to null once controls run out.

    Within a stratum, cases and controls are each ordered deterministically by a hash of the id and
    paired by rank. `case_count` and `control_count` are the stratum's totals.
    """
    combined_df = union_all(
        df.selectExpr(
            *strata,
            f"{id_col} AS id",
            f"xxhash64({id_col}) AS draw",
            f"{is_case} AS is_case",
        )
        for df, is_case in ((cases_df, True), (controls_df, False))
    )
    ranked = ordered_groups(combined_df, strata, ["draw", "id", "is_case"]).add(
        cases_before=RunningAggregate("sum", "int(is_case)", "before"),
        controls_before=RunningAggregate("sum", "int(NOT is_case)", "before"),
        case_count=RunningAggregate("sum", "int(is_case)", "all"),
        control_count=RunningAggregate("sum", "int(NOT is_case)", "all"),
    )
    rank_expr = F.expr("if(is_case, cases_before, controls_before) AS place")
    return (
        ranked.frame.groupBy(*strata, "case_count", "control_count", rank_expr)
        .agg(
            *aliased_exprs(
                case_id="max(id) FILTER (WHERE is_case)",
                control_id="max(id) FILTER (WHERE NOT is_case)",
            )
        )
        .filter("place < case_count")
        .selectExpr(
            f"case_id AS {id_col}", *strata, "case_count", "control_count", "control_id"
        )
    )
