"""Descriptive statistics for the dataset, computed before pruning and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import field_name, literal, aliased_exprs
from stayframe.functions.text import to_category
from stayframe.operators.quantiles import interpolated_quantile, median, rank_values
from stayframe.operators.reshape import unpivot_mixed, unpivot_numeric
from stayframe.operators.rows import union_all
from stayframe.operators.statistics import (
    MIN_SPREAD,
    profile_groups,
    pairwise_correlations,
    compute_auc,
)
from stayframe.plans.study import StudyInput, open_study


def cohort_characteristics(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Build the baseline characteristics table for all stays, survivors and non-survivors.

    Numeric columns report the mean and exact quartiles; text columns report a count per `level`.
    """
    table = open_study(spark, data).feature_table
    dtypes = dict(table.frame.dtypes)
    columns = [
        name
        for name in table.completeness.present
        if name not in ("hospital_expire_flag", "sepsis_flag")
    ]
    text_columns = [name for name in columns if dtypes[field_name(name)] == "string"]
    outcomes_expr = "array('all', CASE hospital_expire_flag WHEN 1 THEN 'died' WHEN 0 THEN 'survived' END)"
    stays = table.frame.selectExpr("*", f"explode({outcomes_expr}) AS _outcome").filter(
        "_outcome IS NOT NULL"
    )
    group_keys = ["_outcome", "column_name"]

    numeric_values = unpivot_numeric(
        stays,
        ["_outcome"],
        [name for name in columns if name not in text_columns],
        "column_name",
    )
    numeric_stats = (
        rank_values(
            numeric_values, group_keys, "value", max_group_rows=table.completeness.rows
        )
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                level="''",
                stay_count="max(present)",
                stay_share="max(present) / sum(frequency)",
                mean_value="try_divide(sum(value * frequency), max(present))",
            ),
            interpolated_quantile(0.25).alias("q1"),
            median().alias("median_value"),
            interpolated_quantile(0.75).alias("q3"),
        )
    )
    level_counts = (
        unpivot_mixed(stays, ["_outcome"], text_columns)
        .groupBy(*group_keys, to_category("text_value").alias("level"))
        .agg(*aliased_exprs(stay_count="count(*)"))
        .withColumn(
            "stay_share",
            F.expr(
                "stay_count / sum(stay_count) OVER (PARTITION BY _outcome, column_name)"
            ),
        )
    )
    return union_all([numeric_stats, level_counts]).withColumnRenamed(
        "_outcome", "outcome"
    )


def feature_correlations(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    table = open_study(spark, data).feature_table
    return pairwise_correlations(table.frame, table.feature_names)


def feature_outcome_screen(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compute each feature's univariate AUC for in-hospital mortality."""
    table = open_study(spark, data).feature_table
    outcome_column = "hospital_expire_flag"
    feature_values = unpivot_numeric(
        table.frame, [outcome_column], table.feature_names, "feature_name"
    )
    auc_stats = compute_auc(
        feature_values,
        ["feature_name"],
        "value",
        outcome_column,
        max_group_rows=table.completeness.rows,
    )
    return auc_stats.toDF(
        "feature_name",
        "died_count",
        "survived_count",
        "died_mean",
        "survived_mean",
        "auc",
    )


def feature_drift(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compare the feature means and missing rates of each `anchor_year_group` with the rest of the cohort.

    `shift` is the difference in means divided by the standard deviation of the whole cohort.
    """
    table = open_study(spark, data).feature_table
    stays = table.frame.withColumn(
        "anchor_year_group", to_category("anchor_year_group")
    )
    year_group_stats = profile_groups(
        stays, "anchor_year_group", table.feature_names
    ).selectExpr(
        "anchor_year_group",
        "feature_name",
        "(stay_count - present_count) / stay_count AS missing_rate",
        "try_divide(all_stays - all_present - stay_count + present_count, all_stays - stay_count) AS rest_missing_rate",
        "mean_value",
        "rest_mean",
        "all_deviation",
    )
    shift_expr = f"if(all_deviation >= {literal(MIN_SPREAD)}, (mean_value - rest_mean) / all_deviation, NULL)"
    return year_group_stats.withColumn("shift", F.expr(shift_expr)).drop(
        "all_deviation"
    )
