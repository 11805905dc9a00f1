"""Missing-value analysis and the effects of dropping sparse columns and imputing the rest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayframe.functions.expressions import (
    field,
    literal,
    aliased_exprs,
    string_array_sql,
)
from stayframe.functions.temporal import is_before
from stayframe.functions.text import to_category
from stayframe.operators.missing import (
    Imputation,
    fit_imputation,
    measure_completeness,
    null_column_names,
    meets_min_fraction,
)
from stayframe.operators.statistics import profile_groups
from stayframe.plans.sepsis import HOLDOUT_START
from stayframe.plans.study import StudyInput, open_study
from stayframe.workspace import resolve_output_folder, create_small_table


def missing_rates(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each candidate column's missing rate before imputation and whether it is dropped as sparse."""
    study = open_study(spark, data)
    table = study.feature_table
    threshold = study.settings.missing_threshold
    completeness = table.completeness
    source_by_feature = {feature.name: feature.source for feature in table.features}
    column_stats = create_small_table(
        spark,
        [
            (
                name,
                source_by_feature.get(name, "static"),
                completeness.rows,
                completeness.missing(name),
                completeness.is_sparse(name, threshold),
            )
            for name in completeness.present
        ],
        "column_name string, source string, stay_count bigint, missing_count bigint, dropped boolean",
    )
    return column_stats.filter("stay_count > 0").selectExpr(
        "* EXCEPT (dropped)", "missing_count / stay_count AS missing_rate", "dropped"
    )


def imputation_values(
    spark: SparkSession, data: StudyInput, *, output: str | None = None
) -> DataFrame:
    """Write each retained column's fill value to `output`, for reuse with `Imputation.load`."""
    fill_values = open_study(spark, data).imputation.save(
        spark, resolve_output_folder(spark, output, "imputation")
    )
    return fill_values.filter("present_count + filled_count > 0").drop("column_no")


def approx_imputation_values(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Estimate numeric fill values for very large cohorts, using approximate medians with at most 0.01% rank error."""
    study = open_study(spark, data)
    table = study.feature_table
    approx_imputation = fit_imputation(
        table.frame, table.completeness, study.settings.missing_threshold, exact=False
    )
    return (
        approx_imputation.to_frame(spark)
        .filter("kind = 'numeric' AND present_count > 0")
        .selectExpr(
            "column_name",
            "present_count",
            "filled_count",
            "fill_number AS median_estimate",
        )
    )


def impute_later_stays(
    spark: SparkSession, data: StudyInput, *, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Impute all stays, fitting column selection and fill values on those before `holdout_start` to avoid leakage."""
    study = open_study(spark, data)
    table = study.feature_table
    stays = table.frame.withColumn("_fitted", is_before("_intime", holdout_start))
    train_stays = stays.filter("_fitted")
    completeness = measure_completeness(train_stays, list(table.completeness.present))
    imputation = (
        fit_imputation(train_stays, completeness, study.settings.missing_threshold)
        if completeness.rows
        else Imputation(())
    )
    cells = imputation.filled_cells(stays, ["stay_id", "_fitted"])
    return cells.selectExpr(
        "stay_id",
        "column_name",
        "_fitted AS fitted",
        "was_missing",
        "num_value",
        "text_value",
    )


def imputation_effect(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Compare each numeric column's mean and standard deviation before and after median imputation."""
    study = open_study(spark, data)
    return (
        study.imputation.filled_cells(study.feature_table.frame, [])
        .filter("num_value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            *aliased_exprs(
                filled_share="avg(int(was_missing))",
                observed_mean="avg(num_value) FILTER (WHERE NOT was_missing)",
                imputed_mean="avg(num_value)",
                observed_deviation="stddev_pop(num_value) FILTER (WHERE NOT was_missing)",
                imputed_deviation="stddev_pop(num_value)",
            )
        )
    )


def threshold_sweep(
    spark: SparkSession,
    data: StudyInput,
    *,
    percents: Sequence[int] = range(10, 101, 10),
) -> DataFrame:
    """Report what each missing-rate threshold would retain, drop and impute, to help choose a threshold."""
    table = open_study(spark, data).feature_table
    completeness = table.completeness
    # Each threshold retains a prefix of this ordering, so a stay is complete if its first null is past that prefix.
    columns_by_missing_count = sorted(completeness.present, key=completeness.missing)
    null_checks_sql = ", ".join(
        f"{field(name)} IS NULL" for name in columns_by_missing_count
    )

    def threshold_summary_sql(percent: int) -> str:
        retained_columns = completeness.kept(percent / 100)
        return f"""struct({literal(percent)} AS threshold_percent, {len(retained_columns)} AS kept_count,
                          {string_array_sql(sorted(completeness.sparse(percent / 100)))} AS dropped_columns,
                          bigint({sum(map(completeness.missing, retained_columns))}) AS filled_cells,
                          count_if(first_gap > {len(retained_columns)}) AS complete_stays)"""

    return (
        table.frame.selectExpr(
            f"array_position(array({null_checks_sql}, true), true) AS first_gap"
        )
        .selectExpr(
            f"array({', '.join(map(threshold_summary_sql, percents))}) AS outcomes"
        )
        .selectExpr("inline(outcomes)")
    )


def missingness_by_unit(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return each feature's missing rate per care unit. `hidden_gap` flags retained features sparse in that unit."""
    study = open_study(spark, data)
    table = study.feature_table
    threshold = study.settings.missing_threshold
    stays = table.frame.withColumn("first_careunit", to_category("first_careunit"))
    sparse_in_unit = meets_min_fraction(
        "stay_count - present_count", "stay_count", threshold
    )
    sparse_overall = meets_min_fraction(
        "all_stays - all_present", "all_stays", threshold
    )
    return profile_groups(stays, "first_careunit", table.feature_names).select(
        "first_careunit",
        "feature_name",
        "stay_count",
        *aliased_exprs(
            missing_count="stay_count - present_count",
            missing_rate="(stay_count - present_count) / stay_count",
            cohort_rate="(all_stays - all_present) / all_stays",
        ),
        (sparse_in_unit & ~sparse_overall).alias("hidden_gap"),
    )


def missingness_patterns(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count stays, patients and deaths for each missingness pattern across the retained features."""
    study = open_study(spark, data)
    table = study.feature_table
    missing_features = null_column_names(sorted(study.kept_features))
    return (
        table.frame.select(
            "subject_id", "hospital_expire_flag", missing_features.alias("gaps")
        )
        .groupBy(
            *aliased_exprs(
                pattern="array_join(gaps, ',')", missing_features="size(gaps)"
            )
        )
        .agg(
            *aliased_exprs(
                stay_count="count(*)",
                patient_count="count(DISTINCT subject_id)",
                death_count="count_if(hospital_expire_flag = 1)",
                stay_share=f"try_divide(count(*), {table.completeness.rows})",
            )
        )
    )
