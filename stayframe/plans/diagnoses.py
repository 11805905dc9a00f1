"""Diagnosis code analysis and quality checks for the sepsis code rule."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.text import normalise_code
from stayframe.operators.coding import (
    CODE_KEY,
    CodeRule,
    build_condition_flags,
    filter_diagnoses,
    filter_by_admissions,
)
from stayframe.operators.itemsets import find_frequent_itemsets
from stayframe.operators.rows import join_many_to_one
from stayframe.plans.sepsis import ORGAN_FAILURES
from stayframe.plans.study import StudyInput, open_study
from stayframe.workspace import materialize_lookup_table, materialize_with_count


def sepsis_code_evidence(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count the admissions flagged by each normalised code: in total, by title match, and by that code alone."""
    study = open_study(spark, data)
    matches = filter_diagnoses(study.diagnoses, study.titles, study.settings.condition)
    admission_window = Window.partitionBy("hadm_id")
    return (
        matches.groupBy("hadm_id", "icd_code")
        .agg(*aliased_exprs(by_code="bool_or(by_code)", by_title="bool_or(by_title)"))
        .withColumn("code", normalise_code("icd_code"))
        .withColumn(
            "sole",
            F.min("code").over(admission_window)
            == F.max("code").over(admission_window),
        )
        .groupBy("code")
        .agg(
            *aliased_exprs(
                by_prefix="bool_or(by_code)",
                admission_count="count(DISTINCT hadm_id)",
                title_admissions="count(DISTINCT hadm_id) FILTER (WHERE by_title)",
                sole_admissions="count(DISTINCT hadm_id) FILTER (WHERE sole)",
                spelling_count="count(DISTINCT icd_code)",
            )
        )
    )


def find_untitled_codes(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Find codes missing from the ICD dictionary, which can't be matched by title, and suggest corrections."""
    study = open_study(spark, data)
    known_codes = materialize_lookup_table(
        study.titles.select(*CODE_KEY).dropna().distinct()
    )
    suggestions = known_codes.groupBy(
        "icd_version", normalise_code("icd_code").alias("normalised_code")
    ).agg(*aliased_exprs(suggested_code="min(icd_code)"))
    return (
        study.diagnoses.dropna(subset=CODE_KEY)
        .join(known_codes, CODE_KEY, "left_anti")
        .groupBy(*CODE_KEY)
        .agg(
            *aliased_exprs(
                row_count="count(*)", admission_count="count(DISTINCT hadm_id)"
            )
        )
        .withColumn("normalised_code", normalise_code("icd_code"))
        .join(suggestions, ["icd_version", "normalised_code"], "left")
        .select(
            *CODE_KEY,
            "normalised_code",
            "suggested_code",
            "row_count",
            "admission_count",
        )
    )


def organ_failure_flags(
    spark: SparkSession,
    data: StudyInput,
    *,
    conditions: Mapping[str, CodeRule] = ORGAN_FAILURES,
) -> DataFrame:
    """Flag and count the organ failures coded in each cohort stay's admission."""
    study = open_study(spark, data)
    flags = build_condition_flags(study.diagnoses, study.titles, conditions)
    stays = join_many_to_one(
        study.cohort.select("stay_id", "hadm_id"), flags, ["hadm_id"], "left"
    ).fillna(False)
    failure_count_sql = " + ".join(f"int({name})" for name in conditions)
    return stays.selectExpr(
        "stay_id", "hadm_id", *conditions, f"{failure_count_sql} AS failure_count"
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    data: StudyInput,
    *,
    min_support: float = 0.02,
    min_admissions: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more diagnosis groups in sepsis admissions.

    A group is the ICD version plus the first three characters of the code, such as "10:A41".
    """
    study = open_study(spark, data)
    flagged_admissions, admission_count = materialize_with_count(
        study.flagged_admissions
    )
    code_groups = (
        filter_by_admissions(
            study.diagnoses.filter("icd_version IN ('9', '10')"), flagged_admissions
        )
        .withColumn("code", normalise_code("icd_code"))
        .selectExpr(
            "hadm_id",
            "if(length(code) >= 3, concat(icd_version, ':', left(code, 3)), NULL) AS code_group",
        )
    )
    min_count = max(
        min_admissions, math.ceil(Fraction(str(min_support)) * admission_count)
    )
    return (
        find_frequent_itemsets(
            code_groups, "hadm_id", "code_group", min_count, max_size
        )
        .filter("set_size > 1")
        .selectExpr(
            "item_set AS code_set",
            "set_size",
            "basket_count AS admission_count",
            f"try_divide(basket_count, {admission_count}) AS support",
        )
    )
