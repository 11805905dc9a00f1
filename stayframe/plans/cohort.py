"""Cohort selection, attrition, sensitivity analysis and control matching."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.text import to_category
from stayframe.operators.coding import with_admission_flag, filter_by_admissions
from stayframe.operators.cohort import (
    Eligibility,
    compute_attrition,
    select_cohort,
    compute_sensitivity,
)
from stayframe.operators.rows import join_many_to_one
from stayframe.operators.statistics import match_within_strata
from stayframe.plans.study import StudyInput, open_study
from stayframe.workspace import materialize

COHORT_COLUMNS = (
    "stay_id",
    "subject_id",
    "hadm_id",
    "gender",
    "anchor_age",
    "anchor_year",
    "anchor_year_group",
    "dod",
    "race",
    "marital_status",
    "insurance",
    "language",
    "admission_type",
    "admission_location",
    "discharge_location",
    "admittime",
    "dischtime",
    "deathtime",
    "first_careunit",
    "last_careunit",
    "intime",
    "outtime",
    "icu_los_days",
    "hospital_los_days",
    "hospital_expire_flag",
    "sepsis_flag",
)


def sepsis_admissions(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return admissions with a sepsis diagnosis, matched by ICD code prefix or title."""
    return open_study(spark, data).flagged_admissions


def sepsis_cohort(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Return one row per adult sepsis stay longer than a day with a known discharge, with admission and patient data."""
    cohort = open_study(spark, data).cohort
    return cohort.selectExpr(
        *[name for name in COHORT_COLUMNS if name in cohort.columns]
    )


def cohort_attrition(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Count the stays and patients remaining after each eligibility criterion, for a study flow diagram."""
    study = open_study(spark, data)
    return compute_attrition(
        study.stays,
        study.admissions,
        study.patients,
        study.flagged_admissions,
        study.settings.eligibility,
        "sepsis",
    )


def cohort_sensitivity(
    spark: SparkSession,
    data: StudyInput,
    *,
    min_ages: Sequence[int] = (16, 18, 65),
    min_los_days: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Compute cohort size and deaths for each combination of minimum age, length of stay and discharge criterion."""
    study = open_study(spark, data)
    variants = [
        Eligibility(*criteria)
        for criteria in product(min_ages, min_los_days, (True, False))
    ]
    stays = filter_by_admissions(study.stays, study.flagged_admissions)
    counts = compute_sensitivity(stays, study.admissions, study.patients, variants)
    return counts.withColumn("min_los_days", F.expr("int(min_los_days)"))


def matched_controls(spark: SparkSession, data: StudyInput) -> DataFrame:
    """Match each cohort stay to an eligible non-sepsis stay with the same gender and age decade.

    Controls are matched without replacement and exclude patients who have a cohort stay.
    """
    study = open_study(spark, data)
    stays = with_admission_flag(study.stays, study.flagged_admissions, "is_case")
    dedup_keys = ["stay_id", "is_case"]
    eligible = select_cohort(
        stays,
        study.admissions,
        study.patients,
        study.settings.eligibility,
        per=dedup_keys,
    )
    candidates = materialize(
        eligible.withColumn("gender", to_category("gender")).select(
            "stay_id",
            "subject_id",
            "is_case",
            "gender",
            *aliased_exprs(age_decade="anchor_age - pmod(anchor_age, 10)"),
        )
    )
    cases = candidates.filter("is_case")
    non_cases = candidates.filter("NOT is_case").join(cases, "stay_id", "left_anti")
    controls = join_many_to_one(
        non_cases, cases.select("subject_id").distinct(), ["subject_id"], "left_anti"
    )
    pairs = match_within_strata(cases, controls, ["gender", "age_decade"], "stay_id")
    return pairs.withColumnRenamed("control_id", "control_stay_id")
