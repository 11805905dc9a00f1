"""Tests for built-in and user-defined label matching rules."""

from __future__ import annotations

import pytest

from stayframe import CodeRule, Settings, Study
from stayframe.jobs import JOBS
from stayframe.operators.catalog import (
    Catalog,
    CatalogConflictError,
    build_catalog,
    build_rules_table,
)
from stayframe.plans.sepsis import FEATURE_RULES
from stayframe.session import run_concurrently
from stayframe.sources.versions import VersionFolder
from stayframe.workspace import create_small_table
from tests.support import assert_same_rows

# Source -> feature -> (label that matches the rule, similar label that must not match).
LABELS = {
    "chart": {
        "apache_ii_score": ("APACHE III", "APACHE I"),
        "apache_iv_score": ("ApacheIV mortality", "APACHE II"),
        "diastolic_bp": ("ABPd", "ABPs"),
        "glucose": ("Finger Stick Glucose", "Glucose (serum)"),
        "heart_rate": ("HR", "Heart Rate "),
        "mean_arterial_pressure": ("Arterial Blood Pressure mean", "MAP target"),
        "oxygen_saturation": ("SpO2", "SpO₂"),
        "respiratory_rate": ("Respiratory Rate (set)", "RRT"),
        "saps_score": ("SAPS II", "APS"),
        "sofa_score": ("SOFA Score", "SOFA"),
        "systolic_bp": ("ABP", "ABPd"),
        "temperature": ("Temperature °F", "Temp site"),
    },
    "output": {"urine_output": ("Straight Cath", "Chest tube")},
    "lab": {
        "albumin": ("Albumin", "Prealbumin"),
        "alt": ("Alanine Aminotransferase (ALT)", "Salt"),
        "anion_gap": ("Anion Gap", "Anions"),
        "ast": ("AST", "Blasts"),
        "base_excess": ("Base Excess", "Basophils"),
        "bicarbonate": ("pCO2", "HCO3"),
        "bilirubin_total": ("Bilirubin, Total", "Bilirubin, Direct"),
        "bun": ("BUN", "Urea Nitrogen"),
        "calcium": ("Calcium", "Calcium, Total"),
        "chloride": ("Chloride", "Chloride, Urine"),
        "creatinine": ("Urine Creatinine", "Creatine Kinase"),
        "glucose": ("GLUCOSE", "Glucose, CSF"),
        "hematocrit": ("Hct", "Hematocrit, Calculated"),
        "hemoglobin": ("Hemoglobin", "Hemoglobin A1c"),
        "inr": ("INR", "INR(PT)"),
        "lactate": ("Lactate Dehydrogenase", "Lactic acid"),
        "magnesium": ("Magnesium", "Magnesium, Urine"),
        "paco2": ("CO2 arterial", "pCO2"),
        "pao2": ("PaO2", "pO2"),
        "ph": ("pH", "Phenytoin"),
        "phosphate": ("Phosphate", "Alkaline Phosphatase"),
        "platelets": ("Large Platelets", "Platelet Count"),
        "potassium": ("Potassium", "Potassium, Whole Blood"),
        "pt": ("PT", "PTT"),
        "ptt": ("Partial Thromboplastin Time", "PT"),
        "sodium": ("Sodium", "Sodium, Urine"),
        "wbc": ("White Blood Cells", "WBC Casts"),
    },
}


def dictionary(spark, labels):
    rows = [(index, index, label) for index, label in enumerate(labels)]
    return create_small_table(
        spark, rows, "line_no bigint, itemid bigint, label string"
    )


def test_built_in_rules_match_expected_labels_and_reject_similar_ones(spark):
    dictionaries = {
        source: dictionary(spark, sum(pairs.values(), ()))
        for source, pairs in LABELS.items()
    }
    catalog_df = build_catalog(dictionaries, build_rules_table(spark, FEATURE_RULES))
    matches = {
        (row.source, row.feature_name, row.label) for row in catalog_df.collect()
    }
    for source, features in FEATURE_RULES.items():
        for feature in features:
            assert [
                (source, feature, label) in matches for label in LABELS[source][feature]
            ] == [True, False], feature


def test_built_in_rules_equal_sample_study_rules(spark, sample_study):
    assert_same_rows(
        build_rules_table(spark, FEATURE_RULES), sample_study.rules.drop("line_no")
    )


def test_matching_ignores_unicode_case_and_treats_null_labels_as_empty(spark):
    rules_df = build_rules_table(
        spark,
        {"lab": {"urea": ["^urée$"], "unnamed": ["^$"]}, "notes": {"anything": [""]}},
    )
    catalog_df = build_catalog(
        {"lab": dictionary(spark, ["URÉE", None, "Urée\r"])}, rules_df
    )
    assert_same_rows(
        catalog_df.select("itemid", "feature_name", "label"),
        [(0, "urea", "URÉE"), (1, "unnamed", None)],
    )


def test_supports_any_feature_name_except_static_column_names(spark, awkward_study):
    names = ["rate, `per` min.", "select", "value", "gender", "stay_id"]
    study = Study(
        awkward_study.extracts,
        rules=build_rules_table(spark, {"chart": dict.fromkeys(names, ["^map$"])}),
    )
    assert study.dataset.columns[-4:] == ["sepsis_flag", *names[:3]]
    assert {row.gender for row in study.dataset.collect()} <= {"F", "M", "f", "null"}


def test_feature_names_can_match_internal_columns_or_differ_only_in_case(
    spark, awkward_study, tmp_path
):
    names = [
        "Gender",
        "Heart_Rate",
        "_fitted",
        "died",
        "distance",
        "fitted",
        "heart_rate",
        "intime",
        "outcome",
        "risk",
    ]
    patterns = [["^map$"], ["^hr$"], ["^abp$"], ["^heart rate$"]] * 3

    def run_jobs(feature_names, output_dir):
        rules_df = build_rules_table(
            spark, {"chart": dict(zip(feature_names, patterns, strict=False))}
        )
        study = Study(awkward_study.extracts, Settings(missing_threshold=1), rules_df)
        output_df = JOBS["sepsis_dataset"](spark, study, output_root=str(output_dir))
        jobs = "impute_later_stays mortality_model stay_length_model cohort_characteristics sepsis_phenotypes".split()
        tasks = [lambda job=job: JOBS[job](spark, study).collect() for job in jobs]
        return run_concurrently(spark, output_df.collect, *tasks)

    alias_to_name = {f"z{index}": name for index, name in enumerate(names)}
    actual, expected = run_concurrently(
        spark,
        lambda: run_jobs(names, tmp_path),
        lambda: run_jobs(alias_to_name, tmp_path / "plain"),
    )
    for actual_rows, expected_rows in zip(actual, expected, strict=True):
        assert_same_rows(
            actual_rows,
            [
                [alias_to_name.get(value, value) for value in row]
                for row in expected_rows
            ],
        )
    assert (
        VersionFolder(str(tmp_path), "filtered", "v1")
        .read_dataset(spark)
        .columns[-len(names) :]
        == names
    )


def test_conflict_error_lists_every_conflict(spark):
    rules_df = build_rules_table(spark, {"lab": {"one": ["x"], "other": ["x"]}})
    with pytest.raises(CatalogConflictError) as exc_info:
        Catalog(
            build_catalog({"lab": dictionary(spark, ["x"] * 60)}, rules_df)
        ).report_conflicts(strict=True)
    assert all(
        f"lab item {item_id} (one, other)" in str(exc_info.value)
        for item_id in range(60)
    )


def test_code_rule_ignores_separators_and_empty_rule_matches_nothing(spark):
    codes_df = create_small_table(
        spark, [(" a-4.1",), ("A4",), ("XA41",), ("é A41",)], "code string"
    )
    matches_df = codes_df.select(
        CodeRule(prefixes=("A41",)).matches_code("code"),
        CodeRule().matches_code("code"),
    )
    assert [tuple(row) for row in matches_df.collect()] == [
        (True, False),
        (False, False),
        (False, False),
        (True, False),
    ]
