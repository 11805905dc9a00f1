"""Identify conditions in coded diagnoses by ICD code prefix or dictionary title."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.text import case_insensitive_pattern, normalise_code
from stayframe.operators.rows import join_many_to_one
from stayframe.workspace import materialize_lookup_table

CODE_KEY = ["icd_code", "icd_version"]

_SEPARATOR_PATTERN = "[^A-Za-z0-9]*+"


@dataclass(frozen=True)
class CodeRule:
    """A rule matching codes that start with one of `prefixes` or whose title contains one of `phrases`.

    Prefixes are compared with the normalised code, regardless of ICD version. Phrases are matched as
    substrings with no negation handling, so "septic shock" also matches "without septic shock".
    """

    prefixes: tuple[str, ...] = ()
    phrases: tuple[str, ...] = ()

    def matches_code(self, code_col: str) -> Column:
        # Skipping separators in the regex is much cheaper than normalising every code.
        prefix_patterns = [
            _SEPARATOR_PATTERN.join(map(re.escape, prefix)) for prefix in self.prefixes
        ]
        return F.col(code_col).rlike(
            f"(?i)^{_SEPARATOR_PATTERN}{_regex_union(prefix_patterns)}"
        )

    def matches_title(self, title_col: str) -> Column:
        return F.col(title_col).rlike(
            _regex_union([case_insensitive_pattern(phrase) for phrase in self.phrases])
        )


def _regex_union(patterns: list[str]) -> str:
    return f"(?:{'|'.join(patterns)})" if patterns else "(?!)"


def with_rule_matches(
    diagnoses: DataFrame, titles: DataFrame, rules: Mapping[str, CodeRule]
) -> DataFrame:
    """Add the normalised `code`, plus `<rule>_by_code` and `<rule>_by_title` flags for each rule.

    Titles are matched once, in the dictionary, which is aggregated to one row per matching raw code
    and version before the join. Duplicate dictionary rows therefore cause no join fan-out.
    """
    title_flags = {
        f"{name}_by_title": rule.matches_title("long_title")
        for name, rule in rules.items()
    }
    title_matches = (
        titles.filter(F.array_contains(F.array(*title_flags.values()), True))
        .groupBy(*CODE_KEY)
        .agg(
            *[
                F.bool_or(predicate).alias(name)
                for name, predicate in title_flags.items()
            ]
        )
    )
    code_flags = {
        f"{name}_by_code": rule.matches_code("icd_code") for name, rule in rules.items()
    }
    return (
        diagnoses.join(materialize_lookup_table(title_matches), CODE_KEY, "left")
        .withColumns({"code": normalise_code("icd_code"), **code_flags})
        .fillna(False, [*code_flags, *title_flags])
    )


def filter_diagnoses(
    diagnoses: DataFrame, titles: DataFrame, rule: CodeRule
) -> DataFrame:
    """Return the diagnoses that have a `hadm_id` and match `rule`, adding `code`, `by_code` and `by_title`."""
    return (
        with_rule_matches(diagnoses, titles, {"rule": rule})
        .withColumnsRenamed({"rule_by_code": "by_code", "rule_by_title": "by_title"})
        .filter("hadm_id IS NOT NULL AND (by_title OR by_code)")
    )


def find_matching_admissions(
    diagnoses: DataFrame, titles: DataFrame, rule: CodeRule
) -> DataFrame:
    """Return the distinct `hadm_id` values with at least one diagnosis matching `rule`."""
    return filter_diagnoses(diagnoses, titles, rule).select("hadm_id").distinct()


def filter_by_admissions(df: DataFrame, admission_ids: DataFrame) -> DataFrame:
    """Keep the rows whose `hadm_id` is in `admission_ids`."""
    return join_many_to_one(df, admission_ids, ["hadm_id"], "left_semi")


def with_admission_flag(
    df: DataFrame, admission_ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's `hadm_id` is in `admission_ids`."""
    return join_many_to_one(
        df, admission_ids.withColumn(flag_col, F.lit(True)), ["hadm_id"], "left"
    ).fillna(False, [flag_col])


def build_condition_flags(
    diagnoses: DataFrame, titles: DataFrame, rules: Mapping[str, CodeRule]
) -> DataFrame:
    """Return one row per `hadm_id` in `diagnoses` with a flag for each rule, computed in a single pass."""
    return (
        with_rule_matches(diagnoses.filter("hadm_id IS NOT NULL"), titles, rules)
        .groupBy("hadm_id")
        .agg(
            *[
                F.bool_or(F.col(f"{name}_by_title") | F.col(f"{name}_by_code")).alias(
                    name
                )
                for name in rules
            ]
        )
    )
