"""Audit an output root by validating each published table against its summary."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from stayframe.files import Location
from stayframe.operators.reshape import to_wide_table
from stayframe.session import run_concurrently
from stayframe.sources.csv_files import read_raw_csv
from stayframe.sources.versions import (
    DATASET_FOLDER,
    FILTERED,
    SUMMARY_FILE,
    read_summary,
)
from stayframe.workspace import create_small_table

logger = logging.getLogger(__name__)

_AUDIT_SCHEMA = """version string, missing_threshold double, retained_rows bigint, retained_columns bigint, row_count bigint,
    column_count bigint, stay_count bigint, patient_count bigint, problems array<string>"""

# Each entry is (problem name, summary field, table statistic).
_COUNT_CHECKS = (
    ("rows", "retained_rows", "row_count"),
    ("columns", "retained_columns", "column_count"),
    ("stays", "sepsis_stays", "stay_count"),
    ("patients", "sepsis_patients", "patient_count"),
)


def audit_versions(spark: SparkSession, output_root: str) -> DataFrame:
    """Return one row per directory under `<output_root>/filtered` with summary values, actual counts and `problems`.

    The problems are `no_summary` and `no_table` if either is missing or unreadable; `label` if the summary
    names a different version; `rows`, `columns`, `stays` and `patients` for count mismatches; and `repeats`
    if a stay has multiple rows. The audit is read-only and continues past corrupt versions.
    """
    stage_path = f"{output_root}/{FILTERED}"
    entries = Location(spark, f"{stage_path}/*").matching_names()
    versions = [
        name for name in entries if Location(spark, f"{stage_path}/{name}").is_folder()
    ]
    results = run_concurrently(
        spark,
        *[
            lambda name=name: _audit_version(spark, f"{stage_path}/{name}", name)
            for name in versions
        ],
    )
    return create_small_table(spark, results, _AUDIT_SCHEMA)


def _audit_version(spark: SparkSession, version_path: str, version: str) -> tuple:
    summary = _try_read_first_row(read_summary, spark, f"{version_path}/{SUMMARY_FILE}")
    table_stats = _try_read_first_row(
        _compute_table_stats, spark, f"{version_path}/{DATASET_FOLDER}"
    )
    expected, actual = (row.asDict() if row else {} for row in (summary, table_stats))

    def is_mismatch(left: object, right: object) -> bool:
        return None not in (left, right) and left != right

    problems = {"no_summary": not summary, "no_table": not table_stats}
    problems["label"] = is_mismatch(expected.get("filtered_version"), version)
    problems |= {
        problem: is_mismatch(expected.get(field), actual.get(stat))
        for problem, field, stat in _COUNT_CHECKS
    }
    problems["repeats"] = actual.get("repeats")
    return (
        version,
        *map(expected.get, ("missing_threshold", "retained_rows", "retained_columns")),
        *[actual.get(stat) for _, _, stat in _COUNT_CHECKS],
        [problem for problem, detected in problems.items() if detected],
    )


def _compute_table_stats(spark: SparkSession, path: str) -> DataFrame:
    df = to_wide_table(read_raw_csv(spark, path))
    stay_expr, patient_expr = (
        name if name in df.columns else "string(NULL)"
        for name in ("stay_id", "subject_id")
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"{len(df.columns)}L AS column_count",
        f"count(DISTINCT {stay_expr}) AS stay_count",
        f"count(DISTINCT {patient_expr}) AS patient_count",
        f"count({stay_expr}) > count(DISTINCT {stay_expr}) AS repeats",
    )


def _try_read_first_row(
    reader: Callable[[SparkSession, str], DataFrame], spark: SparkSession, path: str
) -> Row | None:
    if not Location(spark, path).exists():
        return None
    try:
        return reader(spark, path).first()
    except (PySparkException, Py4JJavaError, EOFError) as error:
        logger.warning("%s can't be read: %s", path, str(error).splitlines()[0])
        return None
