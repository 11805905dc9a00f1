"""Preflight checks that CSV extracts exist and are fully readable."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stayframe.session import run_concurrently
from stayframe.sources.csv_files import (
    MissingExtractError,
    get_candidate_paths,
    find_first_existing_path,
    read_fields,
)
from stayframe.sources.schemas import SOURCE_TABLES
from stayframe.workspace import create_small_table

_AUDIT_SCHEMA = """source_name string, status string, column_names array<string>, column_count int,
                   row_count bigint, error string"""


class ExtractAuditResult(NamedTuple):
    """Audit result for one extract: "ok" with its columns and row count, or "missing" or "unreadable" with the error."""

    status: str
    column_names: list[str] | None = None
    column_count: int | None = None
    row_count: int | None = None
    error: str | None = None


def audit_extract(spark: SparkSession, candidates: Sequence[str]) -> ExtractAuditResult:
    """Audit an extract with a full scan, since reading only the first rows would miss a truncated archive."""
    try:
        path = find_first_existing_path(spark, candidates)
        df = read_fields(spark, path)
        row_count = df.count()
    except MissingExtractError as exc:
        return ExtractAuditResult("missing", error=str(exc))
    except Py4JJavaError as exc:
        return ExtractAuditResult(
            "unreadable", error=exc.java_exception.toString().partition("\n")[0]
        )
    except PySparkException as exc:
        return ExtractAuditResult("unreadable", error=str(exc).partition("\n")[0])
    if not df.columns:
        return ExtractAuditResult("unreadable", error=f"{path} has no header")
    return ExtractAuditResult("ok", df.columns, len(df.columns), row_count)


def audit_extracts(
    spark: SparkSession, paths_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one audit result per `source_name`, using the first of its candidate paths that exists.

    Extracts are read concurrently, and a failure in one doesn't stop the others.
    """
    results = run_concurrently(
        spark,
        *[
            partial(audit_extract, spark, candidates)
            for candidates in paths_by_source.values()
        ],
    )
    rows = [
        (name, *result) for name, result in zip(paths_by_source, results, strict=True)
    ]
    return create_small_table(spark, rows, _AUDIT_SCHEMA)


def audit_delivery(spark: SparkSession, data_root: str) -> DataFrame:
    """Return one audit result per source table of the CSV delivery under `data_root`."""
    return audit_extracts(
        spark,
        {table.name: get_candidate_paths(data_root, table) for table in SOURCE_TABLES},
    )
