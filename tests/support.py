"""Test helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stayframe.files import Location
from stayframe.operators.ordered import BLOCK_ROWS_SETTING
from stayframe.plans import sql

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BLOCK_ROWS_SETTING: "12",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_commit(pattern: str) -> Iterator[None]:
    """Interrupt the enclosed job between writing and publishing a commit whose path matches `pattern`."""
    original_create_empty = Location.create_empty

    def interrupt_or_create(location: Location) -> None:
        if re.search(pattern, str(location)):
            raise InterruptedError("stopped by the test")
        original_create_empty(location)

    with patch.object(Location, "create_empty", interrupt_or_create), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so this optimizer wrongly infers that a column contains no NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_reference_query(folder: str | Path, name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in `folder`."""
    return connect_duckdb(folder).sql(sql.load_query(name)).to_arrow_table()


def _row_sort_key(row: Sequence[Any]) -> tuple:
    """Sort by non-float values first, so that floating-point rounding differences can't change the order."""
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_values, tuple(
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    )


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns in the same order, and the same rows in any order."""
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )
