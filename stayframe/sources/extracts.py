"""Readers for source tables delivered as a directory of Parquet or CSV extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.files import Location
from stayframe.functions.text import nullify_missing
from stayframe.session import run_concurrently
from stayframe.sources.csv_files import (
    get_candidate_paths,
    find_first_existing_path,
    read_fields,
    read_table,
    standardise_timestamps,
)
from stayframe.sources.positions import with_line_numbers
from stayframe.sources.schemas import FEATURE_RULES, TableSpec, require_columns


class Extracts(ABC):
    """Base class for reading the source tables under a root path. Subclass it to support other data sources.

    Opening a table reads only its header or footer, and fails if the table or a required column is missing.
    `time_format` is a Spark datetime pattern for extracts whose timestamps aren't formatted as yyyy-MM-dd HH:mm:ss.
    """

    def __init__(
        self, spark: SparkSession, root: str, time_format: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.time_format = time_format

    @abstractmethod
    def as_delivered(self, table: TableSpec) -> DataFrame:
        """Read a table with the schema of its files, including undeclared columns."""

    @abstractmethod
    def raw(self, table: TableSpec) -> DataFrame:
        """Read a table with its declared types and no further cleaning."""

    @abstractmethod
    def feature_rules(self) -> DataFrame | None:
        """Read the feature rules supplied with the extracts, or return None if there are none."""

    def clean(self, table: TableSpec) -> DataFrame:
        """Read a table with missing-value markers and NaN replaced by null."""
        return nullify_missing(self.raw(table))

    def with_delivered_times(self, table: TableSpec) -> DataFrame:
        """Like `clean`, but leave string timestamps unparsed so malformed values aren't mistaken for missing ones."""
        return self.clean(table)

    def load(
        self, tables: Sequence[TableSpec], reader: Callable[[TableSpec], DataFrame]
    ) -> dict[str, DataFrame]:
        """Open tables concurrently with a `reader` such as `raw` or `clean`, and return them keyed by name."""
        dfs = run_concurrently(
            self.spark, *[partial(reader, table) for table in tables]
        )
        return {table.name: df for table, df in zip(tables, dfs, strict=True)}


def read_parquet_table(
    spark: SparkSession, path: str, table: TableSpec, time_format: str | None = None
) -> DataFrame:
    """Read all columns of a Parquet file or directory, casting those declared in `table` to their declared types."""
    df = spark.read.parquet(path)
    require_columns(path, df.columns, table.required)
    df = standardise_timestamps(
        with_line_numbers(df, table, F.expr("_metadata.row_index")), table, time_format
    )
    actual_types = dict(df.dtypes)
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in table.types.items()
        if actual_types.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


class ParquetExtracts(Extracts):
    """Extracts stored as one `<table>.parquet` file or directory per table."""

    def _path(self, table: TableSpec) -> str:
        return f"{self.root}/{table.name}.parquet"

    def as_delivered(self, table: TableSpec) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def raw(self, table: TableSpec) -> DataFrame:
        return read_parquet_table(
            self.spark, self._path(table), table, self.time_format
        )

    def feature_rules(self) -> DataFrame | None:
        return (
            self.raw(FEATURE_RULES)
            if Location(self.spark, self._path(FEATURE_RULES)).exists()
            else None
        )


class CsvExtracts(Extracts):
    """Extracts at `hosp/<table>.csv[.gz]` and `icu/<table>.csv[.gz]`, with an optional top-level `feature_rules.csv`."""

    def path(self, table: TableSpec) -> str:
        return find_first_existing_path(
            self.spark, get_candidate_paths(self.root, table)
        )

    def as_delivered(self, table: TableSpec) -> DataFrame:
        return read_fields(self.spark, self.path(table))

    def raw(self, table: TableSpec) -> DataFrame:
        return read_table(
            self.spark, self.path(table), table, time_format=self.time_format
        )

    def clean(self, table: TableSpec) -> DataFrame:
        # CSV has no native null, so `raw` has already replaced the missing-value markers.
        return self.raw(table)

    def with_delivered_times(self, table: TableSpec) -> DataFrame:
        return read_table(
            self.spark,
            self.path(table),
            table,
            time_format=self.time_format,
            times_as_text=True,
        )

    def feature_rules(self) -> DataFrame | None:
        path = f"{self.root}/{FEATURE_RULES.name}.csv"
        return (
            read_fields(self.spark, path, FEATURE_RULES.required)
            if Location(self.spark, path).exists()
            else None
        )


def open_extracts(
    spark: SparkSession, root: str | Extracts, time_format: str | None = None
) -> Extracts:
    """Open the extracts under `root` as Parquet if it contains any Parquet tables, otherwise as CSV."""
    if isinstance(root, Extracts):
        return root
    extracts_cls = (
        ParquetExtracts
        if Location(spark, f"{root}/*.parquet").matching_names()
        else CsvExtracts
    )
    return extracts_cls(spark, root, time_format)
