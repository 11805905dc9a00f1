"""Read and write CSV with a header row, plain or compressed, as single files or directories of part files."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.files import Location
from stayframe.functions.expressions import quoted
from stayframe.functions.parsing import (
    parse_integer,
    parse_number,
    parse_timestamp,
    normalise_timestamp,
)
from stayframe.functions.text import nullify_markers
from stayframe.sources.positions import with_line_numbers
from stayframe.sources.schemas import TableSpec, require_columns

# Standard CSV dialect: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may contain line breaks. Corrupt files must fail the read regardless of the session config.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "ignoreCorruptFiles": False}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

TASK_BYTES = 128 * 1024**2
COMPRESSED_FILE_ROWS = 1_000_000


class MissingExtractError(FileNotFoundError):
    """Raised when an extract is not found at any of its candidate paths."""


def find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first path in `candidates` that exists. A glob would combine two copies of the same table."""
    for candidate in candidates:
        if Location(spark, candidate).exists():
            return candidate
    raise MissingExtractError(f"No extract at {' or '.join(candidates)}")


def get_candidate_paths(data_root: str, table: TableSpec) -> list[str]:
    """Return the possible paths of a table under `data_root`, with the compressed file first."""
    return [
        f"{data_root}/{table.folder}/{table.name}{extension}"
        for extension in (".csv.gz", ".csv")
    ]


def read_fields(
    spark: SparkSession, path: str, required: Collection[str] = ()
) -> DataFrame:
    """Read all columns as strings, named from the header. An explicit schema would match columns by position."""
    # Spark takes the column names from a single file, so it must validate the header of every part file in a directory.
    df = spark.read.options(
        **_READ_OPTIONS, enforceSchema=not Location(spark, path).is_folder()
    ).csv(path)
    require_columns(path, df.columns, required)
    return df


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings with their exact header names.

    Unlike `read_fields`, this does not rename columns that differ only in case.
    """
    header = spark.read.options(**_READ_OPTIONS | {"header": False}).csv(path).first()
    if header is None:
        raise EOFError(f"{path} has no header")
    positional_schema = ", ".join(
        f"field_{index} string" for index in range(len(header))
    )
    return (
        spark.read.options(**_READ_OPTIONS)
        .schema(positional_schema)
        .csv(path)
        .toDF(*[name or "" for name in header])
    )


def read_table(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    *,
    time_format: str | None = None,
    times_as_text: bool = False,
) -> DataFrame:
    """Read the columns of `table` by name, casting to the declared types and replacing missing-value markers with null.

    Undeclared columns are dropped, or appended as strings if `table.keeps_extras` is set. Optional columns
    missing from the file are omitted. If the table declares `line_no` and the file has no such column,
    it is derived from row position.
    """
    df = with_line_numbers(
        read_fields(spark, path, table.required), table, F.monotonically_increasing_id()
    )
    df = standardise_timestamps(repartition_large_files(df, path), table, time_format)
    types = {
        name: "string" if times_as_text and name in table.times else dtype
        for name, dtype in table.types.items()
        if name in df.columns
    }
    if table.keeps_extras:
        types |= {name: "string" for name in df.columns if name not in types}
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in types
    ]
    return df.selectExpr(*map(quoted, types)).withColumns(
        {name: cast_field(name, types[name]) for name in string_columns}
    )


def standardise_timestamps(
    df: DataFrame, table: TableSpec, time_format: str | None
) -> DataFrame:
    """Convert the table's string timestamp columns from `time_format`, if given, to the standard format."""
    if time_format is None:
        return df
    string_time_columns = [
        name for name, dtype in df.dtypes if name in table.times and dtype == "string"
    ]
    return df.withColumns(
        {name: normalise_timestamp(name, time_format) for name in string_time_columns}
    )


def cast_field(name: str, dtype: str) -> Column:
    """Cast a string column to a SQL type. Missing-value markers and unparseable values become null."""
    if dtype == "string":
        return nullify_markers(name)
    if dtype in ("int", "bigint"):
        return parse_integer(name, dtype)
    if dtype == "double":
        return parse_number(name)
    if dtype == "timestamp_ntz":
        return parse_timestamp(name)
    raise ValueError(
        f"Column {name} has the type {dtype}, which can't be read from CSV"
    )


def repartition_large_files(
    df: DataFrame, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition rows read from large files, so that only decoding is limited to one task per file.

    Neither gzip nor multiline CSV is splittable.
    """
    footprint = Location(df.sparkSession, path).footprint()
    num_tasks = math.ceil(footprint.size_bytes / task_bytes)
    if num_tasks <= footprint.files:
        return df
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    )


def write_csv(
    df: DataFrame, path: str, *, compression: str = "none", replace: bool = False
) -> None:
    """Write a directory of CSV files with headers. Strings round-trip unchanged through `read_fields`.

    Compressed files are not splittable, so each is capped at `COMPRESSED_FILE_ROWS` rows. Gzip uses its fastest level.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if compression != "none":
        writer = writer.option("maxRecordsPerFile", COMPRESSED_FILE_ROWS).option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer.options(**_WRITE_OPTIONS, compression=compression).csv(path)
