"""Derive line numbers from file order for source tables that lack them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.sources.schemas import LINE_NO, TableSpec

# The row index takes this many low bits and the file's rank takes the rest, as in `monotonically_increasing_id`.
_ROW_BITS = 33


def with_line_numbers(
    scan_df: DataFrame, table: TableSpec, row_index: Column
) -> DataFrame:
    """Add `line_no` to a file scan if `table` declares the column and the files lack it.

    Line numbers increase with `row_index` within each file, and across files in file name order.
    """
    if LINE_NO not in table.types or LINE_NO in scan_df.columns:
        return scan_df
    file_names = sorted(path.rsplit("/", 1)[-1] for path in scan_df.inputFiles())
    file_rank = F.array_position(F.lit(file_names), F.col("_metadata.file_name")) - 1
    return scan_df.withColumn(
        LINE_NO,
        F.shiftleft(file_rank, _ROW_BITS) + row_index.bitwiseAND(2**_ROW_BITS - 1) + 1,
    )
