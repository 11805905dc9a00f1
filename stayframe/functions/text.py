"""String cleaning for missing-value markers, diagnosis codes, units and categories."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, quoted

# Sentinel strings that represent missing values in extracts. Matching is exact.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder for missing categorical values in datasets and reports.
MISSING_CATEGORY = "null"

_MISSING_MARKERS_SQL = ", ".join(map(literal, MISSING_MARKERS))


def _nullify_markers_sql(name: str) -> str:
    return f"CASE WHEN {quoted(name)} NOT IN ({_MISSING_MARKERS_SQL}) THEN {quoted(name)} END"


def nullify_markers(name: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    return F.expr(_nullify_markers_sql(name))


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace missing-value markers and NaN with null in all columns."""

    def nullify_sql(name: str, data_type: str) -> str:
        if data_type == "string":
            return _nullify_markers_sql(name)
        return (
            f"nanvl({quoted(name)}, NULL)"
            if data_type in ("double", "float")
            else quoted(name)
        )

    return df.selectExpr(
        *[
            f"{nullify_sql(name, data_type)} AS {quoted(name)}"
            for name, data_type in df.dtypes
        ]
    )


def case_insensitive_pattern(phrase: str) -> str:
    """Build a case-insensitive regex for a literal phrase. ASCII phrases use ASCII-only case folding."""
    return f"(?{'i' if phrase.isascii() else 'iu'}:{re.escape(phrase)})"


def normalise_code(name: str) -> Column:
    """Keep only a code's ASCII letters and digits and uppercase them. Null becomes an empty string."""
    return F.expr(
        f"upper(regexp_replace(coalesce({quoted(name)}, ''), '[^A-Za-z0-9]', ''))"
    )


def to_category(name: str) -> Column:
    """Cast a column to string and fill nulls with `MISSING_CATEGORY`."""
    return F.expr(f"coalesce(string({quoted(name)}), {literal(MISSING_CATEGORY)})")


def normalise_unit(name: str) -> Column:
    """Trim a unit and lowercase only its ASCII letters, preserving symbols such as the micro sign and omega."""
    lowercased = f"translate(trim({quoted(name)}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return F.expr(f"coalesce(nullif({lowercased}, ''), {literal(MISSING_CATEGORY)})")
