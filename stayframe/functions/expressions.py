"""Helpers for writing column expressions as SQL strings.

A SQL string is sent to the JVM in one Py4J call, whereas the same expression built from `Column`
operators takes dozens. With one column per feature, this overhead dominates plan construction time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# "$" is escaped because Spark substitutes "${name}" variables anywhere in SQL text.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def field_name(name: str) -> str:
    """Return the physical column name that wide tables use for the dataset column `name`.

    Spark column names are case-insensitive, and internal columns start with an underscore. Names that
    could collide for either reason are hex-encoded, so features can have arbitrary names.
    """
    is_safe = name.isascii() and name == name.lower() and name[:1] not in ("", "_")
    return name if is_safe else f"_x{name.encode().hex()}"


def field(name: str) -> str:
    """Return `field_name(name)` as a quoted SQL identifier."""
    return quoted(field_name(name))


def literal(value: str | float | int | bool | None) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def string_array_sql(values: Sequence[str]) -> str:
    """Format strings as a SQL array that is typed `array<string>` even when empty."""
    return f"cast(array({', '.join(map(literal, values))}) AS array<string>)"


def is_in(name: str, values: Sequence[str | int]) -> Column:
    """Check whether a column's value is in `values`."""
    if not values:
        return F.lit(False)
    return F.expr(f"{quoted(name)} IN ({', '.join(map(literal, values))})")


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from keywords: `aliased_exprs(total="sum(value)")` gives `sum(value) AS total`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter and inferred null check that references it.
    It can't inline generator output, so the expressions are wrapped in a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
