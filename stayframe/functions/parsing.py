"""Parse strings into numbers, dates and timestamps. Malformed input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, quoted

# A plain Spark cast would parse "98.6F" as 98.6 and "1d" as 1.
_NUMBER_PATTERN = r"^ *[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity)) *\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    number = f"double({quoted(name)})"
    return F.expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} END")


def parse_number(name: str) -> Column:
    """Parse infinity or a decimal number, with optional sign, decimal point, exponent and surrounding spaces."""
    col = quoted(name)
    return F.expr(
        f"CASE WHEN {col} RLIKE {literal(_NUMBER_PATTERN)} THEN try_cast({col} AS double) END"
    )


def parse_integer(name: str, data_type: str = "bigint") -> Column:
    """Parse an integer, also accepting the "12.0" form that some tools write for columns containing nulls."""
    col = quoted(name)
    return F.expr(
        f"try_cast(if(endswith({col}, '.0'), left({col}, length({col}) - 2), {col}) AS {data_type})"
    )


def parse_date(name: str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    col = quoted(name)
    return F.expr(
        f"CASE WHEN {col} RLIKE {literal(_DATE_PATTERN)} THEN try_cast({col} AS date) END"
    )


def parse_timestamp(name: str) -> Column:
    """Parse a timezone-naive timestamp in any ISO format, with optional fractional seconds."""
    return F.expr(f"try_cast({quoted(name)} AS timestamp_ntz)")


def normalise_timestamp(name: str, pattern: str) -> Column:
    """Reformat strings matching the Spark datetime `pattern` as yyyy-MM-dd HH:mm:ss, leaving others unchanged."""
    # Parse as UTC so that the session time zone and its DST gaps don't affect the result.
    epoch_seconds = f"unix_seconds(try_to_timestamp(concat({quoted(name)}, ' Z'), {literal(f'{pattern} X')}))"
    timestamp = (
        f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, {epoch_seconds})"
    )
    return F.expr(f"coalesce(string({timestamp}), {quoted(name)})")


def parse_event_time(name: str) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-dd HH:mm:ss format.

    This runs on every event. The cast validates the digits and calendar values, and a few byte checks
    reject the other formats it accepts, at a third of the cost of a datetime pattern or a regex.
    """
    col = quoted(name)

    def byte_at(position: int) -> str:
        return f"substring(binary({col}), {position}, 1)"

    return F.expr(
        f"""CASE WHEN octet_length({col}) = 19 AND NOT startswith({col}, '0000')
                  AND {byte_at(5)} = binary('-') AND {byte_at(11)} = binary(' ') AND {byte_at(17)} = binary(':')
                  AND {byte_at(19)} >= binary('0') AND {byte_at(19)} <= binary('9')
            THEN try_cast({col} AS timestamp_ntz) END"""
    )
