"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayframe.functions.expressions import quoted

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _interval_sql(length: timedelta) -> str:
    return f"INTERVAL {length // MICROSECOND} MICROSECONDS"


def shift_time(name: str, offset: timedelta) -> Column:
    """Add `offset`, which may be negative, to a timestamp."""
    return F.expr(f"{quoted(name)} + {_interval_sql(offset)}")


def is_before(name: str, cutoff: datetime) -> Column:
    """Check whether a timestamp is non-null and earlier than `cutoff`. The result is never null."""
    return F.expr(f"({quoted(name)} < TIMESTAMP_NTZ '{cutoff.isoformat()}') IS TRUE")


def elapsed_time(start: str, end: str, unit: timedelta) -> Column:
    """Return `end` minus `start` in fractional units, negative if `end` precedes `start`."""
    return F.expr(
        f"(({quoted(end)} - {quoted(start)}) div {_interval_sql(MICROSECOND)}) / {unit // MICROSECOND}D"
    )


def elapsed_whole_units(start: str, end: str, unit: timedelta) -> Column:
    """Return `end` minus `start` in whole units, rounded down."""
    micros = f"(({quoted(end)} - {quoted(start)}) div {_interval_sql(MICROSECOND)})"
    return F.expr(
        f"({micros} - pmod({micros}, {unit // MICROSECOND}L)) div {unit // MICROSECOND}L"
    )


def period_number(name: str, length: timedelta) -> Column:
    """Return the index of the tumbling window of size `length` containing a timestamp, counted from 0001-01-01."""
    return F.expr(f"({quoted(name)} - {_EPOCH}) div {_interval_sql(length)}")


def truncate_to_hour(name: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    col = quoted(name)
    return F.expr(
        f"cast(date({col}) AS timestamp_ntz) + make_dt_interval(0, hour({col}))"
    )
