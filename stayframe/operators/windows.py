"""Range joins and aggregations between timestamped rows and time windows with the same key.

Joining on the key alone would compare every row of a key with every one of its windows in a single
task. All operators here add a time bucket to the key, which distributes a hot key across many tasks
and compares each row only with nearby windows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs, quoted
from stayframe.functions.temporal import DAY, MICROSECOND, period_number, shift_time
from stayframe.operators.membership import bloom_semi_join
from stayframe.operators.rows import join_many_to_one, union_all
from stayframe.operators.skew import KeyCounts
from stayframe.workspace import fits_broadcast, materialize

JOIN_ROWS_SETTING = "spark.stayframe.joinRows"
DEFAULT_JOIN_ROWS = 500_000

# Day buckets wrap around so that an open-ended window (ending in year 9999) explodes into a bounded number of rows.
_DAY_CYCLE = 2048

# Estimated row size: two IDs, two timestamps and a day bucket, plus row overhead.
_BYTES_PER_WINDOW_DAY = 48


def with_window_bounds(
    anchors: DataFrame, anchor_col: str, length: timedelta
) -> DataFrame:
    """Add `window_start` (the anchor time) and `window_end` (the anchor time plus `length`)."""
    return anchors.withColumns(
        {
            "window_start": F.col(anchor_col),
            "window_end": shift_time(anchor_col, length),
        }
    )


def window_join(
    events: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    time: str,
    window_days: int,
) -> DataFrame:
    """Join events to windows on `keys` where `time` is between `window_start` and `window_end`.

    Both bounds are inclusive. A window with a null bound, or that ends before it starts, matches nothing.
    `window_days` is an upper bound on the total number of calendar days spanned by all windows.

    The windows are broadcast if that many rows fit. Otherwise a Bloom filter on key and day drops most
    non-matching events. The rest are materialised, so pass only the columns you need. They are then counted
    by key so that each hot key is salted proportionally, limiting a task to roughly `spark.stayframe.joinRows`
    events. Streams skip salting: they can't be counted in advance, but their micro-batches are bounded.
    """
    start_day = "unix_date(date(window_start))"
    end_day = "unix_date(date(window_end))"
    bucketed_windows = (
        windows.filter("window_start <= window_end")
        .selectExpr(
            "*",
            f"explode(sequence({start_day}, least({end_day}, {start_day} + {_DAY_CYCLE - 1}))) AS _day",
        )
        .selectExpr(*map(quoted, windows.columns), f"_day & {_DAY_CYCLE - 1} AS _day")
    )
    bucketed_events = events.selectExpr(
        "*", f"unix_date(date({quoted(time)})) & {_DAY_CYCLE - 1} AS _day"
    )
    join_keys = [*keys, "_day"]
    if windows_fit_broadcast(events.sparkSession, window_days):
        joined = bucketed_events.join(F.broadcast(bucketed_windows), join_keys)
    else:
        candidates = bloom_semi_join(
            bucketed_events, bucketed_windows, join_keys, window_days
        )
        if events.isStreaming:
            joined = candidates.join(bucketed_windows, join_keys)
        else:
            # Salt by file name and row index so that even duplicate rows are spread across tasks.
            stored = materialize(candidates)
            salt = F.struct("_metadata.file_name", "_metadata.row_index")
            task_rows = int(
                events.sparkSession.conf.get(JOIN_ROWS_SETTING, str(DEFAULT_JOIN_ROWS))
            )
            joined = KeyCounts.of(stored, keys).join(
                stored, bucketed_windows, salt, also_on=["_day"], task_rows=task_rows
            )
    return joined.filter(
        f"{quoted(time)} >= window_start AND {quoted(time)} <= window_end"
    ).drop("_day")


def max_days_spanned(length: timedelta) -> int:
    """Return the maximum number of day buckets that a window of this length spans in `window_join`."""
    return min(math.ceil(length / DAY) + 1, _DAY_CYCLE)


def windows_fit_broadcast(spark: SparkSession, window_days: int) -> bool:
    return fits_broadcast(spark, window_days * _BYTES_PER_WINDOW_DAY)


def mark_covered(
    events: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    length: timedelta,
) -> DataFrame:
    """Add a `covered` flag: whether `time` is in [`start`, `start` + `length`] for any anchor with the same keys.

    Overlapping windows don't duplicate events. Time is bucketed into periods of `length`. A period is
    covered from its earliest window start onwards, and up to the latest end of the windows that started
    in the previous period, so the windows can be aggregated to one row per key and period.
    """
    join_keys = [*keys, "_period"]
    coverage = (
        with_window_bounds(anchors.dropna(subset=[*keys, start]), start, length)
        .withColumn("_first", period_number(start, length))
        .selectExpr(
            *keys,
            "stack(2, _first, window_start, NULL, _first + 1, NULL, window_end) AS (_period, s, e)",
        )
        .groupBy(*join_keys)
        .agg(*aliased_exprs(_from="min(s)", _until="max(e)"))
    )
    return (
        join_many_to_one(
            events.withColumn("_period", period_number(time, length)),
            coverage,
            join_keys,
            "left",
        )
        .withColumn(
            "covered",
            F.expr(f"({quoted(time)} >= _from OR {quoted(time)} <= _until) IS TRUE"),
        )
        .drop("_period", "_from", "_until")
    )


def window_extremes(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    length: timedelta,
    time: str,
    lowest: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add to each probe row the min, max and sum over points with the same keys in [`start`, `start` + `length`].

    `lowest`, `highest` and `totals` map output column names to expressions over `points`. Use a struct whose
    first field is the timestamp to select the first or last point. Probes with no matching points get nulls.

    Probes are never joined to points. Time is bucketed into periods of the window length, so each window
    is the tail of one period plus the head of the next. Each point is replicated into its own period and
    the previous one, and two running aggregates, one in each direction, compute the results for all probes.
    Sums involve no subtraction, so a very large value outside a window can't cause precision loss.
    """
    aggregations = [
        (name, expr, F.min, F.least) for name, expr in (lowest or {}).items()
    ]
    aggregations += [
        (name, expr, F.max, F.greatest) for name, expr in (highest or {}).items()
    ]
    aggregations += [
        (name, expr, F.sum, _null_safe_add) for name, expr in (totals or {}).items()
    ]
    period_micros = (length + MICROSECOND) // MICROSECOND

    probe_rows = probes.withColumn("_tick", period_number(start, MICROSECOND))
    point_rows = points.dropna(subset=[*keys, time]).select(
        *keys,
        period_number(time, MICROSECOND).alias("_tick"),
        *[expr.alias(name) for name, expr, _, _ in aggregations],
        F.expr("explode(array(0, 1)) AS _periods_back"),
    )
    bucketed = union_all([probe_rows, point_rows]).selectExpr(
        "*",
        f"_tick div {period_micros} - coalesce(_periods_back, 0) AS _period",
        f"_tick % {period_micros} AS _offset",
    )

    period_window = Window.partitionBy(*keys, "_period")
    tail = period_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    head = period_window.orderBy("_offset").rangeBetween(Window.unboundedPreceding, -1)
    in_current = F.expr("_periods_back = 0")
    in_next = F.expr("_periods_back = 1")
    agg_columns = {
        name: combine(
            agg_fn(F.when(in_current, F.col(name))).over(tail),
            agg_fn(F.when(in_next, F.col(name))).over(head),
        )
        for name, _, agg_fn, combine in aggregations
    }
    return (
        bucketed.withColumns(agg_columns)
        .filter("_periods_back IS NULL")
        .select(*probes.columns, *agg_columns)
    )


def _null_safe_add(tail: Column, head: Column) -> Column:
    return F.coalesce(tail + head, tail, head)
