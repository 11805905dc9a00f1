"""Occupancy statistics for the first hours of each visit, without joining visits to all overlapping occupants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.temporal import MICROSECOND, elapsed_time, shift_time
from stayframe.operators.ordered import RunningAggregate, ordered_groups
from stayframe.operators.rows import join_many_to_one, union_all
from stayframe.operators.windows import window_extremes
from stayframe.workspace import materialize


def compute_occupancy(
    visits_df: DataFrame, occupants_df: DataFrame, length: timedelta
) -> DataFrame:
    """Compute `entry_load`, `peak_load`, time-weighted `mean_load` and `arrival_count` for each visit.

    Both inputs have a unique `id`, a `place` and a `start`. An occupant is present during [start, end),
    and a visit's period is [start, start + length). The occupant with the same id as the visit is
    excluded. Visits with a null place or start get null results.
    """
    valid_occupants_df = materialize(
        occupants_df.filter("place IS NOT NULL AND start < end")
    )
    periods_df = visits_df.withColumn("end", shift_time("start", length))
    stats_df = _compute_period_stats(
        periods_df.dropna(subset=["place", "start"]), valid_occupants_df, length
    )

    own_intervals_df = valid_occupants_df.selectExpr(
        "id", "place", "start AS own_start", "end AS own_end"
    )
    return (
        join_many_to_one(periods_df, stats_df, ["place", "start"], "left")
        .join(own_intervals_df, ["id", "place"], "left")
        .withColumns(
            {
                "from": F.greatest("start", F.coalesce("own_start", "end")),
                "to": F.least("end", "own_end"),
            }
        )
        .withColumn(
            "own_ticks", F.greatest(elapsed_time("from", "to", MICROSECOND), F.lit(0.0))
        )
        .selectExpr(
            "id",
            "place",
            "load - int((own_start <= start AND start < own_end) IS TRUE) AS entry_load",
            # Decrement the peak only if the visit's own occupant is present every time the peak is reached.
            "peak.load - int((own_start <= first_peak.start AND peak.until <= own_end) IS TRUE) AS peak_load",
            f"(ticks - own_ticks) / {length // MICROSECOND} AS mean_load",
            "arrived - int((start <= own_start AND own_start < end) IS TRUE) AS arrival_count",
        )
    )


def _compute_period_stats(
    periods_df: DataFrame, occupants_df: DataFrame, length: timedelta
) -> DataFrame:
    """Compute statistics over all occupants for each period, keyed by `place` and `start`.

    The load is a running sum of arrival and departure events. Period boundaries are added as events too,
    so every period consists of complete segments of constant load.
    """
    event_columns = "(start, change, arrivals, opens)"
    events_df = union_all(
        [
            occupants_df.selectExpr(
                "place",
                f"stack(2, start, 1, 1, false, end, -1, 0, false) AS {event_columns}",
            ),
            periods_df.selectExpr(
                "place",
                f"stack(2, start, 0, 0, true, end, 0, 0, false) AS {event_columns}",
            ),
        ]
    )
    agg_exprs = aliased_exprs(
        change="sum(change)", arrivals="sum(arrivals)", opens="any(opens)"
    )
    net_changes_df = events_df.groupBy("place", "start").agg(*agg_exprs)
    ordered = ordered_groups(net_changes_df, ["place"], ["start"])
    running = ordered.add(
        earlier=RunningAggregate("sum", "change", "before"),
        until=RunningAggregate("min", "start", "after"),
    )
    segments_df = materialize(
        running.frame.withColumn("load", F.col("earlier") + F.col("change"))
    )
    return window_extremes(
        segments_df.filter("opens").select("place", "start", "load"),
        segments_df,
        ["place"],
        start="start",
        length=length - MICROSECOND,
        time="start",
        lowest={"first_peak": F.expr("struct(-load AS depth, start)")},
        highest={"peak": F.struct("load", "until")},
        totals={
            "ticks": F.col("load") * elapsed_time("start", "until", MICROSECOND),
            "arrived": F.col("arrivals"),
        },
    )
