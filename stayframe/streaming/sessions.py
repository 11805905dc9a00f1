"""Sessionization of chart events, used to detect gaps in monitoring."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.temporal import period_number, shift_time
from stayframe.operators.events import parse_events
from stayframe.plans.study import Study
from stayframe.sources.keyed_table import STAY_BUCKETS, KeyedTable
from stayframe.sources.schemas import CHART
from stayframe.streaming.feeds import Feeds, StreamJob

_SESSION_SCHEMA = """stay_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
             row_count bigint, numeric_count bigint"""


def _merge_session_fragments(pieces: GroupedData) -> DataFrame:
    """Aggregate session fragments into one row per stay and `run`."""
    agg_exprs = aliased_exprs(
        session_start="min(session_start)",
        session_end="max(session_end)",
        row_count="sum(row_count)",
        numeric_count="sum(numeric_count)",
    )
    return pieces.agg(*agg_exprs).drop("run")


def unite_sessions(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each stay's session fragments that overlap or are at most `gap` apart."""
    stay_window = Window.partitionBy("stay_id").orderBy("session_start")
    session_expiry = F.max(shift_time("session_end", gap)).over(
        stay_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = pieces.withColumn("opens", F.col("session_start") > session_expiry)
    return _merge_session_fragments(
        flagged_df.withColumn("run", F.count_if("opens").over(stay_window)).groupBy(
            "stay_id", "run"
        )
    )


class MonitoringSessions(StreamJob):
    """Group each stay's chart events into sessions in which consecutive events are at most `gap` apart.

    A late event that bridges two stored sessions merges them into one.
    """

    sources = (CHART,)

    def __init__(
        self,
        study: Study,
        root: str,
        gap: timedelta = timedelta(hours=4),
        buckets: int = STAY_BUCKETS,
    ) -> None:
        super().__init__(study, root)
        self.gap = gap
        self.table = KeyedTable(
            self.spark,
            f"{root}/table",
            _SESSION_SCHEMA,
            ["stay_id", "session_start"],
            buckets=buckets,
        )

    def select(self, feeds: Feeds) -> DataFrame:
        events_df = parse_events(feeds[CHART], CHART).filter(
            "link_id IS NOT NULL AND charttime IS NOT NULL"
        )
        return events_df.select(
            *aliased_exprs(
                stay_id="link_id",
                session_start="charttime",
                session_end="charttime",
                row_count="1L",
                numeric_count="bigint(value IS NOT NULL)",
            )
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        # Events in the same time bucket of length `gap` always share a session. Pre-aggregating them leaves
        # only a few fragments per day for the window function, however many events the stay has.
        fragments_df = _merge_session_fragments(
            batch_df.groupBy(
                "stay_id", period_number("session_start", self.gap).alias("run")
            )
        )
        merge_sessions = partial(unite_sessions, gap=self.gap)
        self.table.merge(
            batch_label, merge_sessions(fragments_df), merge_sessions, on=["stay_id"]
        )

    def read(self) -> DataFrame:
        return self.table.read()
