"""Streaming aggregations that maintain one row per key by merging partial aggregates."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.functions.temporal import truncate_to_hour, shift_time
from stayframe.operators.events import parse_valid_events
from stayframe.operators.features import POOLED_MEAN_EXPRS, SERIES_KEY
from stayframe.operators.rows import keep_first, top_n_per_key, union_all
from stayframe.plans.study import Study
from stayframe.sources.keyed_table import STAY_BUCKETS, KeyedTable
from stayframe.sources.schemas import CHART, EVENT_SOURCES
from stayframe.streaming.feeds import Feeds, StreamJob

# A reading is late if its `storetime` is more than this long after the start of its charted hour.
LATENESS_THRESHOLD = timedelta(hours=2)


class SummaryJob(StreamJob):
    """Base class for jobs that map each reading to a partial aggregate, then `combine` them within and across batches."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, study: Study, root: str, buckets: int | None = None) -> None:
        super().__init__(study, root)
        self.table = KeyedTable(
            self.spark, f"{root}/table", self.schema, self.keys, buckets=buckets
        )

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key. Must be commutative and associative."""

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.table.merge(batch_label, self.combine(batch_df), self.combine)


def _select_bedside_readings(study: Study, feeds: Feeds) -> DataFrame:
    readings_df = parse_valid_events(study.labelled(feeds[CHART], CHART), CHART)
    return readings_df.selectExpr(
        "link_id AS stay_id", "feature_name", "charttime", "storetime", "value"
    )


class WindowFeatures(SummaryJob):
    """Compute first-day feature means for each cohort stay from the chart, output and lab feeds."""

    sources = EVENT_SOURCES
    keys = ("window_start", *SERIES_KEY)
    schema = """window_start timestamp_ntz, stay_id bigint, source string, feature_name string,
                reading_count bigint, mean_value double, last_charttime timestamp_ntz"""

    def select(self, feeds: Feeds) -> DataFrame:
        self.study.prepare()
        return union_all(
            self.study.readings_in(raw_df, source) for source, raw_df in feeds.items()
        ).selectExpr(
            *self.keys,
            "1L AS reading_count",
            "value AS mean_value",
            "charttime AS last_charttime",
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*self.keys).agg(
            *aliased_exprs(**POOLED_MEAN_EXPRS, last_charttime="max(last_charttime)")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("window_start")


class HourlyVitals(SummaryJob):
    """Aggregate bedside readings by stay, feature and clock hour. Late readings update their hour's aggregate."""

    sources = (CHART,)
    keys = ("hour_start", "stay_id", "feature_name")
    schema = """stay_id bigint, feature_name string, hour_start timestamp_ntz, reading_count bigint,
                min_value double, mean_value double, max_value double, late_count bigint"""

    def select(self, feeds: Feeds) -> DataFrame:
        late_flag = F.when(
            F.col("storetime") > shift_time("hour_start", LATENESS_THRESHOLD), 1
        ).otherwise(0)
        return (
            _select_bedside_readings(self.study, feeds)
            .withColumn("hour_start", truncate_to_hour("charttime"))
            .select(
                *self.keys,
                *aliased_exprs(
                    reading_count="1L",
                    min_value="value",
                    mean_value="value",
                    max_value="value",
                ),
                late_flag.alias("late_count"),
            )
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*self.keys).agg(
            *aliased_exprs(
                **POOLED_MEAN_EXPRS,
                min_value="min(min_value)",
                max_value="max(max_value)",
                late_count="sum(late_count)",
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestValues(SummaryJob):
    """Track the latest and previous value of every chart feature for each stay.

    Readings with the same `charttime` are deduplicated by latest `storetime`, then by highest value. The table
    keeps `storetime` for both readings, so an out-of-order correction to either resolves as it would in order.
    """

    sources = (CHART,)
    keys = ("stay_id", "feature_name")
    schema = """stay_id bigint, feature_name string,
                newest array<struct<charttime timestamp_ntz, storetime timestamp_ntz, value double>>"""

    def __init__(self, study: Study, root: str, buckets: int = STAY_BUCKETS) -> None:
        super().__init__(study, root, buckets)

    def select(self, feeds: Feeds) -> DataFrame:
        readings_df = _select_bedside_readings(self.study, feeds)
        return readings_df.selectExpr(
            *self.keys, "array(struct(charttime, storetime, value)) AS newest"
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        readings_df = summaries_df.selectExpr(*self.keys, "inline(newest)")
        deduplicated_df = keep_first(
            readings_df, [*self.keys, "charttime"], ["storetime DESC", "value DESC"]
        )
        return (
            top_n_per_key(deduplicated_df, self.keys, ["charttime DESC"], 2, "place")
            .groupBy(*self.keys)
            .agg(
                *aliased_exprs(
                    newest="sort_array(collect_list(struct(charttime, storetime, value)), false)"
                )
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys,
            "newest[0].charttime AS latest_time",
            "newest[0].value AS latest_value",
            "get(newest, 1).charttime AS previous_time",
            "get(newest, 1).value AS previous_value",
        )
