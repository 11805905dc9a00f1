"""Build features from events: select readings in each stay's window, average them and pivot to one row per stay."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import field, aliased_exprs, quoted
from stayframe.operators.events import parse_valid_events
from stayframe.operators.membership import bloom_semi_join
from stayframe.operators.missing import Completeness
from stayframe.operators.reshape import pivot_values
from stayframe.operators.rows import join_many_to_one, union_all
from stayframe.operators.windows import (
    with_window_bounds,
    max_days_spanned,
    window_extremes,
    window_join,
)
from stayframe.sources.schemas import EventSource
from stayframe.workspace import (
    fits_broadcast,
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)

SERIES_KEY = ["stay_id", "source", "feature_name"]

# Aggregates that merge several `mean_values` rows into a total count and a count-weighted mean.
POOLED_MEAN_EXPRS = {
    "reading_count": "sum(reading_count)",
    "mean_value": "sum(mean_value * reading_count) / sum(reading_count)",
}

_BYTES_PER_ID = 16

# Event columns that no job needs once an event is joined to a stay.
_UNUSED_COLUMNS = ("subject_id", "labevent_id", "comments")

# Admissions with more stays than this starting on one day are summed with a sweep line to avoid join fan-out.
_MAX_PAIRWISE_STAYS = 8


@dataclass(frozen=True)
class MaterialisedStays:
    """A materialised table with one row per stay, its row count, and the total calendar days the stays span."""

    frame: DataFrame
    count: int
    days: int

    @classmethod
    def of(cls, stays: DataFrame) -> MaterialisedStays:
        days_expr = "coalesce(sum(greatest(datediff(outtime, intime) + 1, 0)), 0)"
        stored_df, metrics = materialize_with_metrics(
            stays, *aliased_exprs(count="count(*)", days=days_expr)
        )
        return cls(stored_df, metrics["count"], metrics["days"])

    @property
    def few(self) -> bool:
        """Whether the stay ids fit within the session's broadcast threshold."""
        return fits_broadcast(self.frame.sparkSession, self.count * _BYTES_PER_ID)

    @cached_property
    def crowded_admissions(self) -> DataFrame | None:
        """The `hadm_id` values with too many overlapping stays for a pairwise join, or None if there are none."""
        daily_counts = (
            self.frame.dropna(subset=["hadm_id", "intime"])
            .groupBy("hadm_id", F.to_date("intime"))
            .count()
        )
        skewed_ids = daily_counts.filter(f"count > {_MAX_PAIRWISE_STAYS}").select(
            "hadm_id"
        )
        return (
            None
            if skewed_ids.isEmpty()
            else materialize_lookup_table(skewed_ids.distinct())
        )

    def prefilter(self, events: DataFrame, join_key: str) -> DataFrame:
        """Drop other stays' events before parsing.

        Uses an exact semi join if the ids can be broadcast, otherwise a Bloom filter with a few false positives.
        """
        if self.few:
            return events.join(
                F.broadcast(self.frame.selectExpr(join_key)), join_key, "left_semi"
            )
        return bloom_semi_join(events, self.frame, [join_key], self.count)

    def events_within(
        self, raw: DataFrame, source: EventSource, length: timedelta | None
    ) -> DataFrame:
        """Join valid events to stays, within `length` after `intime`, or up to `outtime` if `length` is None.

        An event linked by admission matches every stay of that admission whose window contains it.
        """
        events = parse_valid_events(self.prefilter(raw, source.link), source)
        return self._pair(events.drop(*_UNUSED_COLUMNS), self.frame, source, length)

    def sums_within(
        self, raw: DataFrame, source: EventSource, length: timedelta, per: str
    ) -> DataFrame:
        """Return partial aggregates: `readings` and `total` add up to the count and sum of the `events_within` values.

        Rows are keyed by `stay_id`, `window_start`, `source` and the event column `per`. The output size
        is linear in the number of events plus keys, however many stays overlap.
        """
        events, stays = (
            parse_valid_events(self.prefilter(raw, source.link), source),
            self.frame,
        )
        keys = ["stay_id", "window_start", "source", per]
        partials = []
        if (
            source.link == "hadm_id"
            and (skewed_ids := self.crowded_admissions) is not None
        ):
            skewed_events, skewed_stays = (
                df.join(skewed_ids, "hadm_id", "left_semi") for df in (events, stays)
            )
            partials.append(
                _sum_by_sweep_line(skewed_events, skewed_stays, length, per).select(
                    *keys, "readings", "total"
                )
            )
            stays = stays.join(skewed_ids, "hadm_id", "left_anti")
        values = events.select("link_id", "source", per, "charttime", "value")
        partials.append(
            self._pair(values, stays, source, length).selectExpr(
                *keys, "1L AS readings", "value AS total"
            )
        )
        return union_all(partials)

    def _pair(
        self,
        events: DataFrame,
        stays: DataFrame,
        source: EventSource,
        length: timedelta | None,
    ) -> DataFrame:
        if length is None:
            windows = stays.selectExpr(
                "*", "intime AS window_start", "outtime AS window_end"
            )
            days = self.days
        else:
            windows = with_window_bounds(stays, "intime", length)
            days = self.count * max_days_spanned(length)
        windows = windows.selectExpr(
            f"{source.link} AS link_id", "stay_id", "window_start", "window_end"
        )
        return window_join(events, windows, ["link_id"], "charttime", days)


def _sum_by_sweep_line(
    events: DataFrame, stays: DataFrame, length: timedelta, per: str
) -> DataFrame:
    """Compute each stay's `readings` and `total` from running sums of admission events, pre-aggregated by timestamp."""
    series_key = ["hadm_id", "source", per]
    points = materialize(
        events.groupBy(*series_key, "charttime").agg(
            *aliased_exprs(count="count(*)", sum="sum(value)")
        )
    )
    window_starts = stays.selectExpr("stay_id", "hadm_id", "intime AS window_start")
    windows = join_many_to_one(
        window_starts, points.select(*series_key).distinct(), ["hadm_id"]
    )
    totals = {"readings": F.col("count"), "total": F.col("sum")}
    window_sums = window_extremes(
        windows,
        points,
        series_key,
        start="window_start",
        length=length,
        time="charttime",
        totals=totals,
    )
    return window_sums.filter("readings IS NOT NULL")


def means_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the equivalent of `mean_values` from the partial aggregates of `MaterialisedStays.sums_within`."""
    return sums.groupBy(*keys).agg(
        *aliased_exprs(
            reading_count="sum(readings)", mean_value="sum(total) / sum(readings)"
        )
    )


def mean_values(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `reading_count` and the unweighted `mean_value` per key. Readings are not deduplicated."""
    return readings.groupBy(*keys).agg(
        *aliased_exprs(reading_count="count(value)", mean_value="avg(value)")
    )


class Feature(NamedTuple):
    """A feature identified by its source and name."""

    source: str
    name: str

    @property
    def qualified_name(self) -> str:
        return f"{self.source}:{self.name}"


def resolve_feature_sources(
    observed: Iterable[Feature], precedence: Sequence[str], taken: Collection[str]
) -> list[Feature]:
    """Pick the highest-precedence observed source for each feature name not in `taken`; order by source, then name.

    The choice applies to all stays, so a stay measured only by a lower-precedence source gets a null.
    """
    features_by_name: dict[str, Feature] = {}
    for feature in sorted(
        observed, key=lambda feature: (precedence.index(feature.source), feature.name)
    ):
        if feature.name not in taken:
            features_by_name.setdefault(feature.name, feature)
    return list(features_by_name.values())


@dataclass(frozen=True)
class FeatureTable:
    """A materialised table with one row per stay: static columns, then one per observed feature, named by `field`."""

    frame: DataFrame
    features: Sequence[Feature]
    completeness: Completeness

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def kept_features(self, threshold: float) -> list[str]:
        return [
            name
            for name in self.feature_names
            if not self.completeness.is_sparse(name, threshold)
        ]


def pivot_source_features(means: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Pivot `means` to one row per stay with a reading, and one `source:feature` column per feature."""
    long_df = means.selectExpr(
        "stay_id", "concat(source, ':', feature_name) AS slot", "mean_value"
    )
    return pivot_values(
        long_df,
        ["stay_id"],
        "slot",
        "mean_value",
        [feature.qualified_name for feature in features],
    )


def build_feature_table(
    stays: DataFrame,
    static_cols: Sequence[str],
    means: DataFrame,
    candidates: Sequence[Feature],
    precedence: Sequence[str],
) -> FeatureTable:
    """Left join the pivoted `means` to `stays` and materialise the result.

    The output schema depends on which features are observed, which is only known after the events are
    read. To avoid a second scan, every feature in `candidates` gets a column, non-null counts for those
    and for `static_cols` are collected during the write, and the final columns are selected afterwards.
    """
    metric_cols = [*static_cols, *[feature.qualified_name for feature in candidates]]
    stored_df, metrics = materialize_with_metrics(
        stays.join(pivot_source_features(means, candidates), "stay_id", "left"),
        *Completeness.metrics(metric_cols),
    )
    completeness = Completeness.from_metrics(metric_cols, metrics)

    observed = [
        feature
        for feature in candidates
        if completeness.present[feature.qualified_name]
    ]
    features = resolve_feature_sources(
        observed, precedence, taken=[name for name in stays.columns if name[0] != "_"]
    )
    features_df = stored_df.selectExpr(
        *map(quoted, stays.columns),
        *[
            f"{field(feature.qualified_name)} AS {field(feature.name)}"
            for feature in features
        ],
    )
    non_null_counts = {name: completeness.present[name] for name in static_cols}
    non_null_counts |= {
        feature.name: completeness.present[feature.qualified_name]
        for feature in features
    }
    return FeatureTable(
        features_df, features, Completeness(completeness.rows, non_null_counts)
    )
