"""Incrementally update the stored features and cohort as new deliveries arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayframe.functions.expressions import literal, aliased_exprs
from stayframe.operators.features import POOLED_MEAN_EXPRS, SERIES_KEY, mean_values
from stayframe.operators.rows import diff_rows, union_all
from stayframe.plans.study import Study
from stayframe.sources.commits import NO_COMMIT, CommitLog
from stayframe.sources.keyed_table import KeyedTable
from stayframe.sources.schemas import EventSource

_FEATURE_SCHEMA = """window_start timestamp_ntz, stay_id bigint, source string, feature_name string,
                     reading_count bigint, mean_value double, first_delivery int, last_delivery int"""


class FeatureStore:
    """A study's first-day feature means, stored under `root` and updated incrementally from numbered event deliveries."""

    def __init__(self, study: Study, root: str) -> None:
        self.study = study
        self.table = KeyedTable(
            study.spark, root, _FEATURE_SCHEMA, ["window_start", *SERIES_KEY]
        )

    def merge_delivery(
        self, delivery_number: int, events: Mapping[EventSource, DataFrame]
    ) -> None:
        """Idempotently merge a delivery's raw events, including late arrivals, without rereading earlier deliveries."""
        label = f"delivery-{delivery_number}"
        keys = self.table.keys
        if self.table.has_applied(label):
            return
        self.study.prepare()
        means = mean_values(
            union_all(
                self.study.readings_in(df, source) for source, df in events.items()
            ),
            keys,
        )
        batch = means.select(
            "*",
            *aliased_exprs(
                first_delivery=literal(delivery_number),
                last_delivery=literal(delivery_number),
            ),
        )
        merge_exprs = aliased_exprs(
            **POOLED_MEAN_EXPRS,
            first_delivery="min(first_delivery)",
            last_delivery="max(last_delivery)",
        )
        self.table.merge(label, batch, lambda df: df.groupBy(*keys).agg(*merge_exprs))

    def read(self) -> DataFrame:
        """Return one row per stay, source and feature, equivalent to processing all deliveries in a single batch."""
        return self.table.read().drop("window_start")


class CohortStore:
    """A cohort stored under `root` and refreshed from corrected extracts, with a change log for each refresh."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.table = KeyedTable(spark, f"{root}/cohort", schema, ["stay_id"])
        self._changes = CommitLog(spark, f"{root}/changes")

    def refresh(self, label: str, cohort: DataFrame) -> DataFrame:
        """Sync the stored cohort to `cohort` from the extract identified by `label`, and return the change log.

        The log is written first and the table is updated in one atomic commit, so after an interruption
        readers see either the old cohort or the new one.
        """
        if not self.table.has_applied(label):
            changes = diff_rows(self.table.read(), cohort, self.table.keys)
            self._changes.append(
                label, lambda commit: changes.write.parquet(commit.path), base=NO_COMMIT
            )
        change_log = self.change_log(label)
        self.table.apply_changes(label, change_log)
        return change_log

    def change_log(self, label: str) -> DataFrame:
        """Return every stay present before or after the given refresh, with its `action` and `changed_columns`."""
        commit = self._changes.find(label)
        if commit is None:
            raise KeyError(f"No extract has been merged as {label!r}")
        return self.table.spark.read.parquet(commit.path)
