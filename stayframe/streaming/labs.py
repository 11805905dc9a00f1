"""Streaming ingestion of laboratory results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayframe.functions.expressions import evaluate_once
from stayframe.functions.parsing import finite_or_null, parse_event_time
from stayframe.plans.study import Study
from stayframe.session import run_concurrently
from stayframe.sources.keyed_table import KeyedTable, ValueRange
from stayframe.sources.schemas import LAB
from stayframe.streaming.feeds import Feeds, StreamJob

_RESULT_SCHEMA = "labevent_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, value double"
_QUARANTINE_SCHEMA = f"{LAB.table.ddl}, status string"
_TYPED_COLUMNS = (
    "hadm_id",
    "itemid",
    "parsed_time AS charttime",
    "parsed_value AS value",
)


def _with_parsed_fields(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "*",
        evaluate_once(
            parsed_time=parse_event_time("charttime"),
            parsed_value=finite_or_null("valuenum"),
        ),
    )


class LabIngest(StreamJob):
    """Store valid results as typed rows, and quarantine invalid rows in raw form with a rejection reason.

    Both tables are deduplicated on `labevent_id`, no matter how late a duplicate arrives.
    """

    sources = (LAB,)

    def __init__(self, study: Study, root: str) -> None:
        super().__init__(study, root)
        self.results = KeyedTable(
            self.spark, f"{root}/results", _RESULT_SCHEMA, ["labevent_id"]
        )
        self.quarantine = KeyedTable(
            self.spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, ["labevent_id"]
        )

    def select(self, feeds: Feeds) -> DataFrame:
        return _with_parsed_fields(feeds[LAB]).selectExpr(
            "*",
            """CASE WHEN hadm_id IS NULL THEN 'no_admission' WHEN itemid IS NULL THEN 'no_item'
                    WHEN parsed_time IS NULL THEN 'bad_time' WHEN parsed_value IS NULL THEN 'bad_value'
                    ELSE 'stored' END AS status""",
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        valid_df = batch_df.filter("status = 'stored'").selectExpr(
            "labevent_id", *_TYPED_COLUMNS
        )
        invalid_df = batch_df.filter("status != 'stored'").drop(
            "parsed_time", "parsed_value"
        )
        id_range = ValueRange.of(batch_df, "labevent_id")
        run_concurrently(
            self.spark,
            lambda: self.results.insert_new(batch_label, valid_df, id_range),
            lambda: self.quarantine.insert_new(batch_label, invalid_df, id_range),
        )

    def read(self) -> DataFrame:
        """Return one row per ingested `labevent_id`, with its `status` and any fields that could be parsed."""
        stored_df = self.results.read().selectExpr(
            "labevent_id", "'stored' AS status", "* EXCEPT (labevent_id)"
        )
        rejected_df = _with_parsed_fields(self.quarantine.read()).selectExpr(
            "labevent_id", "status", *_TYPED_COLUMNS
        )
        return stored_df.unionByName(rejected_df)
