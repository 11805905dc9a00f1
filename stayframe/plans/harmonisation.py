"""Standardise timestamps across Parquet event deliveries that use different time formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import evaluate_once, literal, aliased_exprs
from stayframe.functions.parsing import parse_event_time
from stayframe.operators.rows import union_all
from stayframe.plans.study import Study
from stayframe.session import run_concurrently
from stayframe.sources.extracts import Extracts, ParquetExtracts, read_parquet_table
from stayframe.sources.schemas import (
    EVENT_SOURCES,
    EVENT_TABLES,
    EventSource,
    TableSpec,
)
from stayframe.workspace import create_small_table


def _slash_date_sql(month_at: int, day_at: int) -> str:
    """Build SQL to reformat a slash-separated, year-last `charttime`, given the 1-based month and day positions."""
    month = f"substr(charttime, {month_at}, 2)"
    day = f"substr(charttime, {day_at}, 2)"
    # The cast would also reject months above 12, but at the cost of an exception per invalid row.
    return f"""CASE WHEN substr(charttime, 3, 1) = '/' AND substr(charttime, 6, 1) = '/' AND {month} <= '12'
               THEN concat(substr(charttime, 7, 4), '-', {month}, '-', {day}, substr(charttime, 11)) END"""


# Maps each supported format to SQL that rewrites it as yyyy-MM-dd HH:mm:ss. Digits and calendar dates are validated
# when the result is parsed. Format detection breaks ties in favour of earlier entries.
TIME_FORMATS = {
    "plain": "charttime",
    "iso": "CASE WHEN substr(charttime, 11, 1) = 'T' THEN overlay(charttime PLACING ' ' FROM 11) END",
    "month_first": _slash_date_sql(month_at=1, day_at=4),
    "day_first": _slash_date_sql(month_at=4, day_at=1),
}


@dataclass(frozen=True)
class EventDelivery:
    """A numbered Parquet file or directory of events from one source. `time_format` is auto-detected if omitted."""

    source: EventSource
    number: int
    path: str
    time_format: str | None = None

    def __post_init__(self) -> None:
        if self.time_format not in (None, *TIME_FORMATS):
            raise ValueError(
                f"{self.time_format!r} is none of the time formats {', '.join(TIME_FORMATS)}"
            )


class HarmonisedExtracts(Extracts):
    """Extracts that read event tables from the `harmonise_events` output under `root` and the rest from `records`."""

    def __init__(self, records: Extracts, root: str) -> None:
        super().__init__(records.spark, root)
        self._records = records
        self._events = ParquetExtracts(records.spark, root)

    def _home(self, table: TableSpec) -> Extracts:
        return self._events if table in EVENT_TABLES else self._records

    def as_delivered(self, table: TableSpec) -> DataFrame:
        return self._home(table).as_delivered(table)

    def raw(self, table: TableSpec) -> DataFrame:
        return self._home(table).raw(table)

    def with_delivered_times(self, table: TableSpec) -> DataFrame:
        return self._home(table).with_delivered_times(table)

    def feature_rules(self) -> DataFrame | None:
        return self._records.feature_rules()


def detect_time_format(events: DataFrame) -> str:
    """Return the format that parses the most `charttime` values. Days above 12 disambiguate the two slash formats."""
    counts = (
        _parse_time_formats(events.select("charttime"), list(TIME_FORMATS))
        .agg(*map(F.count, TIME_FORMATS))
        .first()
    )
    return max(zip(TIME_FORMATS, counts, strict=True), key=lambda pair: pair[1])[0]


def harmonise_events(
    study: Study, deliveries: Sequence[EventDelivery], root: str
) -> DataFrame:
    """Write all delivered rows with standardised timestamps to the new directory `root` and return a report.

    Each delivery is parsed with its own format only; non-matching timestamps become null. Read the output with
    `HarmonisedExtracts`. The report has one row per source and non-empty delivery: its time format, row count,
    unparsed row count, min and max timestamps, and the number of readings it contributes to the study's cohort.
    """
    spark = study.spark
    observations = [(delivery, Observation()) for delivery in deliveries]
    standardised = run_concurrently(
        spark,
        *[
            partial(_standardise_delivery, spark, delivery, obs)
            for delivery, obs in observations
        ],
    )

    def write_source(source: EventSource) -> None:
        empty_df = create_small_table(
            spark, [], f"{source.table.ddl}, delivery int, time_format string"
        )
        source_dfs = [
            df
            for df, delivery in zip(standardised, deliveries, strict=True)
            if delivery.source == source
        ]
        union_all([empty_df, *source_dfs]).write.parquet(
            f"{root}/{source.table.name}.parquet"
        )

    run_concurrently(
        spark,
        study.prepare,
        *[partial(write_source, source) for source in EVENT_SOURCES],
    )
    metrics = [
        (delivery.source.name, delivery.number, *obs.get.values())
        for delivery, obs in observations
    ]
    return _build_delivery_report(study, ParquetExtracts(spark, root), metrics)


def _parse_time_formats(events: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Add one column per format containing `charttime` parsed with that format, or null if parsing fails.

    Where parsing succeeds, `<format>_text` contains the timestamp string in the standard format.
    """
    text_columns = {f"{name}_text": F.expr(TIME_FORMATS[name]) for name in formats}
    parsed_columns = {name: parse_event_time(f"{name}_text") for name in formats}
    return events.select("*", evaluate_once(**text_columns)).withColumns(parsed_columns)


def _standardise_delivery(
    spark: SparkSession, delivery: EventDelivery, tally: Observation
) -> DataFrame:
    """Return a delivery's rows with standardised timestamps. Writing them records the format and metrics in `tally`."""
    events = read_parquet_table(spark, delivery.path, delivery.source.table)
    events = events.select(
        *[name for name in delivery.source.table.types if name in events.columns]
    )
    fmt = delivery.time_format or detect_time_format(events)
    metrics = aliased_exprs(
        time_format=literal(fmt),
        row_count="count(*)",
        read_count=f"count({fmt})",
        first_time=f"string(min({fmt}))",
        last_time=f"string(max({fmt}))",
    )
    output_columns = {"delivery": F.lit(delivery.number), "time_format": F.lit(fmt)}
    output_columns["charttime"] = F.when(F.col(fmt).isNotNull(), F.col(f"{fmt}_text"))
    return (
        _parse_time_formats(events, [fmt])
        .observe(tally, *metrics)
        .withColumns(output_columns)
        .drop(fmt, f"{fmt}_text")
    )


def _build_delivery_report(
    study: Study, extracts: Extracts, metrics: Sequence[tuple]
) -> DataFrame:
    """Aggregate delivery `metrics` by source, delivery number and time format, and join the cohort reading counts."""

    def aggregate_readings(source: EventSource) -> DataFrame:
        events = study.labelled(extracts.raw(source.table), source)
        sums = study.timed_stays.sums_within(
            events, source, study.settings.window, "delivery"
        )
        # Add the source name after the join to keep the string out of the shuffle.
        return sums.withColumn("source", F.lit(source.name))

    keys = ["source", "delivery"]
    readings = (
        union_all(map(aggregate_readings, EVENT_SOURCES))
        .groupBy(*keys)
        .agg(*aliased_exprs(reading_count="sum(readings)"))
    )
    schema = f"""source string, delivery {dict(readings.dtypes)["delivery"]}, time_format string,
                 row_count bigint, read_count bigint, first_time string, last_time string"""
    agg_exprs = aliased_exprs(
        row_count="sum(row_count)",
        unread_count="sum(row_count - read_count)",
        first_time="min(first_time)",
        last_time="max(last_time)",
    )
    return (
        create_small_table(study.spark, metrics, schema)
        .filter("row_count > 0")
        .withColumns(
            {name: parse_event_time(name) for name in ("first_time", "last_time")}
        )
        .groupBy(*keys, "time_format")
        .agg(*agg_exprs)
        .join(readings, keys, "left")
        .fillna(0, ["reading_count"])
    )
