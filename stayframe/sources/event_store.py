"""Stage the large CSV event extracts as typed Parquet once, for reuse by later runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.files import Location
from stayframe.functions.expressions import literal, aliased_exprs, quoted
from stayframe.functions.parsing import (
    finite_or_null,
    parse_event_time,
    parse_integer,
    parse_number,
)
from stayframe.operators.rows import union_all
from stayframe.session import run_concurrently
from stayframe.sources.commits import NO_COMMIT, CommitLog
from stayframe.sources.csv_files import (
    read_fields,
    standardise_timestamps,
    repartition_large_files,
    cast_field,
)
from stayframe.sources.extracts import CsvExtracts
from stayframe.sources.schemas import EVENT_SOURCES, EventSource, TableSpec

# The four core event columns. Other columns are stored in the `delivered` struct, typed as by the CSV reader.
_EVENT_SCHEMA = "link_id bigint, itemid bigint, charttime timestamp_ntz, value double"

_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _event_column_mapping(source: EventSource) -> dict[str, str]:
    """Map source column names to event column names, for columns that the CSV reader parses to the same type."""
    value_mapping = (
        {source.number: "value"}
        if source.table.types[source.number] == "double"
        else {}
    )
    return {source.link: "link_id", "itemid": "itemid", **value_mapping}


def _non_event_column_types(source: EventSource) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in source.table.types.items()
        if name not in _event_column_mapping(source)
    }


def _stored_schema(source: EventSource) -> str:
    struct_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in _non_event_column_types(source).items()
    )
    return f"{_EVENT_SCHEMA}, delivered struct<{struct_fields}>, reason string, raw_fields map<string, string>"


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one writer open per output partition, avoiding a sort by `part` that spills to disk."""
    previous_limit = spark.conf.get(_WRITERS_SETTING)
    # Spark falls back to sorting as soon as the limit is reached, so allow one more writer than there are partitions.
    spark.conf.set(_WRITERS_SETTING, max(int(previous_limit), 3))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS_SETTING, previous_limit)


class EventStore:
    """Parquet store of typed events and quarantined rows, with one directory per source under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def load(
        self, extracts: CsvExtracts, sources: Sequence[EventSource] = EVENT_SOURCES
    ) -> StagedExtracts:
        """Load each source's extract, replacing the previous one, and return extracts backed by this store.

        Extracts that are already stored and unchanged are skipped, so an interrupted load resumes with
        the unfinished sources.
        """
        with _concurrent_output_writers(self.spark):
            run_concurrently(
                self.spark,
                *[partial(self._load, extracts, source) for source in sources],
            )
        return StagedExtracts(extracts, self, sources)

    def events(self, sources: Sequence[EventSource] = EVENT_SOURCES) -> DataFrame:
        """Return the rows with a valid link ID, item ID, timestamp and numeric value."""
        return self._read(
            sources, "events", ["source", "link_id", "itemid", "charttime", "value"]
        )

    def quarantine(self, sources: Sequence[EventSource] = EVENT_SOURCES) -> DataFrame:
        """Return the rejected rows, each with the first applicable `reason` and all of its raw fields."""
        return self._read(sources, "quarantine", ["source", "reason", "raw_fields"])

    def delivered(self, source: EventSource) -> DataFrame:
        """Return all rows of a source, including quarantined ones, with its table's declared columns."""
        column_paths = {
            name: f"delivered.{name}" for name in source.table.types
        } | _event_column_mapping(source)
        return self._stored(source).select(*aliased_exprs(**column_paths))

    def monthly_totals(self) -> DataFrame:
        """Return row counts, distinct link counts and value sums by source and month, to reconcile with the provider.

        Quarantined rows are counted in the "rejected" bucket.
        """
        monthly_df = (
            self.events()
            .groupBy("source", *aliased_exprs(month="trunc(date(charttime), 'month')"))
            .agg(
                *aliased_exprs(
                    row_count="count(*)",
                    link_count="count(DISTINCT link_id)",
                    value_sum="sum(value)",
                )
            )
            .selectExpr(
                "source",
                "left(string(month), 7) AS bucket",
                "row_count",
                "link_count",
                "value_sum",
            )
        )
        rejected_df = (
            self.quarantine()
            .groupBy("source")
            .agg(*aliased_exprs(bucket="'rejected'", row_count="count(*)"))
        )
        return union_all([monthly_df, rejected_df])

    def _log(self, source: EventSource) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{source.name}")

    def _load(self, extracts: CsvExtracts, source: EventSource) -> None:
        path = extracts.path(source.table)
        fingerprint = (
            path,
            *Location(self.spark, path).footprint(),
            extracts.time_format,
            _stored_schema(source),
        )
        log = self._log(source)
        label = hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]
        if [commit.label for commit in log.live()] == [label]:
            return
        raw_df = repartition_large_files(
            read_fields(self.spark, path, source.table.required), path
        )
        classified_df = _classify_rows(
            standardise_timestamps(raw_df, source.table, extracts.time_format), source
        )
        log.append(
            label,
            lambda commit: classified_df.write.partitionBy("part").parquet(commit.path),
            base=NO_COMMIT,
        )

    def _stored(self, source: EventSource) -> DataFrame:
        commits = self._log(source).live()
        if not commits:
            raise FileNotFoundError(
                f"No {source.name} events have been loaded into {self.root}"
            )
        df = self.spark.read.schema(f"{_stored_schema(source)}, part string").parquet(
            commits[0].path
        )
        return df.withColumn("source", F.lit(source.name))

    def _read(
        self, sources: Sequence[EventSource], part: str, columns: Sequence[str]
    ) -> DataFrame:
        return union_all(
            self._stored(source).filter(f"part = {literal(part)}").select(*columns)
            for source in sources
        )


class StagedExtracts(CsvExtracts):
    """CSV extracts whose event tables are read from an `EventStore`. Jobs see the same rows as in the CSV files."""

    def __init__(
        self, extracts: CsvExtracts, store: EventStore, sources: Sequence[EventSource]
    ) -> None:
        super().__init__(extracts.spark, extracts.root, extracts.time_format)
        self._store = store
        self._sources = {source.table: source for source in sources}

    def raw(self, table: TableSpec) -> DataFrame:
        source = self._sources.get(table)
        if source is None:
            return super().raw(table)
        header = self.as_delivered(table).columns
        return self._store.delivered(source).select(
            *[name for name in table.types if name in header]
        )


def _classify_rows(df: DataFrame, source: EventSource) -> DataFrame:
    """Parse and validate each row and assign its `part`, so events and quarantined rows are written in one pass."""
    parsed_columns = {
        "_link": parse_integer(source.link),
        "_item": parse_integer("itemid"),
        "_time": parse_event_time("charttime"),
        "_value": parse_number(source.number),
    }
    delivered_columns = [
        (
            cast_field(name, dtype) if name in df.columns else F.lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in _non_event_column_types(source).items()
    ]
    reason = """CASE WHEN _link IS NULL THEN 'no_link' WHEN _item IS NULL THEN 'no_item'
                     WHEN _time IS NULL THEN 'bad_time' WHEN _finite IS NULL THEN 'bad_value' END"""
    raw_fields = ", ".join(f"{literal(name)}, {quoted(name)}" for name in df.columns)
    return (
        df.withColumns(parsed_columns)
        .withColumn("_finite", finite_or_null("_value"))
        .select(
            *aliased_exprs(
                link_id="_link", itemid="_item", charttime="_time", value="_value"
            ),
            F.struct(*delivered_columns).alias("delivered"),
            *aliased_exprs(
                reason=reason,
                raw_fields=f"if({reason} IS NULL, NULL, map({raw_fields}))",
                part=f"if({reason} IS NULL, 'events', 'quarantine')",
            ),
        )
    )
