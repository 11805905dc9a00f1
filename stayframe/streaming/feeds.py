"""Streaming source reader and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayframe.plans.study import Study
from stayframe.sources.schemas import EventSource

Feeds = Mapping[EventSource, DataFrame]


def read_feed(
    spark: SparkSession, folder: str, source: EventSource, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the source's declared schema."""
    reader = spark.readStream.schema(source.table.ddl)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and checkpoints are stored under `root`; reuse it to resume a job.

    The study provides the lookup tables and the cohort, which are static while the job runs.
    """

    sources: tuple[EventSource, ...]

    def __init__(self, study: Study, root: str) -> None:
        self.spark = study.spark
        self.study = study
        self.root = root

    @abstractmethod
    def select(self, feeds: Feeds) -> DataFrame:
        """Select the job's input rows from raw events. This transformation must be stateless."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Merge a micro-batch of selected rows into the stored tables, unless `batch_label` was already applied."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, feeds: Feeds, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". Without one, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.select(feeds)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.root}/position")
            .trigger(**trigger)
            .start()
        )
