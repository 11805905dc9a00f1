"""Utilities for materializing intermediate tables and broadcasting small ones.

A table used by several steps is written once to the cluster's shared folder. Unlike a cache, it
survives executor loss and gives Spark accurate size statistics, so the table is broadcast
only when it is below `spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayframe.files import Location

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_LOOKUP_ROWS = 100_000
MAX_LOOKUP_BYTES = 32 * 2**20

_SCOPE_PROPERTY = "spark.stayframe.scratchScope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayframe-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Return `output_folder` if given, or else a new path in the shared folder, which is logged and not cleaned up."""
    if output_folder is not None:
        return output_folder
    path = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    logger.info(
        "No output folder was given for the %s, so it goes to %s", purpose, path
    )
    return path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application or `scratch_scope` exits."""
    path = _new_scratch_path(spark)
    Location(spark, path).create_temporary_folder()
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in this scope by this thread and its `run_concurrently` jobs."""
    sc = spark.sparkContext
    path = _new_scratch_path(spark)
    parent_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    cleanup = Location(spark, path).create_temporary_folder()
    sc.setLocalProperty(_SCOPE_PROPERTY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope)
        cleanup()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet to `path`, which must not exist yet, and return the stored table."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a new scratch folder and read it back, so that it is computed only once."""
    return store(frame, f"{create_scratch_folder(frame.sparkSession)}/table")


def materialize_with_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and collect named aggregate metrics during the write."""
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, *metrics))
    return materialized_df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` and count its rows during the write."""
    materialized_df, metrics = materialize_with_metrics(
        frame, F.expr("count(*) AS row_count")
    )
    return materialized_df, metrics["row_count"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the context. If an executor is lost, its partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the session's broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def materialize_lookup_table(
    frame: DataFrame, max_rows: int = MAX_LOOKUP_ROWS, max_bytes: int = MAX_LOOKUP_BYTES
) -> DataFrame:
    """Materialize a small lookup table for joins against events.

    Its size is measured during the write. It gets a broadcast hint if it is within both `max_rows` and
    `max_bytes`; otherwise Spark chooses the join strategy.
    """
    size_exprs = F.expr("count(*) AS rows"), F.expr(
        "coalesce(sum(octet_length(string(struct(*)))), 0) AS bytes"
    )
    lookup_df, metrics = materialize_with_metrics(frame, *size_exprs)
    return (
        F.broadcast(lookup_df)
        if metrics["rows"] <= max_rows and metrics["bytes"] <= max_bytes
        else lookup_df
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or column statistics. Uses Arrow, so no Python workers are needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
