"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings don't affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the events when every partition of stays fits within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce the shuffle partitions of small cached batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep one sketch per dictionary item in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Reports share most of their generated code, but it exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("stayframe").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
