"""Test the query plan and scratch storage properties that let jobs scale to a large cluster."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stayframe import Study
from stayframe.files import Location
from stayframe.functions.temporal import DAY
from stayframe.operators.cohort import Eligibility, select_cohort
from stayframe.operators.features import MaterialisedStays, means_from_sums
from stayframe.operators.rows import join_many_to_one
from stayframe.operators.windows import with_window_bounds, window_join
from stayframe.plans.cohort import sepsis_cohort
from stayframe.plans.features import chart_features, typed_events
from stayframe.plans.quality import source_preview
from stayframe.session import run_concurrently
from stayframe.sources.schemas import CHART, LAB
from stayframe.workspace import (
    fits_broadcast,
    materialize_lookup_table,
    materialize,
    materialize_with_count,
    get_shared_folder,
)
from tests.support import assert_same_rows, physical_plan, session_settings

PRUNED_READ_SCHEMA = (
    "ReadSchema: struct<stay_id:bigint,charttime:string,itemid:bigint,valuenum:double>"
)


def operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def count_shuffled_rows(df) -> int:
    """Return the total shuffle records written. The DataFrame must have been collected with AQE disabled."""

    def count_in_subtree(node) -> int:
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        inputs = (
            ()
            if node.nodeName() == "BroadcastExchange"
            else map(children.apply, range(children.size()))
        )
        return written + sum(map(count_in_subtree, inputs))

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_event_scans_prune_columns_and_push_down_filters(spark, sample_study):
    plan = physical_plan(chart_features(spark, sample_study))
    assert PRUNED_READ_SCHEMA in plan
    assert re.search(
        r"PushedFilters: (?=.*IsNotNull\(stay_id\))(?=.*In\(itemid, )", plan
    )


def test_events_are_not_shuffled_for_small_cohort(spark, sample_study):
    assert operators(chart_features(spark, sample_study)).count("Exchange") == 1


def test_large_cohort_is_not_broadcast(spark, sample_study, as_if_large):
    with patch(
        "stayframe.operators.windows.materialize", wraps=materialize
    ) as materialize_spy:
        features = chart_features(spark, sample_study)
    (filtered,) = materialize_spy.call_args.args
    assert PRUNED_READ_SCHEMA in physical_plan(
        filtered
    ) and "chartevents" not in physical_plan(features)
    assert operators(features).count("SortMergeJoin") == 1
    for df in (filtered, features):
        assert not re.search(
            r"\) BroadcastExchange\nInput .*(stay_id|window_start)", physical_plan(df)
        )


@pytest.mark.parametrize("stays", [600_000, 2_000_000])
def test_large_cohort_events_are_filtered_and_salted_before_shuffle(spark, stays):
    intime = "TIMESTAMP_NTZ '2150-01-01 06:00:00'"
    cohort = MaterialisedStays.of(
        spark.range(stays).selectExpr(
            "id AS stay_id", f"{intime} AS intime", f"{intime} AS outtime"
        )
    )
    # Per nine events: one has the hot key, two match other stays, three match no stay, and three fall after the window.
    events = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 9 = 0 THEN 0 WHEN id % 9 BETWEEN 3 AND 5 THEN -id ELSE id END AS stay_id",
        f"string({intime} + make_dt_interval(if(id % 9 > 5, 5, 0), 0, 0, id % 3600)) AS charttime",
        "1L AS itemid",
        "1D AS valuenum",
    )
    partition_ids = cohort.events_within(events, CHART, DAY).selectExpr(
        "spark_partition_id() AS task"
    )
    # The join strategy was already chosen under the usual threshold. Unlike real events, these are small enough to broadcast.
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = Counter(
            partition_id for (partition_id,) in partition_ids.collect()
        )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 10_000
    assert count_shuffled_rows(partition_ids) - 2 * stays < 31_000
    assert "_salt" in physical_plan(partition_ids)


def test_overlapping_stays_get_exact_means_without_join_explosion(spark):
    start = "TIMESTAMP_NTZ '2150-01-01 00:00:00'"
    intime = f"{start} + make_dt_interval(0, 0, int(id))"
    stays = spark.range(1000).selectExpr(
        "id AS stay_id", "1L AS hadm_id", f"{intime} AS intime", "intime AS outtime"
    )
    cohort = MaterialisedStays.of(stays)
    lab_events = spark.range(20_000).selectExpr(
        "1L AS hadm_id",
        f"string({start} + make_dt_interval(0, 0, 0, 6 * id)) AS charttime",
        "7L AS itemid",
        "if(id = 0, 1e18, double(id)) AS valuenum",
    )
    sums = cohort.sums_within(lab_events, LAB, DAY, "itemid")
    assert sums.count() == 1000
    event_ids_by_stay = {
        stay: range(10 * stay, min(10 * stay + 14_401, 20_000)) for stay in range(1000)
    }
    expected = [
        (stay, len(ids), (sum(ids) + 1e18 * (stay == 0)) / len(ids))
        for stay, ids in event_ids_by_stay.items()
    ]
    assert_same_rows(means_from_sums(sums, ["stay_id"]), expected)


@pytest.mark.parametrize("job", [typed_events, source_preview])
def test_job_does_not_shuffle(spark, sample_study, job):
    assert "Exchange" not in operators(job(spark, sample_study))


def test_rows_are_deduplicated_before_shuffle(spark, sample_study):
    assert (
        len(
            re.findall(
                r"row_number\(\), 1, Partial",
                physical_plan(sepsis_cohort(spark, sample_study)),
            )
        )
        == 3
    )


def test_duplicate_records_do_not_cause_join_explosion(spark):
    # Without deduplication, the join would produce 10^15 rows.
    duplicates = spark.range(100_000).selectExpr("id AS line_no", "1 AS subject_id")
    times = [
        f"TIMESTAMP_NTZ '2150-01-01' AS {name}" for name in ("admittime", "dischtime")
    ]
    cohort = select_cohort(
        duplicates.selectExpr(
            "*", "1 AS hadm_id", "1 AS stay_id", "double(line_no) AS los"
        ),
        duplicates.selectExpr(
            "*",
            "1 AS hadm_id",
            *times,
            "if(line_no > 4, 'HOME', NULL) AS discharge_location",
        ),
        duplicates.selectExpr("*", "line_no AS anchor_age"),
        Eligibility(),
    )
    assert [
        (row.line_no, row.line_no_adm, row.line_no_pat) for row in cohort.collect()
    ] == [(2, 5, 18)]


SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_skew_join_splits_hot_key_between_two_aggregations(spark, as_if_large):
    fact_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    dim_df = (
        spark.range(90_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("y"))
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        result = (
            join_many_to_one(fact_df, dim_df, ["key"])
            .groupBy("key")
            .agg(F.max("x"), F.max("y"))
        )
        assert len(result.collect()) == 60_001
    assert "skew=true" in physical_plan(result)


def test_skewed_stay_with_events_in_one_hour_is_split_across_partitions(
    spark, as_if_large
):
    start = "TIMESTAMP_NTZ '2150-01-01 00:00:00'"
    events = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS stay",
        f"{start} + make_dt_interval(0, 0, 0, pmod(hash(id), 3600)) AS time",
    )
    stays = materialize(
        spark.range(1000).selectExpr("id AS stay", f"{start} AS intime")
    )
    windows = with_window_bounds(stays, "intime", DAY)
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        partition_ids = window_join(events, windows, ["stay"], "time", 2000).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            row[1] for row in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) <= 4 * 90_000 / 64


def test_salting_spreads_identical_events_without_adaptive_execution(
    spark, as_if_large
):
    noon = "TIMESTAMP_NTZ '2150-01-01 12:00:00'"
    events = materialize(
        spark.range(0, 8000, numPartitions=8).selectExpr("1 AS stay", f"{noon} AS time")
    )
    windows = with_window_bounds(
        materialize(spark.sql(f"SELECT 1 AS stay, {noon} AS intime")), "intime", DAY
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.files.minPartitionNum": "8",
    }
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false", **partition_settings}
    ):
        partition_ids = window_join(events, windows, ["stay"], "time", 2).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            row[1] for row in partition_ids.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


@pytest.mark.parametrize("key", ["id % 2000", "if(id % 3 = 0, 7, id % 2000)"])
def test_large_window_join_scales_partitions_with_event_count(spark, as_if_large, key):
    noon = "TIMESTAMP_NTZ '2150-01-01 12:00:00'"
    events = spark.range(40_000).selectExpr(f"{key} AS stay_id", f"{noon} AS charttime")
    windows = with_window_bounds(
        spark.range(2000).selectExpr("id AS stay_id", f"{noon} AS intime"),
        "intime",
        DAY,
    )
    with session_settings(spark, {"spark.stayframe.joinRows": "1000"}):
        pairs = window_join(events, windows, ["stay_id"], "charttime", 4000)
        partition_sizes = [
            count
            for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 3000


def test_oversized_lookup_table_is_not_truncated_or_broadcast(spark, as_if_large):
    within_limit, too_large = (
        materialize_lookup_table(spark.range(10), max_rows) for max_rows in (10, 9)
    )
    assert within_limit.count() == too_large.count() == 10
    assert "BroadcastExchange" in operators(spark.range(5).join(within_limit, "id"))
    assert "BroadcastExchange" not in operators(spark.range(5).join(too_large, "id"))
    too_wide = materialize_lookup_table(
        spark.range(10).selectExpr("id", "repeat('x', 200) AS text"), max_bytes=2000
    )
    assert "BroadcastExchange" not in operators(spark.range(5).join(too_wide, "id"))


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("2048", True), ("2KB", True), ("2047b", False), ("1m", True), ("-1", False)],
)
def test_fits_broadcast_uses_session_threshold(spark, threshold, fits):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(spark, 2048) == fits


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized, row_count = materialize_with_count(spark.range(7))
    assert row_count == 7
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_study_releases_only_scratch_tables_created_in_context(spark, awkward_study):
    study = Study(awkward_study.extracts)
    existing_df = materialize(spark.range(3))
    with study.releasing():
        study.prepare()
        stay_count = study.timed_stays.count
        files = study.timed_stays.frame.inputFiles()
    assert files and not any(Location(spark, path).exists() for path in files)
    assert (existing_df.count(), study.timed_stays.frame.count()) == (3, stay_count)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
