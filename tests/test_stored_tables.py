"""Tests for incrementally updated tables: each batch is applied exactly once, even if a run is interrupted."""

from __future__ import annotations

import math
import random

import pytest

from stayframe import Study
from stayframe.functions.expressions import aliased_exprs
from stayframe.plans.incremental import CohortStore, FeatureStore
from stayframe.sources.commits import CommitLog
from stayframe.sources.csv_files import write_csv
from stayframe.sources.event_store import EventStore
from stayframe.sources.extracts import CsvExtracts
from stayframe.sources.keyed_table import KeyedTable
from stayframe.sources.schemas import CHART, EVENT_SOURCES, EVENT_TABLES, OUTPUT
from stayframe.workspace import create_small_table
from tests.small_hospital import write_extracts
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    physical_plan,
    stop_before_commit,
)


def test_upserts_and_deletes_match_dict_model_across_compactions(spark, tmp_path):
    rng = random.Random(1)
    expected = {}
    actions = ["update", "update", "delete"]
    table = KeyedTable(spark, str(tmp_path), "id int, x int", ["id"], compact_after=3)
    for batch_id in range(8):
        batch = [
            (key, rng.choice([None, batch_id]), rng.choice(actions))
            for key in rng.sample(range(12), 5)
        ]
        table.apply_changes(
            f"batch-{batch_id}",
            create_small_table(spark, batch, "id int, x int, action string"),
        )
        expected |= {
            key: (key, x) if action == "update" else None for key, x, action in batch
        }
        assert_same_rows(table.read(), filter(None, expected.values()))
        assert len(table.log.live()) <= 3

    table.upsert("batch-0", create_small_table(spark, [(99, 99)], "id int, x int"))
    assert_same_rows(table.read(), filter(None, expected.values()))


def test_compaction_skips_large_old_commit_and_preserves_deletes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, x bigint", ["id"], compact_after=3
    )
    table.append("history", spark.range(50_000).selectExpr("id", "xxhash64(id) AS x"))
    for batch_id in range(3):
        table.upsert(
            f"batch-{batch_id}",
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id} AS x"),
        )
    assert [commit.label for commit in table.log.live()] == ["compaction", "history"]
    assert_same_rows(table.read().filter("id < 4"), [(0, 0), (1, 1), (2, 2), (3, 2)])
    assert table.read().count() == 50_000


def test_commit_log_detects_concurrent_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another writer"):
        log.append("slow", lambda _: log.append("fast", lambda _: None))
    assert [commit.label for commit in log.live()] == ["fast"]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, total bigint", ["id"])

    def merge_batch(label, ids_df):
        batch_df = ids_df.selectExpr("id", "1 AS total")
        table.merge(
            label,
            batch_df,
            lambda df: df.groupBy("id").agg(*aliased_exprs(total="sum(total)")),
        )

    merge_batch("first", spark.range(0, 2))
    with stop_before_commit("second"):
        merge_batch("second", spark.range(1, 3))
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    for _ in range(2):
        merge_batch("second", spark.range(1, 3))
    assert_same_rows(table.read(), [(0, 1), (1, 2), (2, 1)])
    assert spark.read.parquet(table.log.find("second").path + "/added").count() == 2


def test_lookup_pushes_down_key_range_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert("all", spark.range(100))
    matched_df = table.read_matching(spark.range(40, 50, 3))
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in physical_plan(
        matched_df
    )
    assert_same_rows(matched_df, [(40,), (43,), (46,), (49,)])


def test_lookup_prunes_buckets_for_sparse_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], buckets=16)
    table.upsert("all", spark.range(1000))
    sparse_keys_df = spark.range(0, 1000, 999).selectExpr("int(id) AS id")
    matched_df = table.read_matching(sparse_keys_df)
    assert len({path.split("/")[-2] for path in matched_df.inputFiles()}) <= 2
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 16
    assert_same_rows(matched_df, [(0,), (999,)])
    rebucketed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], buckets=5)
    assert_same_rows(rebucketed_table.read_matching(sparse_keys_df), matched_df)


def test_incremental_deliveries_match_full_recompute(awkward_study, tmp_path):
    def get_delivery(delivery_id):
        raw_dfs = {
            source: awkward_study.extracts.raw(source.table) for source in EVENT_SOURCES
        }
        return {
            source: df.filter(f"pmod(hash(storetime), 3) + 1 = {delivery_id}")
            for source, df in raw_dfs.items()
        }

    store = FeatureStore(awkward_study, str(tmp_path))
    store.merge_delivery(3, get_delivery(3))
    with stop_before_commit("delivery-1"):
        store.merge_delivery(1, get_delivery(1))
    for delivery_id in (1, 2, 3):
        store.merge_delivery(delivery_id, get_delivery(delivery_id))

    stored_df = store.read()
    means_df = stored_df.drop("first_delivery", "last_delivery")
    assert_same_table(
        means_df.toArrow(),
        run_reference_query(awkward_study.extracts.root, "feature_means"),
    )
    delivery_ranges = {
        (row.first_delivery, row.last_delivery) for row in stored_df.collect()
    }
    assert delivery_ranges == {(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3)}


def test_cohort_refresh_is_atomic_and_idempotent(spark, tmp_path):
    old_df = create_small_table(
        spark, [(1, "MICU"), (2, "MICU"), (3, None)], "stay_id bigint, unit string"
    )
    new_df = create_small_table(
        spark, [(2, None), (3, None), (4, "CCU")], "stay_id bigint, unit string"
    )
    store = CohortStore(spark, str(tmp_path), old_df.schema)
    store.refresh("may", old_df)
    with stop_before_commit("cohort/commits/.*june"):
        store.refresh("june", new_df)
    assert_same_rows(store.table.read(), old_df)

    expected_changes = [
        (1, "MICU", "delete", []),
        (2, None, "update", ["unit"]),
        (3, None, "keep", []),
        (4, "CCU", "insert", []),
    ]
    for _ in range(2):
        assert_same_rows(store.refresh("june", new_df), expected_changes)
    assert {row.action for row in store.refresh("june-again", new_df).collect()} == {
        "keep"
    }
    assert_same_rows(store.table.read(), new_df)


def test_event_store_casts_events_and_preserves_all_raw_rows(
    spark, awkward_study, tmp_path
):
    for table in EVENT_TABLES:
        path = tmp_path / table.folder / f"{table.name}.csv.gz"
        write_csv(awkward_study.extracts.raw(table), str(path), compression="gzip")
    store = EventStore(spark, str(tmp_path / "store"))
    staged = Study(store.load(CsvExtracts(spark, str(tmp_path))))
    assert_same_table(
        staged.typed_events().toArrow(),
        run_reference_query(awkward_study.extracts.root, "typed_events"),
    )
    assert (
        sum(row.row_count for row in store.monthly_totals().collect())
        == awkward_study.raw_events().count()
    )
    for table in EVENT_TABLES:
        assert_same_table(
            staged.extracts.raw(table).toArrow(),
            CsvExtracts(spark, str(tmp_path)).raw(table).toArrow(),
        )


def test_event_store_writes_without_sorting_or_duplicating_numeric_columns(
    spark, tmp_path
):
    rows = [(1, "2150-01-01 00:00:00", 2, value) for value in (1.5, math.inf, 2.5)]
    chart_df = create_small_table(
        spark, rows, "stay_id bigint, charttime string, itemid bigint, valuenum double"
    )
    write_csv(chart_df, str(tmp_path / "icu" / "chartevents.csv"))
    store = EventStore(spark, str(tmp_path / "store"))
    store.load(CsvExtracts(spark, str(tmp_path)), [CHART])

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    stored_df = spark.read.parquet(str(next(tmp_path.glob("store/chart/data/*"))))
    assert not {"stay_id", "itemid", "valuenum"} & set(
        stored_df.select("delivered.*").columns
    )
    assert_same_rows(store.delivered(CHART).select(*chart_df.columns), rows)
    assert_same_rows(
        store.events([CHART]).select("source", "value"),
        [("chart", 1.5), ("chart", 2.5)],
    )


def test_event_load_resumes_after_failure_and_detects_changed_extract(spark, tmp_path):
    extracts = CsvExtracts(spark, write_extracts(tmp_path / "in"))
    store = EventStore(spark, str(tmp_path / "store"))
    with stop_before_commit("store/lab/"):
        store.load(extracts)
    for _ in range(2):
        store.load(extracts)
    assert len(list(tmp_path.glob("store/chart/data/*"))) == 1
    assert (store.events().count(), store.quarantine().count()) == (25, 4)
    rejected_df = store.quarantine([CHART]).selectExpr("reason", "raw_fields.valuenum")
    assert_same_rows(
        rejected_df, [("bad_time", "999"), ("bad_value", "NaN"), ("bad_value", "98.6F")]
    )

    store.load(
        CsvExtracts(
            spark, write_extracts(tmp_path / "in", ("outputevents", r"^100,.*\n", ""))
        )
    )
    assert_same_rows(store.events([OUTPUT]).select("link_id", "value"), [(300, 50.0)])
