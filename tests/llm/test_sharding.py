from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from stayframe.llm.sharding import assign_shards, write_shards
from stayframe.workspace import create_small_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, session_settings

SOURCE_SIZES = {"web": 1500, "books": 401, "code": 83, "": 12, None: 30, "rare": 1}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]


def table(spark, rows):
    return create_small_table(spark, rows, "doc_id long, source string")


def assert_balanced(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]


def test_shards_and_prefixes_preserve_source_distribution(spark):
    sharded_df = assign_shards(table(spark, enumerate(SOURCES)), 7)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert sorted(row.doc_id for row in rows) == list(range(len(SOURCES)))
    assert_balanced(rows, 7)
    for subset in [
        [row for row in rows if row.shard == shard] for shard in range(7)
    ] + [rows[:50], rows[:333]]:
        source_counts = Counter(row.source for row in subset)
        assert all(
            abs(source_counts[source] - size * len(subset) / len(rows)) < 3
            for source, size in SOURCE_SIZES.items()
        )
    assert not re.search("Python|Arrow", physical_plan(sharded_df))


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(spark, enumerate(SOURCES))
    baseline = assign_shards(docs_df, 5, seed=3).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(assign_shards(docs_df.repartition(11), 5, seed=3), baseline)
    assert len(set(baseline) & set(assign_shards(docs_df, 5, seed=4).collect())) < 20


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a")] * 9 + [(1, "b"), (None, "a"), (None, "a"), (None, None)]
    actual = assign_shards(with_conflicting_columns(table(spark, rows)), 4).collect()
    assert_balanced(actual, 4)
    passthrough_values = [
        (row.doc_id, row.source, row["a.b"], row["rank"]) for row in actual
    ]
    assert_same_rows(passthrough_values, [(*row, "extra", "extra") for row in rows])


def test_fewer_rows_than_shards(spark):
    assert_balanced(assign_shards(table(spark, [(1, "a"), (2, "a")]), 40).collect(), 40)
    assert assign_shards(table(spark, []), 40).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, enumerate(SOURCES[::20])), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(34))
