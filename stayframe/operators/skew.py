"""Salted joins that distribute each hot key across tasks according to its row count."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import quoted
from stayframe.workspace import materialize_with_metrics, get_shuffle_partitions

# Splitting a key into salt buckets with fewer rows than this has no benefit.
_MIN_SPLIT_SIZE = 64


@dataclass(frozen=True)
class KeyCounts:
    """Materialized key frequencies: one row per key, with that key's row count in another table in `count`."""

    frame: DataFrame
    keys: Sequence[str]
    total: int
    largest: int

    @classmethod
    def store(cls, counts_df: DataFrame, keys: Sequence[str]) -> KeyCounts:
        """Materialize precomputed counts. `counts_df` must contain `keys` and `count`, and may have other columns."""
        materialized_df, metrics = materialize_with_metrics(
            counts_df, F.sum("count").alias("total"), F.max("count").alias("largest")
        )
        return cls(
            materialized_df, list(keys), metrics["total"] or 0, metrics["largest"] or 0
        )

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyCounts:
        return cls.store(df.groupBy(*keys).count(), keys)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_source: Column,
        how: str = "inner",
        *,
        also_on: Sequence[str] = (),
        task_rows: int | None = None,
    ) -> DataFrame:
        """Join the counted table `df` to `lookup_df` on the keys and `also_on` (inner, left, semi or anti).

        A key with more than half the average rows per task is salted into buckets no larger than that, and
        its rows in `lookup_df` are replicated to each bucket. Rows are assigned to buckets by hashing
        `salt_source`, which must be deterministic across task retries.

        If `task_rows` is set, the join uses enough partitions to keep each task to roughly that many rows of `df`
        at most. Spark sizes tasks by compressed bytes, and narrow rows take many times that space when sorted.
        """
        keys, spark = list(self.keys), df.sparkSession
        num_partitions = None
        if task_rows is not None and self.total > task_rows:
            num_partitions = max(
                math.ceil(self.total / task_rows), spark.sparkContext.defaultParallelism
            )

        def repartition_and_join(
            left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
        ) -> DataFrame:
            if num_partitions is not None:
                left_df = left_df.repartition(num_partitions, *join_keys)
                right_df = right_df.repartition(num_partitions, *join_keys)
            return left_df.join(right_df, join_keys, how)

        bucket_size = max(
            self.total // (2 * (num_partitions or get_shuffle_partitions(spark))),
            _MIN_SPLIT_SIZE,
        )
        if self.largest <= bucket_size:
            return repartition_and_join(df, lookup_df, [*keys, *also_on])

        # At most two keys per task can exceed the bucket size, which bounds the rows collected to the driver.
        key_casts = [
            f"cast({quoted(name)} AS {dtype})"
            for name, dtype in self.frame.dtypes
            if name in keys
        ]
        key_hash = f"xxhash64({', '.join(key_casts)})"
        hashes_by_salt_count = defaultdict(list)
        for hash_value, count in (
            self.frame.filter(f"count > {bucket_size}")
            .selectExpr(key_hash, "count")
            .collect()
        ):
            hashes_by_salt_count[2 ** math.ceil(math.log2(count / bucket_size))].append(
                f"{hash_value}L"
            )
        when_clauses = " ".join(
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_salt_count.items()
        )
        salt_count = F.expr(f"CASE {when_clauses} ELSE 1 END")
        salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_source), salt_count))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return repartition_and_join(
            salted_df, replicated_df, [*keys, *also_on, "_salt"]
        ).drop("_salt")
