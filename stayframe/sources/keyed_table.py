"""A Parquet table that supports inserts, updates and deletes by key, applying each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stayframe.files import Location
from stayframe.functions.expressions import literal, quoted
from stayframe.sources.commits import NO_COMMIT, Commit, CommitLog
from stayframe.workspace import cached, create_small_table, store

COMPACTION_THRESHOLD = 32

# Sized for a single hospital's feed. A batch reads about one bucket per stay that it contains.
STAY_BUCKETS = 16

Transform = Callable[[DataFrame], DataFrame]


class ValueRange(NamedTuple):
    """The inclusive bounds of a batch's values, held as SQL literals to enable Parquet predicate pushdown."""

    first: str
    last: str

    @classmethod
    def of(
        cls, batch: DataFrame, min_column: str, max_column: str | None = None
    ) -> ValueRange:
        """Return the range from the minimum of `min_column` to the maximum of `max_column` (default: `min_column`)."""
        dtype = dict(batch.dtypes)[min_column]
        bounds = batch.selectExpr(
            f"string(min({quoted(min_column)}))",
            f"string(max({quoted(max_column or min_column)}))",
        ).first()
        return cls(*[f"cast({literal(bound)} AS {dtype})" for bound in bounds])

    def holds(self, name: str) -> Column:
        return F.expr(
            f"{quoted(name)} >= {self.first} AND {quoted(name)} <= {self.last}"
        )


class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    A batch writes only its added and removed rows; an update is a removal plus an addition. Reads
    anti-join the two. Once there are more than `compact_after` commits, the newest are compacted and sorted by
    the first key. Lookups scan only the batch's range of that key, so choose one on which a batch's rows
    are clustered, such as a timestamp. Otherwise set `buckets`: the table is then partitioned by a hash
    of the first key, and lookups scan only the matching buckets.

    Writes are idempotent: each batch has a label, and a label that has already been applied is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.keys = list(keys)
        self.log = CommitLog(spark, root)
        self._compact_after = compact_after
        self._bucket = (
            f"pmod(xxhash64({quoted(self.keys[0])}), {buckets})" if buckets else None
        )
        self._bucket_column = f"bucket_of_{buckets}"

    def has_applied(self, label: str) -> bool:
        return self.log.find(label) is not None

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns."""
        return self._resolve(self.log.live(), key_filter)

    def read_matching(
        self, batch: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match a row of `batch` on the key prefix `on` (default: all keys)."""
        on = list(on or self.keys)
        if self._bucket is None:
            return self.read(ValueRange.of(batch, on[0]).holds(on[0])).join(
                batch, on, "left_semi"
            )
        first_key_df = batch.to(StructType([self.schema[on[0]]]))
        batch_buckets = {
            bucket
            for (bucket,) in first_key_df.selectExpr(self._bucket).distinct().collect()
        }
        return self._resolve(self.log.live(), buckets=batch_buckets).join(
            batch, on, "left_semi"
        )

    def append(self, label: str, df: DataFrame) -> None:
        """Insert rows whose keys are known to be new."""
        self._commit(label, None, lambda _: df)

    def insert_new(self, label: str, batch: DataFrame, key_range: ValueRange) -> None:
        """Deduplicate `batch` and insert the rows not already in the table. Rows that share a key must be identical.

        `key_range` must cover the first key of every row in the batch.
        """
        self.append(
            label,
            batch.distinct().join(
                self.read(key_range.holds(self.keys[0])), self.keys, "left_anti"
            ),
        )

    def upsert(self, label: str, df: DataFrame) -> None:
        """Insert or replace the rows of `df`, which must have unique keys."""
        self._commit(label, df, lambda written_df: written_df)

    def merge(
        self,
        label: str,
        batch: DataFrame,
        combine: Transform,
        on: Sequence[str] | None = None,
    ) -> None:
        """Merge a batch that has already been aggregated with `combine`.

        Stored rows that match the batch on the keys `on` are replaced by `combine` applied to their union with it.
        """
        if not self.log.live():
            self.append(label, batch)
        elif not self.has_applied(label):
            with cached(batch):
                self._commit(
                    label,
                    self.read_matching(batch, on),
                    lambda existing_df: combine(existing_df.unionByName(batch)),
                )

    def apply_changes(self, label: str, changes: DataFrame) -> None:
        """Apply the inserts, updates and deletes in a materialized result of `diff_rows`."""
        added_df = changes.filter("action IN ('insert', 'update')")
        self._commit(
            label, changes.filter("action IN ('update', 'delete')"), lambda _: added_df
        )

    def compact(self) -> None:
        """Compact the newer half of the commits into one.

        An older commit is included only if it is no larger than all newer ones combined, which avoids
        rewriting most of a large table on every compaction.
        """
        commits = self.log.live()
        sizes = [
            Location(self.spark, commit.path).footprint().size_bytes
            for commit in commits
        ]
        num_to_compact = (len(commits) + 1) // 2
        while num_to_compact < len(commits) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        commits_to_compact = commits[:num_to_compact]

        def write(commit: Commit) -> None:
            parts = {"added": self._resolve(commits_to_compact)}
            if commit.base != NO_COMMIT:
                parts["removed"] = self._read_part(
                    commits_to_compact, "removed"
                ).dropDuplicates(self.keys)
            for part, df in parts.items():
                sorted_df = df.repartitionByRange(*self.keys).sortWithinPartitions(
                    self.keys[0]
                )
                self._write_part(
                    commit, part, sorted_df if self._bucket is None else df
                )

        if len(commits_to_compact) > 1:
            self.log.append("compaction", write, base=commits_to_compact[-1].base)

    def _resolve(
        self,
        commits: Sequence[Commit],
        key_filter: Column | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the rows added by `commits` and not removed by a later commit among them."""
        added_df, removed_df = (
            self._read_part(commits, part, buckets) for part in ("added", "removed")
        )
        if key_filter is not None:
            added_df = added_df.filter(key_filter)
            removed_df = removed_df.filter(key_filter)
        keys_match = " AND ".join(
            f"added.{quoted(key)} = removed.{quoted(key)}" for key in self.keys
        )
        is_superseded = F.expr(f"{keys_match} AND added._commit < removed._commit")
        return (
            added_df.alias("added")
            .join(removed_df.alias("removed"), is_superseded, "left_anti")
            .drop("_commit")
        )

    def _commit(
        self, label: str, removed_df: DataFrame | None, build_added: Transform
    ) -> None:
        """Remove the keys in `removed_df`, then add the result of applying `build_added` to its written copy."""

        def write(commit: Commit) -> None:
            written_df = (
                None
                if removed_df is None
                else self._write_part(commit, "removed", removed_df)
            )
            self._write_part(commit, "added", build_added(written_df))

        if self.has_applied(label):
            return
        self.log.append(label, write)
        if len(self.log.live()) > self._compact_after:
            self.compact()

    def _write_part(self, commit: Commit, part: str, df: DataFrame) -> DataFrame:
        versioned_df = df.to(self.schema).selectExpr(
            "*", f"{commit.number}L AS _commit"
        )
        path = f"{commit.path}/{part}"
        if self._bucket is None:
            return store(versioned_df, path).drop("_commit")
        bucketed_df = versioned_df.withColumn(
            self._bucket_column, F.expr(self._bucket)
        ).hint("rebalance", self._bucket_column)
        bucketed_df.write.partitionBy(self._bucket_column).parquet(path)
        return self._read_part([commit], part).drop("_commit")

    def _read_part(
        self,
        commits: Sequence[Commit],
        part: str,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField("_commit", LongType())])
        paths = [
            path
            for commit in commits
            if Location(self.spark, path := f"{commit.path}/{part}").exists()
        ]
        if buckets is not None:
            paths = [
                folder for path in paths for folder in self._folders(path, buckets)
            ]
        if not paths:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _folders(self, path: str, buckets: Collection[int]) -> list[str]:
        """Return the paths to scan for `buckets`. Unbucketed data, or data with another bucket count, is not pruned."""
        existing_dirs = set(
            Location(self.spark, f"{path}/{self._bucket_column}=*").matching_names()
        )
        matching_dirs = existing_dirs & {
            f"{self._bucket_column}={bucket}" for bucket in buckets
        }
        return (
            [path]
            if matching_dirs == existing_dirs
            else [f"{path}/{name}" for name in sorted(matching_dirs)]
        )
