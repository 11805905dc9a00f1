"""Split a corpus into shards stratified by source, using only DataFrame operations.

Rows are ranked within each source by a seeded hash. Dividing a row's rank by the size of its source
gives its fractional rank, and sorting by fractional rank interleaves the sources proportionally. The
sorted rows are then split into equal-sized shards.

Both rankings avoid sorting a whole source, or the corpus, in a single task. Hashes and fractional ranks
are uniformly distributed, so equal-width buckets hold roughly equal row counts. A window function numbers
the rows within each bucket, and the cumulative count of the preceding buckets provides the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.llm.columns import column
from stayframe.workspace import materialize_with_metrics, get_shuffle_partitions

_RANGES_PER_TASK = 8


def assign_shards(
    df: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    stratum_col: str = "source",
) -> DataFrame:
    """Add `shard`, from 0 to `shards` - 1, and `slot`, the row's contiguous zero-based position in its shard.

    Shard sizes differ by at most one row. Every shard, and every contiguous range of slots, represents
    each stratum proportionally to within a few rows. The result depends on the data and the seed, not on
    partitioning. All columns pass through two shuffles, so select only the ones you need first.

    Null is treated as a separate stratum. Rows with a duplicate or null id each get their own slot, in
    an order determined by their content. If there are fewer rows than shards, some shards are empty.
    Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    ranges = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    row_string = F.struct("*").cast("string")
    hashed = df.select(
        F.struct("*").alias("row"),
        F.coalesce(
            F.concat(F.lit("="), column(stratum_col).cast("string")), F.lit("")
        ).alias("stratum"),
        F.xxhash64(
            F.lit(seed), F.coalesce(column(id_col).cast("string"), row_string)
        ).alias("draw"),
        F.xxhash64(row_string).alias("tie"),
    ).withColumn("cell", F.expr(f"(draw >>> 1) div {2**63 // ranges + 1}"))

    stratum_window = Window.partitionBy("stratum")
    cell_offsets, metrics = materialize_with_metrics(
        hashed.groupBy("stratum", "cell")
        .count()
        .withColumn(
            "first_rank",
            F.sum("count").over(stratum_window.orderBy("cell")) - F.col("count"),
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window)),
        F.sum("count").alias("total"),
    )
    total_rows = metrics["total"] or 1

    # Generate the ranks from the counts alone, without rescanning the input. The result has at most `ranges` rows.
    block_offsets = (
        cell_offsets.selectExpr(
            "*", "explode(sequence(first_rank, first_rank + count - 1)) AS rank"
        )
        .transform(_with_fractional_ranks, seed, ranges)
        .groupBy("block")
        .count()
        .select(
            "block", F.expr("sum(count) OVER (ORDER BY block) - count AS first_place")
        )
    )
    ranked = hashed.join(cell_offsets, ["stratum", "cell"]).withColumn(
        "rank",
        F.expr(
            "first_rank + row_number() OVER (PARTITION BY stratum, cell ORDER BY draw, tie) - 1"
        ),
    )
    assigned = (
        _with_fractional_ranks(ranked, seed, ranges)
        .join(F.broadcast(block_offsets), "block")
        .withColumn(
            "number",
            F.row_number().over(
                Window.partitionBy("block").orderBy("fraction", "stratum")
            ),
        )
        .selectExpr("row", "first_place + number - 1 AS place")
        .selectExpr("*", f"place * {shards} div {total_rows} AS shard")
    )
    return assigned.select(
        *[
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ],
        F.col("shard").cast("int"),
        F.expr(f"place - (shard * {total_rows} + {shards - 1}) div {shards} AS slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to the new directory `path` as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_fractional_ranks(ranked: DataFrame, seed: int, ranges: int) -> DataFrame:
    """Add the fractional rank and its bucket. A seeded per-stratum offset keeps small strata from clustering."""
    offset_expr = f"double(xxhash64({seed}, stratum) >>> 11) / {2**53}"
    fractional_rank = F.expr(f"(rank + {offset_expr}) / stratum_size")
    return ranked.withColumns(
        {"fraction": fractional_rank, "block": F.floor(fractional_rank * ranges)}
    )
