"""Column helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.functions.expressions import quoted
from stayframe.operators.membership import bloom_anti_join, bloom_semi_join
from stayframe.workspace import materialize_with_count

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2 * 2**20


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col(quoted(name))


def sanitise_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def prepare_text_for_udf(text: Column) -> Column:
    """Apply `sanitise_text` to a column that will be sent to Python workers, and cap the Arrow batch size.

    Spark's default batches hold tens of megabytes of documents, copied several times, and workers never
    release that memory. This therefore sets a small byte limit on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    return sanitise_text(text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def exclude_keys(df: DataFrame, key: Column, excluded_keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` on `key` against the single-column `excluded_keys_df`, keeping all columns of `df`.

    `df` is scanned twice so that only the rows that match the Bloom filter need to be shuffled.
    """
    keys_df, key_count = materialize_with_count(excluded_keys_df.toDF("key"))
    keyed_df = df.select(F.struct("*").alias("row"), key.alias("key"))
    false_positives_df = bloom_semi_join(keyed_df, keys_df, ["key"], key_count).join(
        keys_df, "key", "left_anti"
    )
    return (
        bloom_anti_join(keyed_df, keys_df, ["key"], key_count)
        .unionByName(false_positives_df)
        .select("row.*")
    )
