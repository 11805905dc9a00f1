"""Bloom filter joins that prune rows before a shuffle when the join keys are too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import quoted

FILTER_BYTES_SETTING = "spark.stayframe.filterBytes"
DEFAULT_FILTER_BYTES = 64 * 2**20

_BYTES_PER_KEY = 2
_WORDS_PER_PAGE = 8
_BITS_PER_KEY = 4


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Keep the rows of `df` whose `keys` occur in `keys_df`, with a false positive rate of about 1%.

    Builds a Bloom filter from `keys_df` and broadcasts it. The filter is sized for `key_count` keys
    but capped at the session's `spark.stayframe.filterBytes`; hitting the cap only raises the false
    positive rate. The key columns must have the same types in both DataFrames.
    """
    return _bloom_join(df, keys_df, keys, key_count, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Return exactly the rows of `df` that `bloom_semi_join` drops."""
    return _bloom_join(df, keys_df, keys, key_count, "left_anti")


def _bloom_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int, how: str
) -> DataFrame:
    max_bytes = int(
        df.sparkSession.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))
    )
    num_pages = min(key_count * _BYTES_PER_KEY, max_bytes) // (8 * _WORDS_PER_PAGE) + 1
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))}) AS _hash"
    bitmask = " | ".join(
        f"shiftleft(1L, int((_hash >>> {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    word_index = f"int((_hash >>> {6 * _BITS_PER_KEY}) % {_WORDS_PER_PAGE})"
    page_index = f"(_hash >>> 32) % {num_pages}"

    word_aggs = ", ".join(
        f"bit_or(if(_word = {index}, _mask, 0L))" for index in range(_WORDS_PER_PAGE)
    )
    bloom_filter = (
        keys_df.selectExpr(hash_expr)
        .selectExpr(
            f"{page_index} AS _page", f"{word_index} AS _word", f"{bitmask} AS _mask"
        )
        .groupBy("_page")
        .agg(F.expr(f"array({word_aggs}) AS _words"))
    )
    might_contain = F.expr(
        f"{page_index} = _page AND (~_words[{word_index}] & ({bitmask})) = 0"
    )
    return (
        df.selectExpr("*", hash_expr)
        .join(F.broadcast(bloom_filter), might_contain, how)
        .drop("_hash")
    )
