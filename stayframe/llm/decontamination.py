"""Detect benchmark contamination in a training corpus using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.columns import column, exclude_keys
from stayframe.llm.positional_index import PositionalIndex, tokenize_words

WINDOW_WORDS = 10

# Counts the words covered by the union of `spans`, which must be sorted.
_COVERED_WORDS_SQL = """aggregate(
    spans,
    named_struct('words', 0L, 'until', 0),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.until), 0),
        'until', greatest(span.end, seen.until)),
    seen -> seen.words)"""


def build_benchmark_windows(
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Split each benchmark item into sliding windows of `window` words, labelled with the item's id.

    An item shorter than `window` produces a single window, and an item with no words produces none.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    phrases = f"transform(sequence(1, greatest(size(words) - {window} + 1, 1)), start -> slice(words, start, {window}))"
    return (
        benchmark.select(
            column(id_col).alias("label"),
            tokenize_words(column(text_col)).alias("words"),
        )
        .selectExpr("label", f"explode({phrases}) AS terms")
        .filter("size(terms) > 0")
    )


def measure_overlap(
    index: PositionalIndex, windows: DataFrame, *, slop: int = 0
) -> DataFrame:
    """Return `id`, `n_words`, `n_hit`, `items` and `contaminated` for each indexed row.

    `n_hit` is the number of words covered by at least one matching window, and `items` holds the sorted,
    distinct ids of the matching benchmark items. Items with a null id count towards `n_hit` but are
    omitted from `items`. If the benchmark is empty, no row is contaminated.
    """
    hits = (
        index.search(windows, slop=slop)
        .groupBy("segment", "ordinal")
        .agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS spans"),
            F.collect_set("label").alias("items"),
        )
        .selectExpr(
            "segment",
            "ordinal",
            f"{_COVERED_WORDS_SQL} AS n_hit",
            "sort_array(items) AS items",
        )
    )
    return index.documents.join(hits, ["segment", "ordinal"], "left").selectExpr(
        "id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    *,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` that match any of the `windows`, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated. Rows without text are kept.
    """
    row_key = F.concat_ws(
        ":", column(id_col).cast("string"), F.xxhash64(column(text_col))
    )
    index = PositionalIndex.build(
        docs.select(row_key.alias("doc_id"), column(text_col).alias("text"))
    )
    return exclude_keys(
        docs, row_key, index.search(windows, slop=slop).select("id").distinct()
    )
