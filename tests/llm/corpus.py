"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.workspace import create_small_table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "Ünï ço dé 語 🙂 \x00 end",
    "long " * 40_000,
    "x" * 30_000,
)

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "node",
    "root",
    "size",
    "count",
    "digest",
    "rank",
    "row",
    "shard",
    "label",
    "term",
    "score",
    "host",
    "rule",
    "part",
    "chosen",
    "kept",
    "_unwanted",
    "a.b",
)

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and texts in up to three partitions, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id long, text string").coalesce(3)
    )


def write_corpus(spark: SparkSession, folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        create_small_table(spark, tables.get(name, []), schema).coalesce(
            2
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def random_words(
    rng: random.Random, num_words: int, syllables: str = "ba ne ki lo ru ve ga fi"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
