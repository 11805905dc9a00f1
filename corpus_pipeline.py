"""Corpus preprocessing pipeline: drop toxic, duplicate and contaminated documents, redact secrets, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus's Parquet tables. Every stage except the last preserves the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import (
    bpe,
    decontamination,
    near_duplicates,
    queries,
    secret_scan,
    toxicity,
)
from stayframe.workspace import create_scratch_folder, scratch_scope, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labels."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    windows = decontamination.build_benchmark_windows(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, windows)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for modified documents."""
    redacted_text = secret_scan.redacted(F.col("text"))
    n_chars = F.when(redacted_text != F.col("text"), F.length(redacted_text)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted_text, "n_chars": n_chars})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens`, and the SHA-256 digest of its decoded bytes."""
    vocabulary = bpe.Vocabulary.load(queries.VOCABULARY_FILE)
    # After the earlier stages, executors don't have enough memory for two Python workers per core.
    encoded_df = bpe.encode(docs, vocabulary, two_stages=True)
    return encoded_df.withColumn(
        "pieces", bpe.build_piece_table(spark, vocabulary)
    ).select(
        *encoded_df.columns,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.decode(F.col("token_ids"), F.col("pieces")), 256).alias(
            "decoded_sha256"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet and read back by the next stage. It goes to
    `output`/<stage name>, which must not already exist, or by default to a scratch directory on the
    cluster's shared storage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output = output or create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
