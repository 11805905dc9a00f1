"""Jobs that run the corpus operators over a folder of Parquet tables with production settings.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url). Large outputs are reported as digests so
that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    secret_scan,
    sharding,
    toxicity,
    urls,
)
from stayframe.llm.positional_index import PositionalIndex
from stayframe.workspace import create_small_table

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict (allow by default)."""
    return urls.apply_url_rules(
        read_table(spark, folder, "pages"),
        create_small_table(spark, URL_RULES, urls.RULE_SCHEMA),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shards have equal row counts and are stratified by source."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(records, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    token_ids = F.col("token_ids")
    encoded = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return encoded.withColumn(
        "pieces", bpe.build_piece_table(spark, vocabulary)
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2(bpe.decode(token_ids, F.col("pieces")), 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a 0.75 similarity threshold."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest of those in `PLAIN_KINDS`."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    scanned_docs = read_table(spark, folder, "documents").withColumn(
        "found", secret_scan.find_secret_spans(F.col("text"))
    )
    return scanned_docs.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PLAIN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.PLAIN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    is_holdout = _assign_fold(3) == 1
    model = language.train_language_model(docs.filter(~is_holdout))
    predictions = docs.withColumns(
        {
            "held_out": is_holdout,
            "guess": language.detect_language(F.col("text"), model),
        }
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and summarise the matching items."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    windows = decontamination.build_benchmark_windows(
        read_table(spark, folder, "benchmark")
    )
    return decontamination.measure_overlap(index, windows).selectExpr(
        "id AS doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the `labels` table, excluding the 25% holdout set."""
    labels = read_table(spark, folder, "labels").filter(~_is_toxicity_holdout())
    return toxicity.train_toxicity_model(
        toxicity.sample_labelled_examples(
            read_table(spark, folder, "documents"), labels
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    score = toxicity.toxicity_score(F.col("text"), fit_toxicity_model(spark, folder))
    return (
        read_table(spark, folder, "documents")
        .select(
            "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
        )
        .withColumn(
            "predicted", (F.col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
        )
    )


def _is_toxicity_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
