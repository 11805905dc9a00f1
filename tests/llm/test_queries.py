"""Test the jobs and pipeline on the sample corpus (against brute force or held-out labels) and on an empty corpus."""

from __future__ import annotations

import random
import re
import struct
import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from stayframe.llm import queries
from stayframe.llm.bpe import Vocabulary
from stayframe.session import run_concurrently
from tests.llm import test_decontamination, test_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_sharding import assert_balanced
from tests.support import assert_same_rows, assert_same_table, connect_duckdb


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def library():
    vocabulary = Vocabulary.load(queries.VOCABULARY_FILE)
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def read_rows(folder, table, *columns):
    return [
        tuple(map(row.get, columns))
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def read_texts(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def sha256_hex(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_url_verdicts(spark, folder):
    query = Path(queries.__file__).with_name("url_verdicts.sql").read_text()
    expected = connect_duckdb(folder).sql(query).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, folder).toArrow(), expected)


def test_shard_assignment(spark, folder):
    rows = queries.shard_assignment(spark, folder).collect()
    assert_balanced(rows, 40)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in read_texts(folder)
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_token_digests(spark, folder, library):
    encoded = [
        (doc_id, library.encode_ordinary(text), text)
        for doc_id, text in read_texts(folder)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(text),
        )
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.token_digests(spark, folder), expected)


def test_duplicate_groups(spark, folder):
    assert_same_rows(
        queries.duplicate_groups(spark, folder),
        test_near_duplicates.brute_force_clusters(read_texts(folder)),
    )


def test_secret_findings(spark, folder):
    patterns = [
        (
            "assign",
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]

    def summarize_findings(text):
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        return *counts, sha256_hex(",".join(span[2] for span in sorted(spans)))

    expected = [
        (doc_id, *summarize_findings(text)) for doc_id, text in read_texts(folder)
    ]
    assert_same_rows(queries.secret_findings(spark, folder).drop("spans"), expected)


def test_benchmark_overlap(spark, folder):
    overlap = test_decontamination.brute_force_contamination(
        read_texts(folder), read_rows(folder, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            *counts,
            len(items),
            sha256_hex(",".join(sorted(map(str, items)))),
            contaminated,
        )
        for *counts, items, contaminated in overlap
    ]
    assert_same_rows(queries.benchmark_overlap(spark, folder), expected)


def test_language_predictions(spark, folder):
    languages = dict(read_rows(folder, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in languages],
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_toxicity_scores(spark, samples):
    folder = str(samples / "sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 9 * outcomes.count(
        (0, 1)
    ) and true_positives >= 9 * outcomes.count((1, 0))


def test_jobs_handle_empty_corpus(spark, tmp_path):
    folder = write_corpus(spark, tmp_path)
    jobs = [
        queries.url_verdicts,
        queries.shard_assignment,
        queries.token_digests,
        queries.duplicate_groups,
        queries.secret_findings,
        queries.language_predictions,
        queries.benchmark_overlap,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ]
    assert not any(
        run_concurrently(
            spark, *[lambda job=job: job(spark, folder).collect() for job in jobs]
        )
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    rng = random.Random(14)
    clean_texts = [" ".join(random_words(rng, 60)) for _ in range(60)]
    benchmark_text = " ".join(random_words(rng, 20))
    # The insult and the password are synthetic test data.
    retained_texts = [
        *clean_texts[:40],
        *EDGE_CASE_TEXTS,
        f"{clean_texts[40]} password=made-up-value",
    ]
    dropped_texts = [f"{text} dimwit" for text in clean_texts[41:59]]
    dropped_texts += [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{clean_texts[59]} {benchmark_text.upper()}",
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in enumerate(retained_texts + dropped_texts)
        ],
        labels=[
            (doc_id, 1, int("dimwit" in (text or "")))
            for doc_id, text in enumerate(retained_texts + dropped_texts)
        ],
        benchmark=[(1, benchmark_text)],
    )
    docs_df = input_df = with_conflicting_columns(
        queries.read_table(spark, folder, "documents")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    actual = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    expected = [
        (text or "").replace("made-up-value", "<redacted>") for text in retained_texts
    ]
    assert_same_rows(
        [(row.doc_id, library.decode(row.token_ids)) for row in actual],
        enumerate(expected),
    )
