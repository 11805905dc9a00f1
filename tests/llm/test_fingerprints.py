from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stayframe.llm.fingerprints import (
    NUM_LANES,
    subtract_fingerprints,
    fingerprint,
    group_fingerprints,
    add_fingerprints,
    fingerprint_similarity,
    to_hex,
)
from stayframe.workspace import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import physical_plan


def of(col_name):
    return fingerprint(F.col(col_name))


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equivalent_groups = [
        ["a\nb\nb", "b\r\na\n\n\nb\n"],
        [None, "", "\n"],
        ["a\nb"],
        ["a\na\nb"],
        ["ab"],
        ["a\n" * 2**16],
    ]
    equivalent_groups += [[text] for text in EDGE_CASE_TEXTS[2:]]
    docs_df = documents(
        spark,
        [
            (group_id, text)
            for group_id, texts in enumerate(equivalent_groups)
            for text in texts
        ],
    )
    fingerprints_df = docs_df.select("doc_id", to_hex(of("text")))
    distinct_rows = set(fingerprints_df.collect())
    assert (
        len(distinct_rows)
        == len({hex_digest for _, hex_digest in distinct_rows})
        == len(equivalent_groups)
    )
    assert dict(distinct_rows)[1] == "0" * 8 * NUM_LANES
    assert not re.search("Python|Arrow|Exchange", physical_plan(fingerprints_df))


def test_fingerprint_supports_incremental_insert_and_delete(spark):
    rows = [
        ("a\nx\nb\ny", "a\nb", "y\nx"),
        ("a", None, "a"),
        ("q\n" * 200_000, "q\n" * 120_000, "q\n" * 80_000),
    ]
    texts_df = create_small_table(spark, rows, "whole string, rest string, part string")
    fingerprints_df = texts_df.select(
        *[of(name).alias(name) for name in texts_df.columns]
    )
    whole, rest, part = map(F.col, texts_df.columns)
    assert set(
        fingerprints_df.select(
            add_fingerprints(rest, part) == whole,
            subtract_fingerprints(whole, part) == rest,
        ).collect()
    ) == {(True, True)}


def test_similarity_estimates_paragraph_overlap(spark):
    rows = [
        (
            1 - shift / 40,
            make_paragraphs(range(40)),
            make_paragraphs(range(shift, shift + 40)),
        )
        for shift in range(0, 41, 4)
    ]
    texts_df = create_small_table(
        spark,
        [*rows, (1.0, None, ""), (0.0, "", "a")],
        "share double, one string, other string",
    )
    for expected, estimate in texts_df.select(
        "share", fingerprint_similarity(of("one"), of("other"))
    ).collect():
        assert 0 <= estimate <= 1 and estimate == pytest.approx(
            expected, abs=0 if expected == 1 else 0.25
        )


def test_group_fingerprint_matches_concatenated_paragraphs(spark):
    docs_df = documents(
        spark,
        [(None, "a\nb"), (None, "c"), (None, "c"), (None, None), (1, "c\nb\nc\na")],
    )
    expected = docs_df.filter("doc_id = 1").select(of("text")).first()[0]
    assert dict(group_fingerprints(docs_df, ["doc_id"]).collect()) == {
        None: expected,
        1: expected,
    }
    assert (
        group_fingerprints(documents(spark, [])).first().fingerprint == [0] * NUM_LANES
    )
