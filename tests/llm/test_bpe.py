from __future__ import annotations

import random
import re
import struct
from hashlib import sha256

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import tokenize
from stayframe.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    make_word_splitter,
)
from stayframe.llm.queries import token_digests
from stayframe.workspace import store
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, physical_plan

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def assert_round_trip(spark, vocabulary, rows, **limits):
    reference_encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    actual_df = encode(documents(spark, rows), vocabulary, **limits)
    expected = [
        (doc_id, reference_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        actual_df.withColumn("text", decode(F.col("token_ids"), vocabulary)),
        [
            (doc_id, ids, sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), text)
            for doc_id, ids, text in expected
        ],
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(2)
    fragments = [
        *"aaeeinst  \n\r\t.'1é語🙂\x1c\x85\xa0",
        "'ll",
        "'S",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        "".join(rng.choices("abcdefgh", k=20_000)),
        "a" * 128,
        "a" * 129,
    ]
    assert_round_trip(
        spark,
        Vocabulary.load(name),
        [*enumerate(texts), (None, "twice"), (None, "twice")],
    )


@pytest.mark.parametrize("limits", [{}, {"dictionary_words": 5, "fold_bytes": 4}])
def test_ties_merge_leftmost_pair_with_arbitrary_rank_order(spark, limits):
    rng = random.Random(3)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    rng.shuffle(tokens)
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    texts = ["".join(rng.choices("aaaabbb ", k=80)) for _ in range(60)]
    assert_round_trip(spark, vocabulary, list(enumerate(texts)), **limits)


def test_merges_exclude_unreachable_pairs():
    # "abc" could also be split as "ab" + "c", but "bc" always merges first. No merge produces "xyz".
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"abc": 258, b"xyz": 259}
    )
    assert list(vocabulary.merges()) == [
        (ord("b"), ord("c"), 256),
        (ord("a"), ord("b"), 257),
        (ord("a"), 256, 258),
    ]


def test_concatenated_tokens_match_tiktoken(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    rng = random.Random(4)
    alpha_tokens = [
        token.decode() for token in vocabulary.ranks if token.strip().isalpha()
    ]
    words = [token + rng.choice(alpha_tokens).strip() for token in alpha_tokens]
    assert_round_trip(
        spark,
        vocabulary,
        [(doc_id, "".join(words[doc_id::50])) for doc_id in range(50)],
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{Lu}|\P{Lu}+"])
def test_word_splitter_matches_regex_across_code_points(pattern):
    split = make_word_splitter(pattern)
    reference_split = regex.compile(pattern).findall
    for char in map(chr, [*range(0xD800), *range(0xE000, 0x10500)]):
        text = f"a{char}1{char}.{char}'ll {char}  {char}{char}'{char}"
        assert split(text) == reference_split(text)


def test_encode_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in physical_plan(
        encode(documents(spark, [(1, "a")]), Vocabulary(BYTE_VOCABULARY))
    )
    assert encode(documents(spark, []), Vocabulary(BYTE_VOCABULARY)).isEmpty()


def test_pipeline_matches_encode_with_one_python_worker_per_task(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices("abcé  ", k=60)))
        for doc_id in [*range(200), None, None]
    ] + [(7, None)] * 2
    docs_df = documents(spark, rows).repartition(5)
    actual_df = tokenize(spark, docs_df, "")
    assert (
        re.findall(
            r"^\(\d+\) (MapInArrow|Exchange)", physical_plan(actual_df), re.MULTILINE
        )[-2]
        == "Exchange"
    )
    expected_df = encode(docs_df, Vocabulary.load("byte_bpe_50k.tiktoken"))
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("job", ["tokenize", "token_digests"])
def test_vocabulary_is_not_inlined_in_plan_or_copied_into_rows(
    spark, tmp_path, capsys, job
):
    docs_df = store(
        documents(spark, [(1, "a few words")]), f"{tmp_path}/documents.parquet"
    )
    actual_df = (
        tokenize(spark, docs_df, "")
        if job == "tokenize"
        else token_digests(spark, str(tmp_path))
    )
    actual_df.explain("extended")
    plan_length = len(capsys.readouterr().out)
    assert 0 < plan_length < 100_000
    assert not re.search(r"\[id=#\d+\] AS ", physical_plan(actual_df))
    assert actual_df.first().decoded_sha256 == sha256(b"a few words").hexdigest()


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(1).select(
            decode(F.array(F.lit(256)), Vocabulary(BYTE_VOCABULARY))
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
