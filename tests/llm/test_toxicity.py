"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayframe.llm.string_kernel import SubsequenceKernel, fit_kernel_machine
from stayframe.llm.toxicity import (
    REJECT_THRESHOLD,
    drop_toxic,
    sample_labelled_examples,
    toxicity_score,
    train_toxicity_model,
)
from stayframe.workspace import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

INSULTS = ("numbskull", "dimwit", "nitwit", "blockhead")


def make_examples(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "text string, toxic int")
    )


def predict_scores(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", toxicity_score(F.col("text"), model))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def random_sentence(rng, *extra_words):
    return " ".join([*random_words(rng, 5), *extra_words, *random_words(rng, 5)]) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [(random_sentence(rng, insult), 1) for insult in INSULTS * 15] + [
        (random_sentence(rng), 0) for _ in range(300)
    ]
    rows += [
        (random_sentence(rng, "block", "with", "number"), 0),
        (None, 0),
        ("", 1),
        ("dimwit", None),
        rows[0],
    ]
    return train_toxicity_model(make_examples(spark, rows))


def test_kernel_matrix_matches_brute_force():
    kernel = SubsequenceKernel(bits=26)
    words = ["banana", "bandana", "a", "", "語語語語"]

    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    weights["".join(padded[index] for index in indices)] += (
                        kernel.decay**gaps
                    )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    vectors = list(map(vectorize, words))
    expected = [
        [
            sum(x * right.get(subsequence, 0) for subsequence, x in left.items())
            for right in vectors
        ]
        for left in vectors
    ]
    assert kernel.matrix(words, words) == pytest.approx(np.array(expected))


def test_kernel_machine_reaches_exact_optimum_when_all_words_are_landmarks():
    kernel = SubsequenceKernel()
    words = ["dimwit", "nitwit", "dimmer", "witness", "knit", "other"]
    labels = np.array([1.0, 1, -1, -1, -1, -1])
    costs = np.full(6, 3.0)
    margins = fit_kernel_machine(kernel, words, labels, costs, words).margins(words)
    multipliers = 2 * costs * np.maximum(1 - labels * margins, 0)
    assert margins == pytest.approx(
        kernel.matrix(words, words) @ (labels * multipliers) - 1, abs=1e-4
    )


def test_classifies_held_out_sentences_and_obfuscated_insults(spark, model):
    rng = random.Random(13)
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "n i t w i t",
        "numbxskull",
        "numbskuull",
        "blockheads",
        "blokhead",
    ]
    toxic_texts = [random_sentence(rng, insult) for insult in [*INSULTS, *obfuscated]]
    toxic_texts.append(" ".join(random_words(rng, 30_000)) + " nitwit")
    assert min(predict_scores(spark, model, toxic_texts)) >= REJECT_THRESHOLD
    clean_scores = predict_scores(
        spark,
        model,
        [random_sentence(rng) for _ in range(200)]
        + ["a block with a number", *EDGE_CASE_TEXTS],
    )
    assert 0 <= min(clean_scores) <= max(clean_scores) < REJECT_THRESHOLD


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, model):
    docs_df = documents(
        spark, [(1, "you nitwit"), (1, "hello"), (None, None), (None, None)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [(1, "hello"), (None, None), (None, None)]
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_non_toxic(spark):
    insult_score, null_score = predict_scores(
        spark, train_toxicity_model(make_examples(spark, [])), ["dimwit", None]
    )
    assert 0 < insult_score == null_score < REJECT_THRESHOLD


def test_sampling_respects_max_examples_and_ignores_nulls(spark):
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in (1, 2, 3, 4, None)])
    labels_df = create_small_table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int"
    )
    assert_same_rows(
        sample_labelled_examples(docs_df, labels_df), [("1", True), ("2", False)]
    )
    assert sample_labelled_examples(docs_df, labels_df, max_examples=1).count() == 1
