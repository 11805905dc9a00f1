from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayframe.llm.language import (
    CharNgramHasher,
    detect_language,
    train_language_model,
)
from stayframe.workspace import create_small_table
from tests.llm.corpus import documents, random_words, with_conflicting_columns

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ba ne ki lo ru", "bb": "ba ne sch ung ö", "cc": "ки но ра ле"}


def make_examples(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "text string, lang string")
    )


def predict_languages(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", detect_language(F.col("text"), model))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (" ".join(random_words(rng, 30, SYLLABLES[lang])), lang)
        for lang in ["aa"] * 60 + ["bb", "cc"] * 10
    ]
    return train_language_model(
        make_examples(spark, [*rows, (None, "aa"), ("", "bb"), ("ки но", None)])
    )


def test_classifies_held_out_texts_without_truncation(spark, model):
    rng = random.Random(9)
    languages = list(SYLLABLES) * 20
    texts = [
        " ".join(random_words(rng, 8, SYLLABLES[lang])).upper() for lang in languages
    ]
    texts.append(
        " ".join(
            random_words(rng, 10_000, SYLLABLES["aa"])
            + random_words(rng, 60_000, SYLLABLES["cc"])
        )
    )
    assert [language for language, _ in predict_languages(spark, model, texts)] == [
        *languages,
        "cc",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " 12 ?! 🙂", "\u0301"])
        == [("und", 0.0)] * 4
    )
    assert predict_languages(spark, model, ["語"])[0][0] in SYLLABLES
    assert predict_languages(spark, model, []) == []


def test_posteriors_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        padded = f" {' '.join(text.lower().replace(',', ' ').split())} "
        return Counter(
            padded[start : start + n]
            for n in (1, 2)
            for start in range(len(padded) - n + 1)
        )

    rows = [("ab, Ab", "x"), ("ab, Ab", "x"), ("bc", "y")]
    counts = {
        "x": count_ngrams("ab ab") + count_ngrams("ab ab"),
        "y": count_ngrams("bc"),
    }
    vocabulary = set(counts["x"] + counts["y"])
    known_ngrams = [
        ngram for ngram in count_ngrams("bz").elements() if ngram in vocabulary
    ]
    joint_probs = {
        lang: prior
        * math.prod(
            (lang_counts[ngram] + 1) / (lang_counts.total() + len(vocabulary))
            for ngram in known_ngrams
        )
        for (lang, lang_counts), prior in zip(
            counts.items(), (2 / 3, 1 / 3), strict=True
        )
    }
    model = train_language_model(
        make_examples(spark, rows), grams=CharNgramHasher(longest=2), smoothing=1
    )
    expected_lang = max(joint_probs, key=joint_probs.get)
    posterior = pytest.approx(
        joint_probs[expected_lang] / sum(joint_probs.values()), rel=1e-5
    )
    assert predict_languages(spark, model, ["c", "bz", "a"])[1] == (
        expected_lang,
        posterior,
    )


def test_handles_ties_empty_training_set_and_language_limit(spark):
    tied_examples_df = make_examples(spark, [("same", "zz"), ("same", "yy")])
    assert predict_languages(
        spark, train_language_model(tied_examples_df), ["same"]
    ) == [("yy", 0.5)]
    assert predict_languages(
        spark, train_language_model(make_examples(spark, [])), ["text"]
    ) == [("und", 0.0)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(tied_examples_df, max_cells=2**18)
