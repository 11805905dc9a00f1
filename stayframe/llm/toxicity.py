"""Toxicity scoring with a string-kernel support vector machine (SVM).

Training uses multiple-instance learning: a sentence is scored by its highest-scoring word. Every word
in a clean sentence must be classified as clean, while a toxic sentence needs only its most indicative
word to be classified as toxic. Labels on longer texts propagate to their sentences: to all of them if
the text is clean, and to the most indicative ones if it is toxic.

Spark counts words across all examples, labels the sentences and mines hard negatives from the clean
words. The SVM is fitted on the driver, using word lists of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.llm.batches import (
    with_memory_release,
    memory_returned,
    chunk_texts,
    flatten_list_array,
)
from stayframe.llm.columns import column, let, prepare_text_for_udf
from stayframe.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from stayframe.workspace import materialize, materialize_with_metrics

REJECT_THRESHOLD = 0.3

# Toxic words are not expected to be longer. This only limits training words; words of any length are scored.
_MAX_EXAMPLE_LENGTH = 64
_CLEAN_MARGIN = -1.0
_WORD_CACHE_SIZE = 300_000
_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training parameters. The counts limit how much data is collected to the driver.

    Up to `toxic_words` words represent the toxic sentences. Each of the `passes` rounds of hard negative
    mining adds the `clean_words` words with the highest loss. Up to `landmarks` kernel landmarks are
    chosen: toxic words first, then the hardest negatives.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 1000
    toxic_words: int = 500
    clean_words: int = 1500
    passes: int = 2
    cost: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and the logistic `calibration` (an intercept and two slopes) of a text's top two margins."""

    machine: KernelMachine
    calibration: tuple[float, float, float]


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Return the `text` and `toxic` label for up to `max_examples` ids, sampled by a hash of the id.

    The sampled labels are broadcast to avoid shuffling the texts. Null ids and labels are
    ignored, and an id with several labels is toxic if any of them is true.
    """
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    return texts.join(F.broadcast(sampled_labels), "id").drop("id")


def train_toxicity_model(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on sentences or longer texts with a boolean or 0/1 label.

    Rows with a null label are ignored, examples are deduplicated, and null text is treated as empty.
    Without toxic examples, the model gives every text the same low score.
    """
    texts, class_counts = materialize_with_metrics(
        examples.select(
            prepare_text_for_udf(column(text_col)), column(label_col).cast("boolean")
        )
        .toDF("text", "toxic")
        .dropna()
        .distinct(),
        *aliased_exprs(toxic="count_if(toxic)", clean="count_if(NOT toxic)"),
    )
    word_counts = materialize(
        texts.select("toxic", F.explode(_distinct_words(F.col("text"))).alias("word"))
        .filter(F.length("word").between(1, _MAX_EXAMPLE_LENGTH))
        .groupBy("word")
        .agg(*aliased_exprs(in_toxic="count_if(toxic)", in_clean="count_if(NOT toxic)"))
    )
    toxic_words = _select_toxic_words(
        texts.filter("toxic"),
        word_counts,
        class_counts["toxic"] / max(class_counts["clean"], 1),
    )
    toxic_weights = dict(
        toxic_words.orderBy(F.desc("weight"), "word")
        .limit(config.toxic_words)
        .collect()
    )

    clean_weights: dict[str, float] = {}
    classifier = _fit_classifier(config, toxic_weights, clean_weights, None)
    for _ in range(config.passes if toxic_weights else 0):
        clean_weights |= _mine_hard_negatives(
            word_counts, classifier, config.clean_words
        )
        classifier = _fit_classifier(config, toxic_weights, clean_weights, classifier)
    return ToxicityModel(classifier, _fit_calibration(texts, classifier))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null and empty texts get the lowest score."""
    intercept, first_slope, second_slope = model.calibration
    return let(
        _top_margins(text, model.machine),
        lambda margins: 1
        / (
            1
            + F.exp(
                -(
                    intercept
                    + first_slope * margins["first"]
                    + second_slope * margins["second"]
                )
            )
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = REJECT_THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Filter `docs` to rows that score below `threshold`, keeping all columns. Requires no shuffle."""
    return docs.filter(toxicity_score(column(text_col), model) < threshold)


def _normalise_text(text: Column) -> Column:
    """Lower-case the text, keep only letters and whitespace, and join spaced-out letters ("b a d" to "bad")."""
    letters = F.regexp_replace(F.lower(prepare_text_for_udf(text)), r"[^\p{L}\s]+", "")
    return F.regexp_replace(letters, r" (?<=(?<!\S)\S )(?=\S(?!\S))", "")


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(_normalise_text(text), r"\s+"))


def _select_toxic_words(
    toxic_texts: DataFrame, word_counts: DataFrame, class_ratio: float
) -> DataFrame:
    """Select the most indicative word of each toxic sentence. Each text contributes a total `weight` of 1.

    Words are ranked by their odds of appearing in a toxic text rather than a clean one.
    A sentence counts as toxic if its top word has at least half the highest odds in its text.
    """
    word_odds = word_counts.selectExpr(
        "word", f"in_toxic / (in_clean * {class_ratio}D + 0.25D) AS odds"
    ).filter("odds > 2")
    text_window = Window.partitionBy("text")
    return (
        toxic_texts.select(
            F.xxhash64("text").alias("key"),
            F.posexplode(F.split("text", r"[.!?]\s|\n")),
        )
        .select(
            *aliased_exprs(text="key", sentence="pos"),
            F.explode(_distinct_words(F.col("col"))).alias("word"),
        )
        .join(word_odds, "word")
        .groupBy("text", "sentence")
        .agg(F.max(F.struct("odds", "word")).alias("best"))
        .select("text", "best.*")
        .withColumn("highest", F.max("odds").over(text_window))
        .filter("2 * odds >= highest")
        .select(
            "word",
            (F.col("odds") / F.sum("odds").over(text_window))
            .cast("decimal(18, 6)")
            .alias("share"),
        )
        .groupBy("word")
        .agg(F.sum("share").cast("double").alias("weight"))
    )


def _mine_hard_negatives(
    word_counts: DataFrame, classifier: KernelMachine, limit: int
) -> dict[str, float]:
    """Return the clean words with the highest loss, each mapped to the number of clean texts containing it."""

    def compute_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(classifier.margins(words.to_pylist())) for words in batches)

    violation = (
        F.arrow_udf(with_memory_release(compute_margins), "double")("word")
        - _CLEAN_MARGIN
    )
    scored = word_counts.filter("in_clean > 0").select(
        "word", "in_clean", (violation * F.log1p("in_clean")).alias("loss")
    )
    return dict(
        scored.orderBy(F.desc("loss"), "word").limit(limit).drop("loss").collect()
    )


def _fit_classifier(
    config: TrainingConfig,
    toxic: dict[str, float],
    clean: dict[str, float],
    previous: KernelMachine | None,
) -> KernelMachine:
    hard_negatives = (
        []
        if previous is None
        else np.array(list(clean), object)[np.argsort(-previous.margins(list(clean)))]
    )
    landmarks = list(dict.fromkeys([*toxic, *hard_negatives]))[: config.landmarks]
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    costs = config.cost * np.array([*toxic.values(), *clean.values()], float)
    with memory_returned():
        return fit_kernel_machine(
            config.kernel, [*toxic, *clean], labels, costs, landmarks
        )


def _top_margins(text: Column, classifier: KernelMachine) -> Column:
    """Return the `first` and `second` highest word margins, relative to the clean margin and floored at 0."""

    def compute_top_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, float] = {}
        for texts in batches:
            top_margins = np.zeros((2, len(texts)))
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                tokens, offsets = flatten_list_array(
                    pc.ascii_split_whitespace(texts[chunk])
                )
                tokens = tokens.dictionary_encode()
                words = tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
                if len(cache) > _WORD_CACHE_SIZE:
                    cache.clear()
                uncached = [word for word in words if word not in cache]
                cache.update(
                    zip(
                        uncached,
                        np.maximum(
                            classifier.margins(uncached) - _CLEAN_MARGIN, 0
                        ).tolist(),
                        strict=True,
                    )
                )
                token_margins = np.fromiter(map(cache.__getitem__, words), float)[
                    tokens.indices.to_numpy()
                ]
                for row, row_margins in enumerate(
                    np.split(token_margins, offsets[1:-1]), chunk.start
                ):
                    top_margins[:, row] = np.partition(
                        np.append(row_margins, (0, 0)), -2
                    )[:-3:-1]
            yield pa.StructArray.from_arrays(list(top_margins), ["first", "second"])

    return F.arrow_udf(
        with_memory_release(compute_top_margins), "first double, second double"
    )(_normalise_text(text))


def _fit_calibration(
    texts: DataFrame, classifier: KernelMachine
) -> tuple[float, float, float]:
    """Fit a ridge logistic regression on a histogram of the margins, whose size is bounded for any number of texts."""
    histogram = (
        texts.select("toxic", _top_margins(F.col("text"), classifier).alias("top"))
        .groupBy(
            F.round("top.first", 2),
            F.round("top.second", 2),
            F.col("toxic").cast("int"),
        )
        .count()
        .collect()
    )
    # Pseudo-counts at both margins keep the coefficients finite when a class is missing.
    histogram = np.array(
        [*sorted(histogram), (0, 0, 0, 4), (0, 0, 1, 0.04), (2, 0, 1, 1), (2, 2, 1, 1)],
        float,
    )
    design = np.column_stack([np.ones(len(histogram)), histogram[:, :2]])
    labels = histogram[:, 2]
    counts = histogram[:, 3]
    ridge = np.diag([0.0, 0.1, 0.1])
    weights = np.zeros(3)
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (counts * (probs - labels)) + ridge @ weights
        )
    return float(weights[0]), max(float(weights[1]), 0.0), max(float(weights[2]), 0.0)
