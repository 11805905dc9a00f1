"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. Counts are pre-aggregated in each task, so each task's
shuffle output and the model size are bounded by languages times hash buckets, regardless of corpus size.
The log-probability matrix is broadcast, and texts are scored in batches by looking up their n-grams in
it, without building dense feature vectors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.llm.batches import code_points, chunk_texts
from stayframe.llm.columns import column, prepare_text_for_udf

UNDETERMINED = "und"

_CHUNK_BYTES = 2**18
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Feature hasher that maps character n-grams of length 1 to `longest` into 2**`bits` buckets.

    Text is lowercased, and each run of characters other than letters and combining marks is collapsed
    to a single space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 2**self.bits

    def of(self, texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one array of per-position bucket ids for each n-gram length, and the start offset of each text.

        N-grams that extend past the end of their text are assigned to a sentinel bucket, `self.buckets`.
        """
        chars = code_points("".join(f" {text} " for text in texts))
        alphabet = np.flatnonzero(np.bincount(chars))
        char_map = np.zeros(alphabet[-1] + 1, np.uint32)
        char_map[alphabet] = [
            ord(_normalise_char(chr(code_point))) for code_point in alphabet.tolist()
        ]
        chars = char_map[chars]

        is_start = np.zeros(len(chars), bool)
        is_start[np.cumsum([0] + [len(text) + 2 for text in texts[:-1]])] = True
        keep_mask = is_start | (chars != _SPACE) | (np.roll(chars, 1) != _SPACE)
        chars = chars[keep_mask]
        starts = np.flatnonzero(is_start[keep_mask])
        ends = np.append(starts[1:], len(chars))

        grams = []
        hashes = np.zeros(len(chars), np.uint32)
        out_of_bounds = np.zeros(0, np.intp)
        for length in range(1, self.longest + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ np.roll(chars, 1 - length)
            ) * _HASH_MULTIPLIER
            grams.append((hashes >> (32 - self.bits)).astype(np.intp))
            grams[-1][out_of_bounds] = self.buckets
            out_of_bounds = np.append(out_of_bounds, np.maximum(ends - length, starts))
        return grams, starts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_likelihoods` is a language-by-bucket matrix with zeros for the sentinel bucket."""

    grams: CharNgramHasher
    languages: Sequence[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    examples: DataFrame,
    *,
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
    max_cells: int = 2**26,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language identification model on the full text of every labelled example.

    Rows with a null label are ignored. Null or empty texts contribute only to their language's prior,
    and duplicate rows are all counted. Empty input produces a model with no languages. Raises ValueError
    if languages times buckets exceeds `max_cells`, which bounds the data collected and broadcast.
    """
    labelled = examples.select(
        prepare_text_for_udf(column(text_col)), column(label_col).cast("string")
    )
    labelled = labelled.toDF("text", "label").filter(F.col("label").isNotNull())
    max_languages = max_cells // grams.buckets
    label_counts = dict(
        labelled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_languages + 1)
        .collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages. Use fewer bits or raise max_cells."
        )

    cells = (
        labelled.mapInArrow(
            partial(_count_ngrams, grams, list(label_counts)),
            "language int, bucket int, count long",
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(label_counts), grams.buckets + 1))
    counts[cells["language"].to_numpy(), cells["bucket"].to_numpy()] = cells[
        "count"
    ].to_numpy()

    # Skip n-grams unseen in training: they carry no signal, and smoothing them would favour the smallest language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(label_counts.values()), float)
    return LanguageModel(
        grams,
        list(label_counts),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
    )


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely `language` for the full text and its posterior probability, `score`.

    The result is `und` with a score of 0 if the text is null or contains no letters, or if the model has
    no languages. Ties are broken by the sort order of the language names.
    """
    grams = model.grams
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]
    broadcast_matrix = SparkSession.active().sparkContext.broadcast(
        model.log_likelihoods
    )

    def identify(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        for chunk in chunk_texts(texts, _CHUNK_BYTES) if len(log_priors) else ():
            chunk_values = texts[chunk].to_pylist()
            log_probs = log_priors + _compute_log_likelihoods(
                broadcast_matrix.value, *grams.of(chunk_values)
            )
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in chunk_values]
            )
            label_ids[chunk] = np.where(
                has_letters, log_probs.argmax(axis=1), label_ids[chunk]
            )
            scores[chunk] = has_letters / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_ids), pa.array(scores)], ["language", "score"]
        )

    return F.arrow_udf(identify, "language string, score double")(
        prepare_text_for_udf(text)
    )


def _normalise_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _compute_log_likelihoods(
    matrix: np.ndarray, grams: list[np.ndarray], starts: np.ndarray
) -> np.ndarray:
    """Multiply the sparse n-gram counts by `matrix`, returning one row per text and one column per language."""
    position_scores = (
        sum(weights.take(buckets) for buckets in grams) for weights in matrix
    )
    return np.column_stack(
        [
            np.add.reduceat(scores, starts, dtype=np.float64)
            for scores in position_scores
        ]
    )


def _count_ngrams(
    grams: CharNgramHasher, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_label: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch["label"].dictionary_encode()
        for label_index, label in enumerate(labels.dictionary.to_pylist()):
            counts = counts_by_label.setdefault(
                label, np.zeros(grams.buckets + 1, np.int64)
            )
            texts = batch["text"].filter(labels.indices.to_numpy() == label_index)
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                if non_empty_texts := [
                    text for text in texts[chunk].to_pylist() if text
                ]:
                    counts += np.bincount(
                        np.concatenate(grams.of(non_empty_texts)[0]),
                        minlength=len(counts),
                    )
    for label, counts in counts_by_label.items():
        buckets = np.flatnonzero(counts[:-1]).astype(np.int32)
        language_ids = np.full(len(buckets), languages.index(label), np.int32)
        yield pa.record_batch(
            {"language": language_ids, "bucket": buckets, "count": counts[buckets]}
        )
