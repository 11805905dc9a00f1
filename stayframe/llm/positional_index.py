"""Distributed positional inverted index with phrase and proximity search.

The corpus is indexed in segments of a few megabytes of whole documents, with one postings row per
segment and term. Indexing therefore needs no shuffle, and posting lists stay small even for the
most frequent terms.

Search sorts each phrase's terms by corpus frequency and joins on the rarest term to find candidate
segments. Within each segment, that term's positions, minus its offset in the phrase, are
intersected with those of each remaining term, from rarest to most frequent.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stayframe.llm.batches import (
    with_memory_release,
    memory_returned,
    to_list_array,
    concat_ranges,
    chunk_by_size,
    chunk_texts,
    flatten_list_array,
)
from stayframe.llm.columns import column, prepare_text_for_udf, sanitise_text
from stayframe.operators.membership import bloom_semi_join
from stayframe.operators.rows import join_many_to_one
from stayframe.operators.skew import KeyCounts
from stayframe.workspace import materialize, materialize_with_metrics, store

# Word separators: ASCII control characters, whitespace and punctuation.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_BYTE_NORMALISATION_TABLE = re.sub(
    _SEPARATOR_PATTERN.encode(), b" ", bytes(range(256)).lower()
)

# Sentinel placed before each document in a segment and after the last one. It cannot collide with a word.
_BOUNDARY_TERM = "|"
_CANDIDATE_BATCH_SIZE = 2**19


def tokenize_words(text: Column) -> Column:
    """Tokenize text as the index does: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(
        sanitise_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowered, f"{_SEPARATOR_PATTERN}+"), "")


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings with `segment`, `term`, `count` and `positions`. Boundary rows also hold document `ids`."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        segment_bytes: int = 4 * 2**20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> PositionalIndex:
        """Build the index and write it to the new directory `path`, or to a scratch table if no path is given.

        Each row is a separate document, even if its id is null or duplicated. Null text has no words.
        A text longer than `segment_bytes` gets its own segment.
        """
        texts = docs.select(
            column(id_col), prepare_text_for_udf(column(text_col)).cast("binary")
        ).toDF("id", "text")
        schema = StructType.fromDDL(
            "segment long, term string, count int, positions array<int>"
        )
        schema.add("ids", ArrayType(texts.schema["id"].dataType))
        postings = texts.mapInArrow(
            with_memory_release(partial(_index_segments, segment_bytes)), schema
        )
        return cls(materialize(postings) if path is None else store(postings, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """Return the `id` and `n_words` of each indexed document, keyed by `segment` and `ordinal`."""
        documents_expr = """transform(ids, (id, ordinal) ->
            named_struct('ordinal', ordinal, 'id', id, 'n_words', positions[ordinal + 1] - positions[ordinal] - 1L))"""
        return self.postings.filter(F.col("term") == _BOUNDARY_TERM).selectExpr(
            "segment", f"inline({documents_expr})"
        )

    def search(self, phrases: DataFrame, *, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, a DataFrame of `label` and `terms` as produced by `tokenize_words`.

        A match contains the terms in order within one document, with at most `slop` other words in
        between. Each result row has the document's `segment`, `ordinal` and `id`, the `label`, and the
        word offsets `start` and `end` (exclusive). With slop, a match is the shortest span around each
        occurrence of the rarest term. Phrases are deduplicated, and empty phrases match nothing.
        """
        query_terms, metrics = materialize_with_metrics(
            phrases.select("label", "terms")
            .distinct()
            .select(
                "label",
                F.unhex(F.sha2(F.array_join("terms", " "), 256)).alias("phrase"),
                F.size("terms").alias("length"),
                F.posexplode("terms").alias("offset", "term"),
            ),
            F.approx_count_distinct("term").alias("terms"),
        )
        lookup_terms = query_terms.select(
            F.explode(F.array("term", F.lit(_BOUNDARY_TERM))).alias("term")
        )
        postings = bloom_semi_join(
            self.postings, lookup_terms, ["term"], metrics["terms"] + 1
        )

        # The join drops terms that are not in the corpus; the size check then filters out their phrases.
        term_stats = postings.groupBy("term").agg(
            F.sum("count").alias("frequency"), F.count("*").alias("count")
        )
        term_counts = KeyCounts.store(term_stats, ["term"])
        plans = (
            join_many_to_one(query_terms, term_counts.frame, ["term"])
            .groupBy("label", "phrase", "length")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("frequency", "offset", "term"))
                ).alias("steps")
            )
            .filter(F.size("steps") == F.col("length"))
            .selectExpr(
                "label",
                "steps[0].term AS term",
                "steps.term AS terms",
                "steps.offset AS offsets",
            )
        )
        candidates = term_counts.join(
            postings.selectExpr("term", "segment AS home"), plans, F.col("home")
        ).drop("term")

        def search_segment(
            segment_plans: pa.Table, segment_postings: pa.Table
        ) -> pa.Table:
            with memory_returned():
                return _search_segment(segment_plans, segment_postings, slop)

        schema = StructType.fromDDL("segment long, ordinal int, start int, end int")
        schema.add("id", self.postings.schema["ids"].dataType.elementType).add(
            "label", query_terms.schema["label"].dataType
        )
        posting_lists = postings.select(
            *[
                F.col(name).alias(name)
                for name in ("segment", "term", "positions", "ids")
            ]
        )
        return (
            candidates.groupBy("home")
            .cogroup(posting_lists.groupBy("segment"))
            .applyInArrow(search_segment, schema)
        )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's documents into segments of about `segment_bytes`, regardless of input batch size."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        segments = [rows[chunk] for chunk in chunk_texts(rows["text"], segment_bytes)]
        yield from segments[:-1]
        pending = segments[-1:]
    yield from pending


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    boundary = _BOUNDARY_TERM.encode()
    for segment_id, docs in enumerate(
        _iter_segments(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        texts = [
            b" %b " % text.translate(_BYTE_NORMALISATION_TABLE)
            for text in docs["text"].to_pylist()
        ]
        segment_text = pa.array([boundary.join([b"", *texts, b""])], pa.string())
        tokens = pc.ascii_split_whitespace(segment_text).flatten().dictionary_encode()
        term_ids = tokens.indices.to_numpy().astype(np.int64)
        counts = np.bincount(term_ids).astype(np.int32)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
        # The boundary sentinel is the first token, so it has term id 0.
        id_counts = np.append(len(texts), np.zeros(len(counts) - 1, np.int64))
        yield pa.record_batch(
            {
                "segment": np.full(len(counts), segment_id, np.int64),
                "term": tokens.dictionary,
                "count": counts,
                "positions": to_list_array(positions, counts),
                "ids": to_list_array(docs["id"], id_counts),
            }
        )


def _search_segment(plans: pa.Table, postings: pa.Table, slop: int) -> pa.Table:
    vocabulary = postings["term"].combine_chunks()
    positions, posting_starts = flatten_list_array(
        postings["positions"].combine_chunks()
    )
    positions = positions.to_numpy()
    counts = np.diff(posting_starts)
    # Pack all posting lists into one sorted array of term_id << 32 | position, with a sentinel at each end.
    keys = np.concatenate(
        [
            [-(2**62)],
            np.repeat(np.arange(len(counts)) << 32, counts) + positions,
            [2**62],
        ]
    )

    query_terms, plan_starts = flatten_list_array(plans["terms"].combine_chunks())
    term_ids = (
        pc.index_in(query_terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    )
    offsets = plans["offsets"].combine_chunks().flatten().to_numpy()
    plan_starts, length = plan_starts[:-1], np.diff(plan_starts)
    phrase_term_ids = np.empty_like(term_ids)
    phrase_term_ids[np.repeat(plan_starts, length) + offsets] = term_ids

    matchable_plans = np.flatnonzero(np.minimum.reduceat(term_ids, plan_starts) >= 0)
    span_batches = [np.zeros((3, 0), np.int64)]
    for chunk in chunk_by_size(
        counts[term_ids[plan_starts[matchable_plans]]], _CANDIDATE_BATCH_SIZE
    ):
        rarest = term_ids[plan_starts[matchable_plans[chunk]]]
        plan_idx = np.repeat(matchable_plans[chunk], counts[rarest])
        start = (
            positions[concat_ranges(posting_starts[rarest], counts[rarest])]
            - offsets[plan_starts[plan_idx]]
        )
        for step in range(1, length[plan_idx].max()):
            term_idx = plan_starts[plan_idx] + np.minimum(step, length[plan_idx] - 1)
            expected_keys = (term_ids[term_idx] << 32) + start + offsets[term_idx]
            within_slop = (
                keys[np.searchsorted(keys, expected_keys - slop)]
                <= expected_keys + slop
            )
            plan_idx = plan_idx[within_slop]
            start = start[within_slop]
        anchor = offsets[plan_starts[plan_idx]]
        low, high = _find_shortest_spans(
            keys,
            phrase_term_ids,
            plan_starts[plan_idx],
            length[plan_idx],
            anchor,
            start + anchor,
        )
        span_batches.append(
            np.stack([plan_idx, low, high])[
                :, high - low + 1 <= length[plan_idx] + slop
            ]
        )
    plan_idx, low, high = np.concatenate(span_batches, axis=1)

    boundaries = positions[
        np.repeat(np.asarray(pc.equal(vocabulary, _BOUNDARY_TERM)), counts)
    ]
    ordinal = np.searchsorted(boundaries, low) - 1
    matches = pa.table(
        {
            "segment": plans["home"].take(plan_idx),
            "ordinal": ordinal.astype(np.int32),
            "start": (low - boundaries[ordinal] - 1).astype(np.int32),
            "end": (high - boundaries[ordinal]).astype(np.int32),
            "id": postings["ids"].combine_chunks().flatten().take(ordinal),
            "label": plans["label"].take(plan_idx),
        }
    )
    return matches.filter(high < boundaries[ordinal + 1])


def _find_shortest_spans(
    keys: np.ndarray,
    term_ids: np.ndarray,
    starts: np.ndarray,
    length: np.ndarray,
    anchor: np.ndarray,
    anchor_pos: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's first and last position, expanding greedily from its `anchor` term at `anchor_pos`.

    When a posting list is exhausted, the adjacent key belongs to another term and is too far away to match.
    """
    low = high = anchor_pos.astype(np.int64)
    for distance in range(1, length.max(initial=1)):
        next_prefix = term_ids[starts + np.minimum(anchor + distance, length - 1)] << 32
        next_pos = np.minimum(
            keys[np.searchsorted(keys, next_prefix + high, "right")] - next_prefix,
            2**31,
        )
        high = np.where(anchor + distance < length, next_pos, high)
        prev_prefix = term_ids[starts + np.maximum(anchor - distance, 0)] << 32
        prev_pos = np.maximum(
            keys[np.searchsorted(keys, prev_prefix + low) - 1] - prev_prefix, -(2**31)
        )
        low = np.where(anchor >= distance, prev_pos, low)
    return low, high
