"""Byte-level BPE encoding and decoding with a given vocabulary.

Merging is the expensive part of encoding, so each task does it once per distinct word. Encoding has
three steps, which by default run in a single stage with no shuffle:

1. Texts are split into words and dictionary-encoded: each word is replaced by its index in a per-task
   dictionary. Each row also carries the byte arrays of the words it added to the dictionary.
2. Spark higher-order functions apply the merges to those byte arrays in rank order, looking up ranks
   in a literal map.
3. The word indices are replaced by the words' token ids.

Decoding looks up each id's binary piece in a literal array and concatenates the pieces.

Spark prints literal expressions in full in every plan description, and retains those descriptions long
after the job ends. The literals are therefore stored in single-row tables that the plan only references.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayframe.llm.batches import (
    with_memory_release,
    memory_returned,
    to_list_array,
    chunk_by_size,
    chunk_texts,
    flatten_list_array,
)
from stayframe.llm.columns import column, let, prepare_text_for_udf
from stayframe.workspace import create_small_table

# Pre-tokenization regex for byte-level BPE. Matches contractions, letters, digits, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# During merging, each symbol of a word is packed into one long with three bit fields: the rank of its merge
# with the next symbol, its offset in the word, and its token id. Only mergeable symbols have the sign bit
# set, so the minimum value identifies the next merge.
_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_MERGEABLE_FLAG = -(2**63)

# Words that are already tokenized are sent as token ids plus this offset, to distinguish them from raw bytes.
_FINISHED = 256

# Map lookups in Spark are linear scans, so the rank map is hashed into many small buckets.
_BUCKET_BITS = 14
_BUCKET_MASK = 2**_BUCKET_BITS - 1
_BUCKET_MULTIPLIER = 10_125
_CHUNK_BYTES = 2**20
_CHUNK_WORDS = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is also the token id, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        if max(self.ranks.values()) >= _FIELD_MASK:
            raise ValueError(f"Ranks must be below {_FIELD_MASK}.")

    @classmethod
    def load(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with a base64 token and its rank on each line. `directory` defaults to $TOKENIZER_DIR."""
        fields = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .split()
        )
        entries = zip(fields[::2], fields[1::2], strict=True)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def pieces(self) -> list[bytes]:
        """Return the token bytes indexed by id. Unassigned ids map to empty bytes."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left id, right id, merged token's rank) for every merge that can occur in a word.

        The merges within a token happen in the same order regardless of context. So only one of its
        two-way splits can ever occur: the one reached by running BPE on the token's own bytes.
        """
        for token, rank in self.ranks.items():
            pair = _merge_with_heap(token, self.ranks, fewest=2)
            if len(pair) == 2:
                yield *pair, rank


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    dictionary_words: int = 500_000,
    fold_bytes: int = 128,
    two_stages: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize `docs`, returning each row's id, the `token_ids` of its full text, and their digest `ids_sha256`.

    No special tokens are added. The digest is computed over the ids as little-endian 32-bit integers.
    Null or empty text yields no tokens. Null ids and duplicate rows are encoded like any other row.

    `dictionary_words` and `fold_bytes` bound task memory and run time without affecting the output. A task
    resets its dictionary once it reaches `dictionary_words` entries. Merging in Spark is quadratic in word
    length, so words longer than `fold_bytes` use an equivalent heap-based algorithm. Which characters
    count as letters or digits depends on the Unicode version of the `regex` package.

    By default each task runs two Python workers concurrently, and Spark keeps both alive afterwards. With
    `two_stages` it runs one, at the cost of shuffling the word indices. Use it on memory-constrained executors.
    """
    texts_df = docs.select(
        column(id_col).alias("id"), prepare_text_for_udf(column(text_col)).alias("text")
    )

    def schema_with_id(ddl: str) -> StructType:
        return StructType([texts_df.schema["id"], *StructType.fromDDL(ddl)])

    encode_words = partial(
        _dictionary_encode_words,
        dict(vocabulary.ranks),
        vocabulary.pattern,
        dictionary_words,
        fold_bytes,
    )
    spark = docs.sparkSession
    with memory_returned():
        lookups = {
            "byte_pairs": _build_byte_pair_table(spark, vocabulary),
            "rank_map": _build_rank_map(spark, vocabulary),
        }

    def tokenize_word(word: Column, ranks: Column) -> Column:
        precomputed_ids = F.transform(word, lambda value: value - _FINISHED)
        return F.when(
            F.get(word, 0) < _FINISHED, _apply_merges(word, F.col("byte_pairs"), ranks)
        ).otherwise(precomputed_ids)

    # Higher-order functions can only reference subqueries by column name. One referenced once isn't copied into rows.
    merged_words = let(
        F.col("rank_map"),
        lambda ranks: F.transform("new_words", lambda word: tokenize_word(word, ranks)),
    )
    indexed_df = texts_df.mapInArrow(
        with_memory_release(encode_words),
        schema_with_id("known int, new_words array<array<int>>, numbers array<int>"),
    )
    indexed_df = (
        indexed_df.withColumns(lookups)
        .withColumn("new_words", merged_words)
        .drop(*lookups)
    )
    return (
        (_add_stage_boundary(indexed_df) if two_stages else indexed_df)
        .mapInArrow(
            with_memory_release(_decode_to_token_ids),
            schema_with_id("token_ids array<int>, ids_sha256 string"),
        )
        .withColumnRenamed("id", id_col)
    )


def _add_stage_boundary(df: DataFrame) -> DataFrame:
    """Force a shuffle that keeps each partition's rows together and in order, since they share a dictionary."""
    tagged_df = df.withColumns(
        {"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    return (
        tagged_df.repartition("task")
        .sortWithinPartitions("place")
        .drop("task", "place")
    )


def decode(token_ids: Column, vocabulary: Vocabulary | Column) -> Column:
    """Decode token ids to bytes. Null input yields null, and an out-of-range id raises an error.

    A `Vocabulary` is inlined into the expression, and therefore into the plan. For a large vocabulary,
    add the result of `build_piece_table` as a named column and pass a reference to that column instead.
    """
    piece_table = (
        _inline_piece_table(vocabulary)
        if isinstance(vocabulary, Vocabulary)
        else vocabulary
    )
    unknown_id_error = F.raise_error("A token id is not in the vocabulary.")
    pieces = F.transform(
        token_ids,
        lambda token_id: F.coalesce(F.get(piece_table, token_id), unknown_id_error),
    )
    # Spark only concatenates strings in linear time, and casting between binary and string preserves the bytes.
    return F.array_join(pieces, "").cast("binary")


def build_piece_table(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build the id-to-piece lookup array for `decode` as a scalar subquery.

    Reference the column once and then drop it, or Spark copies the array into every row.
    """
    pieces_df = create_small_table(
        spark, [(vocabulary.pieces(),)], "pieces array<binary>"
    )
    return pieces_df.select(F.col("pieces").cast("array<string>")).scalar()


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of `pattern` in a text.

    `re` is faster than `regex`, but lacks Unicode properties, and its explicit character classes are only
    fast below U+10000. It is therefore used only for the default pattern, on texts that lie entirely within
    the Basic Multilingual Plane (BMP).
    """
    split_unicode = partial(regex.compile(pattern).findall, concurrent=False)
    if pattern != SPLIT_PATTERN:
        return split_unicode
    bmp_chars = "".join(map(chr, range(2**16)))
    letter, digit, whitespace = (
        "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(char_class, bmp_chars))
        for char_class in (r"\p{L}+", r"\p{N}+", r"\s+")
    )
    split_bmp = re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]+| ?[^{whitespace}{letter}{digit}]+"
        f"|[{whitespace}]+(?![^{whitespace}])|[{whitespace}]+"
    ).findall
    return lambda text: (
        split_bmp(text)
        if len(text.encode("utf-16-le")) == 2 * len(text)
        else split_unicode(text)
    )


def _inline_piece_table(vocabulary: Vocabulary) -> Column:
    """Build the id-to-piece lookup array as an inline expression. The JSON is parsed once, during constant folding."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces()]
    return F.from_json(
        F.lit(json.dumps(base64_pieces, separators=(",", ":"))), "array<binary>"
    ).cast("array<string>")


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a bucketed map from mergeable id pairs to ranks. Keys omit the low bits, which the bucket implies."""
    buckets: list[dict[int, int]] = [{} for _ in range(_BUCKET_MASK + 1)]
    for left, right, rank in vocabulary.merges():
        buckets[(left * _BUCKET_MULTIPLIER + right) & _BUCKET_MASK][
            (left << _FIELD_BITS | right) >> _BUCKET_BITS
        ] = rank
    return create_small_table(
        spark, [(buckets,)], "buckets array<map<bigint, bigint>>"
    ).scalar()


def _lookup_rank(ranks: Column, left: Column, right: Column) -> Column:
    """Look up an id pair in the map from `_build_rank_map`. Returns null if the pair can't merge or an id is null."""
    bucket = (left * _BUCKET_MULTIPLIER + right).bitwiseAND(_BUCKET_MASK).cast("int")
    key = F.shiftright(F.shiftleft(left, _FIELD_BITS).bitwiseOR(right), _BUCKET_BITS)
    return ranks[bucket][key]


def _build_byte_pair_table(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build the lookup array of each byte's initial packed symbol, without the offset field.

    The array is indexed by `256 * next_byte + byte`, where a `next_byte` of 256 marks the end of the word.
    """
    ranks = vocabulary.ranks
    symbols = [ranks[bytes([byte])] for byte in range(256)] * 257
    for token, rank in ranks.items():
        if len(token) == 2:
            symbols[256 * token[1] + token[0]] |= (
                _MERGEABLE_FLAG | rank << 2 * _FIELD_BITS
            )
    return create_small_table(spark, [(symbols,)], "parts array<bigint>").scalar()


def _apply_merges(word: Column, byte_pairs: Column, ranks: Column) -> Column:
    """Convert a word's bytes to token ids. Each step applies the lowest-ranked merge, leftmost first on ties."""

    def get_id(symbol: Column) -> Column:
        return symbol.bitwiseAND(_FIELD_MASK)

    def get_rank(symbol: Column) -> Column:
        return F.shiftright(symbol, 2 * _FIELD_BITS).bitwiseAND(_FIELD_MASK)

    def get_offset_bits(symbol: Column) -> Column:
        return symbol.bitwiseAND(_FIELD_MASK << _FIELD_BITS)

    def pack_symbol(offset_bits: Column, token_id: Column, next_id: Column) -> Column:
        rank_bits = F.shiftleft(
            _lookup_rank(ranks, token_id, next_id), 2 * _FIELD_BITS
        ).bitwiseOR(_MERGEABLE_FLAG)
        return (
            F.coalesce(rank_bits, F.lit(0)).bitwiseOR(offset_bits).bitwiseOR(token_id)
        )

    def merge_pair(symbols: Column, best: Column, right_index: Column) -> Column:
        """Merge `best` with the symbol at `right_index`, and recompute the merge ranks with both neighbours.

        Offsets make every symbol unique, so symbols can be matched by value.
        """

        def rebuild_symbols(merged_id: Column, left: Column) -> Column:
            def update_symbol(symbol: Column) -> Column:
                return (
                    F.when(
                        symbol == best,
                        pack_symbol(
                            get_offset_bits(symbol),
                            merged_id,
                            get_id(F.get(symbols, right_index + 1)),
                        ),
                    )
                    .when(
                        symbol == left,
                        pack_symbol(get_offset_bits(symbol), get_id(symbol), merged_id),
                    )
                    .otherwise(symbol)
                )

            return F.transform(
                F.array_remove(symbols, symbols[right_index]), update_symbol
            )

        return let(
            get_rank(best),
            lambda merged_id: let(
                F.get(symbols, right_index - 2),
                lambda left: rebuild_symbols(merged_id, left),
            ),
        )

    def merge_step(symbols: Column, _: Column) -> Column:
        def try_merge(best: Column) -> Column:
            merged = let(
                F.array_position(symbols, best).cast("int"),
                lambda right_index: merge_pair(symbols, best, right_index),
            )
            return F.when(best >= 0, symbols).otherwise(merged)

        return let(F.array_min(symbols), try_merge)

    def init_symbol(byte: Column, offset: Column) -> Column:
        pair_index = F.shiftleft(
            F.coalesce(F.get(word, offset + 1), F.lit(256)), 8
        ).bitwiseOR(byte)
        return byte_pairs[pair_index].bitwiseOR(
            F.shiftleft(offset.cast("long"), _FIELD_BITS)
        )

    def extract_token_ids(symbols: Column) -> Column:
        return F.transform(symbols, lambda symbol: get_id(symbol).cast("int"))

    return F.aggregate(
        word, F.transform(word, init_symbol), merge_step, extract_token_ids
    )


class _WordDictionary(dict):
    """Assigns sequential indices to words in first-seen order, and appends each unseen word to `new`."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        index = self[word] = len(self)
        return index


def _dictionary_encode_words(
    ranks: dict[bytes, int],
    pattern: str,
    dictionary_words: int,
    fold_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each text into words and dictionary-encode them.

    Each output row has the dictionary size before the text (`known`), the serialized words that the text
    added (`new_words`), and the dictionary index of every word in the text (`numbers`).
    """
    split_words = make_word_splitter(pattern)
    dictionary = _WordDictionary()

    def serialize_word(word: bytes) -> Iterable[int]:
        if word in ranks:
            return [ranks[word] + _FINISHED]
        return (
            word
            if len(word) <= fold_bytes
            else [token_id + _FINISHED for token_id in _merge_with_heap(word, ranks)]
        )

    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            known_counts, new_counts, word_indices = [], [], []
            for text in batch["text"][chunk].to_pylist():
                if len(dictionary) >= dictionary_words:
                    dictionary.clear()
                known_counts.append(len(dictionary))
                word_indices.append(
                    np.fromiter(
                        map(dictionary.__getitem__, split_words(text)), np.int32
                    )
                )
                new_counts.append(len(dictionary) - known_counts[-1])
            values, offsets = array("i"), [0]
            for word in dictionary.new:
                values.extend(serialize_word(word.encode()))
                offsets.append(len(values))
            dictionary.new.clear()
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "known": pa.array(known_counts, pa.int32()),
                    "new_words": to_list_array(
                        to_list_array(np.array(values, np.int32), np.diff(offsets)),
                        new_counts,
                    ),
                    "numbers": to_list_array(
                        np.concatenate(word_indices), [len(row) for row in word_indices]
                    ),
                }
            )


def _decode_to_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild the task's dictionary from the merged words, and map each text's word indices to token ids."""
    dictionary = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        new_words, new_word_offsets = flatten_list_array(batch["new_words"])
        entries = pa.concat_arrays([dictionary, new_words.cast(dictionary.type)])
        # For each row, the offset in `entries` of the dictionary that the row was encoded with.
        base_offsets = (
            len(dictionary) + new_word_offsets[:-1] - batch["known"].to_numpy()
        )
        dictionary = entries[base_offsets[-1] :]
        for chunk in chunk_by_size(
            batch["numbers"].value_lengths().to_numpy() + 1, _CHUNK_WORDS
        ):
            word_indices, word_offsets = flatten_list_array(batch["numbers"][chunk])
            word_tokens = entries.take(
                word_indices.to_numpy()
                + np.repeat(base_offsets[chunk], np.diff(word_offsets))
            )
            tokens, token_offsets = flatten_list_array(word_tokens)
            tokens, row_offsets = tokens.to_numpy(), token_offsets[word_offsets]
            digests = [
                hashlib.sha256(tokens[start:end].astype("<u4")).hexdigest()
                for start, end in pairwise(row_offsets)
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "token_ids": to_list_array(tokens, np.diff(row_offsets)),
                    "ids_sha256": digests,
                }
            )


def _merge_with_heap(
    word: bytes, ranks: Mapping[bytes, int], fewest: int = 1
) -> list[int]:
    """Return the same token ids as `_apply_merges` in O(n log n), stopping early if only `fewest` symbols remain.

    Symbols are identified by their start and end offsets.
    """
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if middle in start_by_end and middle in end_by_start:
            start = start_by_end[middle]
            end = end_by_start[middle]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for middle in range(1, len(word)):
        push_candidate(middle)
    while heap and len(end_by_start) > fewest:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
