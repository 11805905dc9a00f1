from __future__ import annotations

import random
import re

import pytest

from stayframe.llm.decontamination import (
    build_benchmark_windows,
    drop_contaminated,
    measure_overlap,
)
from stayframe.llm.positional_index import PositionalIndex
from stayframe.workspace import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


def windows(spark, items, window=10):
    return build_benchmark_windows(
        with_conflicting_columns(
            create_small_table(spark, items, "item_id long, text string")
        ),
        window,
    )


@pytest.mark.parametrize("segment_bytes", [300, 2**22])
def test_overlap_matches_brute_force(spark, as_if_large, segment_bytes):
    rng = random.Random(10)

    def random_text(length):
        return "".join(
            rng.choice("aAbc1É") + rng.choice([" ", ",\n", "|", "_"])
            for _ in range(length)
        )

    rows = [
        *enumerate(
            [random_text(rng.randint(0, 40)) for _ in range(150)]
            + list(EDGE_CASE_TEXTS)
        ),
        (None, "one"),
        (3, "one"),
    ]
    items = list(enumerate(random_text(rng.randint(3, 12)) for _ in range(15)))
    items += [(1, "long " * 6), (None, "ONE"), (20, "?"), (21, None)]
    items += [(22, "a b absent"), (23, items[0][1]), (23, items[0][1])]
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=segment_bytes)
    assert_same_rows(
        measure_overlap(index, windows(spark, items, 4)),
        brute_force_contamination(rows, items, 4),
    )


def test_proximity_search_on_persisted_index(spark, tmp_path):
    texts = [
        "a rare c",
        "a x rare c",
        "x a a x rare x c c",
        "a rare x x x c",
        "c rare a",
        "a rare",
        "c a a c c",
    ]
    PositionalIndex.build(
        documents(spark, enumerate(texts)).coalesce(1), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases_df = create_small_table(
        spark,
        [("p", ["a", "rare", "c"]), ("empty", [])],
        "label string, terms array<string>",
    )
    for slop in range(3):
        matches_df = index.search(phrases_df, slop=slop).select("id", "start", "end")
        assert_same_rows(matches_df, [(0, 0, 3), (1, 0, 4), (2, 2, 7)][: slop + 1])


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "the Answer, is 42!"),
            (1, "fine"),
            (None, "answer is 42"),
            (None, "ok"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, windows(spark, [(7, "answer is 42")]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "fine"), (None, "ok"), (2, None)]
    )


def test_handles_empty_tables(spark):
    assert measure_overlap(
        PositionalIndex.build(documents(spark, [])), windows(spark, [(1, "a")])
    ).isEmpty()
    overlap_df = measure_overlap(
        PositionalIndex.build(documents(spark, [(1, "a b")])), windows(spark, [])
    )
    assert_same_rows(overlap_df, [(1, 2, 0, [], False)])
