from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from stayframe.llm.components import connected_components
from stayframe.llm.minhash import MinHasher
from stayframe.llm.near_duplicates import (
    _ComponentState,
    drop_near_duplicates,
    group_near_duplicates,
)
from stayframe.workspace import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import assert_same_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, shared in overlaps
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared)
    ]
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in smallest_reachable(sets, edges).items()
    ]


def mutate_words(rng, words, num_changes):
    words = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.random()}"
    return words


def test_clusters_match_brute_force_near_similarity_threshold(spark):
    rng = random.Random(4)
    texts = []
    for length in (8, 11, 30, 120, 400):
        base = random_words(rng, length)
        texts += [base[: length - trim] for trim in range(3)]
        texts += [
            mutate_words(rng, base, rng.randint(1, 1 + length // 30)) for _ in range(40)
        ]
    long_text = random_words(rng, 400)
    texts += [long_text[start : start + 100] for start in range(0, 300, 12)]
    shared_prefix = random_words(rng, 64)
    texts += [shared_prefix + random_words(rng, rng.randint(8, 30)) for _ in range(150)]
    lines = [random_words(rng, 40) for _ in range(10)]
    texts += [
        [word for line in rng.sample(lines, 5) for word in line] for _ in range(120)
    ]
    texts = [" ".join(words) for words in texts] + [
        "Same  TEXT",
        "same\ttext",
        "same\xa0text",
        "É",
        "é",
    ] * 30
    rng.shuffle(texts)
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -50))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_comparisons_are_bounded_for_large_cluster_and_shared_prefix(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(5)
    states = []
    original_compare = _ComponentState.compare
    monkeypatch.setattr(
        _ComponentState,
        "compare",
        lambda self, pairs: (states.append(self), original_compare(self, pairs)),
    )
    base = random_words(rng, 100)
    # Most of these variants are near-duplicates of the base document, but not of each other.
    variants = [mutate_words(rng, base, 2) for _ in range(1499)] + [base]
    prefixed_docs = [base + random_words(rng, 60) for _ in range(1500)]
    clusters_df = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, variants + prefixed_docs)))
    )
    assert_same_rows(
        clusters_df.filter("kept").select("doc_id"), [(0,), *zip(range(1500, 3000))]
    )
    assert states[-1].compared < 10 * 3000


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (5, "a b"),
        (5, "c d"),
        (7, "c d"),
        (9, "e"),
    ]
    docs_df = documents(spark, rows)
    expected = [
        (doc_id, 1, root, doc_id == root)
        for (doc_id, _), root in zip(rows, [None, None, 3, 3, 3, 5, 5, 9], strict=True)
    ]
    assert_same_rows(group_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), zip([None, None, 3, 3, 5, 5, 9]))


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_densified_signatures_estimate_jaccard_similarity():
    rng = np.random.default_rng(6)
    hasher = MinHasher()
    for size in (8, 80, 800):
        estimates = []
        for _ in range(200):
            union = rng.integers(2**64, size=size, dtype=np.uint64)
            left = np.sort(union[: 3 * size // 4])
            right = np.sort(union[size // 4 :])
            estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
        assert abs(np.mean(estimates) - 0.5) < 0.02


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(7)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(500, leaf) for leaf in range(100, 400)],
        (700, 700),
        (800, 801),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_table(spark, edges, "a long, b long"),
        len(edges),
        edges_per_task=100,
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
