"""Group near-duplicate documents with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes whose signatures match in a band share an LSH bucket. Each node is compared only with its bucket's
   centre, using the full shingle sets. The verified pairs form the initial connected components.
3. The remaining candidates are pairs of non-centre nodes that share a bucket but are in different
   components, usually because they have only boilerplate in common. A prefix filter on their rarest
   shingles prunes most of them, and the rest are compared with a growing number of centres until every
   bucket is resolved.

Every pair that shares a band therefore ends up in the same component or is proven to be below the
threshold, with no cap on bucket size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.llm.batches import (
    with_memory_release,
    to_list_array,
    chunk_texts,
    flatten_list_array,
)
from stayframe.llm.columns import column, prepare_text_for_udf, exclude_keys
from stayframe.llm.components import connected_components
from stayframe.llm.minhash import MinHasher
from stayframe.operators.membership import bloom_semi_join
from stayframe.operators.skew import KeyCounts
from stayframe.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

SIMILARITY_THRESHOLD = 0.75

_CHUNK_BYTES = 2**20
_SHINGLES_PER_TILE = 2**20
_CENTRE_GROWTH_FACTOR = 16


def group_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning the integer id, `n_shingles`, `component_id` and `kept` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in a document's connected component, and the document with that id
    is marked `kept`. For thresholds below the default, use a `hasher` with more or shorter bands.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which are kept
    and have a null component. Rows with a duplicate id are each grouped by their own text, but two texts
    are treated as linked if they have the same minimum id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    text = prepare_text_for_udf(column(text_col)).cast("binary")
    texts = docs.select(column(id_col).cast("long").alias("node"), text.alias("text"))
    sketches = materialize(
        texts.mapInArrow(
            with_memory_release(partial(_compute_sketches, hasher)),
            "id long, size long, digest binary, buckets array<long>",
        )
    )
    digest_counts = KeyCounts.store(
        sketches.groupBy("digest").agg(
            *aliased_exprs(
                node="min(id)",
                count="count(*)",
                size="first(size)",
                buckets="first(buckets)",
            )
        ),
        ["digest"],
    )
    nodes = digest_counts.frame.filter("size > 0 AND node IS NOT NULL")
    roots = _cluster_nodes(
        nodes, texts, hasher, Fraction(threshold).limit_denominator(10_000)
    )

    groups = nodes.join(roots, "node", "left").filter("count > 1 OR root IS NOT NULL")
    return (
        digest_counts.join(
            sketches,
            groups.selectExpr("digest", "coalesce(root, node) AS root"),
            F.col("id"),
            "left",
        )
        .selectExpr(
            "id",
            "size AS n_shingles",
            "if(id IS NULL, NULL, coalesce(root, id)) AS component_id",
        )
        .selectExpr("*", "id <=> component_id AS kept")
        .withColumnRenamed("id", id_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks as `kept`, preserving all columns.

    Rows that share an id are all retained if any of them is kept, so every group retains at least one document.
    """
    groups = group_near_duplicates(
        docs, threshold=threshold, hasher=hasher, id_col=id_col, text_col=text_col
    )
    kept_by_id = groups.groupBy(column(id_col).alias("id")).agg(
        F.bool_or("kept").alias("kept")
    )
    return exclude_keys(
        docs, column(id_col).cast("long"), kept_by_id.filter("NOT kept").select("id")
    )


@dataclass
class _ComponentState:
    """The current `node`-to-`root` mapping for non-root nodes, and the shingle sets used to verify candidate pairs."""

    sets: DataFrame
    threshold: Fraction
    roots: DataFrame
    compared: int = 0

    def could_link(self, overlap: str, size: str, other_size: str) -> Column:
        """Check whether sets of the given sizes would meet the Jaccard threshold with `overlap` shared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"{denominator} * {overlap} >= {numerator} * ({size} + {other_size} - {overlap})"
        )

    def label(self, members: DataFrame) -> DataFrame:
        """Add a `component` column with the current component of each `node`."""
        return (
            members.join(self.roots, "node", "left")
            .withColumn("component", F.coalesce("root", "node"))
            .drop("root")
        )

    def compare(self, candidates: DataFrame) -> None:
        """Verify candidate pairs and merge the components of those that meet the threshold.

        `candidates` must have `node`, `size`, `centre` and `centre_size` columns. Pairs are hash-partitioned
        into tiles by `node` to avoid skew on high-degree centres, and each tile receives one copy of every
        shingle set it needs.
        """
        pairs, metrics = materialize_with_metrics(
            candidates.selectExpr(
                "node", "centre", "size + centre_size AS shingles"
            ).distinct(),
            *aliased_exprs(pairs="count(*)", shingles="sum(shingles)"),
        )
        if not metrics["pairs"]:
            return
        self.compared += metrics["pairs"]
        num_tiles = max(
            math.ceil(metrics["shingles"] / _SHINGLES_PER_TILE),
            get_shuffle_partitions(pairs.sparkSession),
        )
        tile_expr = f"pmod(xxhash64(node), {num_tiles}) AS tile"
        members = pairs.selectExpr(tile_expr, "explode(array(node, centre)) AS member")
        sets = bloom_semi_join(
            self.sets.withColumnRenamed("node", "member"),
            members,
            ["member"],
            2 * metrics["pairs"],
        )
        verified_edges = (
            pairs.selectExpr(tile_expr, "node AS spoke", "centre AS hub")
            .groupBy("tile")
            .cogroup(members.distinct().join(sets, "member").groupBy("tile"))
            .applyInArrow(_make_pair_verifier(self.threshold), "node long, root long")
        )
        self.roots = connected_components(
            verified_edges.unionByName(self.roots), self.compared
        )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, hasher: MinHasher, threshold: Fraction
) -> DataFrame:
    """Cluster similar nodes into connected components and return `node` and `root` for every non-root node."""
    members = nodes.selectExpr("node", "size", "explode(buckets) AS bucket")
    # Use the smallest set as the centre: if a bucket is caused by a shared passage, it is the closest to all others.
    centre_expr = "min_by(node, shiftleft(size, 32) + (xxhash64(node) >>> 32))"
    buckets = KeyCounts.store(
        members.groupBy("bucket")
        .agg(
            *aliased_exprs(
                centre=centre_expr, centre_size="min(size)", count="count(*)"
            )
        )
        .filter("count > 1"),
        ["bucket"],
    )
    colliding_members = bloom_semi_join(
        members, buckets.frame, ["bucket"], buckets.total // 2
    )
    candidates = materialize(
        buckets.join(colliding_members, buckets.frame, F.col("node"))
    )

    candidate_texts = bloom_semi_join(texts, candidates, ["node"], buckets.total).join(
        candidates, "node", "left_semi"
    )
    sets = materialize(
        candidate_texts.mapInArrow(
            with_memory_release(partial(_compute_shingle_sets, hasher)),
            "node long, shingles array<long>",
        )
    )
    components = _ComponentState(
        sets, threshold, nodes.selectExpr("node", "node AS root").limit(0)
    )
    non_centres = candidates.filter("node != centre")
    components.compare(
        non_centres.filter(components.could_link("centre_size", "size", "centre_size"))
    )

    labelled = components.label(
        non_centres.filter("count > 2").select("bucket", "node")
    )
    unresolved = _find_unresolved_buckets(labelled)
    if unresolved.total:
        pending_nodes = (
            unresolved.join(labelled, unresolved.frame, F.col("node"), "left_semi")
            .select("node", "component")
            .distinct()
        )
        candidate_sets = bloom_semi_join(
            sets, non_centres.filter("count > 2"), ["node"], buckets.total
        )
        _resolve_buckets(
            _build_prefix_buckets(
                candidate_sets.join(pending_nodes, "node"), threshold
            ),
            components,
        )
    return components.roots


def _find_unresolved_buckets(members: DataFrame) -> KeyCounts:
    """Return the buckets whose members span more than one component."""
    stats = members.groupBy("bucket").agg(
        *aliased_exprs(count="count(*)", split="min(component) < max(component)")
    )
    return KeyCounts.store(stats.filter("split").drop("split"), ["bucket"])


def _build_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix-filter buckets, keyed by shingle, so that any two similar sets in different components share one.

    Only shingles that occur in multiple components are considered. `reach` is a shingle's rank among these
    within its set, by descending frequency. The `reach` of the rarest shingle that two sets share is an upper
    bound on their overlap, so shingles whose `reach` is too low to meet the threshold are pruned.
    """
    # Salt the posting lists by node, so that even the most frequent shingle produces one short row per slice.
    salt_expr = (
        f"pmod(hash(node), {get_shuffle_partitions(sets.sparkSession)}) AS slice"
    )
    postings = materialize(
        sets.selectExpr(
            salt_expr, "component", "node", "bigint(size(shingles)) AS size", "shingles"
        )
        .selectExpr("* EXCEPT (shingles)", "explode(shingles) AS bucket")
        .groupBy("bucket", "slice")
        .agg(
            *aliased_exprs(
                holders="collect_list(struct(node, size))", count="count(*)"
            ),
            *aliased_exprs(low="min(component)", high="max(component)"),
        )
    )
    shingle_window = Window.partitionBy("bucket")
    cross_component_shingles = postings.select(
        "bucket",
        "slice",
        F.sum("count").over(shingle_window).alias("frequency"),
        (F.min("low").over(shingle_window) < F.max("high").over(shingle_window)).alias(
            "crosses"
        ),
    ).filter("crosses")
    return materialize(
        postings.join(cross_component_shingles, ["bucket", "slice"])
        .selectExpr("bucket", "frequency", "inline(holders)")
        .withColumn(
            "reach",
            F.expr(
                "bigint(row_number() OVER (PARTITION BY node ORDER BY frequency DESC, bucket))"
            ),
        )
        .filter(f"{threshold.denominator} * reach >= {threshold.numerator} * size")
        .drop("frequency")
    )


def _resolve_buckets(members: DataFrame, components: _ComponentState) -> None:
    """Compare each bucket's members with a growing number of centres until the remaining ones are in one component.

    The first centre is the member with the highest `reach` relative to its size, which is the original
    document if the others are its variants. Later iterations also sample centres at random, equally from
    the bucket's largest component (`crowd`) and from the members outside it (`strangers`). A bucket
    dominated by one component therefore needs only a few centres.
    """
    numerator, denominator = components.threshold.as_integer_ratio()
    priority_expr = (
        f"struct({numerator + denominator} * reach - {numerator} * size AS slack, node)"
    )
    sample_size = 0
    while True:
        labelled = components.label(members)
        buckets = KeyCounts.store(
            labelled.groupBy("bucket", "component")
            .agg(
                *aliased_exprs(
                    members="count(*)", size="min(size)", best=f"max({priority_expr})"
                )
            )
            .groupBy("bucket")
            .agg(
                *aliased_exprs(
                    count="sum(members)",
                    crowd="max_by(component, members)",
                    smallest="min(size)",
                ),
                *aliased_exprs(
                    strangers="sum(members) - max(members)", best="max(best).node"
                ),
            )
            .filter("strangers > 0"),
            ["bucket"],
        )
        if not buckets.total:
            return
        is_sampled = f"pmod(xxhash64(node, {sample_size}), if(component = crowd, count, strangers)) < {sample_size}"
        members, metrics = materialize_with_metrics(
            buckets.join(labelled, buckets.frame, F.col("node"))
            .filter(components.could_link("reach", "size", "smallest"))
            .withColumns(
                {
                    "stranger": F.expr("component != crowd"),
                    "central": F.expr(f"node = best OR {is_sampled}"),
                }
            )
            .select(
                "bucket", "node", "size", "reach", "component", "stranger", "central"
            ),
            *aliased_exprs(strangers="count_if(stranger AND NOT central)"),
        )
        centres = members.filter("central").selectExpr(
            "bucket",
            "node AS centre",
            "size AS centre_size",
            "reach AS centre_reach",
            "component AS centre_component",
        )
        components.compare(
            buckets.join(members, centres, F.col("node"))
            .filter("component != centre_component AND NOT (central AND node < centre)")
            .filter(
                components.could_link(
                    "least(reach, centre_reach)", "size", "centre_size"
                )
            )
        )
        if not metrics["strangers"]:
            return
        members = members.filter("NOT central").select(
            "bucket", "node", "size", "reach"
        )
        sample_size = max(sample_size, 1) * _CENTRE_GROWTH_FACTOR


def _compute_sketches(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            sets = [hasher.shingles(text) for text in batch["text"][chunk].to_pylist()]
            yield pa.record_batch(
                {
                    "id": batch["node"][chunk],
                    "size": pa.array([len(shingles) for shingles in sets], pa.int64()),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                        pa.binary(),
                    ),
                    "buckets": _to_int64_list_array(
                        [hasher.buckets(shingles) for shingles in sets]
                    ),
                }
            )


def _compute_shingle_sets(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            sets = [hasher.shingles(text) for text in batch["text"][chunk].to_pylist()]
            yield pa.record_batch(
                {"node": batch["node"][chunk], "shingles": _to_int64_list_array(sets)}
            )


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(rows).view(np.int64), [len(row) for row in rows]
    )


def _make_pair_verifier(
    threshold: Fraction,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return threshold.denominator * overlap >= threshold.numerator * (
            len(left) + len(right) - overlap
        )

    def verify_pairs(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        shingles, offsets = flatten_list_array(sets["shingles"].combine_chunks())
        shingles = shingles.to_numpy().view(np.uint64)
        sets_by_node = defaultdict(list)
        for i, node in enumerate(sets["member"].to_pylist()):
            sets_by_node[node].append(shingles[offsets[i] : offsets[i + 1]])
        is_match = [
            any(
                meets_threshold(left, right)
                for left in sets_by_node[node_id]
                for right in sets_by_node[centre_id]
            )
            for node_id, centre_id in zip(
                pairs["spoke"].to_pylist(), pairs["hub"].to_pylist(), strict=True
            )
        ]
        return pa.table({"node": pairs["spoke"], "root": pairs["hub"]}).filter(
            pa.array(is_match, pa.bool_())
        )

    return verify_pairs
