"""Approximate k-nearest neighbours of every row, using NN-Descent (Dong, Charikar and Li, 2011).

Each row's neighbour list is initialised from two random blocks. A neighbour's neighbour is likely to be a
neighbour too, so each iteration runs a local join: it compares all pairs in the neighbourhood of each row
(the hub), and every row keeps its nearest candidates so far. The per-row cost of an iteration is constant,
and the number of iterations grows logarithmically with the row count. Every step processes all rows.

Nearby hubs have largely overlapping neighbourhoods. They are grouped into the same tile (spatial partition),
so a vector is shuffled once to each of a few nearby tiles instead of once for each of its hubs.

The UDFs are closures over NumPy arrays, so this package doesn't need to be installed on the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import aliased_exprs
from stayframe.operators.rows import top_n_per_key
from stayframe.operators.skew import KeyCounts
from stayframe.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = "id bigint, neighbour bigint, distance double"

# Number of equally populated regions, estimated from a sample. Regions affect partitioning only, never the result.
_NUM_REGIONS = 2**12
_SAMPLE_ROWS = 4 * _NUM_REGIONS

# Approximate upper bound on a tile's neighbourhood members for each vector that it may hold.
_MEMBERS_PER_VECTOR = 8
_PAIR_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters that trade cost for recall. Raising `degree` or lowering `tolerance` improves recall.

    Each row keeps `degree` candidate neighbours, initialised from two blocks of about `block_rows` rows.
    The search stops after the first iteration that replaces at most a `tolerance` fraction of the requested
    neighbours. `tile_rows` limits the vectors that a task holds in memory, and doesn't affect the result.
    """

    degree: int = 32
    block_rows: int = 1024
    tolerance: float = 0.01
    tile_rows: int = 250_000


def nearest_neighbours(
    vectors: DataFrame,
    row_count: int,
    count: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """For each `id`, find the `count` nearest rows by `vector` with a different `owner`, or all if there are fewer.

    Returns `id`, `rank`, `neighbour_id` and the exact Euclidean `distance`. The search is approximate but
    deterministic: nearly all results are true nearest neighbours, and the rest are slightly farther away.
    """
    vectors = vectors.select("id", "owner", "vector")
    degree = max(config.degree, count)
    # Add a few fallback rows to every block so that each row has enough candidates with a different owner.
    top_per_owner = top_n_per_key(vectors, ["owner"], ["id"], count, "place").drop(
        "place"
    )
    fallback_rows = top_per_owner.orderBy("id").limit(2 * count).toArrow()
    num_blocks = max(math.ceil(row_count / config.block_rows), 1)
    block_expr = f"explode(array(pmod(xxhash64(id, -1), {num_blocks}), {num_blocks} + pmod(xxhash64(id, -2), {num_blocks}))) AS block"
    blocks = _dealt(vectors.selectExpr("*", block_expr), "block").groupBy("block")
    matches = blocks.applyInArrow(
        _make_block_search(fallback_rows, count, degree), _MATCH_SCHEMA
    )
    empty_neighbours = F.expr(
        "cast(array() AS array<struct<distance double, neighbour bigint>>)"
    )
    graph = materialize(
        _merge_matches(
            _assign_regions(vectors).withColumn("near", empty_neighbours),
            matches,
            count,
            degree,
        )
    )

    comparisons = row_count * min(row_count, config.block_rows)
    iteration = 0
    num_updates = math.inf
    while num_updates > config.tolerance * row_count * count:
        iteration += 1
        matches, num_pairs = _run_local_join(
            graph, vectors, row_count, degree, config.tile_rows, iteration
        )
        graph, metrics = materialize_with_metrics(
            _merge_matches(graph, matches, count, degree),
            *aliased_exprs(new="sum(new)"),
        )
        comparisons = comparisons + num_pairs
        num_updates = metrics["new"] or 0
    logger.info(
        "Compared %d pairs per row in %d passes",
        comparisons // max(row_count, 1),
        iteration,
    )
    exploded = graph.selectExpr(
        "id", f"posexplode(slice(near, 1, {count})) AS (place, match)"
    )
    return exploded.selectExpr(
        "id", "place + 1 AS rank", "match.neighbour AS neighbour_id", "match.distance"
    )


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` into an explicit number of partitions.

    The work per group is quadratic, so the task count must not be derived from the data size in bytes.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism), key
    )


def _assign_regions(vectors: DataFrame) -> DataFrame:
    """Assign each `id` a `region` by binary space partitioning, so that a range of region numbers is contiguous."""
    # A tiny per-row jitter allows a split to separate duplicate vectors.
    jitter = F.expr(f"xxhash64(id) * {2.0**-83}D")
    sample = (
        vectors.orderBy(F.expr("xxhash64(id, 0)"))
        .limit(_SAMPLE_ROWS)
        .select("vector", jitter)
        .toArrow()
    )
    if not len(sample):
        return vectors.selectExpr("id", "0 AS region")
    points = (
        sample["vector"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    directions, medians = _fit_tree_splits(points, sample[1].to_numpy())

    def find_region(vector: pa.Array, jitters: pa.Array) -> pa.Array:
        batch_points = vector.flatten().to_numpy().reshape(-1, directions.shape[1])
        node = np.ones(len(vector), np.int32)
        for _ in range(_NUM_REGIONS.bit_length() - 1):
            node = 2 * node + (
                (batch_points * directions[node]).sum(axis=1) + jitters.to_numpy()
                > medians[node]
            )
        return pa.array(node - _NUM_REGIONS)

    return vectors.select(
        "id", F.arrow_udf(find_region, "int")("vector", jitter).alias("region")
    )


def _fit_tree_splits(
    points: np.ndarray, jitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split direction and median for each node of a PCA tree. Node n has children 2n and 2n + 1."""
    directions = np.zeros((_NUM_REGIONS, points.shape[1]))
    medians = np.zeros(_NUM_REGIONS)
    stack = [(1, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        if node < _NUM_REGIONS and len(rows) > 1:
            directions[node] = np.linalg.svd(
                points[rows] - points[rows].mean(axis=0), full_matrices=False
            )[2][0]
            projections = (points[rows] * directions[node]).sum(axis=1) + jitters[rows]
            medians[node] = np.median(projections)
            stack += [
                (2 * node, rows[projections <= medians[node]]),
                (2 * node + 1, rows[projections > medians[node]]),
            ]
    return directions, medians


def _merge_matches(
    graph: DataFrame, matches: DataFrame, count: int, degree: int
) -> DataFrame:
    """Merge `matches` into each row's `near` list, and report how many of its top `count` entries are `new`.

    Ties are capped at `count` rows per distance. No more are needed, and duplicates could otherwise fill the list.
    """
    matches_by_id = matches.groupBy("id").agg(
        *aliased_exprs(found="collect_list(struct(distance, neighbour))")
    )
    cap_ties_expr = f"filter(met, (match, place) -> place < {count} OR match.distance > met[place - {count}].distance)"
    return (
        graph.join(matches_by_id, "id", "left")
        .selectExpr(
            "* EXCEPT (found)",
            "explode(array(sort_array(concat(near, coalesce(found, array()))))) AS both",
        )
        .selectExpr(
            "*",
            "explode(array(filter(both, (match, place) -> place = 0 OR match != both[place - 1]))) AS met",
        )
        .selectExpr(
            *("id", "region"),
            f"slice({cap_ties_expr}, 1, {degree}) AS near",
            f"size(array_except(slice(met, 1, {count}).neighbour, near.neighbour)) AS new",
        )
    )


def _run_local_join(
    graph: DataFrame,
    vectors: DataFrame,
    row_count: int,
    degree: int,
    tile_rows: int,
    seed: int,
) -> tuple[DataFrame, int]:
    """Return each row's best new match in every neighbourhood it belongs to, and the number of pairs compared.

    A neighbourhood consists of a hub, its neighbours, and about `degree` of its reverse neighbours. A hub with
    a high in-degree is salted into many neighbourhoods. The first `degree` of them get a `spot` (partitioning
    key) in the hub's region, and the rest are hashed across all regions so that no hub can skew a tile.
    """
    reverse_edges = graph.selectExpr("explode(near.neighbour) AS hub", "id")
    in_degrees = KeyCounts.of(reverse_edges, ["hub"])
    region_expr = (
        f"if(strip >= {degree}, pmod(hash(hub, strip), {_NUM_REGIONS}), region)"
    )
    neighbourhoods, metrics = materialize_with_metrics(
        in_degrees.join(reverse_edges, in_degrees.frame, F.col("id"))
        .groupBy(
            "hub",
            F.expr(f"pmod(xxhash64(id, {seed}), ceil(count / {degree})) AS strip"),
        )
        .agg(*aliased_exprs(listing="collect_list(id)"))
        .join(
            graph.selectExpr(
                "id AS hub", "region", "array_append(near.neighbour, id) AS listed"
            ),
            "hub",
            "right",
        )
        .selectExpr(
            f"{region_expr} * {_NUM_REGIONS} + pmod(xxhash64(hub, strip), {_NUM_REGIONS}) AS spot",
            "sort_array(array_union(listed, coalesce(listing, array()))) AS members",
        ),
        *aliased_exprs(rows="coalesce(sum(size(members)), 1)"),
        *aliased_exprs(
            pairs="coalesce(sum(size(members) * (size(members) - 1) div 2), 0)"
        ),
    )
    tiled = _dealt(
        _assign_tiles(neighbourhoods, metrics["rows"], row_count, tile_rows), "tile"
    )
    tile_members = tiled.selectExpr("tile", "explode_outer(members) AS id").distinct()
    radius_expr = f"if(size(near) < {degree}, double('inf'), near[{degree - 1}].distance) AS reach"
    rows = tile_members.join(
        vectors.join(
            graph.selectExpr("id", "near.neighbour AS known", radius_expr), "id"
        ),
        "id",
    )
    groups = tiled.selectExpr("tile AS home", "members AS ids").groupBy("home")
    matches = groups.cogroup(_dealt(rows, "tile").groupBy("tile")).applyInArrow(
        _make_neighbourhood_search(), _MATCH_SCHEMA
    )
    return matches, metrics["pairs"]


def _assign_tiles(
    neighbourhoods: DataFrame, members: int, row_count: int, tile_rows: int
) -> DataFrame:
    """Assign each neighbourhood to a `tile`, a range of `spot` values.

    The tile count doubles until no tile needs more than `tile_rows` vectors. If the neighbourhoods are
    disjoint, each tile ends up with about `tile_rows` members.
    """
    parallelism = neighbourhoods.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(math.ceil(members / (_MEMBERS_PER_VECTOR * tile_rows)), parallelism)
    while True:
        tiled = neighbourhoods.selectExpr(
            f"spot * {num_tiles} div {_NUM_REGIONS**2} AS tile", "members"
        )
        if min(row_count, members / num_tiles) <= tile_rows:
            return tiled
        ids_by_tile = tiled.selectExpr("tile", "explode(members) AS id").groupBy("tile")
        if (
            ids_by_tile.agg(*aliased_exprs(vectors="approx_count_distinct(id)"))
            .filter(f"vectors > {tile_rows}")
            .isEmpty()
        ):
            return tiled
        num_tiles *= 2


def _make_block_search(
    fallback_rows: pa.Table, count: int, degree: int
) -> Callable[[pa.Table], pa.Table]:
    def search(block: pa.Table) -> pa.Table:
        extra_rows = fallback_rows.filter(~np.isin(fallback_rows["id"], block["id"]))
        rows = pa.concat_tables(
            [block.sort_by("id"), extra_rows], promote_options="permissive"
        )
        ids = rows["id"].to_numpy()
        owners = rows["owner"].to_numpy()
        points = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        matches = []
        for row in range(len(block)):
            distances = np.linalg.norm(points - points[row], axis=1)
            nearest = np.argsort(distances, kind="stable")
            nearest = nearest[owners[nearest] != owners[row]]
            excess_ties = count + np.flatnonzero(
                distances[nearest[count:]] == distances[nearest[:-count]]
            )
            nearest = np.delete(nearest, excess_ties)[:degree]
            matches.append(
                (np.full(len(nearest), ids[row]), ids[nearest], distances[nearest])
            )
        return pa.table(
            [np.concatenate(arrays) for arrays in zip(*matches, strict=True)],
            ["id", "neighbour", "distance"],
        )

    return search


def _make_neighbourhood_search() -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(neighbourhoods: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id").combine_chunks()
        ids, owners, radii = (
            rows[name].to_numpy() for name in ("id", "owner", "reach")
        )
        points = rows["vector"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)
        half_sq_norms = (points**2).sum(axis=1) / 2

        # Map each row's known neighbours to their indices in this tile, padded with the sentinel len(ids).
        lengths = rows["known"].chunk(0).value_lengths().to_numpy()
        known_ids = rows["known"].chunk(0).flatten().to_numpy()
        known_indices = np.full((len(ids), lengths.max()), len(ids), np.int32)
        positions = np.searchsorted(ids, known_ids)
        in_tile = ids.take(positions, mode="clip") == known_ids
        known_indices[np.arange(lengths.max()) < lengths[:, None]] = np.where(
            in_tile, positions, len(ids)
        )

        members = neighbourhoods["ids"].combine_chunks()
        member_indices = np.searchsorted(ids, members.flatten().to_numpy())
        local_index, pairs = np.full(len(ids) + 1, -1), []
        for group in np.split(
            member_indices, np.cumsum(members.value_lengths().to_numpy())[:-1]
        ):
            local_index[group], group_points = np.arange(len(group)), points[group]
            distance_scores = np.full((len(group), len(group) + 1), np.inf)
            different_owner = owners[group, None] != owners[group]
            np.copyto(
                distance_scores[:, :-1],
                half_sq_norms[group] - group_points @ group_points.T,
                where=different_owner,
            )
            distance_scores[
                local_index[group, None], local_index[known_indices[group]]
            ] = np.inf
            pairs.append(group * len(ids) + group[distance_scores.argmin(axis=1)])
            local_index[group] = -1

        src, dst = np.divmod(np.unique(np.concatenate(pairs)), len(ids))
        batches = [
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(src), _PAIR_BATCH_SIZE)
        ]
        distances = np.concatenate(
            [
                np.linalg.norm(points[dst[batch]] - points[src[batch]], axis=1)
                for batch in batches
            ]
        )
        matches = pa.table(
            {"id": ids[src], "neighbour": ids[dst], "distance": distances}
        )
        return matches.filter((distances < radii[src]) & (owners[src] != owners[dst]))

    return search
