"""K-means clustering and PCA on standardised feature vectors, using MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.expressions import literal, aliased_exprs
from stayframe.models.scaling import dot_product
from stayframe.operators.statistics import MIN_SPREAD
from stayframe.workspace import materialize, create_small_table

_ROWS_PER_TASK = 20_000
_MAX_TASKS = 20_000
_MAX_ATTEMPTS = 10


def assign_clusters(
    vectors: DataFrame, id_col: str, row_count: int, num_clusters: int
) -> DataFrame:
    """Run k-means on the `vector` column and add each row's `cluster`.

    `num_clusters` is capped at the number of distinct vectors. Raises `RuntimeError` if every attempt
    leaves a cluster empty.
    """
    k = min(num_clusters, len(vectors.select("vector").distinct().take(num_clusters)))
    if k < 2:
        return vectors.withColumn("cluster", F.lit(0))

    # MLlib samples initial centroids by row position, so partitioning and row order must depend only on the data.
    points = vectors.withColumn("features", array_to_vector("vector"))
    num_partitions = min(math.ceil(row_count / _ROWS_PER_TASK), _MAX_TASKS)
    training_df = (
        points.select(id_col, "features")
        .repartition(num_partitions, id_col)
        .sortWithinPartitions(id_col)
    )
    # An extreme outlier can consume a whole initialisation step and leave a cluster empty, so retries add steps.
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        kmeans = KMeans(
            k=k,
            seed=attempt,
            initSteps=2 * attempt,
            maxIter=200,
            tol=0.01,
            predictionCol="cluster",
        )
        model = kmeans.fit(training_df)
        if all(model.summary.clusterSizes):
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"k-means left one of {k} clusters empty in each of {_MAX_ATTEMPTS} attempts."
    )


def cluster_rows(
    vectors: DataFrame, id_col: str, row_count: int, num_clusters: int
) -> DataFrame:
    """Return each row's `cluster` and its Euclidean `distance` to the cluster centroid.

    Clusters are numbered from 1 in descending order of size, with ties broken by the lowest row id.
    """
    assigned = materialize(assign_clusters(vectors, id_col, row_count, num_clusters))
    dims = range(len(assigned.first().vector) if row_count else 1)
    centroid = f"array({', '.join(f'avg(vector[{dim}])' for dim in dims)})"
    stats = (
        assigned.groupBy("cluster")
        .agg(*aliased_exprs(size="count(*)", first=f"min({id_col})", centre=centroid))
        .collect()
    )
    ranked = enumerate(sorted(stats, key=lambda row: (-row.size, row.first)), start=1)
    centroids = create_small_table(
        vectors.sparkSession,
        [(row.cluster, rank, row.centre) for rank, row in ranked],
        "cluster int, number int, centre array<double>",
    )
    squared_distance = " + ".join(
        f"pow(vector[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    return assigned.join(F.broadcast(centroids), "cluster").selectExpr(
        id_col, "number AS cluster", f"sqrt({squared_distance}) AS distance"
    )


class PrincipalComponent(NamedTuple):
    """A principal component's unit-length weight vector and explained variance ratio."""

    number: int
    weights: list[float]
    variance_share: float


def fit_principal_components(
    vectors: DataFrame, num_features: int, max_components: int
) -> list[PrincipalComponent]:
    """Fit PCA on a standardised `vector` column and return up to `max_components`, by descending variance.

    Each component's sign is chosen so that its largest-magnitude weight is positive.
    """
    if not num_features:
        return []
    points = vectors.select(array_to_vector("vector").alias("features"))
    model = PCA(k=min(max_components, num_features), inputCol="features").fit(points)
    components = zip(
        model.pc.toArray().T, model.explainedVariance.toArray(), strict=True
    )
    return [
        PrincipalComponent(
            number,
            (weights * np.sign(max(weights, key=abs))).tolist(),
            float(variance_share),
        )
        for number, (weights, variance_share) in enumerate(components, start=1)
        if variance_share * num_features >= MIN_SPREAD
    ]


def component_scores(
    vectors: DataFrame, id_col: str, components: Sequence[PrincipalComponent]
) -> DataFrame:
    """Project each vector onto `components`, returning `score` and `variance_share` per id and `component_no`."""
    score_exprs = [
        f"struct({number} AS number, {dot_product('vector', weights)} AS score, {literal(variance_share)} AS share)"
        for number, weights, variance_share in components
    ]
    schema = "component_no int, score double, variance_share double"
    return vectors.selectExpr(
        id_col,
        f"inline(cast(array({', '.join(score_exprs)}) AS array<struct<{schema}>>))",
    )
