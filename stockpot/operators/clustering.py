"""K-means clustering over a vector table, with every cluster guaranteed to be non-empty."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import (
    Columns,
    batch_to_columns,
    map_batches,
    row_norms,
    to_matrix,
    to_list_array,
    extend_schema,
)
from stockpot.operators.linear import weighted_means
from stockpot.operators.sizing import measure
from stockpot.settings import SEED

# Distances below this are treated as floating-point noise.
_DISTANCE_EPSILON = 1e-9
_OVERCLUSTER_FACTOR = 5
_SAMPLE_PER_CLUSTER = 250
_CONVERGENCE_FRACTION = 0.01
_MAX_ITERATIONS = 1000


def fit_kmeans_centroids(
    points: DataFrame, k: int, **options: float | str
) -> np.ndarray:
    """Fit up to ``k`` distinct centroids to the ``vector`` column, passing ``options`` to MLlib."""
    min_vector, max_vector = points.agg(F.min("vector"), F.max("vector")).first()
    if min_vector is None:
        return np.empty((0, 0))
    # MLlib does not support a single cluster.
    if min_vector == max_vector or k < 2:
        return np.array([min_vector])
    features = points.select(array_to_vector(F.col("vector")).alias("features"))
    centroids = np.array(
        KMeans(k=k, seed=SEED, **options).fit(features).clusterCenters()
    )
    _, unique_idx = np.unique(centroids.round(9) + 0.0, axis=0, return_index=True)
    return centroids[np.sort(unique_idx)]


def split_into_clusters(points: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster`` ID to each row: ``k`` clusters, or one per distinct ``vector`` if fewer.

    K-means is sensitive to initialization, so the initial centroids come from over-clustering a
    sample and merging the result. Full passes then refine them until few rows change cluster.
    """
    measured = measure(points)
    points = measured.frame
    if measured.rows == 0:
        return points.withColumn("cluster", F.lit(0))
    sample = points.sample(min(1.0, _SAMPLE_PER_CLUSTER * k / measured.rows), SEED)
    candidates = fit_kmeans_centroids(sample, _OVERCLUSTER_FACTOR * k, maxIter=3)
    sizes, means, _ = _kmeans_step(sample, candidates, candidates)
    centroids = _merge_closest(means, sizes, k)
    prev = None
    for _ in range(_MAX_ITERATIONS):
        _, means, reassigned = _kmeans_step(
            points, centroids, centroids if prev is None else prev
        )
        if prev is not None and reassigned <= _CONVERGENCE_FRACTION:
            return assign_nearest_centroid(points, prev).drop("distance")
        outlier = _find_farthest_vector(points, means) if len(means) < k else None
        if outlier is None:
            prev, centroids = centroids, means
        else:
            prev = None
            centroids = np.vstack([means, outlier])
    raise RuntimeError(f"the clusters have not settled after {_MAX_ITERATIONS} passes")


def assign_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster``, the index of each vector's nearest centroid, and the ``distance`` to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = _distances(to_matrix(batch["vector"]), centroids)
            nearest = {
                "cluster": distances.argmin(axis=0),
                "distance": distances.min(axis=0),
            }
            yield batch_to_columns(batch) | nearest

    return map_batches(
        points, assign, extend_schema(points.schema, "cluster int, distance double")
    )


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([row_norms(vectors - centroid) for centroid in centroids])


def _kmeans_step(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one k-means iteration.

    Return the size and mean of each non-empty cluster, and the fraction of rows reassigned. A row
    is reassigned if it was in a different cluster under ``prev_centroids``. That flag is appended
    to its vector, so one aggregation averages both.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            new, old = (
                _distances(vectors, c).argmin(axis=0)
                for c in (centroids, prev_centroids)
            )
            flagged = to_list_array(np.column_stack([vectors, new != old]))
            yield {"cluster": new, "weight": np.ones(len(batch)), "vector": flagged}

    schema = "cluster int, weight double, vector array<double>"
    assigned = map_batches(points.select("vector"), assign, schema)
    clusters = weighted_means(assigned, "cluster").toArrow().sort_by("cluster")
    sizes = clusters["weight"].to_numpy()
    means = to_matrix(clusters["vector"])
    return sizes, means[:, :-1], np.average(means[:, -1], weights=sizes)


def _merge_closest(means: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge the pair of clusters with the lowest Ward linkage cost until ``k`` remain."""
    while len(means) > k:
        costs = _distances(means, means) ** 2 / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged = np.average(means[pair], axis=0, weights=sizes[pair])
        means = np.vstack([np.delete(means, pair, axis=0), merged])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return means


def _find_farthest_vector(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the vector farthest from its nearest centroid, or None if all lie on a centroid."""
    farthest = F.max(F.struct("distance", "vector"))
    distance, vector = (
        assign_nearest_centroid(points, centroids).agg(farthest).first()[0]
    )
    return vector if distance > _DISTANCE_EPSILON else None
