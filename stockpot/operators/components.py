"""Connected components, and the similarity graph edges used to group vectors into families."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import Columns, map_batches
from stockpot.operators.joins import lookup_join
from stockpot.operators.similarity import VectorSearch
from stockpot.operators.sizing import checkpoint_to_parquet
from stockpot.operators.tiles import BUFFERED_MATCHES, Block, Tile
from stockpot.settings import get_block_rows

_EDGES_SCHEMA = "node bigint, root bigint"


def spanning_edges(vectors: DataFrame, min_score: float) -> DataFrame:
    """Return a sparse edge set with the same connectivity as all pairs scoring >= ``min_score``."""
    return VectorSearch(vectors).scan_pairs(min_score, _edges_from_tiles, _EDGES_SCHEMA)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum ID in its component.

    Roots themselves have no row. Large graphs are flattened by alternating large-star and
    small-star steps (Kiveris et al., 2014); the number of steps is logarithmic in the longest
    path. Once the edge count fits in one block, the graph is resolved in a single partition.
    """
    endpoints = edges.columns
    ordered = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    # Checkpoint edges before any shuffle. A retried task may connect the same nodes with different
    # edges, and a shuffle that mixed the output of both attempts could lose a connection.
    edges = checkpoint_to_parquet(ordered.filter(F.col("node") != F.col("root")))
    while edges.count() > min(get_block_rows(edges.sparkSession), BUFFERED_MATCHES):
        edges = checkpoint_to_parquet(edges.distinct())
        if _is_flat(edges):
            return edges
        edges = checkpoint_to_parquet(
            map_batches(
                _small_star(checkpoint_to_parquet(_large_star(edges))),
                _contract_partition,
                _EDGES_SCHEMA,
            )
        )
    return map_batches(edges.coalesce(1), _contract_partition, _EDGES_SCHEMA)


def _is_flat(edges: DataFrame) -> bool:
    """Return whether each node points to exactly one root and no root has an outgoing edge."""
    roles = edges.select(
        "node", F.lit(1).alias("points"), F.lit(0).alias("is_root")
    ).union(edges.select("root", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("points") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if the parent has one."""
    min_parents = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_parents, "via", "left"
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_parents, "node")
        .select(child, "lowest")
        .toDF("node", "root")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return _contract_to_stars(
        np.stack([batch["node"], batch["root"]]) for batch in batches
    )


def _edges_from_tiles(queries: Block, tiles: Iterable[Tile]) -> Iterator[Columns]:
    def to_edges(tile: Tile) -> np.ndarray:
        matches = tile.matches()
        return np.stack(
            [queries.values(0)[matches.queries], tile.items.values(0)[matches.items]]
        )

    return _contract_to_stars(map(to_edges, tiles))


def _contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Reduce each buffer of edges to one edge from every non-root node to its local root."""
    buffer, num_edges = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges > BUFFERED_MATCHES:
            yield _find_local_roots(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _find_local_roots(np.hstack(buffer))


def _find_local_roots(edges: np.ndarray) -> Columns:
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return {"node": nodes[is_child], "root": nodes[roots[is_child]]}
