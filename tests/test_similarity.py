"""Compare vector search with brute force under each execution strategy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockpot.functions.matrices import to_list_array, normalize_rows
from stockpot.operators import tiles
from stockpot.operators.cells import CellIndex
from stockpot.operators.similarity import VectorSearch, nearest_neighbors
from stockpot.session import configured
from tests.by_hand import top_k
from tests.comparing import assert_same_rows
from tests.conftest import NO_BROADCAST_CONF


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors around 12 centroids, with about a third duplicating the first centroid."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 16))
    vectors = centroids[rng.integers(12, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )
    vectors[rng.random(count) < 1 / 3] = centroids[0]
    return vectors


ITEMS = make_clustered_vectors(300, seed=1)
QUERIES = make_clustered_vectors(100, seed=2)
SCORES = [
    dict(enumerate(row))
    for row in (normalize_rows(QUERIES) @ normalize_rows(ITEMS).T).tolist()
]
LIMITS = np.resize([1, 5, 0, 150, 2**31 - 1], len(QUERIES))


def table(key: str, vectors: np.ndarray, **columns) -> pa.Table:
    return pa.table(
        {key: np.arange(len(vectors)), "vector": to_list_array(vectors), **columns}
    )


@pytest.fixture
def queries(spark):
    return spark.createDataFrame(table("asker", QUERIES, wanted=LIMITS))


@pytest.fixture
def items(spark):
    return spark.createDataFrame(table("thing", ITEMS))


@pytest.fixture(params=["few queries", "few items", "cells"])
def search(request, spark, items):
    with configured(spark, NO_BROADCAST_CONF if request.param == "cells" else {}):
        yield VectorSearch(items, few_items=request.param == "few items")


def test_nearest_respects_per_query_limit(search, queries):
    expected = [
        (n, *hit) for n, row in enumerate(SCORES) for hit in top_k(row, LIMITS[n], 0.2)
    ]
    assert_same_rows(search.nearest(queries, "wanted", 0.2), expected)


def test_returns_all_matches_above_threshold(search, queries):
    expected = [
        (n, *hit[1:])
        for n, row in enumerate(SCORES)
        for hit in top_k(row, len(row), 0.9)
    ]
    assert_same_rows(search.matches(queries, 0.9), expected)


def test_close_pairs_returns_each_pair_once(items, either_size):
    scores = normalize_rows(ITEMS) @ normalize_rows(ITEMS).T
    close_pairs = np.argwhere(np.triu(scores >= 0.9)).tolist()
    expected = [
        (left, right, float(scores[left, right])) for left, right in close_pairs
    ]
    assert_same_rows(VectorSearch(items).close_pairs(0.9), expected)


def test_self_join_skips_most_symmetric_pairs(spark, as_if_large):
    def count_pairs(_, scored_tiles):
        return ({"pairs": [len(tile.rows) * len(tile.items)]} for tile in scored_tiles)

    items_df = spark.createDataFrame(
        table("thing", np.random.default_rng(0).normal(size=(300, 16)))
    )
    counts_df = VectorSearch(items_df).scan_pairs(-1.0, count_pairs, "pairs long")
    assert 0.5 <= counts_df.agg(F.sum("pairs")).first()[0] / 300**2 < 0.7


def test_nearest_neighbors_excludes_self_but_includes_duplicates(items, either_size):
    expected = []
    for n, row in enumerate((normalize_rows(ITEMS) @ normalize_rows(ITEMS).T).tolist()):
        neighbor_scores = {
            neighbor: score for neighbor, score in enumerate(row) if neighbor != n
        }
        expected += [(n, *hit) for hit in top_k(neighbor_scores, 3, -1)]
    assert_same_rows(nearest_neighbors(items, 3, -1), expected)


def test_cell_index_prunes_pairs_and_bounds_task_size(
    spark, items, queries, as_if_large, tmp_path
):
    def get_tile_sizes(block, scored_tiles):
        for tile in scored_tiles:
            yield {
                "queries": [len(block)],
                "items": [len(tile.items)],
                "rows": [len(tile.rows)],
            }

    CellIndex.build(items).save(f"{tmp_path}/cells")
    index = CellIndex.load(spark, f"{tmp_path}/cells")
    queries_df = queries.withColumn("floor", F.lit(0.95))
    sizes = index.scan(
        queries_df, get_tile_sizes, "queries int, items int, rows int"
    ).collect()
    assert sum(tile.rows * tile.items for tile in sizes) < len(QUERIES) * len(ITEMS) / 2
    assert max(max(tile.queries, tile.items) for tile in sizes) <= 12


def test_rejects_mismatched_vector_dimensions(spark, queries):
    rows = [(1, [1.0] * 15), (2, [1.0] * 17)]
    ragged_df = spark.createDataFrame(rows, "thing long, vector array<double>")
    with pytest.raises(Exception, match="different lengths"):
        VectorSearch(ragged_df.coalesce(1)).nearest(queries, 1, 0).collect()


@pytest.mark.parametrize("seed", range(20))
def test_best_matches_handles_small_buffers_exclusions_and_near_ties(monkeypatch, seed):
    monkeypatch.setattr(tiles, "BUFFERED_MATCHES", 300)
    rng = np.random.default_rng(seed)
    # These perturbations are too small to resolve in float32 but still affect the ranking.
    vectors = ITEMS + 1e-7 * rng.normal(size=ITEMS.shape) * (rng.random((300, 1)) < 0.5)
    limits = rng.integers(1, 9, len(QUERIES))
    labels = rng.integers(10, size=len(ITEMS))
    excluded = [
        rng.permutation(10)[: n % 4 * (seed % 2)].tolist() for n in range(len(QUERIES))
    ]
    query_table = table("asker", QUERIES, limit=limits, floor=[0.5] * len(QUERIES))
    block = tiles.Block(
        query_table.append_column("barred", [excluded]) if seed % 2 else query_table
    )
    shuffled_items = table("thing", vectors, label=labels).take(
        rng.permutation(len(ITEMS))
    )
    item_blocks = tiles.item_blocks(
        shuffled_items.to_batches(int(rng.integers(1, 300)))
    )

    actual = [{} for _ in QUERIES]
    for columns in tiles.best_matches(block, tiles.iter_tiles(block, item_blocks)):
        for hit in pa.table(columns).to_pylist():
            actual[hit["query"]][hit["item"]] = hit["score"]
    for n, row in enumerate(
        (normalize_rows(QUERIES) @ normalize_rows(vectors).T).tolist()
    ):
        allowed = {
            item: score
            for item, score in enumerate(row)
            if labels[item] not in excluded[n]
        }
        assert_same_rows(
            top_k(actual[n], limits[n], -1), top_k(allowed, limits[n], 0.5)
        )
