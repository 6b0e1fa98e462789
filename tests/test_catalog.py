import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpot.operators.clustering import split_into_clusters
from stockpot.operators.components import connected_components
from stockpot.operators.recommender import Recommender
from stockpot.plans.catalog import structure
from stockpot.plans.catalog.answers import answer_table, refresh_answers, store_answers
from stockpot.plans.catalog.updates import merge_scrape
from stockpot.sources.catalogs import recipe_table
from stockpot.sources.tables import Tables
from stockpot.specifications import load_specification
from tests.by_hand import ByHand
from tests.comparing import assert_same_rows, to_rows, run_sql


@pytest.fixture
def tables(spark, kitchen_dir) -> Tables:
    return Tables(spark, kitchen_dir)


@pytest.fixture
def stored_catalog(spark, tables, tmp_path):
    table = recipe_table(spark, f"{tmp_path}/catalog")
    table.replace(tables.catalog())
    return table


@pytest.fixture
def edited_catalog(spark, kitchen_dir):
    return spark.createDataFrame(
        run_sql(load_specification("apply_recipe_edits"), kitchen_dir)
    )


def test_merge_scrape_is_idempotent(tables, stored_catalog):
    first_merge = merge_scrape(stored_catalog, tables.scrape())
    second_merge = merge_scrape(stored_catalog, tables.scrape())
    assert not first_merge.filter("is_new").isEmpty()
    assert_same_rows(
        second_merge, to_rows(first_merge.withColumn("is_new", F.lit(False)))
    )


def test_incremental_answer_refresh_matches_full_recompute(
    spark, tables, edited_catalog, tmp_path
):
    old_recommender = tables.recommender()
    refreshed, recomputed = (
        answer_table(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    store_answers(refreshed, tables.requests(), old_recommender)
    refresh_answers(refreshed, old_recommender, tables.edit_log())
    store_answers(
        recomputed,
        tables.requests(),
        Recommender(edited_catalog, old_recommender.model),
    )
    columns = ("request_id", "hits.rec_id", "hits.score")
    assert_same_rows(
        refreshed.read().select(*columns), to_rows(recomputed.read().select(*columns))
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, either_size):
    nodes = np.random.default_rng(0).permutation(400).tolist()
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def lloyd_cost(points: np.ndarray, num_clusters: int, seed: int) -> float:
    """Return the within-cluster sum of squares for k-means with k-means++ initialization."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1)).clip(0)

    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < num_clusters:
        weights = squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(40):
        assignments = squared_distances(centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )
    return squared_distances(centroids).min(axis=1).sum()


@pytest.mark.parametrize("generated", [False, True])
def test_clusters_are_stable_and_compact(spark, kitchen_dir, data_root, generated):
    reference = ByHand(data_root / "sf0.01" if generated else kitchen_dir)
    unit_vectors = reference.units(reference.recipes)
    rows = structure.cluster_recipes(spark, str(reference.folder)).collect()
    ids, labels, sizes, distances = map(np.array, zip(*rows))
    assert sorted(ids) == sorted(unit_vectors)
    points = np.array([unit_vectors[rec_id] for rec_id in ids])
    clusters = np.unique(labels)
    assert clusters.tolist() == [ids[labels == label].min() for label in clusters]
    assert len(clusters) == 20
    assert sizes.tolist() == [(labels == label).sum() for label in labels]
    centroids = np.array([points[labels == label].mean(axis=0) for label in clusters])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[labels[:, None] == clusters], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.97
    assert (distances**2).sum() <= 1.35 * min(
        lloyd_cost(points, 20, seed) for seed in range(10)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    points = spark.range(200).selectExpr(
        f"least(id, {distinct - 1}) AS kind",
        "array(kind + id % 2 * 1e-15, 1D) AS vector",
    )
    pairs = (
        split_into_clusters(points, 5).select("kind", "cluster").distinct().collect()
    )
    assert len(pairs) == len({pair.cluster for pair in pairs}) == distinct


def test_demand_by_cluster_assigns_requests_to_nearest_centroid(spark, kitchen_dir):
    reference = ByHand(kitchen_dir)
    unit_vectors = reference.units(reference.recipes)
    cluster_vectors = {}
    for row in structure.cluster_recipes(spark, kitchen_dir, 4).collect():
        cluster_vectors.setdefault(row.cluster_id, []).append(unit_vectors[row.rec_id])
    assignments = [
        min(
            cluster_vectors,
            key=lambda label: np.linalg.norm(
                query - np.mean(cluster_vectors[label], axis=0)
            ),
        )
        for query in reference.units(reference.requests).values()
    ]
    requests_per_recipe = len(assignments) / len(unit_vectors)
    expected = [
        (
            label,
            len(vectors),
            assignments.count(label),
            assignments.count(label) / len(vectors) / requests_per_recipe,
        )
        for label, vectors in cluster_vectors.items()
    ]
    assert_same_rows(structure.demand_by_cluster(spark, kitchen_dir, 4), expected)


def test_projection_satisfies_pca_invariants(tables, tmp_path):
    reference = ByHand(tables.folder)
    index = tables.recommender().index
    unit_vectors = reference.units(reference.recipes)
    rows = to_rows(structure.project_recipe_vectors(tables.spark, tables.folder))
    ids, coordinates, residuals = map(np.array, zip(*rows))
    assert sorted(ids) == sorted(unit_vectors)
    centered = np.array([unit_vectors[rec_id] for rec_id in ids]) - np.mean(
        list(unit_vectors.values()), axis=0
    )
    variances = np.linalg.eigvalsh(np.cov(centered.T))[::-1][:16]
    assert coordinates.mean(axis=0) == pytest.approx(0, abs=1e-12)
    assert np.cov(coordinates.T) == pytest.approx(np.diag(variances), abs=1e-12)
    assert (coordinates**2).sum(axis=1) + residuals**2 == pytest.approx(
        (centered**2).sum(axis=1)
    )

    structure.project_index(index, 100, 16, str(tmp_path))
    assert_same_rows(
        structure.project_on_stored_axes(index, "rec_id", str(tmp_path)), rows
    )
