"""Analysis of catalog embeddings: clustering, PCA and outlier ingredient detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.matrices import to_matrix
from stockpot.functions.tokens import tokenize_keywords
from stockpot.functions.vectors import norm
from stockpot.operators.clustering import assign_nearest_centroid, split_into_clusters
from stockpot.operators.joins import lookup_join
from stockpot.operators.leave_one_out import worst_fitting
from stockpot.operators.linear import PrincipalAxes, weighted_means, with_unit_vectors
from stockpot.operators.recommender import to_search_input
from stockpot.operators.sizing import checkpoint
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables


def to_unit_vectors(embeddings: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and the L2-normalized ``vector`` for each row, dropping zero vectors."""
    return with_unit_vectors(to_search_input(embeddings, key))


def cluster_index(index: DataFrame, num_clusters: int, centroids_dir: str) -> DataFrame:
    """Cluster the normalized recipe vectors and persist the centroids for `assign_to_clusters`.

    A cluster's ID is its lowest ``rec_id``; ``distance`` is measured from a recipe to its centroid.
    """
    members = split_into_clusters(to_unit_vectors(index, "rec_id"), num_clusters)
    stats = members.groupBy("cluster").agg(
        F.min("rec_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    centroids = weighted_means(members.withColumn("weight", F.lit(1)), "cluster")
    clusters = stats.join(
        centroids.select("cluster", F.col("vector").alias("mean")), "cluster"
    )
    stored_clusters = StoredTable(index.sparkSession, centroids_dir).replace(clusters)
    residual = F.zip_with("vector", "mean", lambda x, mean: x - mean).alias("offset")
    return (
        lookup_join(members, stored_clusters, "cluster")
        .select("rec_id", "cluster_id", "cluster_size", residual)
        .withColumn("distance", norm("offset"))
        .drop("offset")
    )


def assign_to_clusters(
    embeddings: DataFrame, key: str, centroids_dir: str
) -> DataFrame:
    """Return the ``cluster_id`` of and ``distance`` to each embedding's nearest stored centroid."""
    centroids = (
        StoredTable(embeddings.sparkSession, centroids_dir)
        .read()
        .toArrow()
        .sort_by("cluster_id")
    )
    points = to_unit_vectors(embeddings, key).filter(F.lit(len(centroids) > 0))
    assignments = assign_nearest_centroid(points, to_matrix(centroids["mean"]))
    cluster_id = F.get(F.lit(centroids["cluster_id"].to_numpy()), "cluster").alias(
        "cluster_id"
    )
    return assignments.select(key, cluster_id, "distance")


def project_index(
    index: DataFrame, vector_size: int, num_components: int, pca_dir: str
) -> DataFrame:
    """Fit PCA, persist the model for `project_on_stored_axes`, and return the projected recipes."""
    spark = index.sparkSession
    recipes = checkpoint(to_unit_vectors(index, "rec_id"))
    pca = PrincipalAxes.fit(recipes, vector_size, num_components)
    StoredTable(spark, pca_dir).replace(pca.to_table(spark))
    return pca.project(recipes)


def project_on_stored_axes(embeddings: DataFrame, key: str, pca_dir: str) -> DataFrame:
    """Project new embeddings, such as requests, into the same PCA space as the recipes."""
    stored_axes = StoredTable(embeddings.sparkSession, pca_dir).read()
    return PrincipalAxes.from_table(stored_axes).project(
        to_unit_vectors(embeddings, key)
    )


def cluster_recipes(
    spark: SparkSession, data_dir: str, num_clusters: int = 20
) -> DataFrame:
    """Cluster the catalog into groups of similar recipes for browsing."""
    index = Tables(spark, data_dir).recommender().index
    return cluster_index(index, num_clusters, new_scratch_path(spark, "cluster-means"))


def demand_by_cluster(
    spark: SparkSession, data_dir: str, num_clusters: int = 20
) -> DataFrame:
    """Count recipes and requests per cluster to guide scraping.

    ``demand_ratio`` is a cluster's share of requests divided by its share of recipes. A ratio
    above 1 means the cluster needs more recipes.
    """
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "cluster-means")
    recommender = tables.recommender()
    recipes = cluster_index(recommender.index, num_clusters, path).select(
        "cluster_id", "rec_id"
    )
    queries = tables.requests().select(
        "request_id", tokenize_keywords("keywords").alias("tokens")
    )
    requests = assign_to_clusters(
        recommender.model.embed(queries, "tokens"), "request_id", path
    )
    counts = checkpoint(
        recipes.unionByName(requests, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.count("rec_id").alias("recipes"), F.count("request_id").alias("requests")
        )
    )
    overall_ratio = counts.agg(
        F.try_divide(F.sum("requests"), F.sum("recipes"))
    ).first()[0]
    demand_ratio = F.try_divide(
        F.col("requests") / F.col("recipes"), F.lit(overall_ratio)
    )
    return counts.withColumn("demand_ratio", demand_ratio)


def project_recipe_vectors(
    spark: SparkSession, data_dir: str, num_components: int = 16
) -> DataFrame:
    """Reduce recipe vectors with PCA, for a smaller index and for visualizing the catalog."""
    recommender = Tables(spark, data_dir).recommender()
    pca_dir = new_scratch_path(spark, "axes")
    return project_index(
        recommender.index, recommender.model.size, num_components, pca_dir
    )


def find_outlier_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ingredient in each recipe least similar to the rest, often a scraping error."""
    tables = Tables(spark, data_dir)
    return worst_fitting(tables.catalog(), tables.model(), min_tokens=3)
