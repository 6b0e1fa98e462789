"""Find co-occurring ingredients and potential substitutes."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import ingredient_set, token_set
from stockpot.operators.cooccurrence import (
    distinct_sets,
    frequent_sets,
    member_counts,
    nearby_pair_counts,
    pair_counts,
    restricted,
)
from stockpot.operators.joins import lookup_join, shuffled_join
from stockpot.operators.pagerank import pagerank
from stockpot.operators.similarity import nearest_neighbors
from stockpot.operators.sizing import checkpoint, measure, ensure_parallelism
from stockpot.operators.training import TrainingSettings
from stockpot.settings import NO_MIN_SCORE, RESULT_LIMIT
from stockpot.sources.tables import Tables


def ingredient_pair_affinity(
    spark: SparkSession, data_dir: str, min_recipes: int = 5
) -> DataFrame:
    """Return ingredient pairs with their co-occurrence count and ``lift``.

    ``window_recipes`` counts the recipes where the pair falls within the training context window.
    Ingredient lists are sorted, so this depends on alphabetical order.
    """
    catalog = Tables(spark, data_dir).catalog()
    lists = ensure_parallelism(distinct_sets(catalog, F.col("ingredients")))
    token_sets = lists.withColumn("members", token_set("members"))
    # Prune infrequent tokens first: a pair cannot be in more recipes than either of its tokens.
    frequent = measure(member_counts(token_sets).filter(F.col("count") >= min_recipes))
    pairs = pair_counts(restricted(token_sets, frequent)).filter(
        F.col("count") >= min_recipes
    )
    join_keys = ["token_a", "token_b"]
    in_window = nearby_pair_counts(lists, TrainingSettings.window).toDF(
        *join_keys, "window_recipes"
    )
    pairs = shuffled_join(
        pairs.toDF(*join_keys, "recipes"), in_window, join_keys, "left"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, frequent.renamed(f"token_{side}", f"with_{side}"), f"token_{side}"
        )
    lift = F.col("recipes") * float(catalog.count()) / F.col("with_a") / F.col("with_b")
    return pairs.fillna({"window_recipes": 0}).select(
        "token_a", "token_b", "recipes", "window_recipes", lift.alias("lift")
    )


def similar_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's five nearest neighbors in the saved model, with co-occurrence counts.

    Neighbors that share many recipes are complements; those that share few are substitutes.
    """
    tables = Tables(spark, data_dir)
    neighbors = checkpoint(
        nearest_neighbors(
            ensure_parallelism(tables.model().vectors), RESULT_LIMIT, NO_MIN_SCORE
        )
    )
    token_sets = tables.catalog().select(token_set("ingredients").alias("held"))
    neighbor_lists = neighbors.groupBy("token").agg(
        F.collect_list("neighbor").alias("sought")
    )
    neighbors_in_recipe = F.filter(
        "sought", lambda neighbor: F.array_contains("held", neighbor)
    )
    counts = (
        lookup_join(
            token_sets.withColumn("token", F.explode("held")), neighbor_lists, "token"
        )
        .select("token", F.explode(neighbors_in_recipe).alias("neighbor"))
        .groupBy("token", "neighbor")
        .agg(F.count("*").alias("shared_recipes"))
    )
    joined = neighbors.join(counts, ["token", "neighbor"], "left").fillna(
        {"shared_recipes": 0}
    )
    return joined.select(*neighbors.columns, "shared_recipes")


def frequent_ingredient_sets(
    spark: SparkSession,
    data_dir: str,
    min_recipes: int = 10,
    min_support: float = 0.002,
) -> DataFrame:
    """Mine all frequent ingredient itemsets for use as suggested searches."""
    catalog = Tables(spark, data_dir).catalog()
    total_recipes = catalog.count()
    min_count = max(min_recipes, math.ceil(total_recipes * Fraction(str(min_support))))
    token_sets = ensure_parallelism(
        distinct_sets(catalog, ingredient_set("ingredients"))
    )
    return frequent_sets(token_sets, min_count).select(
        F.col("members").alias("tokens"),
        F.size("members").alias("set_size"),
        F.col("count").alias("recipes"),
        (F.col("count") / max(total_recipes, 1)).alias("support"),
    )


def ingredient_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingredient's PageRank in the co-occurrence graph to identify staples."""
    token_sets = distinct_sets(
        Tables(spark, data_dir).catalog(), ingredient_set("ingredients")
    )
    nodes = member_counts(token_sets).select(F.col("member").alias("node"))
    return pagerank(nodes, pair_counts(token_sets)).withColumnRenamed("node", "token")
