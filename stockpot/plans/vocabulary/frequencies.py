"""Token frequency statistics and out-of-vocabulary reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import tokenize_keywords
from stockpot.operators.joins import lookup_join
from stockpot.operators.ranking import number_rows
from stockpot.operators.sizing import checkpoint
from stockpot.operators.training import token_occurrences
from stockpot.sources.tables import Tables

MIN_COUNTS = (1, 2, 5, 10, 50, 100)


def count_recipes_per_token(catalog: DataFrame) -> DataFrame:
    """Count the ``recipes`` that contain each ``token``."""
    recipe_tokens = catalog.select(
        F.explode(F.array_distinct("ingredients")).alias("token")
    )
    return recipe_tokens.groupBy("token").agg(F.count("*").alias("recipes"))


def count_requests_per_token(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the distinct ``requests`` per query ``token`` and compute any ``extra_aggs``."""
    query_tokens = requests.withColumn(
        "token", F.explode(F.array_distinct(tokenize_keywords("keywords")))
    )
    return query_tokens.groupBy("token").agg(
        F.count("*").alias("requests"), *extra_aggs
    )


def ingredient_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalog tokens by frequency and flag those in the saved model's vocabulary."""
    tables = Tables(spark, data_dir)
    # Ingredient arrays are sorted, so duplicate tokens within a recipe are adjacent.
    is_duplicate = F.get("ingredients", F.col("position") - 1).eqNullSafe(
        F.col("token")
    )
    counts = (
        tables.catalog()
        .select(
            "source",
            "ingredients",
            F.posexplode("ingredients").alias("position", "token"),
        )
        .groupBy("token")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~is_duplicate).alias("recipes"),
            F.count_distinct("source").alias("sources"),
        )
    )
    known_tokens = tables.known_tokens().withColumn("in_model", F.lit(True))
    tokens = checkpoint(
        counts.join(known_tokens, "token", "left").fillna({"in_model": False})
    )
    ranked = number_rows(tokens, [F.desc("occurrences"), "token"], "rank", start=1)
    return ranked.select(*tokens.columns, "rank")


def min_count_tradeoff(
    spark: SparkSession, data_dir: str, min_counts: Sequence[int] = MIN_COUNTS
) -> DataFrame:
    """Report the vocabulary size and recipe coverage for each minimum token count."""
    catalog = Tables(spark, data_dir).catalog()
    token_counts = checkpoint(token_occurrences(catalog))
    recipe_tokens = catalog.select("rec_id", F.explode("ingredients").alias("token"))
    recipe_stats = (
        lookup_join(recipe_tokens, token_counts, "token")
        .groupBy("rec_id")
        .agg(
            F.min("occurrences").alias("rarest"),
            F.max("occurrences").alias("commonest"),
        )
    )
    occurrences = F.col("occurrences")
    metrics = [
        F.struct(
            F.lit(min_count).alias("min_count"),
            F.count_if(occurrences >= min_count).alias("vocabulary"),
            (
                F.sum(F.when(occurrences >= min_count, occurrences).otherwise(0))
                / F.sum(occurrences)
            ).alias("kept_share"),
            F.count_if(F.col("rarest") >= min_count).alias("intact_recipes"),
            F.count_if(F.col("commonest") < min_count).alias("lost_recipes"),
        )
        for min_count in min_counts
    ]
    combined = token_counts.unionByName(recipe_stats, allowMissingColumns=True)
    return combined.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def unknown_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary tokens in recipes and searches, to help decide when to retrain."""
    tables = Tables(spark, data_dir)
    request_counts = count_requests_per_token(
        tables.requests("requested_at"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    all_tokens = count_recipes_per_token(tables.catalog()).join(
        request_counts, "token", "full"
    )
    unknown_tokens = all_tokens.join(tables.known_tokens(), "token", "left_anti")
    return unknown_tokens.fillna({"recipes": 0, "requests": 0})
