"""Relevance metrics for recipe and ingredient rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.times import utc_date
from stockpot.operators.leave_one_out import hidden_token_positions
from stockpot.plans.search.batch import resolve_selections
from stockpot.sources.tables import Tables


def selection_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hit counts and mean reciprocal rank for the recipes that users selected."""
    tables = Tables(spark, data_dir)
    resolved = resolve_selections(
        tables.selections(), tables.requests(), tables.recommender()
    )
    return resolved.groupBy(utc_date("selected_at").alias("selection_day")).agg(
        F.count("*").alias("selections"),
        F.count("rank").alias("found"),
        F.count_if(F.col("rank") == 1).alias("found_first"),
        F.avg(F.zeroifnull(1 / F.col("rank"))).alias("mean_reciprocal_rank"),
    )


def held_out_ingredient_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each token is predicted from the other ingredients in its recipes.

    This leave-one-out evaluation requires no labels.
    """
    tables = Tables(spark, data_dir)
    weight = F.col("copies")
    position = F.col("position")
    return (
        hidden_token_positions(tables.catalog(), tables.model())
        .groupBy("token")
        .agg(
            F.sum(weight).alias("trials"),
            F.sum(F.when(position == 1, weight).otherwise(0)).alias("top_1"),
            F.sum(F.when(position <= 10, weight).otherwise(0)).alias("top_10"),
            (F.sum(weight / position) / F.sum(weight)).alias("mean_reciprocal_rank"),
        )
    )
