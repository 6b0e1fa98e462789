"""Spelling variant detection and spelling correction for ingredient tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import plain_form
from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import checkpoint
from stockpot.operators.spelling import within_edit_distance
from stockpot.plans.vocabulary.frequencies import (
    count_recipes_per_token,
    count_requests_per_token,
)
from stockpot.sources.tables import Tables


def token_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case, spacing, bracket and Unicode variants of a token to its most common spelling."""
    tokens = count_recipes_per_token(Tables(spark, data_dir).catalog())
    tokens = checkpoint(
        tokens.select("token", plain_form("token").alias("plain_form"), "recipes")
    )
    normalized_forms = tokens.groupBy("plain_form").agg(
        F.count("*").cast("int").alias("spellings"),
        F.min_by("token", F.struct(-F.col("recipes"), "token")).alias("usual_token"),
    )
    variants = lookup_join(
        tokens, normalized_forms.filter(F.col("spellings") > 1), "plain_form"
    )
    return variants.select(*tokens.columns, "spellings", "usual_token")


def suggest_known_tokens(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest a correction for each unknown query token, by edit distance and then frequency."""
    tables = Tables(spark, data_dir)
    return suggest_corrections(
        tables.requests(), tables.known_tokens(), tables.catalog(), max_distance
    )


def suggest_corrections(
    requests: DataFrame,
    known_tokens: DataFrame,
    catalog: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``requests``, ``suggestion`` and ``distance`` for each unknown query ``token``."""
    request_counts = count_requests_per_token(requests)
    unknown_tokens = checkpoint(request_counts.join(known_tokens, "token", "left_anti"))
    dictionary = (
        known_tokens.filter(F.col("token") != "")
        .join(count_recipes_per_token(catalog), "token", "left")
        .select(F.col("token").alias("known"), F.zeroifnull("recipes").alias("recipes"))
    )
    sort_key = F.struct("distance", (-F.col("recipes")).alias("rarity"), "known")
    best_matches = (
        within_edit_distance(
            unknown_tokens.select("token").toDF("typed"), dictionary, max_distance
        )
        .groupBy(F.col("typed").alias("token"))
        .agg(F.min(sort_key).alias("best"))
    )
    return unknown_tokens.join(best_matches, "token", "left").select(
        "token", "requests", F.col("best.known").alias("suggestion"), "best.distance"
    )
