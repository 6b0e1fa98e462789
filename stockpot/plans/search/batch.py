"""Batch recommendations for a table of requests, and views derived from the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpot.functions.times import is_on_utc_date, utc_date
from stockpot.functions.tokens import tokenize_keywords, token_set, remove_notes
from stockpot.operators.approximate import approximate_nearest
from stockpot.operators.attribution import with_top_contributing_token
from stockpot.operators.cells import CellIndex
from stockpot.operators.joins import fetch_columns, lookup_join, lookup_join_derived
from stockpot.operators.ranking import collect_ranked
from stockpot.operators.recommender import Recommender, SearchLog, to_search_input
from stockpot.operators.sizing import checkpoint, num_shuffle_partitions
from stockpot.plans.catalog.index import compressed, decompressed
from stockpot.settings import MIN_SCORE, RESULT_LIMIT
from stockpot.sources.catalogs import recipe_table
from stockpot.sources.exports import DailyExport
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.tables import Tables

EXPORT_SCHEMA = (
    "request_day date, request_id bigint, rank int, rec_id bigint, score double, name string, "
    "ingredients array<string>"
)


def answer_requests(
    requests: DataFrame, recommender: Recommender, min_score: float = MIN_SCORE
) -> DataFrame:
    """Recommend recipes for each distinct (``request_id``, ``keywords``, ``max_results``) row."""
    request_params = requests.select("request_id", "keywords", "max_results")
    return recommender.recommend_batch(request_params, min_score).drop(
        "keywords", "max_results"
    )


def resolve_selections(
    selections: DataFrame, requests: DataFrame, recommender: Recommender
) -> DataFrame:
    """Join each named selection of a known request to the top-ranked hit with that name, if any.

    Adds the hit's ``rank``, ``rec_id`` and ``score``. Only searches with a selection are run.
    """
    resolved = with_selected_hits(
        join_selections_to_requests(selections, requests), recommender
    )
    return resolved.select(*selections.columns, "hit.*")


def join_selections_to_requests(
    selections: DataFrame, requests: DataFrame
) -> SearchLog:
    """Join selections to their request's keywords, dropping unnamed or unmatched selections."""
    valid_selections = selections.dropna(subset=["request_id", "name"])
    request_keywords = requests.select("request_id", "keywords")
    return SearchLog(
        checkpoint(fetch_columns(valid_selections, request_keywords, "request_id"))
    )


def with_selected_hits(log: SearchLog, recommender: Recommender) -> DataFrame:
    """Add each selected name's top ``hit``, if any, to `join_selections_to_requests` output."""
    top_hit_per_name = (
        recommender.with_details(recommender.answer(log.searches()), "name")
        .groupBy("search", "name")
        .agg(F.min(F.struct("rank", "rec_id", "score")).alias("hit"))
    )
    return lookup_join(log.requests, top_hit_per_name, ["search", "name"], "left")


def recommend_approximately(
    requests: DataFrame,
    recommender: Recommender,
    cell_index: CellIndex,
    probes: int | None = None,
) -> DataFrame:
    """Return up to five hits per distinct request, probing only the nearest index cells."""
    log = SearchLog(requests)
    queries = recommender.queries(log.counted_searches(), "copies")
    hits = approximate_nearest(cell_index, queries, RESULT_LIMIT, MIN_SCORE, probes)
    return log.hand_out(hits).select("request_id", "rank", "rec_id", "score")


def recommendation_export(spark: SparkSession, folder: str) -> DailyExport:
    """Return the daily export in ``folder`` for the output of `build_export_rows`."""
    return DailyExport(spark, folder, EXPORT_SCHEMA, "request_day")


def build_export_rows(
    requests: DataFrame, recommender: Recommender, day: date | None = None
) -> DataFrame:
    """Build export rows of the top five hits per distinct request, optionally for a UTC ``day``."""
    if day is not None:
        requests = requests.filter(is_on_utc_date("requested_at", day))
    log = SearchLog(requests.withColumn("request_day", utc_date("requested_at")))
    hits = recommender.hand_out(
        log, recommender.answer(log.searches()), "name", "ingredients"
    )
    return hits.select(*StructType.fromDDL(EXPORT_SCHEMA).names)


def embed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and embed each request in the same way as a recipe."""
    tables = Tables(spark, data_dir)
    queries = tables.requests().select(
        "request_id", tokenize_keywords("keywords").alias("tokens")
    )
    return (
        tables.model()
        .embed(queries, "tokens")
        .select(*queries.columns, "known_count", "vector")
    )


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top recipes with their details, up to its ``max_results``."""
    tables = Tables(spark, data_dir)
    return answer_requests(tables.request_log(), tables.recommender())


def recommend_from_compressed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hits per request from the 8-bit quantized index.

    Scores can differ from the exact values by a few thousandths.
    """
    tables = Tables(spark, data_dir)
    exact = tables.recommender()
    log = SearchLog(tables.requests())
    codes = recipe_table(spark, new_scratch_path(spark, "codes")).replace(
        compressed(exact.index)
    )
    hits = Recommender(exact.catalog, exact.model, decompressed(codes)).answer(
        log.searches()
    )
    return log.hand_out(hits).select("request_id", "rank", "rec_id", "score")


def approx_recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a reusable index, then return the approximate top five hits per request."""
    tables = Tables(spark, data_dir)
    recommender = tables.recommender()
    cell_index = CellIndex.build(to_search_input(recommender.index, "rec_id"))
    saved_index = cell_index.save(new_scratch_path(spark, "cells"))
    return recommend_approximately(tables.requests(), recommender, saved_index)


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request with its hits' names, ingredients and scores in rank order."""
    tables = Tables(spark, data_dir)
    recommender = tables.recommender()
    log = SearchLog(tables.requests())
    hits = recommender.with_details(
        recommender.answer(log.searches()), "name", "ingredients"
    )

    def aggregate_hits(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(keys).agg(
            collect_ranked("name", "ingredients", "score").alias("hits")
        )

    request_searches = log.requests.select("request_id", "search")
    return (
        lookup_join_derived(request_searches, hits, "search", aggregate_hits, "left")
        .withColumn("hits", F.coalesce("hits", F.array()))
        .select(
            "request_id",
            F.size("hits").alias("hit_count"),
            F.col("hits.name").alias("names"),
            F.col("hits.ingredients").alias("ingredient_lists"),
            F.col("hits.score").alias("scores"),
        )
    )


def selected_recipe_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of each recipe that a user selected, with preparation notes removed."""
    tables = Tables(spark, data_dir)
    recommender = tables.recommender()
    resolved = resolve_selections(tables.selections(), tables.requests(), recommender)
    matched = resolved.dropna(subset="rec_id").select(
        "selection_id", "request_id", "rec_id", "name", "score"
    )
    details = recommender.with_details(matched, "ingredients", "steps")
    return details.withColumn("ingredients", remove_notes("ingredients"))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's matched keywords, missing ingredients and top contributing keyword."""
    tables = Tables(spark, data_dir)
    # Requests are small but their hits are expensive to explain, so repartition to use every core.
    log = SearchLog(
        tables.requests().repartition(num_shuffle_partitions(spark), "request_id")
    )
    recommender = tables.recommender()
    searches = SearchLog(tables.request_log()).searches()
    hits = recommender.hand_out(log, recommender.answer(searches), "ingredients")
    inputs = hits.drop("search", "keywords")
    query_tokens = token_set("tokens")
    recipe_tokens = token_set("ingredients")
    return with_top_contributing_token(
        inputs, "tokens", "ingredients", recommender.model
    ).select(
        "request_id",
        "rank",
        "rec_id",
        "score",
        F.array_intersect(query_tokens, recipe_tokens).alias("used"),
        F.array_except(recipe_tokens, query_tokens).alias("to_buy"),
        F.array_except(query_tokens, recipe_tokens).alias("unused"),
        F.col("strongest").alias("strongest_keyword"),
    )


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all recommendations by day, overwrite the latest partition, and read the export back.

    Scheduled runs re-export the latest day because its requests are still arriving.
    """
    tables = Tables(spark, data_dir)
    recommendations = build_export_rows(
        tables.requests("requested_at"), tables.recommender()
    )
    export = recommendation_export(spark, new_scratch_path(spark, "export"))
    export.write(recommendations)
    if days := export.days():
        export.write(recommendations, only_day=days[-1])
    return export.read()
