"""Streaming jobs that compute search results as requests or recipe edits arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import tokenize
from stockpot.functions.vectors import ranking_order
from stockpot.operators.edits import is_ignored
from stockpot.operators.embedding import TokenModel
from stockpot.operators.joins import fetch_columns
from stockpot.operators.ranking import collect_ranked, top_per_group
from stockpot.operators.recommender import Recommender, SearchLog
from stockpot.operators.similarity import exact_nearest
from stockpot.operators.sizing import checkpoint
from stockpot.plans.catalog.index import store_index
from stockpot.settings import MIN_SCORE, RESULT_LIMIT
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.tables import Tables
from stockpot.streaming.job import StreamJob, deduplicate_stream


class RequestAnswers(StreamJob):
    """Appends the recommendations for each streamed request to a stored table, exactly once."""

    def __init__(self, recommender: Recommender, folder: str):
        super().__init__(recommender.catalog.sparkSession, folder)
        self.recommender = recommender
        self.answers = self.table("answers")

    def prepare(self, requests: DataFrame) -> DataFrame:
        projected = requests.select(
            "request_id", "requested_at", "keywords", "max_results"
        )
        return deduplicate_stream(projected, "request_id")

    def update(self, batch_df: DataFrame, version: int) -> None:
        hits = self.recommender.recommend_batch(batch_df, details=("name",))
        self.answers.merge(hits.drop("keywords", "max_results"), version)

    def result(self) -> DataFrame:
        return self.answers.read()


class StandingSearches(StreamJob):
    """Maintains the top five recipe versions in an edit stream for each session's latest search.

    A recipe version is a complete upsert; later edits do not retract it. Each batch is scored once
    per distinct search and merged into its stored top five, so old versions are never rescored.
    """

    def __init__(self, requests: DataFrame, model: TokenModel, folder: str):
        super().__init__(requests.sparkSession, folder)
        latest_keywords = F.max_by("keywords", F.struct("requested_at", "request_id"))
        valid_requests = requests.dropna(subset=["session_id", "keywords"])
        self.standing = SearchLog(
            checkpoint(
                valid_requests.groupBy("session_id").agg(
                    latest_keywords.alias("keywords")
                )
            )
        )
        self.model = model
        self.queries = checkpoint(model.packed(self.standing.searches(), "tokens"))
        self.best = self.table("best", ["search"])

    def prepare(self, edits: DataFrame) -> DataFrame:
        upserts = edits.filter((F.col("edit_kind") == "upsert") & ~is_ignored())
        return upserts.select(
            "edit_id", "rec_id", tokenize("ingredients").alias("tokens")
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        upserts = batch_df.distinct()
        items = self.model.packed(upserts.select("edit_id", "tokens"), "tokens")
        hits = exact_nearest(
            self.queries, items, RESULT_LIMIT, MIN_SCORE, self.model.packing
        )
        enriched_hits = fetch_columns(hits, upserts.drop("tokens"), "edit_id")
        candidates = enriched_hits.withColumn("is_new", F.lit(True))
        if self.best.exists(before=version):
            existing = self.best.read(
                before=version, among=enriched_hits.select("search").distinct()
            )
            existing_hits = existing.select(
                "search", F.inline("hits"), F.lit(False).alias("is_new")
            )
            combined_hits = candidates.unionByName(existing_hits)
            # Deduplicate so that a redelivered edit is not ranked twice.
            candidates = top_per_group(
                combined_hits, ["search", "edit_id"], ["is_new"], 1
            )
        top_hits = (
            top_per_group(candidates, "search", ranking_order("edit_id"), RESULT_LIMIT)
            .groupBy("search")
            .agg(
                collect_ranked("edit_id", "rec_id", "score").alias("hits"),
                F.bool_or("is_new").alias("has_changed"),
            )
        )
        self.best.merge(top_hits.filter("has_changed").drop("has_changed"), version)

    def result(self) -> DataFrame:
        return self.standing.hand_out(self.best.read()).select(
            "session_id", F.inline("hits")
        )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log against the stored index and return all recommendations."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "answers")
    catalog, model = tables.catalog(), tables.model()
    recommender = Recommender(
        catalog, model, store_index(catalog, model, f"{folder}/index")
    )
    return RequestAnswers(recommender, folder).backfill(tables.request_log())


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edit log and return the top recipe versions for each session's latest search."""
    tables = Tables(spark, data_dir)
    job = StandingSearches(
        tables.request_log(), tables.model(), new_scratch_path(spark, "standing")
    )
    return job.backfill(tables.edit_log())
