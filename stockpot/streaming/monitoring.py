"""Streaming search metrics: trending ingredients and model vocabulary coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.times import period_start, shifted
from stockpot.functions.tokens import ingredient_set, tokenize_keywords
from stockpot.operators.joins import lookup_join
from stockpot.operators.ranking import top_per_group
from stockpot.operators.sizing import checkpoint, measure
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables
from stockpot.streaming.job import StreamJob, deduplicate_stream

# Allowed lateness: requests delayed longer than this no longer reflect current trends.
DELAY = timedelta(hours=2)


class TrendingIngredients(StreamJob):
    """Counts requests per ingredient in 24-hour windows that slide every six hours.

    Lateness is computed from ``requested_at`` and ``received_at`` rather than a watermark, so the
    counts are independent of processing order. Late requests are written to ``late_requests``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: int = 10,
        allowed_lateness: timedelta = DELAY,
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.delay = allowed_lateness
        self.late_requests = self.table("late_requests")
        self.counts = self.table("counts", ["window_start", "window_end", "token"])

    def prepare(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(requests, "request_id")

    def update(self, batch_df: DataFrame, version: int) -> None:
        is_late = F.col("received_at") > shifted("requested_at", self.delay)
        self.late_requests.merge(batch_df.filter(is_late), version)
        counts = (
            batch_df.filter(~is_late)
            .withColumn(
                "token", F.explode(ingredient_set(tokenize_keywords("keywords")))
            )
            .groupBy(F.window("requested_at", "24 hours", "6 hours"), "token")
            .count()
            .select("window.*", "token", "count")
            .toDF(*self.counts.key, "requests")
        )
        _increment_totals(self.counts, counts, version)

    def result(self) -> DataFrame:
        order = [F.desc("requests"), "token"]
        top_ingredients = top_per_group(
            self.counts.read(), "window_start", order, self.limit
        )
        return top_ingredients.select(
            "window_start", "window_end", "rank", "token", "requests"
        )


class ModelCoverage(StreamJob):
    """Counts out-of-vocabulary search tokens per hour, given a model's ``known`` tokens."""

    def __init__(self, known: DataFrame, folder: str):
        super().__init__(known.sparkSession, folder)
        self.known = measure(known.select("token", F.lit(True).alias("is_known")))
        self.hours = self.table("hours", ["hour_start"])

    def prepare(self, requests: DataFrame) -> DataFrame:
        hour_start = period_start("requested_at", timedelta(hours=1)).alias(
            "hour_start"
        )
        return deduplicate_stream(
            requests.select("request_id", hour_start, "keywords"), "request_id"
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        request_tokens = batch_df.withColumn(
            "token", F.explode_outer(tokenize_keywords("keywords"))
        )
        hourly_counts = (
            lookup_join(request_tokens.drop("keywords"), self.known, "token", "left")
            .groupBy("hour_start", "request_id")
            .agg(F.count("token").alias("typed"), F.count("is_known").alias("known"))
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("requests"),
                F.sum("typed").alias("tokens"),
                F.sum(F.col("typed") - F.col("known")).alias("unknown_tokens"),
                F.count_if(F.col("known") == 0).alias("blind_requests"),
            )
        )
        _increment_totals(self.hours, hourly_counts, version)

    def result(self) -> DataFrame:
        unknown_share = F.try_divide("unknown_tokens", "tokens").alias("unknown_share")
        return self.hours.read().select(
            "hour_start",
            "requests",
            "tokens",
            "unknown_tokens",
            unknown_share,
            "blind_requests",
        )


def stream_trending_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return the ten most searched ingredients per window."""
    job = TrendingIngredients(spark, new_scratch_path(spark, "trending"))
    return job.backfill(Tables(spark, data_dir).request_log())


def stream_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return the saved model's hourly vocabulary coverage."""
    tables = Tables(spark, data_dir)
    job = ModelCoverage(tables.known_tokens(), new_scratch_path(spark, "coverage"))
    return job.backfill(tables.request_log())


def _increment_totals(totals: StoredTable, increments: DataFrame, version: int) -> None:
    """Add ``increments`` to the stored totals by key, upserting only the affected rows."""
    if totals.exists(before=version):
        increments = checkpoint(increments)
        previous_totals = totals.read(
            before=version, among=increments.select(*totals.key)
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in totals.key
        )
        increments = (
            increments.unionByName(previous_totals).groupBy(*totals.key).agg(*sum_exprs)
        )
    totals.merge(increments, version)
