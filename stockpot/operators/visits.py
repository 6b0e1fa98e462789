"""Sessionization of each visitor's search requests into visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpot.functions.times import period_start, shifted
from stockpot.operators.joins import lookup_join

VISIT_GAP = timedelta(minutes=30)


def sessionize_requests(requests: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Aggregate deduplicated ``requests`` into visits, split by inactivity longer than ``gap``.

    Crawler sessions can heavily skew the log, so requests are never sorted by session. They are
    pre-aggregated into time buckets of length ``gap``, which cannot span two visits, and the window
    runs only over those buckets (a few dozen per session per day).
    """
    bucketed = requests.withColumn("slot", period_start("requested_at", gap))
    buckets = bucketed.groupBy("session_id", "slot").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
    )
    session_window = Window.partitionBy("session_id").orderBy("slot")
    same_visit = F.col("first") <= shifted(F.lag("last").over(session_window), gap)
    starts = buckets.withColumn(
        "start", F.when(same_visit, None).otherwise(F.col("first"))
    ).select(
        "session_id", "slot", F.max("start").over(session_window).alias("started_at")
    )
    sort_key = F.struct("requested_at", "request_id")
    return (
        lookup_join(bucketed, starts, ["session_id", "slot"])
        .groupBy("session_id", "started_at")
        .agg(
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("requests"),
            F.count_distinct("keywords").alias("distinct_searches"),
            F.min_by("keywords", sort_key).alias("first_keywords"),
            F.max_by("keywords", sort_key).alias("last_keywords"),
        )
    )
