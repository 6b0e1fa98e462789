"""Streaming jobs that sessionize requests and attribute recipe selections to searches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.times import shifted
from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import checkpoint, measure
from stockpot.operators.visits import VISIT_GAP, sessionize_requests
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.store import DELETED
from stockpot.sources.tables import Tables
from stockpot.streaming.job import StreamJob, deduplicate_stream

SELECTION_WINDOW = timedelta(minutes=30)

_REQUEST_COLUMNS = "request_id", "requested_at", "keywords"
_SELECTION_COLUMNS = "request_id", "selection_id", "selected_at", "name"


class VisitSessionizer(StreamJob):
    """Maintains a table of visits, where a late request can extend a visit or merge two.

    A visit may have too many distinct keywords for a single state row, so the individual requests
    are stored instead. Each batch recomputes only the affected time range of each session.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = VISIT_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.requests = self.table("requests", order=["session_id", "requested_at"])
        self.visits = self.table("visits", ["session_id", "started_at"])

    def prepare(self, requests: DataFrame) -> DataFrame:
        projected = requests.select(
            "request_id", "session_id", "requested_at", "keywords"
        )
        return deduplicate_stream(projected.dropna(subset="session_id"), "request_id")

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.requests.merge(batch_df, version)
        if not self.visits.exists(before=version):
            self.visits.merge(
                sessionize_requests(batch_df, self.gap).withColumn(
                    DELETED, F.lit(False)
                ),
                version,
            )
            return
        gap_intervals = batch_df.select(
            "session_id",
            shifted("requested_at", -self.gap).alias("started_at"),
            shifted("requested_at", self.gap).alias("ended_at"),
        )
        session_ids = measure(batch_df.select("session_id").distinct())
        existing_visits = self.visits.read(before=version, among=session_ids).select(
            *gap_intervals.columns
        )
        stale_visits = checkpoint(
            _filter_overlapping(
                existing_visits, "started_at", "ended_at", gap_intervals
            )
        )
        affected_intervals = stale_visits.union(
            batch_df.select("session_id", "requested_at", "requested_at")
        )
        # Use a literal lower bound so that the scan can skip files of older requests.
        min_start_micros = (
            affected_intervals.agg(F.min(F.unix_micros("started_at"))).first()[0] or 0
        )
        is_recent = F.col("requested_at") >= F.timestamp_micros(F.lit(min_start_micros))
        recent_requests = self.requests.read(among=session_ids).filter(is_recent)
        requests = _filter_overlapping(
            recent_requests, "requested_at", "requested_at", affected_intervals
        )
        changes = sessionize_requests(checkpoint(requests), self.gap).join(
            stale_visits.select(*self.visits.key), self.visits.key, "full"
        )
        self.visits.merge(
            changes.withColumn(DELETED, F.col("requests").isNull()), version
        )

    def result(self) -> DataFrame:
        return self.visits.read()


class RequestSelectionJoin(StreamJob):
    """Joins requests to the recipe selections made within ``selection_window`` after them.

    Either side may arrive first and be arbitrarily late, so an unmatched request can never be
    finalized and a stream-stream join would need unbounded state. Both sides are written to stored
    tables instead, and each batch looks up only the request IDs it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        selection_window: timedelta = SELECTION_WINDOW,
    ):
        super().__init__(spark, folder)
        self.patience = selection_window
        self.requests = self.table("requests", order=["request_id"])
        self.unplaced = self.table("unplaced_selections", order=["request_id"])
        self.matches = self.table("matches")

    def prepare(self, requests: DataFrame, selections: DataFrame) -> DataFrame:
        unique_requests = deduplicate_stream(
            requests.select(*_REQUEST_COLUMNS), "request_id"
        )
        valid_selections = selections.select(*_SELECTION_COLUMNS).dropna(
            subset="request_id"
        )
        return unique_requests.unionByName(
            deduplicate_stream(valid_selections, "selection_id"),
            allowMissingColumns=True,
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        is_request = F.col("selection_id").isNull()
        new_requests = batch_df.filter(is_request).select(*_REQUEST_COLUMNS)
        selections = batch_df.filter(~is_request).select(*_SELECTION_COLUMNS)
        self.requests.merge(new_requests, version)
        if self.unplaced.exists(before=version):
            selections = selections.union(
                self.unplaced.read(version, among=new_requests.select("request_id"))
            )
        requests = self.requests.read(among=batch_df.select("request_id").distinct())
        joined = checkpoint(
            lookup_join(selections, requests.drop("keywords"), "request_id", "left")
        )
        requested_at = F.col("requested_at")
        is_in_window = F.col("selected_at").between(
            requested_at, shifted(requested_at, self.patience)
        )
        self.unplaced.merge(
            joined.filter(requested_at.isNull()).select(*_SELECTION_COLUMNS), version
        )
        self.matches.merge(
            joined.filter(is_in_window).select(*_SELECTION_COLUMNS), version
        )

    def result(self) -> DataFrame:
        joined = self.requests.read().join(self.matches.read(), "request_id", "left")
        return joined.select(
            "request_id",
            "selection_id",
            "requested_at",
            "keywords",
            "selected_at",
            "name",
        )


def stream_request_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return every visit with its first and last keywords."""
    job = VisitSessionizer(spark, new_scratch_path(spark, "visits"))
    return job.backfill(Tables(spark, data_dir).request_log())


def stream_request_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request and selection logs and return requests left-joined to their selections."""
    tables = Tables(spark, data_dir)
    job = RequestSelectionJoin(spark, new_scratch_path(spark, "selections"))
    return job.backfill(tables.request_log(), tables.selection_log())


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, intervals: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` that overlap the overall span of their session's ``intervals``."""
    spans = intervals.groupBy("session_id").agg(
        F.min("started_at").alias("span_start"), F.max("ended_at").alias("span_end")
    )
    overlaps = (F.col(end_col) >= F.col("span_start")) & (
        F.col(start_col) <= F.col("span_end")
    )
    return lookup_join(df, spans, "session_id").filter(overlaps).select(*df.columns)
