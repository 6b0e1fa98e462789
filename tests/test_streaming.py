"""Verify that each streaming job recovers from a mid-batch write failure without data loss."""

import hashlib
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from stockpot.sources import schemas
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables
from stockpot.specifications import load_specification
from stockpot.streaming.job import read_parquet_stream
from stockpot.streaming.monitoring import ModelCoverage, TrendingIngredients
from stockpot.streaming.recipes import CorpusIngest, read_csv_path_stream
from stockpot.streaming.searches import RequestAnswers, StandingSearches
from stockpot.streaming.visitors import RequestSelectionJoin, VisitSessionizer
from tests import kitchen
from tests.comparing import assert_matches_sql, assert_same_rows, to_rows

LOG_SCHEMAS = {
    "keyword_requests": schemas.REQUESTS_SCHEMA,
    "recipe_selections": schemas.SELECTIONS_SCHEMA,
    "recipe_edits": schemas.EDITS_SCHEMA,
}


def write_half_to_inbox(table: str, inbox: Path, half: int) -> None:
    """Write every other row of a table to the inbox so that duplicates span both halves."""
    inbox.mkdir(exist_ok=True)
    rows = kitchen.TABLES[table][half::2]
    if table in LOG_SCHEMAS:
        pq.write_table(kitchen.to_table(table, rows), inbox / f"{half}.parquet")
        return
    for name, _, text in rows:
        (inbox / f"{hashlib.md5(name.encode()).hexdigest()} [1]%.csv").write_bytes(
            text.encode()
        )


@pytest.fixture
def tables(spark, kitchen_dir) -> Tables:
    return Tables(spark, kitchen_dir)


@pytest.fixture
def interrupted(spark, kitchen_dir, tmp_path, monkeypatch):
    """Return a function that crashes a job on the second half of its input and checks recovery."""
    original_merge = StoredTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise RuntimeError("crashed")

    def run_job(spec_name: str, make_job, *input_tables: str):
        def process_available():
            job = make_job(f"{tmp_path}/job")
            sources = (
                (
                    read_parquet_stream(
                        spark, f"{tmp_path}/{table}", LOG_SCHEMAS[table]
                    )
                    if table in LOG_SCHEMAS
                    else read_csv_path_stream(spark, f"{tmp_path}/{table}")
                )
                for table in input_tables
            )
            job.catch_up(*sources)
            return job

        for table in input_tables:
            write_half_to_inbox(table, tmp_path / table, 0)
        process_available()
        for table in input_tables:
            write_half_to_inbox(table, tmp_path / table, 1)
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "merge", merge_and_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                process_available()
        resumed_job = process_available()
        assert_matches_sql(
            resumed_job.result(), load_specification(spec_name), kitchen_dir
        )
        return resumed_job

    return run_job


def test_requests_are_answered_exactly_once(interrupted, tables):
    make_job = partial(RequestAnswers, tables.recommender())
    interrupted("stream_recommendations", make_job, "keyword_requests")


def test_standing_searches_keep_top_scoring_versions(interrupted, tables):
    make_job = partial(StandingSearches, tables.request_log(), tables.model())
    interrupted("stream_standing_searches", make_job, "recipe_edits")


def test_corpus_ingest_loads_files_and_rejects_invalid_headers(spark, interrupted):
    job = interrupted(
        "stream_recipe_ingest", partial(CorpusIngest, spark), "recipe_files"
    )
    headers = [("id,name,steps,ingredients,source",), ("",)]
    assert_same_rows(job.rejected_files.read().select("header"), headers)


def test_batch_with_only_empty_file_ingests_no_rows(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "empty.csv").touch()
    files_df = read_csv_path_stream(spark, f"{tmp_path}/inbox")
    assert CorpusIngest(spark, f"{tmp_path}/job").catch_up(files_df).isEmpty()


def test_trending_ingredients_quarantines_late_requests(spark, interrupted, tables):
    make_job = partial(TrendingIngredients, spark)
    job = interrupted("stream_trending_ingredients", make_job, "keyword_requests")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
    late_df = tables.request_log().filter(delay_micros > 7200e6).distinct()
    assert_same_rows(job.late_requests.read(), to_rows(late_df))


def test_late_requests_update_hourly_coverage(interrupted, tables):
    make_job = partial(ModelCoverage, tables.known_tokens())
    interrupted("stream_model_coverage", make_job, "keyword_requests")


def test_late_requests_are_merged_into_sessions(spark, interrupted):
    interrupted(
        "stream_request_visits", partial(VisitSessionizer, spark), "keyword_requests"
    )


def test_selections_join_requests_regardless_of_arrival_order(spark, interrupted):
    make_job = partial(RequestSelectionJoin, spark)
    interrupted(
        "stream_request_selections", make_job, "keyword_requests", "recipe_selections"
    )
