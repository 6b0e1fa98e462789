"""Compare each job's output with its SQL specification, where one exists."""

from pathlib import Path

import pytest

import stockpot
from stockpot.jobs import discover_jobs
from stockpot.specifications import load_specification
from tests import kitchen
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
SQL_SPEC_NAMES = {path.stem for path in Path(stockpot.__file__).parent.rglob("*.sql")}


def assert_matches_specification(spark, job: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[job](spark, data_dir), load_specification(job), data_dir)


@pytest.mark.parametrize("job", sorted(SQL_SPEC_NAMES.intersection(JOBS)))
def test_matches_spec_on_edge_cases(spark, kitchen_dir, job):
    assert_matches_specification(spark, job, kitchen_dir)


@pytest.mark.parametrize(
    "job",
    ["prepare_corpus_from_csv", "recommend_batch"],
)
def test_matches_spec_on_generated_tables(spark, data_root, job):
    assert_matches_specification(spark, job, str(data_root / "sf0.01"))


@pytest.mark.parametrize(
    "job",
    [
        "recommend_batch",
        "sql_over_scores",
        "search_given_embeddings",
        "held_out_ingredient_recall",
        "ingest_recipe_csv",
        "ingest_multiline_csv",
        "stream_recipe_ingest",
        "stream_request_selections",
    ],
)
def test_matches_spec_with_large_table_plans(spark, kitchen_dir, as_if_large, job):
    assert_matches_specification(spark, job, kitchen_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("recommend_batch", "recipe_catalog"),
        ("recommend_batch", "keyword_requests"),
        ("append_new_recipes", "recipe_catalog"),
        ("min_count_tradeoff", "recipe_catalog"),
        ("cleaning_stage_counts", "recipes_raw"),
        ("prepare_corpus_from_csv", "recipe_files"),
    ],
)
def test_matches_spec_with_empty_table(spark, tmp_path, job, table):
    assert_matches_specification(spark, job, kitchen.write(tmp_path, **{table: []}))
