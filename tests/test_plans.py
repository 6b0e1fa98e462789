"""Query plan regression tests for shuffles and joins that were previously bottlenecks."""

import re

import pytest

from stockpot.jobs import discover_jobs
from stockpot.operators.recommender import SearchLog
from stockpot.operators.similarity import VectorSearch
from stockpot.plans.search.keywords import MATCHES_BY_SOURCE, run_sql
from stockpot.plans.vocabulary.companions import similar_ingredients
from stockpot.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def shuffle_keys(plan: str) -> set[tuple[str, ...]]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return {tuple(re.findall(r"(\w+)#", key)) for key in keys}


def test_sql_over_scores_uses_single_pruned_scan_without_join(
    spark, kitchen_dir, plan_of
):
    recommender = Tables(spark, kitchen_dir).recommender()
    plan = plan_of(run_sql(recommender, "bacon", MATCHES_BY_SOURCE, min_score=0.6))
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
    )
    assert "struct<ingredients:array<string>,source:string>" in plan
    assert shuffle_keys(plan) == {("source",)}


def test_recipes_are_embedded_and_scored_in_one_python_stage(
    spark, kitchen_dir, plan_of
):
    tables = Tables(spark, kitchen_dir)
    hits = tables.recommender().answer(SearchLog(tables.requests()).searches())
    assert plan_of(hits).count("MapInArrow") == 1


def test_shared_recipes_are_counted_without_shuffling_by_recipe(
    spark, kitchen_dir, plan_of
):
    assert shuffle_keys(plan_of(similar_ingredients(spark, kitchen_dir))) == {
        ("token", "neighbor")
    }


@pytest.mark.parametrize(
    "job",
    [
        "promote_better_model",
        "selection_rank_metrics",
        "selected_recipe_details",
        "learn_answer_ranking",
        "recommendation_summary",
        "explain_recommendations",
        "recommend_batch",
        "export_recommendations",
    ],
)
def test_search_receives_packed_requests_and_recipes(
    spark, kitchen_dir, monkeypatch, job
):
    class SearchCalled(Exception):
        pass

    def stub_nearest(search, queries, *_):
        raise SearchCalled(dict(queries.dtypes)["vector"], search.vector_type)

    monkeypatch.setattr(VectorSearch, "nearest", stub_nearest)
    with pytest.raises(SearchCalled) as exc_info:
        discover_jobs()[job](spark, kitchen_dir)
    assert exc_info.value.args == ("binary", "binary")
