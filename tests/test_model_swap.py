"""Tests for shuffle behavior and edge cases when replaying searches against two models."""

import pytest

from stockpot.operators.recommender import Recommender
from stockpot.operators.sizing import count_task_slots, ensure_joint_parallelism
from stockpot.plans.models.replacement import model_swap_impact
from stockpot.sources.tables import Tables
from stockpot.specifications import load_specification
from tests import kitchen
from tests.comparing import assert_matches_sql, assert_same_rows

NOW = kitchen.START_TIME


@pytest.mark.parametrize(
    ("splits", "scans", "tasks"),
    [(1, 1, 4), (3, 1, 4), (1, 2, 4), (2, 2, 2), (9, 2, 9)],
)
def test_repartitions_only_when_scans_leave_cores_idle(spark, splits, scans, tasks):
    df = ensure_joint_parallelism(spark.range(100, numPartitions=splits), scans)
    assert df.rdd.getNumPartitions() == tasks


def test_both_models_skip_catalog_repartition_and_use_numeric_search_ids(
    spark, kitchen_dir, tmp_path, monkeypatch, capsys
):
    num_partitions = count_task_slots(spark) // 2
    catalog_dir = str(tmp_path / "catalog")
    Tables(spark, kitchen_dir).catalog().repartition(num_partitions).write.parquet(
        catalog_dir
    )
    results, original_answer = [], Recommender.answer

    def spy_answer(recommender, searches):
        results.append(original_answer(recommender, searches))
        return results[-1]

    monkeypatch.setattr(Tables, "catalog", lambda _: spark.read.parquet(catalog_dir))
    monkeypatch.setattr(Recommender, "answer", spy_answer)
    report = model_swap_impact(spark, kitchen_dir)
    assert_matches_sql(report, load_specification("model_swap_impact"), kitchen_dir)
    for hits in results:
        hits.explain()
        assert "RoundRobinPartitioning" not in capsys.readouterr().out
    assert [hits.dtypes[0] for hits in results] == [("search", "bigint")] * 2


def test_preserves_rows_for_null_and_repeated_requests(spark, tmp_path):
    requests = [(1, "east"), (1, "east"), (2, "east"), (2, "west"), (None, "west")]
    requests += [(3, None), (4, ""), (5, "east, west")]
    east, west = (kitchen.MODEL[token] for token in ("east", "west"))
    token_lists = [["east"], ["west"], None, []]
    data_dir = kitchen.write(
        tmp_path,
        token_vectors=[("east", east), ("west", west)],
        candidate_vectors=[("east", east), ("west", east), (None, west)],
        recipe_catalog=[
            (n, "id", "Dish", tokens, "Stir.", "s")
            for n, tokens in enumerate(token_lists)
        ],
        keyword_requests=[(n, 1, NOW, NOW, text, None) for n, text in requests],
    )
    expected = [(n, [hit], [0, 1], 1) for n, hit in [(1, 0), (2, 0), (2, 1), (None, 1)]]
    expected += [(3, [], [], 0), (4, [], [], 0), (5, [], [0, 1], 0)]
    assert_same_rows(model_swap_impact(spark, data_dir), expected)


def test_returns_empty_report_without_requests(spark, tmp_path):
    assert model_swap_impact(
        spark, kitchen.write(tmp_path, keyword_requests=[])
    ).isEmpty()
