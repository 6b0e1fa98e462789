import numpy as np
import pytest

from stockpot.operators.embedding import TokenModel
from stockpot.operators.recommender import SearchLog
from stockpot.plans.search.batch import (
    approx_recommend_batch,
    recommend_from_compressed_index,
)
from stockpot.plans.search.other_tables import nearest_rows, recommend_baskets
from stockpot.sources.store import read_table
from stockpot.sources.tables import Tables
from tests.by_hand import ByHand, top_k
from tests.comparing import assert_same_rows, to_rows


def assert_high_recall(hits_df, scores: dict[int, dict[int, float]]) -> None:
    """Assert that hits have exact scores, correct ranks and at least 90% recall, allowing ties."""
    rankings = {key: {} for key in scores}
    rows = to_rows(hits_df)
    for key, _, item, _ in rows:
        rankings[key][item] = scores[key][item]
    assert_same_rows(
        rows, [(key, *hit) for key, hits in rankings.items() for hit in top_k(hits)]
    )
    exact = {key: top_k(row) for key, row in scores.items()}
    num_relevant = sum(score >= exact[key][-1][2] - 1e-9 for key, _, _, score in rows)
    assert num_relevant >= 0.9 * sum(map(len, exact.values())) > 0


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, kitchen_dir, data_root) -> str:
    return kitchen_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_scoring_prunes_columns_and_applies_top_k_before_shuffle(
    spark, kitchen_dir, capsys
):
    tables = Tables(spark, kitchen_dir)
    tables.recommender().answer(SearchLog(tables.requests()).searches()).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<rec_id:bigint,ingredients:array<string>>" in plan
    assert "row_number(), 5, Partial" in plan
    assert (
        "Join" not in plan and "Cartesian" not in plan and "BatchEvalPython" not in plan
    )


def test_approximate_search_has_high_recall(spark, data_dir):
    reference = ByHand(data_dir)
    assert_high_recall(
        approx_recommend_batch(spark, data_dir), reference.scores(reference.requests)
    )


def test_compressed_index_closely_matches_exact_search(spark, data_dir):
    reference = ByHand(data_dir)
    scores = reference.scores(reference.requests)
    hits = recommend_from_compressed_index(spark, data_dir).collect()
    exact = {(key, item) for key, row in scores.items() for _, item, _ in top_k(row)}
    assert len(exact & {(hit.request_id, hit.rec_id) for hit in hits}) > 0.97 * len(
        exact
    )
    assert all(
        abs(hit.score - scores[hit.request_id][hit.rec_id]) < 0.005 for hit in hits
    )


def test_reports_invalid_embeddings_and_dimensions(spark, kitchen_dir):
    df = (
        Tables(spark, kitchen_dir)
        .read("embeddings")
        .filter("coalesce(size(embedding), 0) < 8")
    )
    _, report_df = nearest_rows(df, "vec_id", "embedding", 5, 0.3)
    expected = [
        (True, 3, 10),
        (True, 5, 1),
        (False, 3, 2),
        (False, 0, 1),
        (False, None, 1),
    ]
    assert_same_rows(report_df, expected)


def test_baskets_are_deduplicated_but_keep_repeated_tokens(spark):
    vectors = [("nut", [1.0, 0.0]), ("bolt", [0.0, 1.0])]
    model = TokenModel(
        spark.createDataFrame(vectors, "token string, vector array<double>")
    )
    orders = [
        ["gear"],
        ["nut", "bolt", "nut", "gear"],
        ["bolt", None, "nut"],
        ["nut", "bolt"],
    ]
    items = [
        (key, token) for key, tokens in enumerate(orders, start=2) for token in tokens
    ]
    order_lines_df = spark.createDataFrame(items, "order_key long, token string")
    hits_df = recommend_baskets(order_lines_df, model, "nut")
    expected = [
        (1, 3, 0.8**0.5, ["bolt", "gear", "nut", "nut"]),
        (2, 4, 0.5**0.5, ["bolt", "nut"]),
    ]
    assert_same_rows(hits_df, expected)
