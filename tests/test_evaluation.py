import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stockpot.plans.evaluation.answer_ranking import (
    build_hit_features,
    train_and_validate,
    learn_answer_ranking,
    predict_selections,
)
from stockpot.sources.tables import Tables
from tests.by_hand import ByHand, top_k
from tests.comparing import assert_same_rows, to_rows


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def log_loss(probabilities: np.ndarray | float, labels: np.ndarray) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_learned_ranking_beats_baseline_on_held_out_days(spark, data_root):
    reference = ByHand(data_root / "sf0.1")
    request_dates = {
        row["request_id"]: row["requested_at"].date()
        for row in reference.rows("keyword_requests")
    }
    split_date = sorted(set(request_dates.values()))[-3]
    held_out = {
        key: tokens
        for key, tokens in reference.requests.items()
        if request_dates[key] >= split_date
    }
    recipe_names = {
        row["rec_id"]: row["name"] for row in reference.rows("recipe_catalog")
    }
    selections = {
        (row["request_id"], row["name"]) for row in reference.rows("recipe_selections")
    }
    expected = [
        (key, rec_id, score, (key, recipe_names[rec_id]) in selections)
        for key, scores in reference.scores(held_out).items()
        for _, rec_id, score in top_k(
            {item: score for item, score in scores.items() if score > 0.5}
        )
    ]
    rows = to_rows(learn_answer_ranking(spark, str(reference.folder)))
    assert_same_rows([row[:4] for row in rows], expected)

    _, _, scores, selected, probabilities = map(np.array, zip(*rows))
    assert roc_auc(probabilities, selected) >= roc_auc(scores, selected)
    assert log_loss(probabilities, selected) < log_loss(selected.mean(), selected)


def test_held_out_selections_do_not_leak_into_saved_model(spark, kitchen_dir, tmp_path):
    tables = Tables(spark, kitchen_dir)
    is_held_out = F.col("request_id") % 2 == 0
    hits = build_hit_features(tables.requests("requested_at"), tables.recommender())
    hits = hits.withColumn("held_out", is_held_out)
    expected_df = train_and_validate(
        hits, tables.selections().filter(~is_held_out), f"{tmp_path}/blind"
    )
    train_and_validate(hits, tables.selections(), f"{tmp_path}/usual")
    actual_df = predict_selections(
        PipelineModel.load(f"{tmp_path}/usual"), hits.filter("held_out")
    )
    columns = ("request_id", "rec_id", "probability")
    assert_same_rows(actual_df.select(*columns), to_rows(expected_df.select(*columns)))
