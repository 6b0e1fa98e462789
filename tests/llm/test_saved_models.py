import numpy as np
import pytest

from stockpot.llm.__main__ import main
from stockpot.llm.byte_network import NetworkSettings, train_network
from stockpot.llm.language import LanguageModel
from stockpot.llm.saved_models import load_classifier, save_classifier
from stockpot.llm.toxicity import ToxicityModel
from stockpot.llm.urls import UrlModel, UrlSettings

NETWORK = train_network(
    np.eye(2, 8, dtype=np.uint8), np.arange(2), NetworkSettings(steps=1)
)


@pytest.mark.parametrize(
    "model",
    [
        LanguageModel(("aa", "bb"), NETWORK, 8),
        LanguageModel(("aa", "bb"), NETWORK, 8, scripts=(0, 97, 195)),
        LanguageModel((), None, 8),
        ToxicityModel((3, 5), np.array([7, 2**45 + 1]), np.array([0.1, -1 / 3]), -2.0),
        UrlModel(UrlSettings(buckets=2), (0.5, 1e-17, -1.0)),
    ],
)
def test_classifier_save_load_round_trip(spark, tmp_path, model):
    save_classifier(spark, model, f"{tmp_path}/model")
    loaded = load_classifier(spark, f"{tmp_path}/model")
    np.testing.assert_equal(vars(loaded), vars(model))
    assert repr(loaded) == repr(model)


def test_job_runs_from_command_line(spark, data_root, tmp_path):
    main(["quality_verdicts", f"{data_root}/sf0.001", f"{tmp_path}/verdicts"])
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == documents.count()
