import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpot.llm.byte_network import ByteNetwork, NetworkSettings, train_network
from stockpot.llm.jobs import language_predictions
from stockpot.llm.language import identify_language, train_language_model
from tests.llm.prose import SYLLABLES, make_sentence, table

FAST_SETTINGS = NetworkSettings(steps=80)


@pytest.fixture
def labelled(spark, draw):
    rows = [
        (make_sentence(draw, 60, language), language)
        for language in [*SYLLABLES, "aa", "aa"] * 20
    ]
    rows += [(None, "zz"), ("123", "zz"), ("some words", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(40, 250, size=(6, 12))
    labels = np.arange(6) % 3
    trained = train_network(
        windows, labels, NetworkSettings(filters_per_width=2, steps=3)
    )
    assert np.count_nonzero(trained.filters, axis=0).tolist() == [
        16,
        16,
        24,
        24,
        32,
        32,
    ]
    network = ByteNetwork(*(param.astype(np.float64) for param in trained))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.predict(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-4 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=0.02, abs=1e-8
        )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, draw, labelled
):
    model = train_language_model(labelled, settings=FAST_SETTINGS)
    assert model.languages == tuple(SYLLABLES)
    mixed_text = (
        f"{make_sentence(draw, 20_000, 'aa')} {make_sentence(draw, 50_000, 'bb')}"
    )
    texts = [make_sentence(draw, 8, language) for language in SYLLABLES] + [
        mixed_text,
        None,
        "",
        "1 ² 🍲",
    ]
    rows = identify_language(table(spark, texts), model).drop("text").collect()
    assert [row.lang_pred for row in rows] == [*SYLLABLES, "bb", "und", "und", "und"]
    assert [row.score for row in rows] == pytest.approx(
        [1, 1, 1, 0.77, 0, 0, 0], abs=0.1
    )


def test_model_is_independent_of_partitioning(labelled):
    first, second = (
        train_language_model(labelled.repartition(n), 200, FAST_SETTINGS)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_all_texts_are_undetermined_without_training_examples(labelled):
    model = train_language_model(labelled.filter("lang IS NULL"))
    predictions = (
        identify_language(labelled, model).select("lang_pred", "score").distinct()
    )
    assert list(map(tuple, predictions.collect())) == [("und", 0.0)]


def test_predictions_are_accurate_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    predictions = language_predictions(spark, f"{data_root}/sf0.01").filter("held_out")
    predictions = predictions.join(docs, "doc_id")
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
