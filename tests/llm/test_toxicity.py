import pytest
from pyspark.sql import functions as F

from stockpot.llm.jobs import toxicity_scores
from stockpot.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity_model
from tests.llm.prose import EDGE_CASE_TEXTS, make_sentence, table

# Made-up insults.
INSULTS = ["grubfink", "blörgwit"]


@pytest.fixture
def docs(spark, draw):
    insults = [f" {INSULTS[n % 8 // 4]} " if n % 4 == 0 else " " for n in range(200)]
    return table(
        spark,
        [
            make_sentence(draw, 20) + insult + make_sentence(draw, 20)
            for insult in insults
        ],
    )


@pytest.fixture
def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))


def test_flags_insults_at_any_position_but_not_edge_case_texts(
    spark, draw, docs, labels
):
    long_text = make_sentence(draw, 60_000)
    toxic = [
        "GRUBFINK!",
        "Blörgwit.",
        f"{long_text} grubfink",
        f"{long_text[:32_763]} grubfink {long_text}",
    ]
    # Fragments of an insult in adjacent rows must not match across row boundaries.
    clean = [long_text, "gr", "ub", "fi", "nk", *EDGE_CASE_TEXTS]
    model = train_toxicity_model(docs, labels)
    rows = (
        score_toxicity(table(spark, toxic + clean).coalesce(1), model)
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row.score <= 1 for row in rows)


def test_surrounding_symbols_do_not_change_insult_score(spark, docs, labels):
    texts_df = table(spark, ["grubfink", "**grubfink**", "#grubfink%%%", "<grubfink|"])
    scores = score_toxicity(texts_df, train_toxicity_model(docs, labels)).collect()
    assert len({row.score for row in scores}) == 1


def test_downsampling_preserves_minority_class(spark, draw):
    texts = [
        make_sentence(draw, 10) + " grubfink" * (n % 200 == 0) for n in range(4000)
    ]
    docs = table(spark, texts).withColumn(
        "toxic", (F.col("doc_id") % 200 == 0).cast("int")
    )
    model = train_toxicity_model(docs, docs, ToxicitySettings(max_examples=100))
    assert score_toxicity(docs, model).filter("predicted != toxic").isEmpty()


def test_scores_are_calibrated_to_class_prior_before_sampling(spark):
    docs = table(spark, ["alike"] * 4000).withColumn("toxic", F.col("doc_id") % 10 == 0)
    model = train_toxicity_model(docs, docs, ToxicitySettings(max_examples=400))
    assert score_toxicity(docs, model).first().score == pytest.approx(0.1, abs=0.005)


def test_training_ignores_null_and_duplicate_labels(spark, docs, labels):
    invalid_labels = spark.createDataFrame(
        [(None, 1), (1, None), (0, 0), (10**6, 1)], "id long, toxic int"
    )
    baseline_model = train_toxicity_model(docs, labels)
    noisy_model = train_toxicity_model(
        docs.repartition(3), labels.union(labels).union(invalid_labels)
    )
    assert noisy_model.weights == pytest.approx(baseline_model.weights, abs=1e-4)


@pytest.mark.parametrize("examples", [0, 3])
def test_model_has_no_ngrams_with_too_few_examples(docs, labels, examples):
    model = train_toxicity_model(docs, labels, ToxicitySettings(max_examples=examples))
    assert len(model.ngrams) == 0
    assert score_toxicity(docs, model).select("score").distinct().count() == 1


def test_predicts_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores = (
        toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    flag_rate_by_label = dict(scores.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01
