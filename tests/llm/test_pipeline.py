from collections import Counter

import pytest

import corpus_pipeline
from stockpot.llm.tokenizing import decode_documents
from tests.comparing import assert_same_rows
from tests.llm.by_hand import mix_targets, words
from tests.llm.prose import EDGE_CASE_TEXTS, edited, make_sentence
from tests.llm.test_awkward_tables import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_every_stage_takes_effect(spark, draw, vocabulary, tmp_path):
    languages = ["aa", "bb"] * 45
    texts = [
        make_sentence(draw, draw.randint(150, 250), language) for language in languages
    ]
    sources = ["x"] * 20 + ["y"] * 20 + ["z"] * 50
    rows = list(zip(range(90), texts, languages, sources))
    texts_to_drop = [
        "1 2 3",
        None,
        texts[0].replace(" ", "\n"),
        edited(draw, texts[2], 1),
    ]
    rows += [
        (100 + number, text, "aa", "x") for number, text in enumerate(texts_to_drop)
    ]
    docs = spark.createDataFrame([(*row, 0) for row in rows], DOCUMENTS_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    output_rows = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), vocabulary
    ).collect()
    assert all(row.doc_id < 90 and row.text == texts[row.doc_id] for row in output_rows)
    source_sizes, sampled_sizes = Counter(), Counter()
    for text, source in zip(texts, sources):
        source_sizes[source] += len(words(text))
    for row in output_rows:
        sampled_sizes[row.source] += len(words(row.text))
    assert dict(sampled_sizes) == pytest.approx(mix_targets(source_sizes), abs=0.51)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("language_id", [1, 1, 4, None]),
        ("exact_dedup", [1, 2, 4]),
        ("near_dedup", [1, 2, 3, 4]),
        ("mix_sources", [1, 1, 4]),
        ("tokenize", [1, 1, 2, 3, 4, None]),
    ],
)
def test_stages_handle_edge_case_rows_as_documented(spark, stage, ids):
    rows = [(1, "some words", "aa", "x", 10)] * 2 + [
        (2, *[None] * 4),
        (3, "", "aa", "x", 0),
    ]
    rows += [(4, EDGE_CASE_TEXTS[-1], None, None, None), (None, "no id", "aa", "x", 5)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    result = STAGES[stage](spark, docs, "")
    assert_same_rows([row[:1] for row in result.collect()], zip(ids))
    assert stage == "tokenize" or result.columns == docs.columns


def test_drops_texts_in_scripts_without_training_examples(spark, draw):
    rows = [
        (make_sentence(draw, 60, language), language) for language in ["aa", "bb"] * 20
    ]
    known_script_texts = [
        f"{make_sentence(draw, 60)} {make_sentence(draw, 5, 'cc')}",
        make_sentence(draw, 20) + " 🍲—" * 10,
    ]
    unseen_script_texts = [
        make_sentence(draw, 60, "cc"),
        "豆腐と味噌" * 30,
        "καλημέρα κόσμε " * 20,
    ]
    rows += [(text, None) for text in known_script_texts + unseen_script_texts]
    docs = spark.createDataFrame(
        [(n, *row, "x", 0) for n, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    retained_texts = {
        row.text for row in STAGES["language_id"](spark, docs, "").collect()
    }
    assert [
        text for text, _ in rows if text not in retained_texts
    ] == unseen_script_texts


def test_drops_only_texts_without_letters_when_no_language_labels_exist(spark):
    docs = spark.createDataFrame(
        [(1, "words", *[None] * 3), (2, "12", *[None] * 3)], DOCUMENTS_SCHEMA
    )
    assert [row.doc_id for row in STAGES["language_id"](spark, docs, "").collect()] == [
        1
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
