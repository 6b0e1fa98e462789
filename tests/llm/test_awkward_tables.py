"""Test every operator on empty input and on input with nulls, duplicates and conflicting columns."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from stockpot.llm.boilerplate import remove_boilerplate
from stockpot.llm.byte_network import NetworkSettings
from stockpot.llm.documents import deduplicate_by_id
from stockpot.llm.exact_duplicates import exact_duplicates
from stockpot.llm.language import identify_language, train_language_model
from stockpot.llm.mixing import cyclic_weights, plan_mix
from stockpot.llm.near_duplicates import near_duplicates
from stockpot.llm.pieces import load_vocabulary
from stockpot.llm.quality import judge_quality
from stockpot.llm.repeated_passages import remove_repeated_passages
from stockpot.llm.tokenizing import encode_documents
from stockpot.llm.toxicity import score_toxicity, train_toxicity_model
from stockpot.llm.urls import UrlSettings, filter_urls, train_url_model
from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, url string, toxic int"
)
ROWS = [(1, "some words", "aa", "s", "http://a.example/", 0)] * 2
ROWS += [(1, None, "aa", "s", "x", 1), (2, *[None] * 5), (None, "no id", *[None] * 4)]
CONFLICTING_COLUMNS = (
    "score kept size count rank row key line lines bucket block start bytes spans host band "
    "digest n_shingles keep_id token_ids lang_pred dropped_id wanted_id col a.b"
).split()


def toxicity(docs):
    return score_toxicity(docs, train_toxicity_model(docs, docs))


def language(docs):
    return identify_language(
        docs, train_language_model(docs, settings=NetworkSettings(steps=2))
    )


def urls(docs):
    labelled = docs.withColumn("blocked", F.col("toxic") == 1)
    return filter_urls(
        docs, train_url_model(labelled, UrlSettings(buckets=64, max_steps=2))
    )


def tokens(docs):
    return encode_documents(docs, load_vocabulary())


def mix(docs):
    return plan_mix(docs, cyclic_weights(docs))


ROW_LEVEL_STAGES = [toxicity, language, judge_quality, urls, tokens]
DOCUMENT_LEVEL_STAGES = [
    remove_boilerplate,
    exact_duplicates,
    remove_repeated_passages,
    near_duplicates,
    mix,
]


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(F.lit("in the way").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture
def docs_of(spark):
    return partial(spark.createDataFrame, schema=DOCUMENTS_SCHEMA)


@pytest.mark.parametrize("operator", ROW_LEVEL_STAGES + DOCUMENT_LEVEL_STAGES)
def test_empty_input_returns_no_rows(docs_of, operator):
    assert operator(docs_of([])).collect() == []


@pytest.mark.parametrize("operator", ROW_LEVEL_STAGES)
def test_preserves_rows_and_overwrites_conflicting_columns(docs_of, operator):
    baseline = operator(docs_of(ROWS))
    actual = operator(with_conflicting_columns(docs_of(ROWS)))
    assert sorted(actual.columns) == sorted({*baseline.columns, *CONFLICTING_COLUMNS})
    assert_same_rows(actual.select(*baseline.columns), map(tuple, baseline.collect()))
    assert_same_rows([row[:6] for row in actual.collect()], ROWS)


@pytest.mark.parametrize("operator", DOCUMENT_LEVEL_STAGES)
def test_deduplicates_ids_and_ignores_extra_columns(docs_of, operator):
    actual = operator(with_conflicting_columns(docs_of(ROWS)))
    assert_same_rows(
        actual, map(tuple, operator(docs_of([ROWS[0], ROWS[3]])).collect())
    )


def test_deduplicate_by_id_keeps_first_row_ordered_by_text(docs_of):
    same_id_rows = [
        (1, "other words", "bb", *[None] * 3),
        (1, "other words", "aa", *[None] * 3),
    ]
    assert_same_rows(
        deduplicate_by_id(docs_of(ROWS + same_id_rows)), [same_id_rows[1], ROWS[3]]
    )
