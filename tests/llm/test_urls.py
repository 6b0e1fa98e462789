import random

import pytest

from stockpot.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlSettings,
    filter_urls,
    train_url_model,
)
from tests.llm.prose import make_sentence

RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "net", "/es/"),
    Rule(BLOCK, "net", "/es/"),
]
LABELLED_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def model(spark):
    # Train on synthetic URLs.
    rng = random.Random(0)
    rows = [(None, True), ("http://x.example", None)]
    for i in range(120):
        spam_prefix = rng.choice(["casino-", "pills-"]) * (i % 2)
        rows.append(
            (
                f"https://{spam_prefix}{make_sentence(rng, 1)}.example/{i}",
                bool(spam_prefix),
            )
        )
    return train_url_model(
        spark.createDataFrame(rows * 2, LABELLED_SCHEMA), UrlSettings(buckets=4096)
    )


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    expected_by_url = {
        "HTTP://WWW.Example.COM/en/A?b": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/#/x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://casino-example.com/en/": ("casino-example.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    for row in filter_urls(
        make_urls_df(spark, expected_by_url), model, RULES
    ).collect():
        expected = expected_by_url[row.url]
        assert (row.host, row.path, row.rule, row.verdict)[: len(expected)] == expected
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.score <= 1


def test_classifies_unseen_hosts_regardless_of_path_length(spark, model):
    hosts = [
        "casino-zuzu.example",
        "www.pills-vemi.example",
        "zuzu.example",
        "www.vemi.example",
    ]
    urls = [f"https://{host}/{path}" for path in ("7", "q?", "index") for host in hosts]
    verdicts = [
        row.verdict for row in filter_urls(make_urls_df(spark, urls), model).collect()
    ]
    assert verdicts == [BLOCK, BLOCK, ALLOW, ALLOW] * 3
    assert (
        0
        <= filter_urls(make_urls_df(spark, [urls[0] + "é/" * 100_000]), model)
        .first()
        .score
        <= 1
    )


def test_model_trained_on_empty_data_blocks_nothing(spark):
    model = train_url_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        filter_urls(make_urls_df(spark, ["http://casino.example/"]), model)
        .first()
        .verdict
        == ALLOW
    )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, model, data_root, capsys):
    pages_df = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    filter_urls(pages_df, model, RULES).select("verdict").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<url:string>" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
