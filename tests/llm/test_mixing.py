from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm.jobs import source_mix
from stockpot.llm.mixing import MixSettings, apply_mix, cyclic_weights, plan_mix
from stockpot.llm.subset_sum import closest_sum, fit_budget
from tests.comparing import assert_same_rows, to_rows
from tests.llm.by_hand import mix_targets, words
from tests.llm.prose import EDGE_CASE_TEXTS

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark, draw):
    sources = draw.choices(
        ["b", "Z", "é", "", "🍲", "ｚ", None], [9, 4, 3, 1, 2, 2, 5], k=1200
    )
    rows = [("w " * draw.randint(1, 40), source) for source in sources]
    rows += [(text, "b") for text in EDGE_CASE_TEXTS[:-1] + ["one hot text"] * 600] + [
        (None, "void")
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )


def assert_matches_mix_targets(plan, docs):
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    rows = plan.collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(words(docs_by_id[row.doc_id].text))
        assert row.source == docs_by_id[row.doc_id].source
        assert row.taken in (0, row.size, 2 * row.size)
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = mix_targets(source_sizes)
    assert len(rows) == len(docs_by_id) and dict(sampled_sizes) == pytest.approx(
        targets, abs=0.51
    )
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 5)), max_size=4),
    st.integers(0, 200),
)
def test_closest_sum_is_optimal(items, budget):
    lengths, counts = np.array(items, np.int64).reshape(-1, 2).T
    selected_counts = closest_sum(lengths, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    min_error = min(abs(lengths @ candidate - budget) for candidate in candidates)
    assert abs(lengths @ selected_counts - budget) == min_error
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()


@pytest.mark.parametrize("share", [0.001, 0.3, 0.999999])
def test_fits_large_budget_exactly_without_length_bias(share):
    lengths = np.random.default_rng(0).permutation(np.arange(1, 20_000))
    counts = np.maximum(1, 10**11 // lengths**3)
    budget = int(share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    assert (
        lengths @ selected_counts == budget
        and ((0 <= selected_counts) & (selected_counts <= counts)).all()
    )
    assert selected_counts[counts == 1].mean() == pytest.approx(share, abs=0.03)


def test_every_source_meets_its_target_word_count(docs):
    assert_matches_mix_targets(plan_mix(docs, cyclic_weights(docs)), docs)


def test_plan_depends_on_seed_but_not_partitioning(docs):
    weights = cyclic_weights(docs)
    plan = to_rows(plan_mix(docs, weights))
    assert_same_rows(plan_mix(docs.repartition(7), weights), plan)
    assert set(to_rows(plan_mix(docs, weights, MixSettings(seed=1)))) != set(plan)


def test_excludes_unweighted_source_and_upsamples_others(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "x"), (2, "c", "x"), (3, "d e f", "y")], DOCUMENTS_SCHEMA
    )
    weights = spark.createDataFrame(
        [("x", 1), ("x", None), ("z", 3)], "source string, weight int"
    )
    assert_same_rows(
        apply_mix(docs, plan_mix(docs, weights)), [(1, "a b", "x"), (2, "c", "x")] * 2
    )


def test_meets_targets_on_generated_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    assert_matches_mix_targets(source_mix(spark, f"{data_root}/sf0.1"), docs)
