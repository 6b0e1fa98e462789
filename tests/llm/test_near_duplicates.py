import numpy as np
import pyarrow.parquet as pq
import pytest

from stockpot.llm import near_duplicates as search
from stockpot.llm import superminhash
from stockpot.llm.batches import Ragged, map_groups, lengths_to_offsets
from stockpot.llm.jobs import near_duplicate_groups
from stockpot.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from stockpot.llm.superminhash import draw_slot_values, compute_signatures
from tests.comparing import assert_same_rows, to_rows
from tests.llm.by_hand import group_near_duplicates
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    edited,
    make_sentence,
    assign_random_ids,
    table,
)


def to_ragged(sets: list[np.ndarray]) -> Ragged:
    return Ragged(
        np.concatenate(sets), lengths_to_offsets([len(elements) for elements in sets])
    )


def assert_grouped(actual, texts, min_percent=85):
    groups = group_near_duplicates(texts, min_percent)
    expected = [
        (doc_id, *group, doc_id == group[1]) for doc_id, group in groups.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("at_once", [7, 1 << 16])
def test_early_termination_does_not_change_signatures(monkeypatch, at_once):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", at_once)
    rng, n_slots = np.random.default_rng(0), 16
    sets = [
        rng.integers(2**63, size=size).astype(np.uint64) for size in (1, 2, 9, 150, 30)
    ]
    for elements, signature in zip(sets, compute_signatures(to_ragged(sets), n_slots)):
        slot_values = [[] for _ in range(n_slots)]
        for element in elements.reshape(-1, 1):
            permutation = list(range(n_slots))
            for step in range(n_slots):
                [swap_index], [value] = draw_slot_values(element, step, n_slots)
                permutation[step], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[step],
                )
                slot_values[permutation[step]].append(value)
        assert signature.tolist() == list(map(min, slot_values))


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**63, size=(2000, 40)).astype(np.uint64)
    left, right = (
        compute_signatures(to_ragged(list(subsets)), 64)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 64


def test_threshold_is_inclusive_and_short_or_edge_case_texts_are_handled(spark):
    words = [f"w{number}" for number in range(104)]
    other_words = [f"v{number}" for number in range(104)]
    texts = [
        " ".join(tokens)
        for tokens in (words, words[:89], other_words, other_words[:88])
    ]
    texts += ["A b", "a\nB", "a b c", "É", "é", *EDGE_CASE_TEXTS * 2]
    groups = group_near_duplicates(dict(enumerate(texts)))
    assert [groups[doc_id][1] for doc_id in range(9)] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    actual = near_duplicates(table(spark, texts), NearDuplicateSettings(min_percent=85))
    assert_grouped(actual, dict(enumerate(texts)))


def test_finds_all_duplicates_in_oversized_buckets(spark, draw, as_if_large):
    original = make_sentence(draw, 150)
    passage = make_sentence(draw, 100)
    texts = [edited(draw, original, draw.randint(1, 5)) for _ in range(150)]
    texts += [edited(draw, text, 1) for text in texts[:60]] + [texts[0]] * 200
    texts += [
        f"{passage} {make_sentence(draw, draw.randint(5, 20))}" for _ in range(80)
    ]
    for _ in range(40):
        texts.append(edited(draw, texts[-1], 1))
    texts = assign_random_ids(draw, texts)
    actual = near_duplicates(table(spark, texts), NearDuplicateSettings(crowd=16))
    assert_grouped(actual, texts, min_percent=80)


def test_avoids_all_pairs_comparison_for_pages_sharing_a_template(
    spark, draw, monkeypatch
):
    template = make_sentence(draw, 200)
    row_counts = []
    texts = [
        f"{template} {make_sentence(draw, draw.randint(10, 80))}" for _ in range(1200)
    ]

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(search, "map_groups", map_groups_spy)
    monkeypatch.setattr(search, "_MAX_BLOCK", 8)
    actual = near_duplicates(table(spark, texts), NearDuplicateSettings(crowd=8))
    assert_grouped(actual, dict(enumerate(texts)), min_percent=80)
    assert len(row_counts) == 3 and sum(row_counts[1:]) < 2 * len(texts)


def test_matches_brute_force_on_generated_documents(spark, data_root):
    documents = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    texts = dict(to_rows(documents.select(["doc_id", "text"])))
    assert_grouped(near_duplicate_groups(spark, f"{data_root}/sf0.01"), texts)
