import random
import re
import unicodedata
from collections import Counter

import numpy as np
from stockpot.operators.spelling import within_edit_distance
from stockpot.plans.vocabulary.companions import ingredient_centrality
from stockpot.plans.vocabulary.spellings import (
    suggest_known_tokens,
    token_spelling_variants,
)
from tests.by_hand import ByHand, edit_distance
from tests.comparing import assert_same_rows


def test_spelling_variants_are_grouped_by_normalized_form(spark, kitchen_dir):
    doc_freq = ByHand(kitchen_dir).holders
    variants = {}
    for token in doc_freq:
        cleaned = re.sub(r"[\[\]‘’]", "", unicodedata.normalize("NFKC", token).lower())
        variants.setdefault(re.sub("[ \t\r\n]+", " ", cleaned).strip(" "), []).append(
            token
        )
    expected = [
        (
            token,
            form,
            doc_freq[token],
            len(tokens),
            min(tokens, key=lambda t: (-doc_freq[t], t)),
        )
        for form, tokens in variants.items()
        for token in tokens
        if len(tokens) > 1
    ]
    assert {form for _, form, *_ in expected} == {"bacon", "miso", "crème fraîche"}
    assert_same_rows(token_spelling_variants(spark, kitchen_dir), expected)


def test_suggests_nearest_known_token_for_unknown_keywords(spark, kitchen_dir):
    reference = ByHand(kitchen_dir)
    counts = Counter(
        token for tokens in reference.requests.values() for token in set(tokens)
    )
    expected = [
        (t, n, *reference.did_you_mean(t))
        for t, n in counts.items()
        if t not in reference.model
    ]
    assert_same_rows(suggest_known_tokens(spark, kitchen_dir), expected)


def test_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(0)
    query_tokens, known_tokens = (
        sorted({"".join(rng.choices("ab豆🍅", k=rng.randrange(9))) for _ in range(250)})
        for _ in range(2)
    )
    matches_df = within_edit_distance(
        spark.createDataFrame(zip(query_tokens), "typed string"),
        spark.createDataFrame(zip(known_tokens), "known string"),
        2,
    )
    distances = (
        (a, b, edit_distance(a, b)) for a in query_tokens for b in known_tokens
    )
    assert_same_rows(matches_df, [pair for pair in distances if pair[2] <= 2])


def test_centrality_matches_pagerank_stationary_distribution(spark, kitchen_dir):
    reference = ByHand(kitchen_dir)
    tokens = sorted(set(reference.holders) - {""})
    incidence = reference.holds(tokens)
    weights = (incidence.T @ incidence) * (1 - np.eye(len(tokens)))
    degrees = np.count_nonzero(weights, axis=1)
    assert 0 in degrees
    weights[degrees == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(tokens), 0.15 / len(tokens))
    pagerank = np.linalg.solve(
        np.eye(len(tokens)) - 0.85 * transition_matrix.T, teleport_probs
    )
    expected = zip(tokens, degrees.tolist(), pagerank.tolist())
    assert_same_rows(ingredient_centrality(spark, kitchen_dir), expected)
