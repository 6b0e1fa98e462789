from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Word2Vec
from pyspark.sql import functions as F

from stockpot.functions.matrices import normalize_rows
from stockpot.operators.embedding import TokenModel
from stockpot.operators.recommender import build_vector_index
from stockpot.operators.vector_checks import build_validated_model
from stockpot.plans.models import train
from stockpot.plans.models.replacement import align_model_versions, import_vectors
from stockpot.sources.catalogs import open_recommender
from stockpot.sources.models import load_model, require_same_model, save_model
from stockpot.sources.store import read_table
from stockpot.sources.tables import Tables
from tests import kitchen
from tests.by_hand import ByHand
from tests.comparing import assert_same_rows, to_rows


@pytest.fixture(scope="module")
def large(data_root) -> ByHand:
    return ByHand(data_root / "sf0.1")


def cooccurrence_similarity_gap(
    reference: ByHand, vectors: dict[str, list[float]]
) -> float:
    """Return the mean cosine similarity gap between common-token pairs with lift >= 2 and the rest."""
    top_tokens = [token for token, _ in reference.holders.most_common(100)]
    incidence = reference.holds(top_tokens)
    pairs = np.triu_indices(len(top_tokens), 1)
    expected_counts = np.outer(incidence.sum(axis=0), incidence.mean(axis=0))
    is_high_lift = (incidence.T @ incidence >= 2 * expected_counts)[pairs]
    unit_vectors = normalize_rows(np.array([vectors[token] for token in top_tokens]))
    similarities = (unit_vectors @ unit_vectors.T)[pairs]
    return similarities[is_high_lift].mean() - similarities[~is_high_lift].mean()


def assert_valid_vectors(vectors: list[list[float]]) -> None:
    matrix = np.array(vectors)
    assert (
        matrix.shape[1] == 100
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )


@pytest.mark.parametrize("odd", [[1.0], None])
def test_model_rejects_inconsistent_vector_lengths(spark, odd):
    rows = [("a", [1.0, 2.0]), ("b", odd)]
    vectors = spark.createDataFrame(rows, "token string, vector array<float>")
    with pytest.raises(ValueError, match="one length"):
        TokenModel(vectors).embed(
            vectors.select(F.array("token").alias("tokens")), "tokens"
        )


def test_save_model_overwrites_vectors_and_settings(spark, kitchen_dir, tmp_path):
    vectors = Tables(spark, kitchen_dir).model().vectors
    old_model = save_model(TokenModel(vectors, {"window": 1}), str(tmp_path))
    new_model = TokenModel(
        vectors.filter("token <> 'salt'"), {"window": 1, "steps": {"size": 0.5}}
    )
    save_model(new_model, str(tmp_path))
    require_same_model(new_model, load_model(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="differs"):
        require_same_model(TokenModel(new_model.vectors, old_model.settings), old_model)


def test_loaded_mllib_pipeline_matches_mllib_embeddings(spark, kitchen_dir, tmp_path):
    recipes = Tables(spark, kitchen_dir).catalog().select("rec_id", "ingredients")
    word2vec = Word2Vec(
        vectorSize=8, minCount=2, inputCol="ingredients", outputCol="mean"
    )
    pipeline = Pipeline(stages=[word2vec]).fit(recipes)
    pipeline.save(f"{tmp_path}/pipeline")
    expected = {
        row.rec_id: row.mean.toArray() for row in pipeline.transform(recipes).collect()
    }
    for row in build_vector_index(
        recipes, load_model(spark, f"{tmp_path}/pipeline")
    ).collect():
        assert row.vector == pytest.approx(expected[row.rec_id], abs=1e-9)


@pytest.mark.parametrize(
    ("job", "min_recipes"),
    [(train.train_ingredient_model, 1), (train.train_whole_list_model, 5)],
)
def test_training_on_edge_case_lists_produces_valid_vectors(
    spark, tmp_path, job, min_recipes
):
    single_token_recipes = [
        (-n, "", "", ["alone" if n % 2 else ""], "", "") for n in range(1, 11)
    ]
    data_dir = kitchen.write(
        tmp_path, recipe_catalog=kitchen.TABLES["recipe_catalog"] + single_token_recipes
    )
    recipe_counts = ByHand(data_dir).holders
    rows = job(spark, data_dir).collect()
    expected = [
        token
        for token, num_recipes in recipe_counts.items()
        if num_recipes >= min_recipes
    ]
    assert sorted(row.token for row in rows) == sorted(expected) and "" in expected
    assert_valid_vectors([row.vector for row in rows])


def test_training_learns_similar_vectors_for_cooccurring_tokens(spark, large):
    rows = train.train_ingredient_model(spark, str(large.folder)).collect()
    assert sorted(row.token for row in rows) == sorted(large.holders)
    assert sum(row.occurrences for row in rows) == sum(map(len, large.recipes.values()))
    assert_valid_vectors([row.vector for row in rows])
    assert (
        cooccurrence_similarity_gap(large, {row.token: row.vector for row in rows})
        >= 0.1
    )


def test_whole_list_training_learns_similar_vectors_for_cooccurring_tokens(
    spark, large
):
    rows = train.train_whole_list_model(spark, str(large.folder)).collect()
    assert_same_rows(
        [row[:2] for row in rows], [p for p in large.holders.items() if p[1] >= 5]
    )
    assert_valid_vectors([row.vector for row in rows])
    assert (
        cooccurrence_similarity_gap(large, {row.token: row.vector for row in rows})
        >= 0.2
    )


@pytest.mark.parametrize(
    "job",
    [
        train.train_whole_list_model,
        train.continue_model_training,
        train.infer_unknown_token_vectors,
        align_model_versions,
    ],
)
def test_model_saved_to_custom_folder_serves_recommendations(
    spark, kitchen_dir, tmp_path, job
):
    job(spark, kitchen_dir, model_folder=f"{tmp_path}/model")
    corpus_path = Tables(spark, kitchen_dir).catalog_path()
    recommender = open_recommender(spark, corpus_path, f"{tmp_path}/model")
    hits = recommender.recommend("bacon, carrots, onion, salt")
    assert [hit.score for hit in hits.collect()] == pytest.approx([1] * 5)


def test_continued_training_preserves_existing_tokens_and_embeds_new_ones(spark, large):
    rows = train.continue_model_training(spark, str(large.folder)).collect()
    assert_valid_vectors([row.vector for row in rows])
    existing_rows = [row for row in rows if not row.is_new]
    assert sorted(row.token for row in existing_rows) == sorted(large.model)
    assert 0.9 < min(row.agreement for row in existing_rows) < 1 - 1e-6
    assert all(
        row.vector == large.model[row.token].tolist()
        for row in existing_rows
        if row.recipes == 0
    )

    # Catalog recipes were not in the training data, but should still be similar to their new tokens.
    new_vectors = {
        row.token: row.vector / np.linalg.norm(row.vector) for row in rows if row.is_new
    }
    unit_vectors = large.units(large.recipes)
    pairs = [
        (vec, new_vectors[t])
        for key, vec in unit_vectors.items()
        for t in large.recipes[key]
        if t in new_vectors
    ]
    recipe_vecs, token_vecs = map(np.array, zip(*pairs))
    assert (recipe_vecs * token_vecs).sum(axis=1).mean() > recipe_vecs.mean(
        axis=0
    ) @ token_vecs.mean(axis=0) + 0.1


def test_infers_unknown_token_vectors_iteratively(spark, kitchen_dir):
    reference = ByHand(kitchen_dir)
    vectors, expected = dict(reference.model), []
    for iteration in count(1):
        contexts = {}
        for recipe_tokens in map(set, reference.recipes.values()):
            if known_vectors := [
                vectors[token] for token in recipe_tokens if token in vectors
            ]:
                for token in recipe_tokens - vectors.keys():
                    contexts.setdefault(token, []).append(
                        np.mean(known_vectors, axis=0)
                    )
        if not contexts:
            break
        vectors |= {token: np.mean(means, axis=0) for token, means in contexts.items()}
        expected += [
            (t, iteration, len(means), vectors[t].tolist())
            for t, means in contexts.items()
        ]
    expected += [
        (token, None, 0, None) for token in reference.holders.keys() - vectors.keys()
    ]
    assert {row[1] for row in expected} == {1, 2, 3, None}
    assert_same_rows(train.infer_unknown_token_vectors(spark, kitchen_dir), expected)


def test_every_candidate_vector_is_saved_or_quarantined(spark, kitchen_dir, tmp_path):
    candidates_df = Tables(spark, kitchen_dir).candidate_vectors()
    import_vectors(candidates_df, f"{tmp_path}/model", f"{tmp_path}/quarantine")
    saved_df = load_model(spark, f"{tmp_path}/model").vectors
    quarantined_df = read_table(spark, f"{tmp_path}/quarantine")
    assert {(row.token, row.reason) for row in quarantined_df.collect()} == {
        (None, "no_token"),
        ("milk", "no_vector"),
        ("short", "wrong_length"),
        ("miso", "not_finite"),
        ("zero", "zero_vector"),
        ("eggs", "conflict"),
    }
    valid_df = candidates_df.join(saved_df, ["token", "vector"])
    assert valid_df.count() + quarantined_df.count() == candidates_df.count()


def test_alignment_preserves_angles_and_finds_optimal_rotation(spark, kitchen_dir):
    saved_vectors = ByHand(kitchen_dir).model
    candidates = dict(
        build_validated_model(
            Tables(spark, kitchen_dir).candidate_vectors()
        ).vectors.collect()
    )
    rows = align_model_versions(spark, kitchen_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(token, token in saved_vectors) for token in candidates],
    )
    original, aligned = np.array(
        [(candidates[row.token], row.vector) for row in rows]
    ).swapaxes(0, 1)
    assert aligned @ aligned.T == pytest.approx(original @ original.T, abs=1e-8)

    is_anchor = np.array([row.is_anchor for row in rows])
    targets = np.array([saved_vectors[row.token] for row in rows if row.is_anchor])
    max_inner_product = np.linalg.norm(original[is_anchor].T @ targets, "nuc")
    assert (aligned[is_anchor] * targets).sum() == pytest.approx(max_inner_product)
    similarities = (normalize_rows(aligned[is_anchor]) * normalize_rows(targets)).sum(
        axis=1
    )
    assert [row.agreement for row in rows if row.is_anchor] == pytest.approx(
        similarities
    )
