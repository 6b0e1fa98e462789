"""End-to-end CLI tests, from CSV to recommendations, on 12 recipes with hand-computed results."""

import json
from pathlib import Path

import pytest

from stockpot.cli import main
from stockpot.sources.catalogs import open_recommender, read_recipes
from stockpot.sources.models import load_model
from tests.comparing import assert_same_rows

RECIPES = """id,name,ingredients,steps,source
r01,Stew,"'onion', 'bacon', 'carrot'","Brown, then simmer.",a
r02,Stew again,"'carrot', 'onion', 'bacon'",Braise.,b
r03,Salad,"'carrot', 'parsley'","Brown, then simmer.",a
r04,,'parsley',Chop.,a
r05,Garnish,'parsley',Tear.,b
r06,"The ""best"" loaf","'baker's yeast', 'butter'",Bake.,b
r07,Soup,"'onion', 'carrot'",Boil.,a
r08,Rashers,"'bacon', 'onion', 'bacon'",Fry.,a
r09,Mystery,'saffron',Guess.,b
r10,Soup,'carrot',Blend.,b
r11,Sauce,'butter',Whisk.,a
r12,Rings,"'onion', ' minced'",Batter.,b
"""
VECTORS = {
    "bacon": [1.0, 0.0, 0.0],
    "onion": [0.0, 1.0, 0.0],
    "carrot": [0.0, 0.0, 1.0],
    "butter": [3.0, 4.0, 0.0],
    "parsley": [0.0, -1.0, 0.0],
    "bakers yeast": [-3.0, -4.0, 0.0],
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Write the corpus, model and index, and return their directories."""
    base_dir = tmp_path_factory.mktemp("stored")
    corpus_dir, model_dir, index_dir = (
        str(base_dir / name) for name in ("corpus", "model", "index")
    )
    (base_dir / "recipes.csv").write_text(RECIPES)
    spark.createDataFrame(
        VECTORS.items(), "token string, vector array<float>"
    ).write.parquet(model_dir)
    main(["prepare", str(base_dir / "recipes.csv"), corpus_dir])
    main(["index", corpus_dir, model_dir, index_dir])
    return corpus_dir, model_dir, index_dir


def test_prepare_cleans_corpus_and_assigns_sequential_ids(spark, stored):
    expected_ids = ["r01", "r06", "r07", "r08", "r09", "r10", "r11", "r12"]
    assert_same_rows(
        read_recipes(spark, stored[0]).select("rec_id", "id"), enumerate(expected_ids)
    )


@pytest.mark.parametrize(
    ("keywords", "expected"),
    [
        ("bacon, truffle", [(3, 0.894427), (6, 0.6)]),
        ("onion, carrot", [(2, 1.0), (0, 0.816497), (5, 0.707107), (7, 0.707107)]),
        (
            "bacon, onion, carrot, onion",
            [(0, 0.942809), (6, 0.898146), (2, 0.866025), (7, 0.816497), (3, 0.730297)],
        ),
        ("Bacon, bacon,onion", []),
    ],
)
def test_hits_are_sorted_by_descending_score(spark, stored, keywords, expected):
    hits = open_recommender(spark, *stored).recommend(keywords).collect()
    assert [(hit.rec_id, round(hit.score, 6)) for hit in hits] == expected


def test_recommend_prints_hits_without_preparation_notes(stored, capsys):
    main(
        [
            "recommend",
            *stored[:2],
            "--keywords",
            "onion",
            "--limit",
            "2",
            "--min-score",
            "0.75",
        ]
    )
    hits = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(hit["name"], hit["ingredients"]) for hit in hits] == [
        ("Rings", ["onion"]),
        ("Sauce", ["butter"]),
    ]


def test_train_saves_model_with_settings(spark, stored, tmp_path):
    main(["train", stored[0], str(tmp_path), "--vector-size", "8", "--min-count", "3"])
    model = load_model(spark, str(tmp_path))
    assert (model.size, model.settings["min_count"]) == (8, 3)
    assert {row.token for row in model.vectors.collect()} == {
        "bacon",
        "carrot",
        "onion",
    }


def test_export_writes_only_requested_day_partition(stored, kitchen_dir, tmp_path):
    requests_path = f"{kitchen_dir}/keyword_requests.parquet"
    options = ["--index", stored[2], "--day", "2024-03-10"]
    main(["export", *stored[:2], requests_path, str(tmp_path), *options])
    [partition_dir] = tmp_path.glob("request_day=*")
    assert partition_dir.name == "request_day=2024-03-10" and list(
        partition_dir.rglob("*.parquet")
    )


def test_jobs_run_by_name_on_stored_corpus_and_model(spark, stored, tmp_path):
    data_dir = str(Path(stored[0]).parent)
    output_dir = f"{tmp_path}/vocabulary"
    main(["run", "ingredient_vocabulary", data_dir, "--output", output_dir])
    unknown_tokens = (
        spark.read.parquet(output_dir).filter("NOT in_model").select("token")
    )
    assert_same_rows(unknown_tokens, [(" minced",), ("saffron",)])
