"""Tests for the shuffle volume, checkpointing and memory usage of large searches."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from stockpot.functions.matrices import to_list_array, normalize_rows
from stockpot.jobs import discover_jobs
from stockpot.operators import cells, shipping
from stockpot.operators.ceilings import ScoreBounds
from stockpot.operators.joins import lookup_join_derived
from stockpot.operators.packing import Packing, pack
from stockpot.operators.recommender import Recommender
from stockpot.operators.similarity import VectorSearch
from stockpot.operators.tiles import Block, best_matches, item_blocks
from stockpot.session import configured
from stockpot.settings import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from tests.by_hand import top_k
from tests.comparing import assert_same_rows

TOKEN_VECTORS = np.random.default_rng(0).normal(size=(12, 16))


def make_packed_lists(
    key: str, lengths: np.ndarray, seed: int, tokens: np.ndarray = TOKEN_VECTORS
):
    """Return a table of random packed lists of ``tokens`` and the unit vector of each list."""
    offsets = np.append(0, np.cumsum(lengths))
    positions = np.random.default_rng(seed).integers(len(tokens), size=offsets[-1])
    columns = {
        key: np.arange(len(lengths)),
        "vector": pack(positions, offsets, len(tokens)),
    }
    return pa.table(columns), normalize_rows(
        np.add.reduceat(tokens[positions], offsets[:-1])
    )


def make_local_packing(tokens: np.ndarray) -> Packing:
    return Packing(
        SimpleNamespace(value=pa.table({"vector": to_list_array(tokens)})),
        tokens.shape[1],
    )


@pytest.fixture(scope="module")
def scans(spark):
    """Record the shuffled scans of a 400-query, 300-item search, checked against brute force."""
    calls, original_meet = [], cells.meet

    def spy_meet(items, queries, route, demand, *args):
        calls.append(
            SimpleNamespace(
                demand=demand, rows=original_meet(items, queries, route, demand, *args)
            )
        )
        return calls[-1].rows

    items, item_vectors = make_packed_lists("thing", np.full(300, 4), seed=1)
    queries, query_vectors = make_packed_lists(
        "asker", np.resize([1, 2, 5], 400), seed=2
    )
    packing = Packing(
        spark.sparkContext.broadcast(
            pa.table({"vector": to_list_array(TOKEN_VECTORS)})
        ),
        16,
    )
    scores = enumerate((query_vectors @ item_vectors.T).tolist())
    expected = [
        (n, *hit) for n, row in scores for hit in top_k(dict(enumerate(row)), 5, 0.3)
    ]
    with pytest.MonkeyPatch.context() as patch, configured(spark, {BLOCK_ROWS_KEY: 32}):
        patch.setattr(Packing, "are_few", lambda *_: False)
        patch.setattr(cells, "meet", spy_meet)
        search = VectorSearch(spark.createDataFrame(items), packing=packing)
        assert_same_rows(
            search.nearest(spark.createDataFrame(queries), 5, 0.3), expected
        )
    return calls


@pytest.fixture
def stored_by(spark, kitchen_dir, monkeypatch):
    """Return a function that runs a job with small blocks and lists each checkpoint's columns."""
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpoints.append(set(df.columns))
        return original_checkpoint(df)

    def run_job(job_name: str) -> list[set[str]]:
        with configured(spark, {BLOCK_ROWS_KEY: 12}):
            assert discover_jobs()[job_name](spark, kitchen_dir).collect()
        return checkpoints

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return run_job


def test_no_task_receives_all_items(scans):
    assert [len(scan.demand) for scan in scans] == [3, 3]


@pytest.mark.parametrize("floor", [-1.0, 0.6, 1.0])
@pytest.mark.parametrize("sizes", [[1.0], [1e-30, 1.0, 1e30], [1e-44]])
def test_score_bounds_preserve_matches_across_list_lengths_and_magnitudes(sizes, floor):
    tokens = TOKEN_VECTORS * np.resize(sizes, len(TOKEN_VECTORS))[:, None]
    items, item_vectors = make_packed_lists(
        "thing", np.resize([1, 2, 3, 9], 700), 1, tokens
    )
    queries, query_vectors = make_packed_lists(
        "asker", np.resize([1, 2, 3, 48, 49, 300], 90), 2, tokens
    )
    limits = np.resize([1, 5, 3, 20, 2], 90)
    packing = make_local_packing(tokens)
    query_table = queries.append_column("limit", [limits]).append_column(
        "floor", [[floor] * 90]
    )
    block = Block(query_table, packing)
    tiles = ScoreBounds(block).tiles(item_blocks(items.to_batches(300), packing))
    [matches] = best_matches(block, tiles)
    expected = [
        (n, *hit[1:])
        for n, row in enumerate((query_vectors @ item_vectors.T).tolist())
        for hit in top_k(dict(enumerate(row)), limits[n], floor)
    ]
    assert_same_rows(
        zip(*pa.table(matches).drop_columns("limit").to_pydict().values()), expected
    )


def test_score_bounds_prune_most_pairs():
    tokens = np.random.default_rng(0).normal(size=(200, 50))
    items, _ = make_packed_lists("thing", np.full(1000, 3), 1, tokens)
    queries, _ = make_packed_lists("asker", np.full(1000, 2), 2, tokens)
    packing = make_local_packing(tokens)
    bounds = ScoreBounds(
        Block(queries.append_column("floor", [[0.75] * 1000]), packing)
    )
    tiles = bounds.tiles(item_blocks([items], packing))
    assert (
        bounds.pay_off
        and 0 < sum(len(tile.rows) * len(tile.items) for tile in tiles) < 10**5
    )


def test_compared_models_reuse_selection_request_join(stored_by):
    checkpoints = stored_by("promote_better_model")
    assert sum({"selection_id", "keywords"} <= columns for columns in checkpoints) == 1


def test_first_scan_emits_at_most_one_score_per_query_and_block(scans):
    assert 0 < scans[0].rows.count() <= scans[0].demand.sum()


def test_unpacking_has_low_memory_overhead():
    tokens = np.random.default_rng(0).normal(size=(50, 100))
    packed_lists, expected = make_packed_lists("asker", np.full(20_000, 8), 1, tokens)
    block = Block(packed_lists, make_local_packing(tokens))
    tracemalloc.start()
    try:
        unit_vectors, (_, peak_bytes) = block.unit, tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.allclose(unit_vectors, expected) and peak_bytes < 1.3 * unit_vectors.nbytes
    )


def test_details_join_shuffles_only_matched_recipes(spark, capsys):
    catalog_df = spark.range(500).selectExpr(
        "id AS rec_id", "concat('step ', id) AS steps"
    )
    hits_df = spark.range(200).selectExpr("id AS hit", "id % 3 AS rec_id")
    with configured(spark, {BROADCAST_BYTES_KEY: 100}):
        enriched_df = Recommender(catalog_df, None).with_details(hits_df, "steps")
    enriched_df.explain()
    assert (
        "LeftSemi, BuildRight"
        in capsys.readouterr().out.split("Exchange hashpartitioning")[-1]
    )
    assert_same_rows(enriched_df, [(n, n % 3, f"step {n % 3}") for n in range(200)])


def test_packed_lists_round_trip_with_compression():
    packed_lists, _ = make_packed_lists("thing", np.full(1000, 10), seed=1)
    payload = shipping._serialize_batch(packed_lists.to_batches()[0])
    batch = pa.record_batch({"shard": [0], "is_query": [False], "pack": [payload]})
    assert list(shipping._deserialize_packs([batch])) == [(0, False, packed_lists)]
    assert len(payload) < 0.6 * packed_lists.nbytes


def test_derived_lookup_join_handles_skewed_key_without_extra_shuffle(spark, capsys):
    def sum_by_key(df, keys):
        return df.groupBy(keys).sum("id")

    skewed_df = spark.range(100).selectExpr("greatest(id - 96, 0) AS key", "id AS row")
    lookup_df = spark.range(6).selectExpr("id % 3 AS key", "id")
    with configured(spark, {BLOCK_ROWS_KEY: 12}):
        joined_df = lookup_join_derived(skewed_df, lookup_df, "key", sum_by_key, "left")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    unskewed_rows = [(1, 97, 5), (2, 98, 7), (3, 99, None)]
    assert_same_rows(joined_df, [(0, row, 3) for row in range(97)] + unskewed_rows)


def test_hit_features_are_checkpointed_only_with_labels(stored_by):
    checkpoints = stored_by("learn_answer_ranking")
    assert sum({"rec_id", "name_rank"} <= columns for columns in checkpoints) == 1


def test_pruned_scan_reduces_block_replication():
    def count_replicas(demand: list[int]) -> list[int]:
        return np.ceil(
            np.divide(demand, shipping._queries_per_task(np.array(demand), 8))
        ).tolist()

    assert count_replicas([1000, 1000, 1000, 1000]) == [4, 4, 4, 4]
    assert count_replicas([250, 250, 500, 1000]) == [1, 1, 2, 4]
    assert count_replicas([0, 0, 0, 1000]) == [0, 0, 0, 8]
    assert count_replicas([0, 0]) == [0, 0]


def test_summaries_are_not_checkpointed(stored_by):
    assert not any(
        columns & {"hits", "name"} for columns in stored_by("recommendation_summary")
    )


def test_explanation_arrays_are_not_checkpointed(stored_by):
    array_columns = {"tokens", "ingredients", "to_buy"}
    assert not any(
        columns & array_columns for columns in stored_by("explain_recommendations")
    )


def test_hit_details_are_not_checkpointed_for_large_results(stored_by):
    assert not any("steps" in columns for columns in stored_by("recommend_batch"))


def test_exported_rows_are_not_checkpointed(stored_by):
    assert not any(
        "request_day" in columns for columns in stored_by("export_recommendations")
    )
