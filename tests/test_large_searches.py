"""Tests for searches where the model fits in a single task but neither queries nor items do."""

import numpy as np
import pyarrow as pa
import pytest

from stockpot.functions.matrices import to_list_array
from stockpot.jobs import discover_jobs
from stockpot.operators import cells, tiles
from stockpot.operators.embedding import TokenModel
from stockpot.operators.packing import Packing
from stockpot.operators.sizing import measure
from stockpot.session import configured
from stockpot.settings import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from stockpot.specifications import load_specification
from tests.comparing import assert_matches_sql, assert_same_rows, to_rows

PACKED_TYPES = ("binary", "binary")


@pytest.fixture
def shipped(spark, monkeypatch):
    """Force the large-input path and record the data types of shuffled item and query vectors."""
    shuffled_types, original_meet = [], cells.meet

    def spy_meet(items, queries, *args):
        shuffled_types.append(
            tuple(dict(df.dtypes)["vector"] for df in (items, queries))
        )
        return original_meet(items, queries, *args)

    monkeypatch.setattr(Packing, "are_few", lambda *_: False)
    monkeypatch.setattr(cells, "meet", spy_meet)
    with configured(spark, {BLOCK_ROWS_KEY: 12}):
        yield shuffled_types


@pytest.fixture
def check(spark, kitchen_dir):
    def assert_job_matches_sql(job: str) -> None:
        assert_matches_sql(
            discover_jobs()[job](spark, kitchen_dir),
            load_specification(job),
            kitchen_dir,
        )

    return assert_job_matches_sql


@pytest.mark.parametrize("tokens", [255, 257, 65_537])
def test_packed_lists_unpack_to_vector_sums_and_use_unpacked_size(spark, tokens):
    matrix = np.random.default_rng(0).normal(size=(tokens, 20))
    matrix[1] = -matrix[0]
    vocabulary = [str(i) for i in range(tokens)]
    vectors = pa.table({"token": vocabulary, "vector": to_list_array(matrix)})
    model = TokenModel(spark.createDataFrame(vectors))
    token_lists = [
        ["2"],
        None,
        [vocabulary[-1], "0", "?", "0"],
        ["0", "1"],
        ["?"],
        [],
        ["3", None],
    ]
    df = spark.createDataFrame(
        list(enumerate(token_lists)), "key long, tokens array<string>"
    )
    packed = measure(model.packed(df, "tokens"))
    packing = model.packing
    actual = packed.fetched.sort_by("key")
    assert actual["key"].to_pylist() == [0, 2, 6]
    assert np.allclose(
        packing.matrix(actual["vector"][1:]), [matrix[-1] + 2 * matrix[0], matrix[3]]
    )
    with configured(spark, {BROADCAST_BYTES_KEY: packed.bytes}):
        assert packed.is_small and not packing.are_few(packed)


def test_stream_recommendations_does_not_shuffle_stored_index(check, shipped):
    check("stream_recommendations")
    assert shipped == []


def test_model_swap_shuffles_packed_lists_for_both_models(check, shipped):
    check("model_swap_impact")
    assert set(shipped) == {PACKED_TYPES}


def test_answer_refresh_shuffles_packed_lists(check, shipped):
    check("refresh_stored_answers")
    assert shipped == [PACKED_TYPES] * 6


def test_standing_searches_shuffle_packed_lists(check, shipped):
    check("stream_standing_searches")
    assert set(shipped) == {PACKED_TYPES}
