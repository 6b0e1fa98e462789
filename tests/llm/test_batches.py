import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm.batches import Ragged, map_groups, iter_chunk_slices
from stockpot.llm.hashing import word_hashes
from stockpot.llm.optimize import minimize
from stockpot.session import configured
from tests.llm.by_hand import words


def test_chunks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a", None, "b" * 5000, "", "c"])
    assert list(iter_chunk_slices(texts, 1000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_groups_are_not_split_across_chunks(spark):
    df = spark.range(400).selectExpr(
        "least(id % 40, 30) AS key", "repeat('x', 20) AS payload"
    )

    def count_by_key(batch):
        return dict(zip(("key", "rows"), np.unique(batch["key"], return_counts=True)))

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        counts = map_groups(
            df, "key", "payload", count_by_key, "key long, rows long", 300
        ).collect()
    assert sorted(map(tuple, counts)) == [(key, 10) for key in range(30)] + [(30, 100)]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aaaab\0é \n\x0b\x1c\xa0", max_size=40), min_size=1)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(Ragged.of_bytes(pa.array(["sliced off", *texts])[1:]))
    expected = [word for text in texts for word in words(text)]
    assert hashes.lengths.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)

    def loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2 / 2, curvature * (point - optimum)

    assert np.allclose(
        minimize(loss_and_gradient, 8, max_steps=300, tolerance=1e-10),
        optimum,
        atol=1e-4,
    )
