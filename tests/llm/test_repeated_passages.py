import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm.jobs import repeated_passage_removals
from stockpot.llm.repeated_passages import PassageSettings, remove_repeated_passages
from stockpot.llm.suffix_array import build_suffix_array
from tests.comparing import assert_same_rows, to_rows
from tests.llm.by_hand import remove_repeated_spans
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    edited,
    make_sentence,
    assign_random_ids,
    table,
)


def assert_equals_brute_force(spark, texts, passage_settings=PassageSettings()):
    rows = remove_repeated_passages(table(spark, texts), passage_settings).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept_bytes)) for row in rows
    }
    assert len(rows) == len(texts) and actual == remove_repeated_spans(
        texts, passage_settings.min_bytes
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff"])).map(b"".join)
    | st.binary()
)
def test_suffix_array_sorts_all_suffixes(data):
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_removes_only_later_occurrences_of_100_byte_passages(spark, draw):
    passage = make_sentence(draw, 40)[:100]
    texts = {
        5: f"<{passage}>",
        2: f"({passage})",
        7: f"[{passage[:99]}]",
        8: passage[:60],
    }
    texts |= {
        9: passage[60:],
        10: "z" * 101,
        11: "y" * 100,
        12: f"{passage}é",
        13: f"{passage}è",
    }
    expected = texts | {5: "<>", 10: "z", 12: "é", 13: "\ufffd"}
    actual = remove_repeated_passages(table(spark, texts)).select("doc_id", "text")
    assert_same_rows(actual, expected.items())


def test_handles_long_periodic_and_edge_case_texts(spark, draw):
    long_text = make_sentence(draw, 25_000)
    texts = [
        long_text,
        edited(draw, long_text, 40),
        long_text[65_400:65_700],
        "ab" * 40_000,
        *EDGE_CASE_TEXTS,
    ]
    assert_equals_brute_force(spark, assign_random_ids(draw, texts))


def test_handles_substrings_shared_by_thousands_of_documents(spark, draw):
    passage = make_sentence(draw, 25)
    line = make_sentence(draw, 40)[:97]
    texts = [
        f"{make_sentence(draw, 3)}{common}{make_sentence(draw, 3)}"
        for common in [passage, line] * 3000
    ]
    assert_equals_brute_force(spark, assign_random_ids(draw, texts + [passage] * 3000))


@pytest.mark.parametrize(
    "chosen", [PassageSettings(12, 3, crowd=8), PassageSettings(9, 9)]
)
def test_matches_brute_force_on_random_texts_with_frequent_repeats(spark, draw, chosen):
    texts = ["".join(draw.choices("aabé", k=draw.randrange(60))) for _ in range(200)]
    assert_equals_brute_force(spark, assign_random_ids(draw, texts), chosen)


def test_matches_brute_force_on_generated_documents(spark, data_root):
    documents = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    texts = dict(to_rows(documents.select(["doc_id", "text"])))
    expected = []
    for doc_id, (spans, kept_bytes) in remove_repeated_spans(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert_same_rows(repeated_passage_removals(spark, f"{data_root}/sf0.001"), expected)
