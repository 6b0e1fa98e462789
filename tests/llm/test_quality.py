import base64
from pydoc_data.topics import topics

import pyarrow.parquet as pq

from stockpot.llm.jobs import quality_verdicts
from stockpot.llm.quality import judge_quality
from tests.llm.by_hand import text_counts
from tests.llm.prose import EDGE_CASE_TEXTS, make_sentence, table


def test_counts_match_brute_force(spark, draw):
    alphabet = [
        "a ",
        "b ",
        "a",
        "é",
        "🍲",
        "#",
        "|",
        "\n",
        "\n",
        "\r",
        "\x0c",
        "\x1c",
        "\xa0",
    ]
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(80))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b c", "a b c", "a b", "a b"]
    for row in judge_quality(table(spark, texts)).collect():
        counts = text_counts(row.text)
        assert counts.items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )


def test_assigns_expected_rejection_reasons(spark, draw):
    # Synthetic low-quality text: numbered filler, and random bytes encoded as Base85 words.
    def make_filler(n_words: int) -> str:
        return " ".join(f"{'click-here-' * 4}{number}" for number in range(n_words))

    def make_noise(n_words: int) -> str:
        return " ".join(
            base64.b85encode(draw.randbytes(16)).decode() for _ in range(n_words)
        )

    expected = {
        make_sentence(draw, 49): "few_words",
        make_sentence(draw, 50): None,
        make_sentence(draw, 40_000): None,
        f"{make_sentence(draw, 30)} " * 2: "repeated_words",
        make_filler(100): "repetitive",
        make_noise(100): "incompressible",
        make_sentence(draw, 1500) + make_filler(150): "repetitive_chunks",
        make_sentence(draw, 1500) + make_noise(250): "incompressible_chunks",
    }
    rows = judge_quality(table(spark, list(expected))).collect()
    assert [row.reason for row in rows] == list(expected.values())
    assert all(row.kept == (row.reason is None) for row in rows)


def test_real_prose_is_kept_at_every_length(spark):
    prose = topics["objects"] + topics["naming"] + topics["exceptions"]
    result = judge_quality(table(spark, [prose[:500], prose[:3000], prose]))
    assert result.filter("NOT kept").isEmpty()


def test_compression_thresholds_do_not_reject_documents_labelled_good(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pylist()
    good_ids = {row["doc_id"] for row in labels if row["quality"]}
    results = quality_verdicts(spark, f"{data_root}/sf0.01").collect()
    rows = [row for row in results if row.doc_id in good_ids]
    assert rows and all(row.kept or row.base_failed for row in rows)
