import pytest

from stockpot.llm.boilerplate import remove_boilerplate
from stockpot.llm.jobs import LINES_WITHOUT_BOILERPLATE_SQL, lines_without_boilerplate
from tests.comparing import assert_matches_sql, assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "Accept cookies\n\nmine\n Accept cookies\r", "a"),
        (2, "Accept cookies\n", None),
        (3, "Accept cookies", ""),
        (4, None, "b"),
        (5, "", "c"),
    ]
    heading_rows = [(n, "Our heading", "a" if n % 2 else None) for n in range(10, 60)]
    cleaned = remove_boilerplate(
        spark.createDataFrame(rows + heading_rows, DOCUMENTS_SCHEMA), min_sites=3
    )
    expected = [
        (1, "\nmine", 4, [0, 3]),
        (2, "", 2, [0]),
        (3, "", 1, [0]),
        (4, None, 0, []),
    ]
    expected += [(5, "", 1, [])] + [(n, text, 1, []) for n, text, _ in heading_rows]
    assert_same_rows(cleaned, expected)


@pytest.mark.parametrize("sketch_bits", [4, 7])
def test_threshold_is_exact_with_low_precision_sketch(spark, sketch_bits):
    site_counts = [*range(190, 211), 2, 40, 600]
    rows = [
        (n, "\n".join(f"on {k}" for k in site_counts if n < k), f"site {n}")
        for n in range(600)
    ]
    cleaned = remove_boilerplate(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 200, sketch_bits
    )
    rare_lines = [f"on {k}" for k in site_counts if k < 200]
    assert cleaned.filter("doc_id = 0").first().text == "\n".join(rare_lines)


def test_preserves_line_order_in_long_document(spark):
    content_lines = [f"line {n}" for n in range(40_000)]
    docs = spark.createDataFrame(
        [(0, "\nad\n".join(content_lines), "a"), (1, "ad", "b")], DOCUMENTS_SCHEMA
    )
    texts = dict(
        remove_boilerplate(docs, min_sites=2).select("doc_id", "text").collect()
    )
    assert texts == {0: "\n".join(content_lines), 1: ""}


def test_matches_sql_on_generated_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    cleaned = lines_without_boilerplate(spark, data_dir)
    assert_matches_sql(cleaned, LINES_WITHOUT_BOILERPLATE_SQL, data_dir)
