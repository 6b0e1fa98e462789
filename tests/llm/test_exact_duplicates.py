from hashlib import sha256

from stockpot.llm import exact_duplicates as naming
from stockpot.llm.exact_duplicates import exact_duplicates, assign_text_ids
from stockpot.llm.jobs import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from stockpot.session import configured
from tests.comparing import assert_matches_sql, assert_same_rows, to_rows
from tests.llm.by_hand import group_exact_duplicates
from tests.llm.prose import EDGE_CASE_TEXTS, assign_random_ids, table


def assert_grouped(actual, texts):
    expected = [
        (doc_id, *group, doc_id == group[0])
        for doc_id, group in group_exact_duplicates(texts).items()
    ]
    assert_same_rows(actual.drop("identity"), expected)


def test_groups_are_exact_when_all_block_hashes_collide(spark, draw, monkeypatch):
    monkeypatch.setattr(naming, "_BUCKET_BITS", 0)
    texts = ["".join(draw.choices("aé \n\0", k=draw.randrange(7))) for _ in range(900)]
    texts = assign_random_ids(
        draw, texts + ["a" * length for length in range(33)] * 2 + ["hot"] * 500
    )
    assert_grouped(exact_duplicates(table(spark, texts), block_bytes=2), texts)


def test_handles_edge_cases_and_long_texts_with_different_suffixes(spark, draw):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = assign_random_ids(
        draw,
        [
            *EDGE_CASE_TEXTS * 2,
            long_text + "!",
            long_text.replace(" ", "\x0b\r"),
            " a",
            "a",
        ],
    )
    assert_grouped(exact_duplicates(table(spark, texts)), texts)


def test_text_ids_are_independent_of_partitioning_and_batch_size(spark):
    docs = table(spark, [str(number % 37) * (number % 3) for number in range(300)])
    expected = to_rows(assign_text_ids(docs, block_bytes=2))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 11}):
        assert_same_rows(assign_text_ids(docs.repartition(7), block_bytes=2), expected)


def test_duplicate_id_is_reported_once_with_digest_of_retained_text(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = sha256(b"a").hexdigest()
    expected = [(1, 1, 2, True, digest), (2, 1, 2, False, digest)]
    assert_same_rows(exact_duplicate_groups(spark, str(tmp_path)), expected)


def test_matches_sql_on_generated_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    groups = exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups, EXACT_DUPLICATE_GROUPS_SQL, data_dir)
