import csv
import gzip
import io
import random

import pytest

from stockpot.operators.cleaning import clean, indexed
from stockpot.plans.corpus.ingest import (
    ingest_folder,
    ingest_multiline_csv,
    ingest_recipe_csv,
)
from stockpot.plans.corpus.prepare import store_corpus
from stockpot.plans.corpus.profile import approx_source_cardinalities
from stockpot.session import configured
from stockpot.settings import WHOLE_FILE_BYTES_KEY
from stockpot.sources import quoting
from stockpot.sources.store import read_table
from stockpot.sources.tables import Tables
from stockpot.specifications import load_specification
from tests import kitchen
from tests.by_hand import ByHand, tokenize
from tests.comparing import assert_matches_sql, assert_same_rows, to_rows
from tests.kitchen import HEADER


@pytest.fixture
def delivered(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    return folder


@pytest.mark.parametrize(
    ("multiline", "quarantined"),
    [(False, ['2,b,c,"two', 'lines",e', "3,few"]), (True, ["3,few"])],
)
def test_bad_files_and_records_are_reported(
    spark, tmp_path, delivered, either_size, multiline, quarantined
):
    (delivered / "a b+c.csv").write_text(
        f'{HEADER}\n1,b,c,d,e\n2,b,c,"two\nlines",e\n\n3,few'
    )
    (delivered / "wrong.csv").write_text("id,name\n1,b\n")
    (delivered / "bare.csv").write_text("title")
    (delivered / "marked.csv").write_text(f"\ufeff{HEADER}\n1,b,c,d,e\n")
    (delivered / "no bytes é.csv").touch()
    (delivered / "nested").mkdir()
    (delivered / "nested" / "_a.csv").write_text(f"{HEADER}\n1,b,c,d,e\n")
    records = ingest_folder(spark, str(delivered), f"{tmp_path}/report", multiline)
    assert records.filter("well_formed").count() == 1 + multiline
    assert_same_rows(
        read_table(spark, f"{tmp_path}/report/rejected_files"),
        [
            ("wrong.csv", "id,name"),
            ("bare.csv", "title"),
            ("marked.csv", f"\ufeff{HEADER}"),
        ]
        + [("no bytes é.csv", ""), ("_a.csv", None)],
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/report/quarantine"),
        [("a b+c.csv", text) for text in quarantined],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_a_file_split_over_many_tasks_comes_back_whole(
    spark, tmp_path, delivered, multiline
):
    pause = "\n" if multiline else " "
    rows = [
        (
            str(n),
            f'"{n}", é',
            "'a', 'b'",
            f'{pause}Say "when".{pause}' * (n % 9) or None,
            "site",
        )
        for n in range(120)
    ]
    rows[::10] = [tuple(HEADER.split(","))] * 12
    with open(delivered / "big.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *rows])
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "700", WHOLE_FILE_BYTES_KEY: "700"}
    ):
        records = ingest_folder(spark, str(delivered), f"{tmp_path}/report", multiline)
    assert_same_rows(records, [("big.csv", *row, True) for row in rows])


@pytest.mark.parametrize("job", [ingest_recipe_csv, ingest_multiline_csv])
def test_random_records_are_parsed_as_specified(spark, tmp_path, job):
    draw = random.Random(0)

    def field() -> str:
        # Made-up noise. A quote never follows a line break, where a line would mistake its role.
        lines = ["".join(draw.choices('a ,"\\#\té', k=draw.randrange(4)))]
        lines += [
            "".join(draw.choices("b,", k=2)) + "c"
            for _ in range(draw.choice([0, 0, 1, 2]))
        ]
        return draw.choice(["\n", "\r\n", "\r"]).join(lines)

    text = io.StringIO()
    records = (
        [field() for _ in range(draw.choice([1, 4, 5, 5, 5, 6]))] for _ in range(3000)
    )
    csv.writer(text).writerows([HEADER.split(","), *records])
    data_dir = kitchen.write(
        tmp_path, recipe_files=[("noise.csv", kitchen.START_TIME, text.getvalue())]
    )
    assert_matches_sql(job(spark, data_dir), load_specification(job.__name__), data_dir)


def test_a_quote_that_is_never_closed_spoils_only_its_line(spark, tmp_path, delivered):
    (delivered / "open.csv").write_text(f'{HEADER}\n1,"b,c,d,e\n2,b,c,d,e\n3,b,c,d,e\n')
    records = ingest_folder(spark, str(delivered), f"{tmp_path}/report", multiline=True)
    assert_same_rows(
        records.select("id", "well_formed"), [("1", False), ("2", True), ("3", True)]
    )


def test_stray_quotes_swallow_no_record(
    spark, tmp_path, delivered, either_size, monkeypatch
):
    monkeypatch.setattr(quoting, "MAX_RECORD_BYTES", 5000)
    good = "2,b,c,d,e\n" * 1000
    text = f'{HEADER}\n1,9" pie,c,d,e\n{good}3,8" tart,c,d,e\n4,"open\n{good}5,7" flan,c,d,e\n'
    (delivered / "inches.csv").write_text(text)
    records = ingest_folder(spark, str(delivered), f"{tmp_path}/report", multiline=True)
    counts = records.filter("well_formed").groupBy("name").count()
    assert_same_rows(
        counts, [('9" pie', 1), ("b", 2000), ('8" tart', 1), ('7" flan', 1)]
    )


def test_compressed_files_are_checked_and_read(spark, tmp_path, delivered):
    (delivered / "good.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n1,b,c,d,e".encode())
    )
    (delivered / "void.csv.gz").write_bytes(gzip.compress(b""))
    records = ingest_folder(spark, str(delivered), f"{tmp_path}/report")
    assert_same_rows(records, [("good.csv.gz", *"1bcde", True)])
    assert_same_rows(
        read_table(spark, f"{tmp_path}/report/rejected_files"), [("void.csv.gz", "")]
    )


def test_an_archived_file_may_have_any_name(spark, tmp_path):
    names = ["豆腐" * 200, "../up", ".hidden", *map(str, range(40))]
    files = [(name, kitchen.START_TIME, f"{HEADER}\n{name}") for name in names]
    records = ingest_recipe_csv(spark, kitchen.write(tmp_path, recipe_files=files))
    assert_same_rows(records.select("file_name", "id"), zip(names, names))


def test_cleaning_ignores_order_partitioning_and_repeats(spark, kitchen_dir):
    scrape = Tables(spark, kitchen_dir).scrape()
    stirred = scrape.union(scrape).repartition(7, "steps")
    assert_same_rows(indexed(clean(stirred)), to_rows(indexed(clean(scrape))))


def test_a_scrape_needs_the_five_string_columns(spark, tmp_path):
    scrape = spark.createDataFrame(
        [], "id int, name string, ingredients string, steps string"
    )
    with pytest.raises(ValueError, match="id, source"):
        store_corpus(scrape, f"{tmp_path}/corpus")


def test_a_corpus_is_replaced_only_on_request(spark, kitchen_dir, tmp_path):
    scrape = Tables(spark, kitchen_dir).scrape()
    folder = f"{tmp_path}/corpus"
    assert store_corpus(scrape, folder).count() > 0
    with pytest.raises(FileExistsError):
        store_corpus(scrape, folder)
    store_corpus(scrape.limit(0), folder, overwrite=True)
    assert read_table(spark, folder).isEmpty()


@pytest.mark.parametrize("generated", [False, True])
def test_estimated_cardinalities_are_within_five_percent(
    spark, kitchen_dir, data_root, generated
):
    data_dir = str(data_root / "sf0.1") if generated else kitchen_dir
    scrape = ByHand(data_dir).rows("recipes_raw")
    estimates = approx_source_cardinalities(spark, data_dir).collect()
    assert len(estimates) == len({row["source"] for row in scrape}) + 1
    for is_total, source, n_rows, *estimated in estimates:
        rows = [row for row in scrape if is_total or row["source"] == source]
        lists = {tuple(tokenize(row["ingredients"])) for row in rows} - {()}
        steps = {row["steps"] for row in rows} - {None}
        assert n_rows == len(rows)
        assert estimated == pytest.approx(
            [len(lists), len(steps), len(set().union(*lists))], rel=0.05, abs=2
        )
