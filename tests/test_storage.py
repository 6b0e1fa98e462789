from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from stockpot.sources.folders import get_checkpoint_folder
from stockpot.sources.store import PlainTable, StoredTable, read_table
from tests.comparing import assert_same_rows


def snapshot_parquet_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*.parquet")}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key int, value string, deleted boolean"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "stopped").isNull())
        )
    assert_same_rows(read_table(spark, str(tmp_path)), [(0,), (1,), (2,)])
    assert_same_rows(table.replace(spark.range(1)), [(0,)])


def test_ignores_files_without_success_marker(spark, tmp_path):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    uncommitted_path = f"{tmp_path}/_versions/full-000000-000000-stopped"
    spark.range(3).write.options(**no_marker_options).parquet(uncommitted_path)
    assert not StoredTable(spark, str(tmp_path)).exists()
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path))


def test_merges_by_key_without_rewriting_existing_files(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["key"], fold_every=2)
    table.replace(rows((1, "a", None), (2, "b", None), (3, "c", None)).drop("deleted"))
    original_files = snapshot_parquet_files(tmp_path)
    table.merge(rows((1, "x", False), (2, None, True)))
    table.merge(rows((1, "y", False), (4, "d", False)))
    assert_same_rows(table.read(), [(1, "y"), (3, "c"), (4, "d")])
    assert_same_rows(table.read(before=2), [(1, "x"), (3, "c")])
    assert_same_rows(table.read(among=spark.range(4).toDF("key")), [(1, "y"), (3, "c")])

    table.compact()
    assert all("/full-" in file for file in table.read().inputFiles())
    table.merge(rows((3, None, True)), version=3)
    reopened = StoredTable(spark, str(tmp_path), ["key"])
    assert_same_rows(reopened.read(), [(1, "y"), (4, "d")])
    assert reopened.read(with_deleted=True).count() == 4
    assert original_files.items() <= snapshot_parquet_files(tmp_path).items()


def test_merge_is_idempotent_and_compacts_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), fold_every=2)
    for version in (1, 2, 2, 1, 3, 4, 5, 6, 6):
        table.merge(spark.range(version, version + 1), version)
    assert_same_rows(table.read(), zip(range(1, 7)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_plain_table_is_readable_as_parquet_after_each_write(spark, tmp_path, rows):
    folder = f"{tmp_path}/corpus"
    table = PlainTable(spark, folder, ["key"])
    failing_df = rows((1, "a", None)).filter(
        F.assert_true(F.col("key") < 0, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert not Path(folder).exists()

    table.replace(rows((9, "old", None)).drop("deleted"))
    table.replace(rows((1, "a", None), (2, "b", None)).drop("deleted"))
    assert_same_rows(spark.read.parquet(folder), [(1, "a"), (2, "b")])
    table.merge(rows((1, None, True), (3, "c", False)))
    table.compact()
    assert sorted(pq.read_table(folder)["key"].to_pylist()) == [2, 3]
    assert (table.read().count(), table.read(with_deleted=True).count()) == (2, 3)


def test_interrupted_swap_is_completed_on_open(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/_corpus.history/next")
    assert PlainTable(spark, f"{tmp_path}/corpus").read().count() == 3


def test_point_lookup_skips_most_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), order=["key"])
    digests_df = spark.range(200_000, numPartitions=2).selectExpr(
        "unhex(md5(string(id))) AS key"
    )
    for _ in range(2):
        table.merge(digests_df)
    result_df = table.read(among=spark.sql("SELECT unhex(md5('7')) AS key"))
    assert len(result_df.collect()) == 2
    executed_plan = result_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    scan = executed_plan.collectLeaves().head()
    assert "Scan parquet" in scan.nodeName()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 0.02 * 400_000


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
