import random

import pytest
from pyspark.sql import functions as F

from stockpot.operators.joins import fetch_columns, lookup_join, many_to_many_join
from stockpot.operators.ranking import number_rows
from stockpot.operators.sizing import measure
from stockpot.session import configured
from tests.comparing import assert_same_rows, to_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 51 > 0, F.col("id") % 97)
    return spark.range(3000).select(key.alias("key"), (F.col("id") % 5).alias("value"))


@pytest.fixture
def names(spark):
    return spark.range(60).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(skewed, names, either_size, how):
    assert_same_rows(
        lookup_join(skewed, names, "key", how), to_rows(skewed.join(names, "key", how))
    )


def test_fetch_columns_matches_builtin_join(skewed, names, either_size):
    assert_same_rows(
        fetch_columns(skewed, names, "key"), to_rows(skewed.join(names, "key"))
    )


def test_many_to_many_join_emits_each_pair_once_with_both_sides_skewed(
    spark, either_size
):
    left = spark.range(200).selectExpr("greatest(id - 150, 0) AS key", "id AS a")
    right = spark.range(120).selectExpr("greatest(id - 100, 0) AS key", "id AS b")
    assert_same_rows(
        many_to_many_join(left, right, "key"), to_rows(left.join(right, "key"))
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, names, as_if_large
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    skewed = skewed.withColumn("payload", F.rand(0))
    with configured(spark, NO_COALESCE_CONF | skew_join_conf):
        rows = (
            lookup_join(skewed, names, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    hot_key_partitions = [row.task for row in rows if row.key == 0]
    assert (
        max(map(hot_key_partitions.count, set(hot_key_partitions)))
        < len(hot_key_partitions) / 2
    )


def test_measure_uses_actual_string_and_array_lengths(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text",
        "array_repeat(1D, 1000) AS vector",
        "array(struct(array(repeat('y', 500)))) AS nested",
    )
    stats = measure(df)
    assert stats.rows == 10
    assert 95_000 <= stats.bytes < 100_000


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    rows = [(random.Random(n).choice([0, 0, n]), n) for n in range(500)]
    df = spark.createDataFrame(rows, "a int, b int")
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(df, [F.desc("a"), "b"], "n", start=2**40)
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, start=2**40)]
    )
