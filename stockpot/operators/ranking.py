"""Top-N rows per group and consecutive global row numbering."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import checkpoint


def top_per_group(
    df: DataFrame,
    group_by: str | list[str],
    order_by: Sequence[Column | str],
    limit: int | Column,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark also applies a constant limit before the shuffle, so no task receives all of a huge group.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def rank_in_large_groups(
    df: DataFrame, group_by: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's ``rank`` within its group, supporting groups too large for one task."""
    numbered_df = number_rows(df, [group_by, *order_by], "_place")
    offsets_df = numbered_df.groupBy(group_by).agg(
        (F.min("_place") - 1).alias("_before")
    )
    rank = (F.col("_place") - F.col("_before")).cast("int").alias("rank")
    return lookup_join(numbered_df, offsets_df, group_by).select(*df.columns, rank)


def collect_ranked(*columns: str) -> Column:
    """Collect the ranked rows of a small group into an array of structs sorted by ``rank``."""
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected to compute the offsets. The checkpoint pins the sampled range bounds.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_slot").alias("first")
    )
    partition_stats = stats_df.toArrow().sort_by("_range")
    row_counts = partition_stats["rows"].to_numpy()
    offsets = (
        start + np.cumsum(row_counts) - row_counts - partition_stats["first"].to_numpy()
    )
    offset_table = pa.table({"_range": partition_stats["_range"], "_shift": offsets})
    joined_df = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    )
    return joined_df.select(
        (F.col("_slot") + F.col("_shift")).alias(output_col), *df.columns
    )
