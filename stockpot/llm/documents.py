"""Shared helpers for document DataFrames, including deduplication and skew-tolerant joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockpot.operators.sizing import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id.

    Keeps the first row ordered by text (nulls last), then by its other values. The duplicate check
    shuffles only ids, so full rows are not shuffled when ids are already unique.
    """
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(F.struct("*").alias("row"))
    window_spec = Window.partitionBy("row.doc_id").orderBy(
        F.asc_nulls_last("row.text"), F.to_json("row")
    )
    ranked_df = struct_df.withColumn("rank", F.row_number().over(window_spec))
    return ranked_df.filter(F.col("rank") == 1).select("row.*")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and anti-join with ``excluded_df``, keeping all columns."""
    ids_df = excluded_df.select(F.col("doc_id").alias("dropped_id"))
    deduped_df = deduplicate_by_id(docs)
    return deduped_df.join(
        ids_df, deduped_df["doc_id"] == ids_df["dropped_id"], "left_anti"
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name."""
    temp_col = "_" + max(df.columns, key=len).replace(".", "_").replace("`", "_")
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: struct_df[temp_col][name] for name in field_names}
    ).drop(temp_col)


def skew_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a per-key aggregate.

    Adaptive query execution only splits skewed partitions when both sides come directly from a
    shuffle. An aggregate on the join key does not, so it is checkpointed first.
    """
    return df.join(checkpoint_to_parquet(aggregated_df), on, how)
