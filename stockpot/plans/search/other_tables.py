"""Similarity search on non-recipe tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.vectors import is_finite, is_zero, norm
from stockpot.operators.embedding import TokenModel
from stockpot.operators.joins import lookup_join
from stockpot.operators.linear import weighted_means
from stockpot.operators.recommender import Recommender
from stockpot.operators.similarity import nearest_in_small_groups, nearest_neighbors
from stockpot.operators.sizing import checkpoint, ensure_parallelism
from stockpot.settings import MIN_SCORE, RESULT_LIMIT, get_block_rows
from stockpot.sources.tables import Tables

logger = logging.getLogger(__name__)

_LOGGED_LENGTHS = 1000


def nearest_rows(
    df: DataFrame, key_col: str, vector_col: str, limit: int, min_score: float
) -> tuple[DataFrame, DataFrame]:
    """Return each row's nearest neighbors by ``vector_col``, and a vector quality report.

    Null, non-finite and zero vectors are not ``usable`` and are excluded. Only vectors of the same
    ``length`` are compared. The report counts ``rows`` grouped by those two columns.
    """
    is_usable = F.coalesce(is_finite(vector_col) & ~is_zero(vector_col), F.lit(False))
    flagged = checkpoint(
        df.select(
            key_col,
            F.col(vector_col).alias("vector"),
            F.array_size(vector_col).alias("length"),
            is_usable.alias("usable"),
        )
    )
    report = checkpoint(
        flagged.groupBy("usable", "length").agg(F.count("*").alias("rows"))
    )
    is_large = F.col("rows") > get_block_rows(df.sparkSession) // 8
    valid = flagged.filter("usable").drop("usable")
    lengths = report.filter("usable")
    small_groups = lookup_join(
        valid, lengths.filter(~is_large).select("length"), "length", "left_semi"
    )
    hits = [
        nearest_in_small_groups(
            small_groups.select(valid.columns), "length", limit, min_score
        )
    ]
    # Only length groups too large for a single task need their own distributed search.
    for large_group in lengths.filter(is_large).collect():
        group_vectors = valid.filter(F.col("length") == large_group.length)
        hits.append(nearest_neighbors(group_vectors, limit, min_score))
    return reduce(DataFrame.union, hits), report


def search_given_embeddings(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Return the five nearest neighbors of each row in the ``embeddings`` table."""
    embeddings = ensure_parallelism(Tables(spark, data_dir).read("embeddings"))
    hits, report = nearest_rows(
        embeddings, "vec_id", "embedding", RESULT_LIMIT, min_score
    )
    for is_usable, length, count in report.orderBy(F.desc("rows")).take(
        _LOGGED_LENGTHS
    ):
        level, status = (
            (logging.INFO, "usable") if is_usable else (logging.WARNING, "unusable")
        )
        logger.log(level, "%d %s embeddings of length %s", count, status, length)
    return hits.withColumnRenamed("neighbor", "neighbor_id")


def recommend_baskets(
    line_items: DataFrame,
    model: TokenModel,
    keywords: str,
    limit: int = RESULT_LIMIT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the orders most similar to ``keywords``.

    ``line_items`` has an ``order_key`` and a ``token`` per purchased item. The result has ``rank``,
    ``order_key``, ``score`` and the sorted ``basket``. Identical baskets are deduplicated, keeping
    the lowest order key. Baskets are held as token counts so rows stay small for very large orders.
    """
    counts = (
        line_items.dropna()
        .groupBy("order_key", "token")
        .agg(F.count("*").alias("weight"))
    )
    baskets = checkpoint(
        counts.groupBy("order_key")
        .agg(F.sort_array(F.collect_list(F.struct("token", "weight"))).alias("counts"))
        .groupBy("counts")
        .agg(F.min("order_key").alias("rec_id"))
    )
    items = lookup_join(
        baskets.select("rec_id", F.inline("counts")), model.measured, "token"
    )
    index = weighted_means(items, "rec_id").withColumn("norm", norm("vector"))
    hits = Recommender(baskets, model, index).recommend(
        keywords, limit, min_score, ("counts",)
    )
    basket_expr = (
        "flatten(transform(counts, item -> array_repeat(item.token, int(item.weight))))"
    )
    return hits.selectExpr(
        "rank", "rec_id AS order_key", "score", f"{basket_expr} AS basket"
    )
