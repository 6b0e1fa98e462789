"""Validation of externally supplied token vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.vectors import is_finite, is_zero
from stockpot.operators.embedding import TokenModel
from stockpot.operators.sizing import checkpoint
from stockpot.settings import VECTOR_SIZE

ACCEPTED = "accepted"
CONFLICT = "conflict"
REJECTED = "rejected"


def fault(vector_size: int = VECTOR_SIZE) -> Column:
    """Return the first validation error for a row's ``token`` and ``vector``, or null if valid."""
    return (
        F.when(F.col("token").isNull(), "no_token")
        .when(F.col("vector").isNull(), "no_vector")
        .when(F.size("vector") != vector_size, "wrong_length")
        .when(~is_finite("vector"), "not_finite")
        .when(is_zero("vector"), "zero_vector")
    )


def validate_token_vectors(
    raw_vectors: DataFrame, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Return ``n_rows``, ``status``, ``faults`` and a valid ``vector`` (if any) per ``token``.

    A token is accepted if its valid rows all have the same vector, in conflict if they differ, and
    rejected if it has no valid rows.
    """
    valid_vector = F.when(F.col("fault").isNull(), F.col("vector"))
    token_stats = (
        raw_vectors.withColumn("fault", fault(vector_size))
        .groupBy("token")
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set("fault")).alias("faults"),
            F.min(valid_vector).alias("vector"),
            F.max(valid_vector).alias("highest"),
        )
    )
    status = (
        F.when(F.col("vector").isNull(), REJECTED)
        .when(F.col("vector") == F.col("highest"), ACCEPTED)
        .otherwise(CONFLICT)
    )
    return token_stats.select(
        "token", "n_rows", status.alias("status"), "faults", "vector"
    )


def build_validated_model(
    raw_vectors: DataFrame, vector_size: int = VECTOR_SIZE
) -> TokenModel:
    """Build a model from the tokens that pass validation."""
    accepted = validate_token_vectors(raw_vectors, vector_size).filter(
        F.col("status") == ACCEPTED
    )
    return TokenModel(
        checkpoint(accepted.select("token", "vector")), {"vector_size": vector_size}
    )
