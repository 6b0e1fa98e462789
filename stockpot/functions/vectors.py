"""Vector arithmetic on array columns, plus score rounding and ranking order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.settings import SCORE_DECIMALS


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm."""
    return F.sqrt(dot(vector, vector))


def cosine(
    left: Column | str, right: Column | str, norm_product: Column | None = None
) -> Column:
    """Compute the cosine similarity of two vectors; null if either is zero.

    Pass ``norm_product`` to reuse a precomputed product of their norms.
    """
    return F.try_divide(
        dot(left, right),
        norm(left) * norm(right) if norm_product is None else norm_product,
    )


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply each element of ``vector`` by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def is_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def is_zero(vector: Column | str) -> Column:
    """Check that every element is zero."""
    return F.forall(vector, lambda x: x == 0)


def fingerprint(vector: Column | str) -> Column:
    """Compute a 128-bit hash for identifying duplicate vectors."""
    return F.concat_ws(":", F.xxhash64(vector), F.xxhash64(F.lit(1), vector))


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for thresholds and ranking."""
    scale = F.lit(10.0**SCORE_DECIMALS)
    return F.rint(F.try_multiply(score, scale)) / scale


def ranking_order(tie_breaker: str, score_col: str = "score") -> list[Column]:
    """Return the ranking sort order: score descending, nulls last, ``tie_breaker`` ascending."""
    return [round_score(score_col).desc_nulls_last(), F.asc(tie_breaker)]
