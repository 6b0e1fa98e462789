"""Fuzzy matching of typed words against a dictionary by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.operators.joins import many_to_many_join


def within_edit_distance(
    typed: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Return all ``typed``/``known`` word pairs with a Levenshtein ``distance`` <= ``max_edits``.

    Each DataFrame holds its words in a column named after its parameter. Known words are split into
    ``max_edits + 1`` segments, so at least one segment is unedited and near its original position
    (Li et al., Pass-Join, 2011). Only candidate pairs that share such a segment are compared.
    """
    num_segments = max_edits + 1
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))

    def segment_start(segment_index: Column) -> Column:
        return F.floor(F.col("length") * segment_index / num_segments).cast("int")

    start = segment_start(F.col("piece"))
    segment_length = segment_start(F.col("piece") + 1) - start
    segments = (
        known.withColumn("length", F.length("known"))
        .withColumn("piece", segment_indices)
        .withColumn("text", F.substring("known", start + 1, segment_length))
    )
    min_edits = F.abs("shift") + F.abs(F.col("longer_by") - F.col("shift"))
    probes = (
        typed.withColumn("longer_by", offsets)
        .withColumn("shift", offsets)
        .withColumn("piece", segment_indices)
        .withColumn("length", F.length("typed") - F.col("longer_by"))
        .filter((min_edits <= max_edits) & (start + F.col("shift") >= 0))
        .withColumn(
            "text", F.substring("typed", start + F.col("shift") + 1, segment_length)
        )
    )
    candidates = many_to_many_join(
        probes, segments, ["length", "piece", "text"]
    ).select(
        *typed.columns,
        *known.columns,
        F.levenshtein("typed", "known", max_edits).alias("distance")
    )
    return candidates.filter(F.col("distance") >= 0).distinct()
