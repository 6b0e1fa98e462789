"""Remove boilerplate lines shared by many sites, such as cookie notices and licence footers.

Raw line frequency is a poor signal because one large site can repeat its own headings many times,
so the distinct site count is used instead. A HyperLogLog sketch estimates it in fixed space per
line, with an exact count as a fallback when the estimate is close to the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.llm.documents import deduplicate_by_id, skew_join
from stockpot.operators.sizing import checkpoint_to_parquet

# The relative standard error of a sketch with m registers is this constant divided by sqrt(m).
_SKETCH_ERROR = 1.04
_ERROR_MARGIN_STDDEVS = 6


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 5, sketch_bits: int = 10
) -> DataFrame:
    """Remove ``text`` lines that occur in at least ``min_sites`` distinct ``source`` values.

    Text is split on line feeds and lines are trimmed for comparison; blank lines are always kept.
    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_lines`` and the
    zero-based indices of the ``removed_lines``. Sketches have ``2 ** sketch_bits`` registers.

    Null sources count as one site. Null text stays null and has no lines, empty text has one blank
    line, long texts are not truncated, and empty input gives no rows. Rows with a null id are
    dropped, ids are deduplicated, and extra columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    lines_df = checkpoint_to_parquet(_hash_lines(docs))
    boilerplate_df = _find_frequent_lines(lines_df, min_sites, sketch_bits)
    removed_lines_df = (
        skew_join(lines_df, boilerplate_df, "line_hash")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    )
    annotated_df = docs.join(removed_lines_df, "doc_id", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    return annotated_df.select(
        "doc_id",
        F.array_join(
            F.transform(retained_indices, lambda idx: F.col("lines")[idx]), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        "removed_lines",
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line", "content")
    content = F.btrim("content", F.lit(" \t\x0b\x0c\r"))
    return (
        docs.select("doc_id", "source", exploded_lines)
        .filter(content != "")
        .select("doc_id", "source", "line", F.unhex(F.md5(content)).alias("line_hash"))
    )


def _find_frequent_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``line_hash`` of each line that occurs on at least ``min_sites`` sites."""
    error_margin = max(
        1, min_sites * _ERROR_MARGIN_STDDEVS * _SKETCH_ERROR / 2 ** (sketch_bits / 2)
    )
    # Hash the source first because the sketch ignores nulls and empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("source"), sketch_bits)
    estimates_df = lines_df.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("sites")
    )
    candidates_df = checkpoint_to_parquet(
        estimates_df.filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    exact_counts_df = (
        lines_df.join(candidates_df.filter(~is_above_margin), "line_hash")
        .select("line_hash", "source")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("sites"))
    )
    confirmed_df = exact_counts_df.filter(F.col("sites") >= min_sites)
    return candidates_df.filter(is_above_margin).union(confirmed_df).select("line_hash")
