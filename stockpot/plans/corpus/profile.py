"""Profile the raw scrape by source before cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import digest, tokenize
from stockpot.operators.cleaning import is_complete, tokenize_recipes
from stockpot.operators.cooccurrence import member_counts, pair_counts
from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import checkpoint
from stockpot.sources.schemas import RAW_COLUMNS
from stockpot.sources.tables import Tables

# Sketches of 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete rows, reused IDs and malformed ingredient lists per source."""
    scrape = (
        Tables(spark, data_dir).scrape().withColumn("tokens", tokenize("ingredients"))
    )
    row_checks = scrape.select(
        "source",
        "id",
        F.xxhash64(F.to_json(F.struct(*RAW_COLUMNS))).alias("content"),
        F.array_size("tokens").alias("length"),
        (~is_complete()).alias("incomplete_rows"),
        F.col("ingredients").startswith("[").alias("bracketed_lists"),
        ((F.array_size("tokens") == 1) & F.col("tokens")[0].contains(",")).alias(
            "unsplit_lists"
        ),
        F.array_contains("tokens", "").alias("empty_token_lists"),
        (F.col("steps").contains("\n") | F.col("steps").contains("\r")).alias(
            "multiline_steps"
        ),
    )
    incomplete_col, *malformed_cols = check_cols = row_checks.columns[4:]
    per_id = row_checks.groupBy("source", "id").agg(
        F.count("*").alias("n_rows"),
        (F.min("content") != F.max("content")).alias("reused"),
        *(F.count_if(column).alias(column) for column in check_cols),
        F.sum("length").alias("tokens"),
        F.count("length").alias("lists"),
        F.max("length").alias("max_tokens"),
    )
    return per_id.groupBy("source").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(incomplete_col).alias(incomplete_col),
        F.count_if(F.col("id").isNotNull() & F.col("reused")).alias("reused_ids"),
        *(F.sum(column).alias(column) for column in malformed_cols),
        F.try_divide(F.sum("tokens"), F.sum("lists")).alias("mean_tokens"),
        F.max("max_tokens").alias("max_tokens"),
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingredient lists and instructions shared by each pair of sources."""
    recipes = tokenize_recipes(Tables(spark, data_dir).scrape()).filter(
        F.col("source").isNotNull()
    )

    def build_key(column: str) -> Column:
        key = F.when(F.col(column).isNotNull(), digest(column))
        return F.struct(
            F.lit(column == "ingredients").alias("is_list"), key.alias("key")
        )

    # Collect the sources of each content hash, then count the hashes per distinct set of sources.
    source_sets = checkpoint(
        recipes.select(
            "source", F.inline(F.array(build_key("ingredients"), build_key("steps")))
        )
        .dropna()
        .distinct()
        .groupBy("is_list", "key")
        .agg(F.sort_array(F.collect_list("source")).alias("members"))
        .groupBy("is_list", "members")
        .agg(F.count("*").alias("copies"))
    )
    pairs = (
        pair_counts(source_sets, "is_list")
        .groupBy(F.col("first").alias("source_a"), F.col("second").alias("source_b"))
        .agg(
            F.sum(F.when(F.col("is_list"), F.col("count")).otherwise(0)).alias(
                "shared_lists"
            ),
            F.sum(F.when(F.col("is_list"), 0).otherwise(F.col("count"))).alias(
                "shared_steps"
            ),
        )
    )
    pairs_with_totals = pairs
    for side in "ab":
        totals = member_counts(source_sets.filter("is_list")).toDF(
            f"source_{side}", f"lists_{side}"
        )
        pairs_with_totals = lookup_join(
            pairs_with_totals, totals, f"source_{side}", "left"
        )
    union_size = F.col("lists_a") + F.col("lists_b") - F.col("shared_lists")
    jaccard = F.coalesce(F.col("shared_lists") / union_size, F.lit(0.0))
    return pairs_with_totals.select(*pairs.columns, jaccard.alias("list_jaccard"))


def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of lists, instructions and tokens, per source and overall.

    One pass builds a HyperLogLog sketch per source; the total is the union of those sketches.
    """
    recipes = tokenize_recipes(Tables(spark, data_dir).scrape())

    def hash_or_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.xxhash64(column))

    df = recipes.withColumns(
        {"list": hash_or_null("ingredients"), "steps": hash_or_null("steps")}
    )
    tokens = df.select(
        "*", F.posexplode_outer("ingredients").alias("position", "token")
    )
    is_first_position = F.zeroifnull("position") == 0
    hll_inputs = {
        "distinct_lists": F.when(is_first_position, F.col("list")),
        "distinct_steps": F.when(is_first_position, F.col("steps")),
        "distinct_tokens": hash_or_null("token"),
    }
    per_source = tokens.groupBy("source").agg(
        F.count_if(is_first_position).alias("n_rows"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hll_inputs.items()
        ),
    )
    total = per_source.agg(
        F.lit(None).cast("string").alias("source"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in hll_inputs),
    )
    sketches = per_source.withColumn("is_total", F.lit(False)).union(
        total.select("*", F.lit(True))
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in hll_inputs)
    return sketches.select("is_total", "source", "n_rows", *estimates)
