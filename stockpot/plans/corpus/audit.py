"""Audit reports for rows dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.tokens import digest
from stockpot.operators.cleaning import (
    ROW_ORDER,
    keep_first_per_key,
    is_complete,
    tokenize_recipes,
)
from stockpot.operators.joins import lookup_join
from stockpot.operators.sizing import checkpoint
from stockpot.sources.schemas import CATALOG_COLUMNS, RAW_COLUMNS
from stockpot.sources.tables import Tables

STAGES = ("parsed", "unique_ingredients", "unique_steps", "complete", "indexed")


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after each cleaning stage.

    Each retained row tracks how many input rows it represents, so one pass counts all stages.
    """
    recipes = tokenize_recipes(Tables(spark, data_dir).scrape())
    unique_ingredients = keep_first_per_key(recipes, "ingredients", copies=F.count("*"))
    unique_steps = keep_first_per_key(
        unique_ingredients, "steps", copies=F.sum("copies"), lists=F.count("*")
    )
    complete_count = F.count_if(is_complete())
    counts = (
        F.sum("copies"),
        F.sum("lists"),
        F.count("*"),
        complete_count,
        complete_count,
    )
    totals = unique_steps.agg(
        *(F.zeroifnull(count).alias(stage) for stage, count in zip(STAGES, counts))
    )
    stage_stats = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            (F.col(prev_stage) - F.col(stage)).alias("n_dropped"),
            F.lit(len(CATALOG_COLUMNS if stage == "indexed" else RAW_COLUMNS)).alias(
                "n_cols"
            ),
        )
        for stage_no, (stage, prev_stage) in enumerate(
            zip(STAGES, STAGES[:1] + STAGES), start=1
        )
    ]
    return totals.select(F.inline(F.array(*stage_stats)))


def dropped_recipe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped row with its drop ``reason``.

    Duplicates also include the ID of the retained row and whether it reaches the final corpus.
    """
    recipes = tokenize_recipes(Tables(spark, data_dir).scrape())
    # A unique row ID breaks ties between identical rows, of which exactly one is retained.
    numbered = checkpoint(recipes.withColumn("row_no", F.monotonically_increasing_id()))
    order = (*ROW_ORDER, "row_no")
    unique_ingredients = checkpoint(
        keep_first_per_key(numbered, "ingredients", order, copies=F.count("*"))
    )
    unique_steps = checkpoint(
        keep_first_per_key(unique_ingredients, "steps", order, copies=F.count("*"))
        .withColumns({"survives": is_complete(), "key": digest("steps")})
        .drop("ingredients", "steps")
    )
    duplicate_steps = checkpoint(
        _find_dropped_duplicates(unique_ingredients, unique_steps, "steps")
    )
    drop_flags = duplicate_steps.select("row_no", F.lit(True).alias("lost"))
    ingredient_outcomes = unique_ingredients.join(
        drop_flags, "row_no", "left"
    ).withColumns(
        {
            "survives": F.col("lost").isNull() & is_complete(),
            "key": digest("ingredients"),
        }
    )
    incomplete = unique_steps.filter(~F.col("survives")).withColumn(
        "reason", F.lit("incomplete")
    )
    return (
        _find_dropped_duplicates(numbered, ingredient_outcomes, "ingredients")
        .union(duplicate_steps)
        .unionByName(incomplete, allowMissingColumns=True)
        .select("id", "name", "source", "reason", "kept_id", "kept_survives")
    )


def _find_dropped_duplicates(
    df: DataFrame, retained: DataFrame, column: str
) -> DataFrame:
    """Return the rows of ``df`` that were dropped as duplicates of a ``retained`` row.

    ``retained`` must have a ``key`` column holding the digest of ``column``.
    """
    duplicate_groups = retained.filter(F.col("copies") > 1).select(
        "key",
        F.col("row_no").alias("kept_row"),
        F.col("id").alias("kept_id"),
        F.col("survives").alias("kept_survives"),
    )
    keyed = df.select("row_no", "id", "name", "source", digest(column).alias("key"))
    dropped = lookup_join(keyed, duplicate_groups, "key").filter(
        F.col("row_no") != F.col("kept_row")
    )
    return dropped.drop("key", "kept_row").withColumn("reason", F.lit(f"same_{column}"))
