"""Clean scraped recipes and deduplicate them by ingredient list and by steps.

Deduplication keeps the first row by `ROW_ORDER`, so the result is deterministic regardless of
input order or partitioning.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.tokens import tokenize
from stockpot.operators.ranking import number_rows
from stockpot.sources.schemas import RAW_COLUMNS, require_raw_columns

ROW_ORDER = ("id", "name", "steps", "source", "ingredients")


def tokenize_recipes(raw_recipes: DataFrame) -> DataFrame:
    """Select the five recipe columns and convert ``ingredients`` text to a sorted token list."""
    require_raw_columns(raw_recipes)
    return raw_recipes.select(*RAW_COLUMNS).withColumn(
        "ingredients", tokenize("ingredients")
    )


def is_complete() -> Column:
    """Check that all five recipe columns are non-null. Empty strings count as present."""
    return reduce(and_, (F.col(column).isNotNull() for column in RAW_COLUMNS))


def keep_first_per_key(
    recipes: DataFrame, key: str, order_by: Sequence[str] = ROW_ORDER, **aggs: Column
) -> DataFrame:
    """Keep the first row per ``key``, ordered by the ``order_by`` columns with nulls last.

    Null keys form their own group. ``aggs`` are additional per-key aggregates. This is implemented
    as an aggregation, so skewed keys are partially aggregated before the shuffle.
    """
    sort_cols = [column for column in order_by if column != key]
    sort_key = ", ".join(
        f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in sort_cols
    )
    deduped = recipes.groupBy(key).agg(
        F.expr(f"min(struct({sort_key})) AS first"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    out_cols = [
        column for column in recipes.columns if column == key or column in sort_cols
    ]
    return deduped.select(
        *(name if name == key else f"first.{name}" for name in out_cols), *aggs
    )


def deduplicate_recipes(recipes: DataFrame) -> DataFrame:
    """Deduplicate recipes by ``ingredients``, then by ``steps``."""
    return keep_first_per_key(keep_first_per_key(recipes, "ingredients"), "steps")


def clean(raw_recipes: DataFrame, complete_first: bool = False) -> DataFrame:
    """Tokenize, deduplicate and drop incomplete rows.

    By default, deduplication can keep an incomplete row over a complete duplicate, so both end up
    dropped. Set ``complete_first`` to drop incomplete rows before deduplicating.
    """
    recipes = tokenize_recipes(raw_recipes)
    if complete_first:
        return deduplicate_recipes(recipes.filter(is_complete()))
    return deduplicate_recipes(recipes).filter(is_complete())


def indexed(recipes: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive ``rec_id`` values to cleaned recipes, beginning at ``start``."""
    return number_rows(recipes, ROW_ORDER, "rec_id", start)
