"""Search the catalog with a single keyword query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.vectors import ranking_order, round_score
from stockpot.operators.ranking import number_rows
from stockpot.operators.recommender import Recommender
from stockpot.operators.sizing import checkpoint
from stockpot.settings import DEFAULT_KEYWORDS, MIN_SCORE, RESULT_LIMIT
from stockpot.sources.tables import Tables

EXAMPLE_SEARCHES = {
    "roast": DEFAULT_KEYWORDS,
    "cake": "flour, eggs, caster sugar, vanilla",
}

MATCHES_BY_SOURCE = """
SELECT source, count(*) AS recipes, avg(score) AS mean_score, max(score) AS best_score
FROM {scores}
WHERE compared_score >= :min_score
GROUP BY source
"""


def run_sql(
    recommender: Recommender, keywords: str, statement: str, **parameters: object
) -> DataFrame:
    """Score the catalog against ``keywords`` and run the SQL ``statement`` on the result.

    Reference the table as ``{scores}`` and each parameter as ``:name``. The table has the catalog's
    columns plus ``score`` and a rounded ``compared_score`` for thresholds. No view is shared
    between calls, so concurrent searches cannot read each other's scores.
    """
    scored = recommender.scored(keywords).withColumn(
        "compared_score", round_score("score")
    )
    return scored.sparkSession.sql(statement, args=parameters, scores=scored)


def recommend_by_keywords(
    spark: SparkSession,
    data_dir: str,
    keywords: str = DEFAULT_KEYWORDS,
    limit: int = RESULT_LIMIT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the recipes most similar to ``keywords`` under the saved model, with their details."""
    return Tables(spark, data_dir).recommender().recommend(keywords, limit, min_score)


def rank_all_recipes(
    spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return every recipe's score and global rank, to support pagination to any depth."""
    scores = checkpoint(Tables(spark, data_dir).recommender().scores(keywords))
    ranked = number_rows(scores, ranking_order("rec_id"), "rank", start=1)
    return ranked.select("rec_id", "score", "rank")


def sql_over_scores(
    spark: SparkSession,
    data_dir: str,
    statement: str = MATCHES_BY_SOURCE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run ``statement`` for two example searches, building both plans before evaluating either."""
    recommender = Tables(spark, data_dir).recommender()
    roast_results, cake_results = (
        run_sql(recommender, keywords, statement, min_score=min_score).select(
            F.lit(name).alias("search_name"), "*"
        )
        for name, keywords in EXAMPLE_SEARCHES.items()
    )
    return roast_results.union(cake_results)
