"""Stored results of past requests, refreshed incrementally when the catalog is edited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.vectors import ranking_order
from stockpot.operators.edits import ingredient_changes
from stockpot.operators.joins import lookup_join
from stockpot.operators.ranking import collect_ranked, top_per_group
from stockpot.operators.recommender import Recommender, SearchLog
from stockpot.operators.sizing import checkpoint, measure
from stockpot.settings import RESULT_LIMIT
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables


def answer_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the answer table at ``path``, with ``search``, ``tokens`` and ``hits`` per request."""
    return StoredTable(spark, path, ["request_id"])


def store_answers(
    answers: StoredTable, requests: DataFrame, recommender: Recommender
) -> None:
    """Overwrite ``answers`` with results for all deduplicated ``requests``, including empty ones."""
    log = SearchLog(requests)
    results = log.hand_out(_collect_hits(recommender.answer(log.searches())), "left")
    hits = F.coalesce("hits", F.array()).alias("hits")
    answers.replace(results.select("request_id", "search", "tokens", hits))


def refresh_answers(
    answers: StoredTable, recommender: Recommender, edits: DataFrame
) -> DataFrame:
    """Update the answers invalidated by ``edits`` and return their old and new recipe IDs.

    ``recommender`` holds the pre-edit catalog. Only searches with a changed or deleted hit are
    rescored against the full catalog. The rest can only gain hits from the edited recipes, so they
    are scored against just those.
    """
    changes = checkpoint(ingredient_changes(recommender.catalog, edits))
    changed_ids = measure(changes.select("rec_id"))
    delta_recommender = Recommender(changes, recommender.model)

    existing = answers.read()
    searches = checkpoint(existing.drop("request_id").dropDuplicates(["search"]))
    stale_hits = lookup_join(
        searches.select("search", F.inline("hits")), changed_ids, "rec_id", "left_semi"
    )
    invalidated_searches = checkpoint(stale_hits.select("search").distinct())
    intact_searches = checkpoint(
        searches.join(invalidated_searches, "search", "left_anti")
    )
    recomputed_hits = recommender.edited(changed_ids, delta_recommender).answer(
        searches.join(invalidated_searches, "search", "left_semi")
    )
    delta_hits = delta_recommender.answer(intact_searches)
    candidates = recomputed_hits.union(delta_hits).union(
        intact_searches.select("search", F.inline("hits"))
    )
    new_hits = _collect_hits(
        top_per_group(candidates, "search", ranking_order("rec_id"), RESULT_LIMIT)
    )

    changed_searches = (
        searches.select("search", F.col("hits.rec_id").alias("old_rec_ids"))
        .join(new_hits, "search", "left")
        .withColumn("hits", F.coalesce("hits", F.array()))
        .filter(F.col("old_rec_ids") != F.col("hits.rec_id"))
    )
    updates = checkpoint(lookup_join(existing.drop("hits"), changed_searches, "search"))
    answers.merge(updates.select(*existing.columns))
    return updates.select(
        "request_id", "old_rec_ids", F.col("hits.rec_id").alias("new_rec_ids")
    )


def refresh_stored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose hits change under the pending edits, with old and new hits."""
    tables = Tables(spark, data_dir)
    recommender = tables.recommender()
    answers = answer_table(spark, new_scratch_path(spark, "answers"))
    store_answers(answers, tables.requests(), recommender)
    return refresh_answers(answers, recommender, tables.edit_log())


def _collect_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("search").agg(collect_ranked("rec_id", "score").alias("hits"))
