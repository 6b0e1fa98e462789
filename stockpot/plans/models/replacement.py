"""Validate candidate vectors from another training run before they replace the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.vectors import cosine
from stockpot.operators.embedding import TokenModel
from stockpot.operators.joins import lookup_join, shuffled_join
from stockpot.operators.linear import best_rotation, multiplied
from stockpot.operators.ranking import collect_ranked
from stockpot.operators.recommender import Recommender, SearchLog
from stockpot.operators.similarity import nearest_neighbors
from stockpot.operators.sizing import checkpoint, ensure_parallelism
from stockpot.operators.vector_checks import (
    ACCEPTED,
    CONFLICT,
    build_validated_model,
    fault,
    validate_token_vectors,
)
from stockpot.settings import NO_MIN_SCORE
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.models import resolve_model_folder, save_model
from stockpot.sources.store import StoredTable
from stockpot.sources.tables import Tables


def import_vectors(
    vectors: DataFrame, model_folder: str, quarantine_folder: str
) -> DataFrame:
    """Save the valid ``vectors`` as a model and return the validation status of every token.

    Invalid and conflicting rows are written to ``quarantine_folder`` with their ``reason``.
    """
    validated = checkpoint(validate_token_vectors(vectors))
    save_model(TokenModel(validated.filter(F.col("status") == ACCEPTED)), model_folder)
    conflicts = validated.filter(F.col("status") == CONFLICT).select("token", "status")
    flagged = lookup_join(vectors, conflicts, "token", "left").select(
        "token", "vector", F.coalesce(fault(), "status").alias("reason")
    )
    StoredTable(vectors.sparkSession, quarantine_folder).replace(
        flagged.dropna(subset="reason")
    )
    return validated.drop("vector")


def validate_vector_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate token's validation status and whether it is in the saved model."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "import")
    statuses = import_vectors(
        tables.candidate_vectors(), f"{folder}/model", f"{folder}/quarantine"
    )
    current_tokens = tables.known_tokens().withColumn("in_current_model", F.lit(True))
    return statuses.join(current_tokens, "token", "left").fillna(
        {"in_current_model": False}
    )


def ingredient_neighbor_drift(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compare each shared token's ``k`` nearest neighbors in the saved and candidate models.

    A low overlap (``kept``) indicates semantic drift. Neighbors are comparable even though the two
    embedding spaces are not aligned.
    """
    tables = Tables(spark, data_dir)
    candidate_vectors = build_validated_model(tables.candidate_vectors()).vectors.toDF(
        "token", "new"
    )
    saved_vectors = tables.model().vectors.toDF("token", "old")
    shared_tokens = checkpoint(shuffled_join(saved_vectors, candidate_vectors, "token"))
    report = shared_tokens.select("token")
    for version in ("old", "new"):
        vectors = ensure_parallelism(
            shared_tokens.select("token", F.col(version).alias("vector"))
        )
        hits = nearest_neighbors(vectors, k, NO_MIN_SCORE)
        report = _with_ranked_items(report, hits, "neighbor", f"{version}_neighbors")
    return report.withColumn(
        "kept", F.size(F.array_intersect("old_neighbors", "new_neighbors"))
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's hits under the saved and candidate models; ``kept`` is the overlap."""
    tables = Tables(spark, data_dir)
    log = SearchLog(tables.requests())
    # The search key is shuffled with every candidate hit, so replace the digest with a smaller
    # numeric surrogate key.
    digests = log.searches().withColumnRenamed("search", "digest")
    searches = checkpoint(digests.withColumn("search", F.monotonically_increasing_id()))
    report = searches.select("search", "digest")
    models = {
        "old": tables.model(),
        "new": build_validated_model(tables.candidate_vectors()),
    }
    for version, model in models.items():
        hits = Recommender(tables.catalog(), model, scans=len(models)).answer(searches)
        report = _with_ranked_items(report, hits, "rec_id", f"{version}_rec_ids")
    report = report.drop("search").withColumnRenamed("digest", "search")
    report = report.withColumn(
        "kept", F.size(F.array_intersect("old_rec_ids", "new_rec_ids"))
    )
    return log.hand_out(report).select("request_id", *report.columns[1:])


def align_model_versions(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Rotate the candidate model into the embedding space of the saved model and stored index.

    The rotation is fitted on anchor tokens, those present in both models. ``agreement`` is the
    cosine similarity between an anchor's rotated and saved vectors. The rotated model is saved to
    ``model_folder``.
    """
    tables = Tables(spark, data_dir)
    candidate = build_validated_model(tables.candidate_vectors())
    saved_vectors = tables.model().vectors.toDF("token", "saved")
    tokens = checkpoint(
        shuffled_join(candidate.vectors, saved_vectors, "token", "left")
    )
    rotation = best_rotation(tokens.dropna(), "vector", "saved", candidate.size)
    aligned = checkpoint(multiplied(tokens, rotation))
    save_model(
        TokenModel(aligned, candidate.settings),
        resolve_model_folder(spark, model_folder),
    )
    return aligned.select(
        "token",
        F.col("saved").isNotNull().alias("is_anchor"),
        "vector",
        cosine("vector", "saved").alias("agreement"),
    )


def _with_ranked_items(
    df: DataFrame, hits: DataFrame, item_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, each key's ``item_col`` values in rank order (empty if no hits)."""
    key = df.columns[0]
    rankings = hits.groupBy(key).agg(
        collect_ranked(item_col)[item_col].alias(output_col)
    )
    return df.join(rankings, key, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
