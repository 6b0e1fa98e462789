"""Approximate cosine search: each query probes only its nearest cells in a `CellIndex`."""

import logging
import math

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import to_matrix
from stockpot.functions.vectors import round_score
from stockpot.operators.cells import CellIndex
from stockpot.operators.similarity import (
    candidate_schema,
    exact_nearest,
    rank_candidates,
    with_limits,
)
from stockpot.operators.sizing import checkpoint
from stockpot.operators.tiles import best_matches

TARGET_RECALL = 0.97
_CALIBRATION_QUERIES = 256

logger = logging.getLogger(__name__)


def approximate_nearest(
    index: CellIndex,
    queries: DataFrame,
    limit: int,
    min_score: float,
    probes: int | None = None,
) -> DataFrame:
    """Like `VectorSearch.nearest`, but may miss a few top matches. Returned scores are exact.

    ``queries`` must have a ``copies`` column, which multiplies each query's ``probes`` so that one
    miss on a heavily duplicated query cannot affect a large share of the results. If ``probes``
    is omitted, it is chosen by `estimate_probes`.
    """
    queries = checkpoint(queries)
    probes = probes or estimate_probes(index, queries, limit, min_score)
    prepared_queries = with_limits(queries, limit, min_score).withColumn(
        "probes", F.col("copies") * probes
    )
    candidates = index.scan(
        prepared_queries, best_matches, candidate_schema(queries, index.members)
    )
    return rank_candidates(
        candidates.toDF(queries.columns[0], index.members.columns[0], "score", "limit"),
        limit,
    )


def estimate_probes(
    index: CellIndex,
    queries: DataFrame,
    limit: int,
    min_score: float,
    recall: float = TARGET_RECALL,
) -> int:
    """Estimate how many cells each query must probe to reach the target ``recall``.

    Runs an exact search on a fixed-size query sample, at the cost of one index scan, and ranks
    each true match's cell by similarity to the query. If there are too few matches for an
    estimate, logs a warning and returns the total number of cells.
    """
    key = queries.columns[0]
    n_cells = max(1, len(index.centres))
    sample = (
        queries.select(key, "vector")
        .orderBy(F.xxhash64(key))
        .limit(_CALIBRATION_QUERIES)
        .toArrow()
    )
    by_cell = index.members.select((F.col("bucket") % n_cells).alias("cell"), "vector")
    exact_matches = exact_nearest(
        queries.sparkSession.createDataFrame(sample), by_cell, limit, min_score
    )
    # Exclude duplicates of the query: they are always in its nearest cell and would inflate recall.
    hits = exact_matches.filter(round_score("score") < 1).toArrow()
    required_hits = math.ceil((len(hits) + 1) * recall)
    if required_hits > len(hits):
        logger.warning(
            "%d trial hits are too few to choose probes by; probing all", len(hits)
        )
        return n_cells
    similarities = to_matrix(sample["vector"]) @ index.centres.T
    cell_ranks = np.argsort(np.argsort(-similarities, axis=1), axis=1) + 1
    query_indices = pc.index_in(hits[key], value_set=sample[key]).to_numpy()
    return int(
        np.sort(cell_ranks[query_indices, hits["cell"].to_numpy()])[required_hits - 1]
    )
