"""Recipe recommendations using token embeddings and vector search over a catalog."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockpot.functions.matrices import cosine_similarities
from stockpot.functions.tokens import digest, tokenize_keywords
from stockpot.functions.vectors import cosine
from stockpot.operators.embedding import TokenLists, TokenModel
from stockpot.operators.joins import fetch_columns, lookup_join, shuffled_join
from stockpot.operators.similarity import ItemSource, VectorSearch
from stockpot.operators.sizing import (
    Measured,
    measure,
    measure_stored,
    ensure_parallelism,
    ensure_joint_parallelism,
)
from stockpot.settings import MIN_SCORE, RESULT_LIMIT, get_block_rows

DETAIL_COLUMNS = ("name", "ingredients", "steps")


def build_vector_index(
    catalog: DataFrame, model: TokenModel, *columns: str
) -> DataFrame:
    """Embed every recipe, returning ``rec_id``, ``columns`` and the `TokenModel.embed` output."""
    ingredients_df = ensure_parallelism(
        catalog.select("rec_id", "ingredients", *columns)
    )
    return model.embed(ingredients_df, "ingredients", keep_tokens=False)


def to_search_input(vectors: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select the search input columns, dropping zero vectors as their cosine is undefined."""
    return vectors.filter(F.col("norm") > 0).select(key, "vector", *columns)


class SearchLog:
    """Maps distinct requests to a smaller set of deduplicated searches.

    Each request gets ``tokens``, by default from its ``keywords``, and a ``search`` key shared by
    all requests with the same tokens and the same values in the ``options`` columns. Each search
    is scored once, however often it is requested. Set ``repeats`` to deduplicate ``requests`` that
    may contain duplicate rows.
    """

    def __init__(
        self,
        requests: DataFrame,
        tokens: Column | None = None,
        options: Sequence[str] = (),
        repeats: bool = False,
    ):
        tokens = tokenize_keywords("keywords") if tokens is None else tokens
        self._content = ["tokens", *options]
        search_key = digest(F.struct(*self._content))
        self._arrivals, self.requests = (
            df.withColumn("tokens", tokens).withColumn("search", search_key)
            for df in (requests, requests.distinct() if repeats else requests)
        )

    def searches(self) -> DataFrame:
        """Return one row per ``search``, with its ``tokens`` and options."""
        return self._arrivals.select("search", *self._content).distinct()

    def counted_searches(self) -> DataFrame:
        """Return the `searches` with their request counts in ``copies``."""
        return self.requests.groupBy("search", *self._content).agg(
            F.count("*").alias("copies")
        )

    def hand_out(self, results: DataFrame | Measured, how: str = "inner") -> DataFrame:
        """Join the requests to ``results`` on the ``search`` key."""
        return lookup_join(self.requests, results, "search", how)


class Recommender:
    """Ranks the recipes in ``catalog`` by cosine similarity between ingredients and keywords.

    ``catalog`` needs a unique ``rec_id`` and the token list ``ingredients``. Pass a stored
    ``index`` to reuse its vectors; otherwise the recipes are embedded while they are scanned.
    ``scans`` is the number of recommenders that scan this catalog concurrently and share the cores.
    """

    def __init__(
        self,
        catalog: DataFrame,
        model: TokenModel,
        index: DataFrame | None = None,
        scans: int = 1,
    ):
        self.catalog = catalog
        self.model = model
        self._stored_index = index
        self._scans = scans

    @cached_property
    def index(self) -> DataFrame:
        """The vector index: each ``rec_id`` with its ``vector`` and ``norm``."""
        stored_index = self._stored_index
        return (
            build_vector_index(self.catalog, self.model)
            if stored_index is None
            else stored_index
        )

    @cached_property
    def recipes(self) -> VectorSearch:
        """The search over all recipes with a non-zero vector."""
        return self.search()

    def search(self, few_items: bool = False) -> VectorSearch:
        """Create a search over the recipes that accepts both `queries` and `packed_queries`."""
        packing = self.model.packing
        is_stored = self._stored_index is not None
        if is_stored and "codes" in self.index.columns:
            packed_df = to_search_input(
                self.index.withColumn("vector", F.col("codes")), "rec_id"
            )
            return VectorSearch(packed_df, few_items, packing=packing)
        if is_stored or not self.model.measured.is_small:
            vectors_df = to_search_input(self.index, "rec_id")
            return VectorSearch(
                vectors_df, few_items, packing=packing, stored=is_stored
            )
        ingredients_df = ensure_joint_parallelism(
            self.catalog.select("rec_id", "ingredients"), self._scans
        )
        source = ItemSource(
            ingredients_df, self.model.task_kernel("ingredients", _pack_recipe_vectors)
        )
        return VectorSearch(
            self.model.packed(ingredients_df, "ingredients"), few_items, source, packing
        )

    def edited(self, changed_ids: Measured, updates: "Recommender") -> "Recommender":
        """Return a recommender with ``changed_ids`` removed and the recipes of ``updates`` added.

        Vectors are reused only from a stored index, as token lists are far cheaper to transfer.
        """

        def apply_changes(
            existing_df: DataFrame, updates_df: DataFrame, *columns: str
        ) -> DataFrame:
            unchanged_df = lookup_join(
                existing_df.select(*columns), changed_ids, "rec_id", "left_anti"
            )
            return unchanged_df.union(updates_df.select(*columns))

        catalog = apply_changes(self.catalog, updates.catalog, "rec_id", "ingredients")
        if self._stored_index is None:
            return Recommender(catalog, self.model)
        index = apply_changes(self.index, updates.index, "rec_id", "vector", "norm")
        return Recommender(catalog, self.model, index)

    def queries(self, searches: DataFrame, *columns: str) -> DataFrame:
        """Embed the ``tokens`` of each ``search`` as a query vector."""
        tokens_df = searches.select("search", "tokens", *columns)
        return to_search_input(
            self.model.embed(tokens_df, "tokens", keep_tokens=False), "search", *columns
        )

    def packed_queries(self, searches: DataFrame, *columns: str) -> DataFrame:
        """Return the `queries` in packed form, for a search that uses this model's packing."""
        return self.model.packed(
            searches.select("search", "tokens", *columns), "tokens"
        )

    def answer(
        self,
        searches: DataFrame,
        limit: int | str = RESULT_LIMIT,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Return the hits for distinct searches: ``search``, ``rank``, ``rec_id`` and ``score``.

        ``limit`` is a number or the name of a column in ``searches``.
        """
        queries = self.packed_queries(
            searches, *([limit] if isinstance(limit, str) else [])
        )
        return self.recipes.nearest(queries, limit, min_score)

    def with_details(self, hits: DataFrame, *columns: str) -> DataFrame:
        """Join catalog ``columns`` to ``hits``. Joining late keeps long text out of scoring."""
        measured_hits = measure(hits)
        details_df = self.catalog.select("rec_id", *columns)
        if (
            not measured_hits.is_small
            and (hit_ids := _select_hit_ids(measured_hits)).is_small
        ):
            details_df = lookup_join(details_df, hit_ids, "rec_id", "left_semi")
        return fetch_columns(measured_hits, details_df, "rec_id").select(
            *hits.columns, *columns
        )

    def hand_out(
        self, search_log: SearchLog, hits: DataFrame, *details: str
    ) -> DataFrame:
        """Join each request in ``search_log`` to its search's ``hits`` and their ``details``.

        Each recipe's details are fetched once and joined to the requests, so the output rows for
        a popular recipe are spread across many tasks.
        """
        measured_hits = measure(hits)
        results_df = search_log.hand_out(measured_hits)
        details_df = self.catalog.select("rec_id", *details)
        if not (hit_ids := _select_hit_ids(measured_hits)).is_small:
            return shuffled_join(results_df, details_df, "rec_id")
        details_df = lookup_join(details_df, hit_ids, "rec_id", "left_semi")
        # Measure large detail sets in place: rereading the catalog is cheaper than a checkpoint.
        is_large = hit_ids.rows > get_block_rows(hits.sparkSession)
        return lookup_join(
            results_df, measure_stored(details_df) if is_large else details_df, "rec_id"
        )

    def recommend(
        self,
        keywords: str,
        limit: int = RESULT_LIMIT,
        min_score: float = MIN_SCORE,
        details: tuple[str, ...] = DETAIL_COLUMNS,
    ) -> DataFrame:
        """Return one query's top recipes in order: ``rank``, ``rec_id``, ``score`` and details."""
        hits = self.answer(self._typed(keywords), limit, min_score).drop("search")
        return self.with_details(hits, *details).orderBy("rank").limit(max(limit, 0))

    def recommend_batch(
        self,
        requests: DataFrame,
        min_score: float = MIN_SCORE,
        details: tuple[str, ...] = DETAIL_COLUMNS,
    ) -> DataFrame:
        """Recommend recipes for each distinct row of ``keywords`` and ``max_results`` (5 if null).

        Each hit is a row with the request's columns, ``rank``, ``rec_id``, ``score`` and details.
        """
        limit = F.coalesce("max_results", F.lit(RESULT_LIMIT))
        # Include the limit in the search key. Otherwise one request with a large limit would
        # inflate the result set for every request with the same keywords.
        search_log = SearchLog(
            requests.withColumn("wanted", limit), options=["wanted"], repeats=True
        )
        results_df = self.hand_out(
            search_log,
            self.answer(search_log.searches(), "wanted", min_score),
            *details,
        )
        return results_df.select(*requests.columns, "rank", "rec_id", "score", *details)

    def scores(self, keywords: str) -> DataFrame:
        """Return each ``rec_id`` and its ``score`` for one query; null if either vector is zero."""
        if self._stored_index is None and self.model.measured.is_small:
            return self.scored(keywords).select("rec_id", "score")
        query = self._embedded(keywords)
        query_vector = F.expr(
            f"array({', '.join(f'{value!r}D' for value in query.vector)})"
        )
        score = cosine("vector", query_vector, F.col("norm") * query.norm)
        return self.index.select("rec_id", score.alias("score"))

    def scored(self, keywords: str) -> DataFrame:
        """Return the catalog with `scores` as a column, avoiding a join if the model is small."""
        if not self.model.measured.is_small:
            return self.catalog.join(self.scores(keywords), "rec_id")
        query = [self._embedded(keywords).vector]
        kernel = self.model.task_kernel(
            "tokens", lambda lists: cosine_similarities(lists.sums(), query)
        )

        def score(tokens: pa.Array) -> pa.Array:
            return pa.concat_arrays(kernel([pa.record_batch({"tokens": tokens})]))

        # Mark the UDF nondeterministic, or Spark inlines it into a score filter and runs it twice.
        score_udf = F.arrow_udf(score, "double").asNondeterministic()
        return self.catalog.withColumn("score", score_udf("ingredients"))

    def _embedded(self, keywords: str) -> Row:
        return self.model.embed(self._typed(keywords), "tokens").collect()[0]

    def _typed(self, keywords: str) -> DataFrame:
        search_df = self.catalog.sparkSession.range(1, numPartitions=1).toDF("search")
        return search_df.withColumn("tokens", tokenize_keywords(F.lit(keywords)))


def _select_hit_ids(hits: Measured) -> Measured:
    """Select ``rec_id`` from ``hits``, deduplicating if ``hits`` is too large to broadcast."""
    ids_df = hits.frame.select("rec_id")
    return (
        Measured(ids_df, hits.rows, hits.bytes)
        if hits.is_small
        else measure(ids_df.distinct())
    )


def _pack_recipe_vectors(lists: TokenLists) -> pa.RecordBatch:
    return lists.packed().select(["rec_id", "vector"])
