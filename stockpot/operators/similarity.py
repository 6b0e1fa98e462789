"""Exact cosine similarity search between two vector tables of any size."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import Columns, map_batches, map_groups
from stockpot.functions.vectors import ranking_order, round_score, fingerprint
from stockpot.operators.cells import CellIndex
from stockpot.operators.joins import lookup_join, shuffled_join
from stockpot.operators.packing import ARRAYS_ONLY, Packing
from stockpot.operators.ranking import rank_in_large_groups, top_per_group
from stockpot.operators.sizing import (
    Measured,
    checkpoint,
    measure,
    measure_stored,
    ensure_parallelism,
)
from stockpot.operators.tiles import (
    Block,
    Reducer,
    best_matches,
    every_match,
    item_blocks,
    last_matches,
    iter_tiles,
)
from stockpot.settings import SCORE_DECIMALS, get_block_rows

# A threshold this high already prunes enough that a first pass to raise it is not worth the cost.
_HIGH_SCORE_THRESHOLD = 0.9

_Scan = Callable[[DataFrame | Measured, Reducer, str], DataFrame]


class ItemSource(NamedTuple):
    """Source ``rows`` that ``make`` converts to items in-task, so no vectors pass through Spark."""

    rows: DataFrame
    make: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter


class VectorSearch:
    """Searches ``items``: a table with its key in the first column and a non-zero ``vector``.

    Queries have the same layout with a different key name. The strategy depends on measured sizes:

    * a small query table is broadcast, and the items are scanned once without a shuffle;
    * a small item table is broadcast, and the queries are scanned once;
    * if both are large, the items are indexed in a `CellIndex`, and queries are routed to the cells
      they can match.

    Set ``few_items`` to measure the items first. With a ``source``, the first strategy builds the
    items in the task that scores them. With a model's ``packing``, either side may hold vectors
    packed by that model. If ``stored`` is set, the items are measured in place.
    """

    def __init__(
        self,
        items: DataFrame | Measured,
        few_items: bool = False,
        source: ItemSource | None = None,
        packing: Packing = ARRAYS_ONLY,
        stored: bool = False,
    ):
        self._measure = measure_stored if stored else measure
        self._packing = packing
        self._items = items
        self._few_items = few_items
        self._source = source

    def nearest(
        self, queries: DataFrame, limit: int | str, min_score: float
    ) -> DataFrame:
        """Return each query's top items scoring at least ``min_score``.

        ``limit`` is a number or the name of a column in ``queries``. The result has the query key,
        ``rank``, the item key and ``score``. Ties are broken by ascending item key.
        """
        prepared_queries, scan = self._choose_scan(
            with_limits(queries, limit, min_score)
        )
        candidates = self._candidates(prepared_queries, scan, min_score)
        return rank_candidates(
            candidates,
            _max_limit(prepared_queries) if isinstance(limit, str) else limit,
        )

    def matches(self, queries: DataFrame, min_score: float) -> DataFrame:
        """Return both keys and the ``score`` of every pair scoring at least ``min_score``."""
        schema = _pair_schema(queries, self._frame)
        matches_df = self.scan(
            queries.withColumn("floor", F.lit(min_score)), every_match, schema
        )
        return matches_df.toDF(queries.columns[0], self._frame.columns[0], "score")

    def scan(
        self, queries: DataFrame | Measured, reducer: Reducer, schema: str
    ) -> DataFrame:
        """Run ``reducer`` over tiles; each pair scoring at least ``floor`` is in exactly one."""
        prepared_queries, scan = self._choose_scan(queries)
        return scan(prepared_queries, reducer, schema)

    def scan_pairs(self, min_score: float, reducer: Reducer, schema: str) -> DataFrame:
        """`scan` the items against themselves; a pair may appear in one or both directions."""
        if not self._items_are_few():
            return self._cells.scan_pairs(min_score, reducer, schema)
        queries = ensure_parallelism(self._frame).withColumn("floor", F.lit(min_score))
        return self._scan_queries(queries, reducer, schema)

    def close_pairs(self, min_score: float) -> DataFrame:
        """Return distinct item pairs (``first <= second``) with ``score >= min_score``."""
        matches_df = self.scan_pairs(
            min_score, every_match, _pair_schema(self._frame, self._frame)
        )
        pair_keys = F.least("query", "item").alias("first"), F.greatest(
            "query", "item"
        ).alias("second")
        return matches_df.groupBy(*pair_keys).agg(F.max("score").alias("score"))

    @property
    def vector_type(self) -> str:
        """The data type of the item vectors in a reducer's tiles."""
        return dict(self._frame.dtypes)["vector"]

    def unpacked_bytes(self) -> int:
        """Return the number of extra bytes an item vector needs when unpacked in a task."""
        return self._packing.unpacked_bytes(self._frame)

    @property
    def _frame(self) -> DataFrame:
        return _as_dataframe(self._items)

    def _items_are_few(self) -> bool:
        self._items = self._measure(self._items)
        return self._packing.are_few(self._items)

    def _choose_scan(
        self, queries: DataFrame | Measured
    ) -> tuple[DataFrame | Measured, _Scan]:
        """Return the queries, checkpointed if measured, and a scan strategy chosen by size."""
        if self._few_items and self._items_are_few():
            return queries, self._scan_queries
        measured = measure(queries)
        if self._packing.are_few(measured):
            return measured, self._scan_items
        return measured, (
            self._scan_queries if self._items_are_few() else self._scan_cells
        )

    def _candidates(
        self, prepared_queries: DataFrame | Measured, scan: _Scan, min_score: float
    ) -> DataFrame:
        queries = _as_dataframe(prepared_queries)
        if scan == self._scan_cells and min_score < _HIGH_SCORE_THRESHOLD:
            prepared_queries = self._with_raised_floors(queries)
        candidates = scan(
            prepared_queries, best_matches, candidate_schema(queries, self._frame)
        )
        return candidates.toDF(
            queries.columns[0], self._frame.columns[0], "score", "limit"
        )

    def _scan_items(
        self, measured_queries: Measured, reducer: Reducer, schema: str
    ) -> DataFrame:
        broadcast_queries = _broadcast(measured_queries)
        packing = self._packing
        source_df, build_items = self._source or ItemSource(self._frame)

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
            queries = Block(broadcast_queries.value, packing)
            return reducer(
                queries, iter_tiles(queries, item_blocks(build_items(batches), packing))
            )

        return map_batches(source_df, search_partition, schema)

    def _scan_queries(
        self, queries: DataFrame | Measured, reducer: Reducer, schema: str
    ) -> DataFrame:
        broadcast_items = self._shared_items
        packing = self._packing

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            items = list(item_blocks([broadcast_items.value], packing))
            for block in (Block(batch, packing) for batch in batches):
                yield from reducer(block, iter_tiles(block, items))

        return map_batches(_as_dataframe(queries), search_partition, schema)

    def _scan_cells(
        self, queries: DataFrame | Measured, reducer: Reducer, schema: str
    ) -> DataFrame:
        return self._cells.scan(queries, reducer, schema)

    @cached_property
    def _shared_items(self) -> Broadcast:
        return _broadcast(self._items)

    @cached_property
    def _cells(self) -> CellIndex:
        # An exact search probes many cells, so a few large tiles are faster than many small ones.
        cell_rows = get_block_rows(self._frame.sparkSession) // 8
        return CellIndex.build(self._items, cell_rows, self._packing)

    def _with_raised_floors(self, queries: DataFrame) -> DataFrame:
        """Raise each query's ``floor`` using the lowest top-k score in its nearest cell.

        This tighter lower bound prunes far more buckets than the original threshold alone.
        """
        key, key_type = queries.dtypes[0]
        schema = f"query {key_type}, score double"
        small_limit_queries = queries.filter(
            F.col("limit") <= get_block_rows(queries.sparkSession)
        )
        probe_scores = self._cells.scan(
            small_limit_queries.withColumn("probes", F.lit(1)), last_matches, schema
        )
        lower_bounds = probe_scores.groupBy(F.col("query").alias(key)).agg(
            (round_score(F.max("score")) - 10.0**-SCORE_DECIMALS).alias("last")
        )
        joined_df = shuffled_join(queries, lower_bounds, key, "left")
        return joined_df.withColumn("floor", F.greatest("floor", "last")).drop("last")


def with_limits(queries: DataFrame, limit: int | str, min_score: float) -> DataFrame:
    """Add the ``limit`` and ``floor`` columns for reducers and keep queries with ``limit > 0``."""
    limit_col = F.col(limit) if isinstance(limit, str) else F.lit(limit)
    bounds = {"limit": limit_col.cast("bigint"), "floor": F.lit(float(min_score))}
    return queries.withColumns(bounds).filter(F.col("limit") > 0)


def candidate_schema(queries: DataFrame, items: DataFrame) -> str:
    """Return the output schema of the `best_matches` reducer for these tables."""
    return f"{_pair_schema(queries, items)}, limit bigint"


def rank_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Merge the candidates from all tasks into one ranking per query.

    Each ranking is truncated at ``limit``, or at the query's ``limit`` column if present and lower.
    """
    query_key, item_key = candidates.columns[:2]
    query_limit = F.col("limit") if "limit" in candidates.columns else F.lit(limit)
    block_rows = get_block_rows(candidates.sparkSession)
    if limit <= block_rows:
        hits = top_per_group(candidates, query_key, ranking_order(item_key), limit)
    else:
        # Use a global sort only for rankings that are too large for one task.
        checkpointed_df = checkpoint(candidates)
        has_small_limit = query_limit <= block_rows
        small_limit_hits = top_per_group(
            checkpointed_df.filter(has_small_limit),
            query_key,
            ranking_order(item_key),
            block_rows,
        )
        hits = small_limit_hits.union(
            rank_in_large_groups(
                checkpointed_df.filter(~has_small_limit),
                query_key,
                ranking_order(item_key),
            )
        )
    return hits.filter(F.col("rank") <= query_limit).select(
        query_key, "rank", item_key, "score"
    )


def exact_nearest(
    queries: DataFrame,
    items: DataFrame,
    limit: int,
    min_score: float,
    packing: Packing = ARRAYS_ONLY,
) -> DataFrame:
    """Run `VectorSearch.nearest` on items that are searched only once."""
    return VectorSearch(items, packing=packing).nearest(queries, limit, min_score)


def nearest_neighbors(
    vectors: DataFrame,
    limit: int,
    min_score: float,
    search_fn: Callable[[DataFrame, DataFrame, int, float], DataFrame] = exact_nearest,
) -> DataFrame:
    """Return each row's nearest neighbors in ``vectors``: key, ``rank``, ``neighbor``, ``score``.

    Self-matches are excluded. Identical vectors share one query and contribute only as many items
    as could appear in a result, so a large group of duplicates costs no more than a small one.
    """
    key = vectors.columns[0]
    hashed_df = checkpoint(
        vectors.select(key, "vector", fingerprint("vector").alias("same"))
    )
    queries = hashed_df.groupBy("same").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")
    )
    eligible_df = top_per_group(hashed_df, "same", [key], limit + 1)
    items = eligible_df.select(F.col(key).alias("neighbor"), "vector")
    hits = search_fn(queries, items, limit + 1, min_score).drop("rank")
    neighbors_df = lookup_join(hashed_df.drop("vector"), hits, "same").filter(
        F.col(key) != F.col("neighbor")
    )
    ranked_df = top_per_group(neighbors_df, key, ranking_order("neighbor"), limit)
    return ranked_df.select(key, "rank", "neighbor", "score")


def nearest_in_small_groups(
    vectors: DataFrame, group_by: str, limit: int, min_score: float
) -> DataFrame:
    """Like `nearest_neighbors`, but within groups that are each known to fit in one task."""

    def search_group(table: pa.Table) -> Iterable[Columns]:
        queries = Block(table)
        return best_matches(queries, iter_tiles(queries, item_blocks([table])))

    prepared_queries = with_limits(vectors, limit + 1, min_score)
    candidates = map_groups(
        prepared_queries, group_by, search_group, candidate_schema(vectors, vectors)
    )
    neighbors_df = candidates.filter(F.col("query") != F.col("item")).drop("limit")
    return rank_candidates(
        neighbors_df.toDF(vectors.columns[0], "neighbor", "score"), limit
    )


def _as_dataframe(table: DataFrame | Measured) -> DataFrame:
    return table.frame if isinstance(table, Measured) else table


def _pair_schema(queries: DataFrame, items: DataFrame) -> str:
    return f"query {queries.dtypes[0][1]}, item {items.dtypes[0][1]}, score double"


def _max_limit(queries: DataFrame | Measured) -> int:
    if isinstance(queries, Measured) and queries.is_small:
        return int(queries.fetched["limit"].to_numpy().max(initial=0))
    return _as_dataframe(queries).agg(F.max("limit")).first()[0] or 0


def _broadcast(table: Measured) -> Broadcast:
    return table.frame.sparkSession.sparkContext.broadcast(table.fetched)
