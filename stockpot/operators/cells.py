"""A vector index that routes each query only to the buckets that can contain its matches.

Items are partitioned into *cells* by nearest k-means centroid, and within a cell into rings by
their angle to the centroid. Each (cell, ring) pair is a *bucket*. By the triangle inequality, a
query's angle to a centroid bounds its score against every item in a bucket, so buckets that cannot
reach its minimum score (``floor``) are pruned without losing matches. Limiting a query to its
nearest cells makes the search approximate.

For the shuffle, small buckets are combined into blocks and large ones are split across several.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.matrices import (
    MAX_TASKS,
    Columns,
    batch_to_columns,
    map_batches,
    segment_positions,
    iter_slices,
    to_matrix,
    to_list_array,
    normalize_rows,
    extend_schema,
)
from stockpot.operators.ceilings import ScoreBounds
from stockpot.operators.clustering import fit_kmeans_centroids
from stockpot.operators.packing import ARRAYS_ONLY, Packing, is_packed
from stockpot.operators.shipping import coalesce_tables, items_per_block, meet
from stockpot.operators.sizing import Measured, checkpoint, count_task_slots, measure
from stockpot.operators.tiles import (
    TILE_SCORES,
    Block,
    Reducer,
    Tile,
    best_matches,
    item_blocks,
    iter_tiles,
)
from stockpot.settings import SEED, get_block_rows, get_broadcast_bytes
from stockpot.sources.folders import require_not_exists
from stockpot.sources.store import StoredTable

# These limit the size of the broadcast layout to 65,536 centroids with 19 rings each.
_MAX_CELLS = 65_536
_RING_WIDTH = math.radians(10)
_FIRST_OUTER_RING = 6
_SAMPLE_PER_CELL = 40
_POPULAR_SHARE = 0.7
# Minimum number of rows compared against the layout at once, regardless of layout size.
_MIN_ROUTED = 32
# Covers both score rounding and arccos error, which peaks near an angle of zero.
_ANGLE_TOLERANCE = 1e-4
_MAX_SCANNED_RANGES = 32
# Maximum broadcasts of packed queries to unpacked members; beyond this a shuffle is cheaper.
_MAX_BROADCASTS = 3
# Number of configured-size blocks of packed queries grouped to amortize token scoring.
_SCORE_BOUND_BLOCKS = 5
# Neighboring buckets are grouped into this many zones, so a set of buckets fits a small bitmap.
ZONES = 2048


class _IndexLayout(NamedTuple):
    """Index metadata: the centroids, plus each bucket's ID, angle range and block range."""

    centres: np.ndarray
    bucket: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray

    def reach(self, queries: Block, buckets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of which queries (rows) must scan which ``buckets`` (columns)."""
        cells, cell_idx = np.unique(
            self.bucket[buckets] % len(self.centres), return_inverse=True
        )
        angles = np.float32(_to_angles(self.centres[cells] @ queries.unit.T))[
            cell_idx
        ].T
        inner = np.float32(self.inner[buckets])
        outer = np.float32(self.outer[buckets])
        radii = np.float32(_to_angles(queries.floors) + _ANGLE_TOLERANCE)
        mask = np.maximum(angles - outer, inner - angles) <= radii[:, None]
        if "widest" in queries.rows.column_names:
            mask &= angles <= queries.values("widest")[:, None]
        if "home" in queries.rows.column_names:
            query_buckets = np.searchsorted(self.bucket, queries.values("home"))
            mask &= self._order(buckets) >= self._order(query_buckets)[:, None]
        if "zones" in queries.rows.column_names:
            words = queries.rows["zones"].chunk(0).flatten().to_numpy()
            bitmaps = words.view(np.uint8).reshape(len(queries), -1)
            zones = self.zones()[buckets]
            mask &= bitmaps[:, zones // 8] & np.uint8(1 << zones % 8) > 0
        return mask

    def zones(self) -> np.ndarray:
        """Return the zone ID of each bucket."""
        ranks = np.argsort(np.argsort(self.bucket % len(self.centres), kind="stable"))
        return ranks * ZONES // len(ranks)

    def visits(
        self, batches: Iterable[pa.RecordBatch], packing: Packing
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield query chunks, each with a mask of which rows must scan which blocks (columns)."""
        num_blocks = (self.first_block + self.blocks).max()
        buckets = np.arange(len(self.bucket))
        blocks = np.repeat(self.first_block, self.blocks) + segment_positions(
            self.blocks
        )
        by_block = np.repeat(buckets, self.blocks)[np.argsort(blocks)]
        groups = np.split(
            by_block, np.cumsum(np.bincount(blocks, minlength=num_blocks))[:-1]
        )
        for batch in batches:
            for chunk in iter_slices(
                len(batch), max(_MIN_ROUTED, TILE_SCORES // len(buckets))
            ):
                mask = self.reach(Block(batch[chunk], packing), buckets).T
                yield batch[chunk], np.column_stack(
                    [mask[group].any(axis=0) for group in groups]
                )

    def _order(self, buckets: np.ndarray) -> np.ndarray:
        return self.first_block[buckets] * len(self.bucket) + buckets


class CellIndex:
    """Index for pruned vector search. ``members`` holds the items with ``bucket`` and ``block``."""

    def __init__(
        self, members: DataFrame, layout: _IndexLayout, packing: Packing = ARRAYS_ONLY
    ):
        self.members = members
        self._layout = layout
        self._packing = packing

    @classmethod
    def build(
        cls,
        items: DataFrame | Measured,
        min_cell_rows: int = 1,
        packing: Packing = ARRAYS_ONLY,
    ) -> "CellIndex":
        """Build an index over ``items``.

        The first column must be a key and ``vector`` must be non-zero; other columns are preserved.
        Once cells are large enough, their number grows with the square root of the row count.
        """
        items = measure(items)
        spark = items.frame.sparkSession
        num_cells = min(
            math.isqrt(items.rows) // 2, items.rows // max(min_cell_rows, 1), _MAX_CELLS
        )
        centres = _fit_centroids(items, max(num_cells, 2), packing)
        bucketed = _place(items.frame, centres, packing)
        if packing != ARRAYS_ONLY and not is_packed(bucketed):
            bucketed = _colocate_buckets(bucketed, len(centres), items.rows)
        bucketed = checkpoint(bucketed)
        agg_exprs = [
            F.count("*").alias("rows"),
            F.min("angle").alias("inner"),
            F.max("angle"),
        ]
        bucket_stats = (
            bucketed.groupBy("bucket").agg(*agg_exprs).toArrow().sort_by("bucket")
        )
        bucket, rows, inner, outer = (
            column.to_numpy() for column in bucket_stats.columns
        )

        first_block, blocks = _assign_blocks(
            bucket, rows, len(centres), items_per_block(items)
        )
        block_ranges = pa.table(
            {"bucket": bucket, "first_block": first_block, "blocks": blocks}
        )
        block_id = F.col("first_block") + F.pmod(
            F.xxhash64(bucketed.columns[0]), "blocks"
        )
        members = bucketed.join(
            F.broadcast(spark.createDataFrame(block_ranges)), "bucket"
        ).select(*items.frame.columns, "bucket", block_id.alias("block"))
        return cls(
            members,
            _IndexLayout(centres, bucket, inner, outer, first_block, blocks),
            packing,
        )

    def save(self, folder: str) -> "CellIndex":
        """Write the index to a new ``folder`` and return the reloaded index."""
        spark = self.members.sparkSession
        if is_packed(self.members):
            raise ValueError(
                "packed vectors cannot be stored, as they depend on a model in memory"
            )
        require_not_exists(spark, folder)
        buckets = self._layout._asdict()
        centres = buckets.pop("centres")
        metadata_tables = {
            "buckets": buckets,
            "centres": {
                "cell": np.arange(len(centres)),
                "vector": to_list_array(centres),
            },
        }
        for name, columns in metadata_tables.items():
            df = spark.createDataFrame(pa.table(columns)).coalesce(1)
            StoredTable(spark, f"{folder}/{name}").replace(df)
        sorted_members = self.members.orderBy(
            "block", "bucket", self.members.columns[0]
        )
        StoredTable(spark, f"{folder}/members").replace(sorted_members)
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CellIndex":
        """Load a saved index from ``folder``."""
        members, centres, buckets = (
            StoredTable(spark, f"{folder}/{name}").read()
            for name in ("members", "centres", "buckets")
        )
        matrix = to_matrix(centres.toArrow().sort_by("cell")["vector"])
        columns = (
            buckets.select(*_IndexLayout._fields[1:])
            .toArrow()
            .sort_by("bucket")
            .columns
        )
        return cls(
            members, _IndexLayout(matrix, *(column.to_numpy() for column in columns))
        )

    @property
    def centres(self) -> np.ndarray:
        """Unit-length centroids, one per row. Bucket ``b`` belongs to cell ``b % len(centres)``."""
        return self._layout.centres

    def scan(
        self, queries: DataFrame | Measured, reducer: Reducer, schema: str
    ) -> DataFrame:
        """Run ``reducer`` over the tiles in which a query can reach its minimum score.

        An optional ``probes`` column limits each query to that many of its nearest cells.
        An optional ``zones`` column, a bitmap of 64-bit words, limits each query to the items whose
        ``zone`` it marked in an earlier scan.
        """
        if len(self._layout.bucket) == 0:
            return self.members.sparkSession.createDataFrame([], schema)
        if isinstance(queries, DataFrame) and "probes" in queries.columns:
            queries = self._with_widest(queries)
        measured = measure(queries)
        if self._packing.are_few(measured):
            return self._scan_in_place(measured.frame, reducer, schema)
        df = measured.frame
        broadcast_limit = get_broadcast_bytes(self.members.sparkSession)
        only_queries_packed = is_packed(df) and not is_packed(self.members)
        if not (
            only_queries_packed
            and 0 < measured.bytes <= _MAX_BROADCASTS * broadcast_limit
        ):
            return self._scan_shuffled(df, reducer, schema)
        count = math.ceil(measured.bytes / broadcast_limit)
        shards = (
            df.filter(F.pmod(F.xxhash64(df.columns[0]), count) == i)
            for i in range(count)
        )
        return reduce(
            DataFrame.union, (self._scan_packed(s, reducer, schema) for s in shards)
        )

    def scan_pairs(self, min_score: float, reducer: Reducer, schema: str) -> DataFrame:
        """Self-join the members with `scan`, comparing each bucket pair in one direction only."""
        queries = self.members.select(
            self.members.columns[0],
            "vector",
            F.lit(min_score).alias("floor"),
            F.col("bucket").alias("home"),
        )
        return self.scan(queries, reducer, schema)

    @cached_property
    def _shared_layout(self) -> Broadcast:
        return self.members.sparkSession.sparkContext.broadcast(tuple(self._layout))

    def _with_widest(self, queries: DataFrame) -> DataFrame:
        """Add ``widest``, the maximum angle from each query to the centroid of a cell it probes."""
        layout_bc = self._shared_layout
        packing = self._packing

        def add_max_angle(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            centres = _IndexLayout(*layout_bc.value).centres
            for batch in batches:
                for chunk in iter_slices(
                    len(batch), max(_MIN_ROUTED, TILE_SCORES // len(centres))
                ):
                    block = Block(batch[chunk], packing)
                    cosines = np.sort(block.unit @ centres.T, axis=1)
                    probes = block.values("probes").clip(1, len(centres))
                    angles = _to_angles(cosines[np.arange(len(block)), -probes])
                    yield batch_to_columns(batch[chunk]) | {
                        "widest": angles + _ANGLE_TOLERANCE
                    }

        return map_batches(
            queries, add_max_angle, extend_schema(queries.schema, "widest double")
        )

    def _demand(self, queries: DataFrame) -> np.ndarray:
        """Count the queries routed to each block."""
        layout_bc = self._shared_layout
        packing = self._packing

        def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = _IndexLayout(*layout_bc.value).visits(batches, packing)
            visits = np.ravel(sum(block_mask.sum(axis=0) for _, block_mask in chunks))
            yield {"block": np.flatnonzero(visits), "visits": visits[visits > 0]}

        partial_counts = map_batches(queries, count_visits, "block long, visits long")
        query_counts = np.zeros(
            (self._layout.first_block + self._layout.blocks).max(), np.int64
        )
        blocks, visits = partial_counts.groupBy("block").sum("visits").toArrow().columns
        query_counts[blocks.to_numpy()] = visits.to_numpy()
        return query_counts

    def _scan_in_place(
        self, queries: DataFrame, reducer: Reducer, schema: str
    ) -> DataFrame:
        """Broadcast a small query set and scan the members, pruning long runs of unused blocks."""
        layout_bc = self._shared_layout
        packing = self._packing
        queries_bc = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

        def search(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
            block = Block(queries_bc.value, packing)
            return reducer(
                block, _pruned_tiles(_IndexLayout(*layout_bc.value), block, batches)
            )

        block_filter = _block_range_filter(np.flatnonzero(self._demand(queries)))
        return map_batches(self.members.filter(block_filter), search, schema)

    def _scan_packed(
        self, queries: DataFrame, reducer: Reducer, schema: str
    ) -> DataFrame:
        """Broadcast packed queries to the much larger member table, unpacking block by block."""
        layout_bc = self._shared_layout
        packing = self._packing
        queries_bc = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow().combine_chunks()
        )
        block_rows = get_block_rows(queries.sparkSession)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            layout = _IndexLayout(*layout_bc.value)
            for members in coalesce_tables(map(pa.table, batches), 2 * block_rows):
                for chunk in iter_slices(len(queries_bc.value), block_rows):
                    block = Block(queries_bc.value[chunk], packing)
                    yield from reducer(
                        block, _pruned_tiles(layout, block, members.to_batches())
                    )

        return map_batches(self.members, search, schema)

    def _scan_shuffled(self, df: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Shuffle the queries in ``df`` to co-locate them with their blocks, then scan."""
        layout_bc = self._shared_layout
        packing = self._packing
        # Only best-match search raises the minimum scores enough for upper bounds to prune much.
        use_bounds = (
            is_packed(df) and reducer is best_matches and "widest" not in df.columns
        )

        def route(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, pa.RecordBatch]]:
            for chunk, block_mask in _IndexLayout(*layout_bc.value).visits(
                batches, packing
            ):
                for block_id in np.flatnonzero(block_mask.any(axis=0)):
                    yield block_id, chunk.filter(block_mask[:, block_id])

        def search(
            queries: pa.Table, members: list[pa.RecordBatch]
        ) -> Iterable[Columns]:
            block = Block(queries, packing)
            if use_bounds and (bounds := ScoreBounds(block)).pay_off:
                return reducer(block, bounds.tiles(item_blocks(members, packing)))
            return reducer(
                block, _pruned_tiles(_IndexLayout(*layout_bc.value), block, members)
            )

        blocks_per_group = _SCORE_BOUND_BLOCKS if use_bounds else 1
        return meet(
            self.members, df, route, self._demand(df), search, schema, blocks_per_group
        )


def _block_range_filter(blocks: np.ndarray) -> Column:
    """Build a filter of a few ranges that cover the sorted ``blocks`` and skip the largest gaps."""
    gaps = np.diff(blocks)
    largest_gap_idx = np.argsort(-gaps)[: _MAX_SCANNED_RANGES - 1]
    runs = filter(
        len, np.split(blocks, np.sort(largest_gap_idx[gaps[largest_gap_idx] > 1]) + 1)
    )
    ranges = (F.col("block").between(int(run[0]), int(run[-1])) for run in runs)
    return reduce(or_, ranges, F.lit(False))


def _to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _fit_centroids(items: Measured, num_cells: int, packing: Packing) -> np.ndarray:
    """Fit centroids on a sample. They affect pruning efficiency, never exact search results."""
    if items.rows == 0:
        return np.empty((0, 0))

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"vector": to_list_array(Block(batch, packing).unit)} for batch in batches
        )

    sample = items.frame.sample(
        min(1.0, _SAMPLE_PER_CELL * num_cells / items.rows), SEED
    )
    unit_vectors = map_batches(
        sample.select("vector"), normalize, "vector array<double>"
    )
    points = checkpoint(unit_vectors.distinct())
    centres = normalize_rows(
        fit_kmeans_centroids(points, num_cells, initMode="random", maxIter=4)
    )
    return _order_by_proximity(centres)


def _order_by_proximity(centres: np.ndarray) -> np.ndarray:
    """Order centroids for locality by recursive bisection along the principal axis."""
    if len(centres) <= 2:
        return centres
    offsets = centres - centres.mean(axis=0)
    projections = offsets @ offsets[0]
    for _ in range(5):
        projections = offsets @ (projections @ offsets)
    halves = np.array_split(centres[np.argsort(projections)], 2)
    return np.vstack([_order_by_proximity(half) for half in halves])


def _assign_blocks(
    buckets: np.ndarray, rows: np.ndarray, num_cells: int, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's first block ID and block count.

    Buckets are ordered by cell, so a query's nearest cells span few blocks. Nearly every query
    scans the outer rings, so they go last, where they do not prevent other blocks from being
    pruned.
    """
    ring, cell = np.divmod(buckets, max(num_cells, 1))
    order = np.lexsort((ring, cell, ring >= _FIRST_OUTER_RING))
    ends = np.cumsum(rows[order])[np.argsort(order)]
    first_block = (ends - rows) // block_rows
    return first_block, np.where(
        rows > block_rows, (ends - 1) // block_rows - first_block + 1, 1
    )


def _place(items: DataFrame, centres: np.ndarray, packing: Packing) -> DataFrame:
    centres_bc = items.sparkSession.sparkContext.broadcast(centres)

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        num_cells = len(centres_bc.value)
        for batch in batches:
            for chunk in iter_slices(
                len(batch), max(_MIN_ROUTED, TILE_SCORES // num_cells)
            ):
                cosines = Block(batch[chunk], packing).unit @ centres_bc.value.T
                angle = _to_angles(cosines.max(axis=1))
                bucket = (angle // _RING_WIDTH).astype(
                    np.int64
                ) * num_cells + cosines.argmax(axis=1)
                yield batch_to_columns(batch[chunk]) | {
                    "bucket": bucket,
                    "angle": angle,
                }

    return map_batches(
        items, add_buckets, extend_schema(items.schema, "bucket bigint, angle double")
    )


def _colocate_buckets(df: DataFrame, num_cells: int, rows: int) -> DataFrame:
    """Range-partition and sort by cell and bucket so partition-local scans produce wide tiles."""
    spark = df.sparkSession
    keys = F.col("bucket") % max(num_cells, 1), "bucket", df.columns[0]
    num_partitions = max(
        count_task_slots(spark), math.ceil(rows / (2 * get_block_rows(spark)))
    )
    return df.repartitionByRange(
        min(num_partitions, MAX_TASKS), *keys
    ).sortWithinPartitions(*keys)


def _pruned_tiles(
    layout: _IndexLayout, queries: Block, batches: Iterable[pa.Table | pa.RecordBatch]
) -> Iterator[Tile]:
    """Yield tiles that pair each bucket in ``batches`` with the queries that must scan it.

    Buckets needed by most queries are scored together against all queries, as wide tiles are
    faster.
    """
    zones = layout.zones()
    for batch in batches if len(queries) else ():
        members = batch.sort_by("bucket")
        bucket_ids, sizes = np.unique(members["bucket"].to_numpy(), return_counts=True)
        buckets = np.searchsorted(layout.bucket, bucket_ids)
        starts = np.cumsum(sizes) - sizes
        members = members.append_column(
            "zone", pa.array(np.repeat(zones[buckets], sizes))
        )
        is_hot = np.zeros(len(members), bool)
        for chunk in iter_slices(len(buckets), TILE_SCORES // len(queries)):
            scan_mask = layout.reach(queries, buckets[chunk])
            for query_mask, start, size in zip(
                scan_mask.T, starts[chunk], sizes[chunk]
            ):
                if query_mask.mean() > _POPULAR_SHARE:
                    is_hot[start : start + size] = True
                elif query_mask.any():
                    bucket_blocks = item_blocks(
                        [members.slice(start, size)], queries.packing
                    )
                    yield from iter_tiles(
                        queries, bucket_blocks, np.flatnonzero(query_mask)
                    )
        yield from iter_tiles(
            queries, item_blocks([members.filter(is_hot)], queries.packing)
        )
