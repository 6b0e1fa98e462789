"""Scoring inside a task.

Cosines are never rows of a DataFrame. A task multiplies some queries with some items, a *tile*,
and a *reducer* keeps only what the job needs from it: the best matches, a count, a link.

Both sides are tables whose first column is their key and which have a non-zero ``vector``.
Queries also have a ``floor``, the lowest score that is of interest to them. They may have a
``limit`` on how many items they will take, and a list of item labels that are ``barred`` to them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockpot.functions.matrices import (
    Columns,
    compared,
    row_dot_products,
    row_norms,
    segment_positions,
    iter_slices,
    normalize_rows,
)
from stockpot.operators.packing import ARRAYS_ONLY, Packing

TILE_SCORES = 1 << 19
_TILE_ITEMS = 4096
# How many matches a reducer gathers before it thins them out or hands them on.
BUFFERED_MATCHES = 1 << 20
_MAXIMA_GROUPS = 128
# Looking for copies among the items costs about as much as scoring them for this many queries.
_FEW_QUERIES = 64


class Block:
    """Rows of one side, held by a task."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, packing: Packing = ARRAYS_ONLY):
        self.rows = (
            rows.combine_chunks() if isinstance(rows, pa.Table) else pa.table(rows)
        )
        self.packing = packing

    def __len__(self) -> int:
        return len(self.rows)

    def keys(self, positions: np.ndarray) -> pa.ChunkedArray:
        """The keys of the rows at ``positions``."""
        return self.rows.column(0).take(positions)

    def values(self, column: str | int) -> np.ndarray:
        """A whole column."""
        return self.rows.column(column).to_numpy()

    @cached_property
    def unit(self) -> np.ndarray:
        """The vectors scaled to length 1."""
        matrix = self.packing.matrix(self.rows["vector"])
        # Sums of packed lists are made for this block alone, so they are scaled where they lie.
        return normalize_rows(matrix, out=matrix if matrix.flags.owndata else None)

    @cached_property
    def norms(self) -> np.ndarray:
        """The lengths of the vectors."""
        pieces = (
            self.rows["vector"][part] for part in iter_slices(len(self), _TILE_ITEMS)
        )
        return np.concatenate(
            [row_norms(self.packing.matrix(piece)) for piece in pieces]
        )

    @cached_property
    def rough(self) -> np.ndarray:
        """The scaled vectors in single precision."""
        return self.unit.astype(np.float32)

    @cached_property
    def rough_error(self) -> float:
        """An upper bound on how far a single-precision cosine is from the true one."""
        return (self.unit.shape[1] + 4) * float(np.finfo(np.float32).eps)

    @cached_property
    def floors(self) -> np.ndarray:
        """The queries' floors. A reducer raises them as it learns what it will not need."""
        return self.values("floor").astype(np.float64)

    @cached_property
    def useful_copies(self) -> float:
        """How many copies of one item vector any of these queries could take."""
        columns = self.rows.column_names
        is_limited = "limit" in columns and "barred" not in columns
        return self.values("limit").max(initial=0) if is_limited else np.inf

    @cached_property
    def copy_numbers(self) -> np.ndarray:
        """For each item, how many copies of its vector with lower keys stand before it."""
        by_key = pc.sort_indices(self.rows.column(0)).to_numpy()
        sums = self.unit.sum(axis=1)
        order = by_key[np.argsort(sums[by_key], kind="stable")]
        is_new = np.append(True, np.diff(sums[order]) != 0)
        alike = np.flatnonzero(~is_new)
        is_new[alike] = (self.unit[order[alike]] != self.unit[order[alike - 1]]).any(
            axis=1
        )
        return segment_positions(np.bincount(np.cumsum(is_new)))[np.argsort(order)]

    def thinned(self, copies: float) -> "Block":
        """These items with only the first ``copies`` of each vector; ties go to those anyway."""
        if copies >= len(self) or self.copy_numbers.max() < copies:
            return self
        kept = self.copy_numbers < copies
        fewer = Block(self.rows.filter(kept), self.packing)
        fewer.unit = self.unit[kept]
        return fewer

    def part(self, rows: slice) -> "Block":
        """Some consecutive rows, which need no unpacking of their own."""
        fewer = Block(self.rows[rows], self.packing)
        fewer.unit = self.unit[rows]
        return fewer

    @cached_property
    def labels(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The items' distinct labels, the item positions ordered by label, and each one's count."""
        encoded = self.rows["label"].chunk(0).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return encoded.dictionary, np.argsort(codes, kind="stable"), np.bincount(codes)


class Matches(NamedTuple):
    """Pairs of positions in the query block and in the item block, with their exact scores."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Tile:
    """The queries at the positions ``rows`` against all of ``items``."""

    queries: Block
    rows: np.ndarray
    items: Block

    def scores(self) -> np.ndarray:
        """All cosines in double precision."""
        return self.queries.unit[self.rows] @ self.items.unit.T

    def rough_scores(self) -> np.ndarray:
        """All cosines in single precision, which takes half the time."""
        return self.queries.rough[self.rows] @ self.items.rough.T

    def matches(self, rough: np.ndarray | None = None) -> Matches:
        """Exactly the pairs that reach their floor: screened roughly, then scored precisely."""
        rough = self.rough_scores() if rough is None else rough
        floors = self.queries.floors[self.rows]
        lenient = (floors - self.queries.rough_error).astype(np.float32)
        rows, items = np.divmod(
            np.flatnonzero(rough >= lenient[:, None]), rough.shape[1]
        )
        if len(rows) > rough.size // 32:
            scores = self.scores()[rows, items]
        else:
            scores = row_dot_products(
                self.queries.unit[self.rows[rows]], self.items.unit[items]
            )
        kept = compared(scores) >= floors[rows]
        return Matches(self.rows[rows[kept]], items[kept], scores[kept].clip(-1, 1))

    def without_barred(self, scores: np.ndarray) -> np.ndarray:
        """Void the scores of items whose ``label`` is in the query's ``barred`` list, if any."""
        if "barred" not in self.queries.rows.column_names:
            return scores
        barred = self.queries.rows["barred"].chunk(0).take(self.rows)
        labels, by_label, counts = self.items.labels
        codes = pc.index_in(pc.list_flatten(barred), value_set=labels)
        rows = pc.list_parent_indices(barred).filter(codes.is_valid()).to_numpy()
        codes = codes.drop_null().to_numpy()
        starts = (np.cumsum(counts) - counts)[codes]
        sizes = counts[codes]
        items = by_label[np.repeat(starts, sizes) + segment_positions(sizes)]
        scores[np.repeat(rows, sizes), items] = -np.inf
        return scores


Reducer = Callable[[Block, Iterable[Tile]], Iterable[Columns]]


def item_blocks(
    batches: Iterable[pa.Table | pa.RecordBatch], packing: Packing = ARRAYS_ONLY
) -> Iterator[Block]:
    """Cut items into blocks as wide as a tile."""
    for batch in batches:
        yield from (
            Block(batch[part], packing) for part in iter_slices(len(batch), _TILE_ITEMS)
        )


def iter_tiles(
    queries: Block, items: Iterable[Block], rows: np.ndarray | None = None
) -> Iterator[Tile]:
    """Tiles that cover ``items`` and the queries at ``rows``, by default all."""
    rows = np.arange(len(queries)) if rows is None else rows
    for whole in items:
        block = (
            whole.thinned(queries.useful_copies) if len(rows) > _FEW_QUERIES else whole
        )
        for part in iter_slices(len(rows), TILE_SCORES // len(block)):
            yield Tile(queries, rows[part], block)


def every_match(queries: Block, tiles: Iterable[Tile]) -> Iterator[Columns]:
    """Reducer: ``query``, ``item`` and ``score`` of each pair that reaches the floor."""
    for tile in tiles:
        found = tile.matches()
        if len(found.scores):
            yield {
                "query": queries.keys(found.queries),
                "item": tile.items.keys(found.items),
                "score": found.scores,
            }


def best_matches(queries: Block, tiles: Iterable[Tile]) -> Iterator[Columns]:
    """Reducer: each query's ``limit`` best matches in these tiles, ties by the lower item key."""
    limits = queries.values("limit")
    for best in _iter_top_matches(queries, tiles, limits):
        rows = best["row"].to_numpy()
        yield {
            "query": queries.keys(rows),
            "item": best["item"],
            "score": best["score"],
            "limit": limits[rows],
        }


def last_matches(queries: Block, tiles: Iterable[Tile]) -> Iterator[Columns]:
    """Reducer: the lowest ``score`` of the `best_matches` of each ``query`` at its limit."""
    limits = queries.values("limit")
    for best in _iter_top_matches(queries, tiles, limits):
        rows = best["row"].to_numpy()
        is_last = segment_positions(np.bincount(rows)) + 1 == limits[rows]
        yield {
            "query": queries.keys(rows[is_last]),
            "score": best["score"].filter(is_last),
        }


def _iter_top_matches(
    queries: Block, tiles: Iterable[Tile], limits: np.ndarray
) -> Iterator[pa.Table]:
    gathered, count = [], 0
    for whole in tiles:
        rough = whole.without_barred(whole.rough_scores())
        # Once the floors have risen, most queries find nothing in most tiles.
        hopeful = rough.max(axis=1) >= queries.floors[whole.rows] - queries.rough_error
        if not hopeful.any():
            continue
        tile = Tile(queries, whole.rows[hopeful], whole.items)
        rough = rough[hopeful]
        assured = _top_k_lower_bound(rough, limits[tile.rows]) - queries.rough_error
        queries.floors[tile.rows] = np.maximum(queries.floors[tile.rows], assured)
        rows, items, scores = tile.matches(rough)
        gathered.append(
            pa.table({"row": rows, "item": tile.items.keys(items), "score": scores})
        )
        count += len(rows) + 1
        if count > BUFFERED_MATCHES:
            best = _top_k_per_row(gathered, limits)
            gathered, count = [best], len(best)
            if count > BUFFERED_MATCHES // 2:
                yield best
                gathered, count = [], 0
    if gathered:
        yield _top_k_per_row(gathered, limits)


def _top_k_lower_bound(scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """A score that at least ``limit`` entries of each row reach, found without sorting the rows.

    The columns are dealt into groups; the k-th highest of the groups' maxima is reached k times.
    """
    rows, width = scores.shape
    groups = min(width, _MAXIMA_GROUPS)
    peaks = scores[:, : width - width % groups].reshape(rows, -1, groups).max(axis=1)
    peaks.sort(axis=1)
    reached = peaks[np.arange(rows), (groups - limits).clip(0, groups - 1)].astype(
        np.float64
    )
    return np.where(limits <= groups, reached, -np.inf)


def _top_k_per_row(gathered: list[pa.Table], limits: np.ndarray) -> pa.Table:
    found = pa.concat_tables(gathered).combine_chunks()
    ranked = found.append_column(
        "compared", [compared(found["score"].to_numpy())]
    ).sort_by([("row", "ascending"), ("compared", "descending"), ("item", "ascending")])
    rows = ranked["row"].to_numpy()
    return ranked.drop_columns("compared").filter(
        segment_positions(np.bincount(rows)) < limits[rows]
    )
