"""Upper-bound pruning of candidate items for batches of packed queries that share tokens.

A query vector is a sum of token vectors, so its dot product with an item is the sum of the
per-token dot products. Each token is therefore scored once and rounded up to a small integer.
Summing these gives an upper bound on a query's score, first per group of similar items (using each
token's maximum in the group) and then per item. Tiles are generated only for queries whose upper
bound reaches their score threshold.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from stockpot.functions.matrices import row_norms, iter_slices
from stockpot.operators.tiles import TILE_SCORES, Block, Tile

_GROUP_ITEMS = 128
# Sums of this many token scores fit in 16 bits.
_MAX_TOKENS = 48
_LARGEST_SCORE = np.iinfo(np.int16).max // _MAX_TOKENS - 2
_SUM_BATCH_SIZE = 1 << 17


class ScoreBounds:
    """Upper bounds on the scores of packed ``queries``."""

    def __init__(self, queries: Block):
        positions, lengths = queries.packing.lists(queries.rows["vector"])
        token_ids, positions = np.unique(positions, return_inverse=True)
        # Treat each query longer than _MAX_TOKENS as a single synthetic token.
        long_rows = np.flatnonzero(lengths > _MAX_TOKENS)
        starts, token_vectors = (
            np.cumsum(lengths) - lengths,
            queries.packing.tokens[token_ids],
        )
        positions[starts[long_rows]], lengths[long_rows] = (
            len(token_ids) + np.arange(len(long_rows)),
            1,
        )
        scale = _LARGEST_SCORE / row_norms(token_vectors).max()
        norms = scale * queries.norms
        norms[long_rows] = _LARGEST_SCORE

        self._queries = queries
        self._tokens = np.float32(
            np.vstack([scale * token_vectors, _LARGEST_SCORE * queries.unit[long_rows]])
        )
        # Sort by descending length so queries with an n-th token form a prefix of any selection.
        self._order = np.argsort(-lengths, kind="stable")
        self._norms, starts = norms[self._order], starts[self._order]
        self._nth = [
            positions[starts[: (lengths > n).sum()] + n] for n in range(lengths.max())
        ]

    @property
    def pay_off(self) -> bool:
        """Whether scoring the tokens costs much less than scoring the queries."""
        return 3 * len(self._tokens) < len(self._queries)

    def tiles(self, items: Iterable[Block]) -> Iterator[Tile]:
        """Yield tiles covering every query-item pair that reaches the query's score threshold."""
        queries = self._queries
        all_rows = np.arange(len(self._queries))
        for full_block in items:
            block = full_block.thinned(queries.useful_copies)
            groups = [
                block.part(span) for span in iter_slices(len(block), _GROUP_ITEMS)
            ]
            group_scores = [self._token_scores(group) for group in groups]
            max_scores = np.column_stack(
                [scores.max(axis=1) for scores in group_scores]
            )
            min_scores = queries.floors[self._order].clip(-1, 1) - queries.rough_error
            thresholds = np.floor(min_scores * self._norms).astype(np.int16)
            candidate_masks = [
                bounds >= thresholds[rows, None]
                for rows, bounds in self._sums(max_scores, all_rows)
            ]
            for group, scores, is_candidate in zip(
                groups, group_scores, np.vstack(candidate_masks).T.copy()
            ):
                item_bounds = self._sums(scores, np.flatnonzero(is_candidate))
                candidate_rows = [
                    rows[bounds.max(axis=1) >= thresholds[rows]]
                    for rows, bounds in item_bounds
                ]
                query_indices = self._order[
                    np.concatenate([all_rows[:0], *candidate_rows])
                ]
                for span in iter_slices(
                    len(query_indices), TILE_SCORES // _GROUP_ITEMS
                ):
                    yield Tile(queries, query_indices[span], group)

    def _token_scores(self, items: Block) -> np.ndarray:
        """Return integer upper bounds on the dot products of tokens (rows) and items (columns)."""
        scores = self._tokens @ items.rough.T
        scores += _LARGEST_SCORE * items.rough_error
        return np.ceil(scores, out=scores).astype(np.int16)

    def _sums(
        self, scores: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the ascending query ``rows`` with their summed token ``scores``."""
        for batch in (
            rows[span]
            for span in iter_slices(len(rows), _SUM_BATCH_SIZE // scores.shape[1])
        ):
            sums = scores.take(self._nth[0][batch], axis=0)
            for tokens in self._nth[1:]:
                if len(tokens) <= batch[0]:
                    break
                active_rows = batch[: batch.searchsorted(len(tokens))]
                sums[: len(active_rows)] += scores.take(tokens[active_rows], axis=0)
            yield batch, sums
