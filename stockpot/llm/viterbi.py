"""Vectorized Viterbi segmentation: words of equal length are processed together, byte by byte."""

from functools import lru_cache

import numpy as np

from stockpot.llm.batches import Ragged, lengths_to_offsets
from stockpot.llm.pieces import (
    NO_PIECE,
    MergeOrder,
    PieceVocabulary,
    extend_hashes,
    pair_keys,
)

_WORD_BATCH_SIZE = 1 << 13
_CACHE_BITS = 18
_WINDOW_BYTES = 1024
_WINDOW_COMMIT_BYTES = 960


class _AdjacencyCache:
    """Caches which pieces may be adjacent, since the same pairs recur in natural language."""

    def __init__(self, order: MergeOrder):
        self._order = order
        self._keys = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._allowed = np.zeros(1 << _CACHE_BITS, bool)

    def allow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = pair_keys(left_ids, right_ids)
        slots = (keys >> (64 - _CACHE_BITS)).view(np.int64)
        allowed = self._allowed[slots] | (left_ids == NO_PIECE)
        misses = ((self._keys[slots] != keys) & (left_ids != NO_PIECE)).nonzero()[0]
        if len(misses):
            allowed[misses] = self._order.may_adjoin(
                left_ids[misses], right_ids[misses]
            )
            self._keys[slots[misses]] = keys[misses]
            stored = misses[self._keys[slots[misses]] == keys[misses]]
            self._allowed[slots[stored]] = allowed[stored]
        return allowed


def segment(words: Ragged, vocabulary: PieceVocabulary) -> Ragged:
    """Return the piece ids of the best-scoring segmentation of each non-empty word's bytes.

    Byte fallback applies only at positions where no piece ends. With a BPE vocabulary, adjacent
    pieces must be consistent with the merge order, so the ids match standard BPE encoding.
    """
    adjacency = (
        _AdjacencyCache(vocabulary.merge_order) if vocabulary.merge_order else None
    )
    ids_by_end = np.full(len(words.values), NO_PIECE, np.int32)
    lengths = words.lengths
    for length in np.unique(lengths):
        starts = words.offsets[:-1][lengths == length]
        if adjacency and length > 4 * _WINDOW_BYTES * len(starts):
            spans = (slice(start, start + length) for start in starts)
            starts = starts[
                [
                    not _segment_long_word(
                        words.values[span], ids_by_end[span], vocabulary, adjacency
                    )
                    for span in spans
                ]
            ]
        for offset in range(0, len(starts), _WORD_BATCH_SIZE):
            indices = (
                np.arange(length)[:, None] + starts[offset : offset + _WORD_BATCH_SIZE]
            )
            ids_by_end[indices] = _trace_back(
                *_forward_pass(words.values[indices], vocabulary, adjacency)
            )
    is_end = ids_by_end != NO_PIECE
    return Ragged(ids_by_end[is_end], lengths_to_offsets(words.count(is_end)))


def _segment_long_word(
    word: np.ndarray,
    ids_by_end: np.ndarray,
    vocabulary: PieceVocabulary,
    adjacency: _AdjacencyCache,
) -> bool:
    """Segment a very long word in overlapping windows, filling ``ids_by_end`` in place.

    Such words are usually repetitive, so results are cached per window. Each window starts at a
    piece from the previous one. If both agree on that piece, all adjacent pairs are valid and the
    result matches BPE on the whole word; otherwise, return False.
    """

    @lru_cache
    def segment_window(window: bytes) -> tuple[np.ndarray, np.ndarray]:
        byte_matrix = np.frombuffer(window, np.uint8)[:, None]
        path = _trace_back(*_forward_pass(byte_matrix, vocabulary, adjacency)).ravel()
        return path, np.flatnonzero(path != NO_PIECE)

    start, expected_id = 0, None
    while True:
        path, ends = segment_window(word[start : start + _WINDOW_BYTES].tobytes())
        if expected_id not in (None, path[ends[0]]):
            return False
        ids_by_end[start : start + len(path)] = path
        if start + len(path) == len(word):
            return True
        next_idx = np.searchsorted(ends, _WINDOW_COMMIT_BYTES)
        start = start + ends[next_idx - 1] + 1
        expected_id = path[ends[next_idx]]


def _forward_pass(
    byte_matrix: np.ndarray,
    vocabulary: PieceVocabulary,
    adjacency: _AdjacencyCache | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and length of the best path's last piece, for each position and word."""
    length, n_words = byte_matrix.shape
    word_indices = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words))
    last_ids = np.full((length + 1, n_words), NO_PIECE, np.int32)
    piece_lengths = np.ones((length, n_words), np.int32)
    # Row k holds the hash of the k bytes that end at the current position.
    hashes = np.zeros((min(length, vocabulary.longest) + 1, n_words), np.uint64)
    byte_score = vocabulary.scores[vocabulary.byte_ids[0]]
    for position, current_bytes in enumerate(byte_matrix):
        max_length = min(position + 1, vocabulary.longest)
        hashes[1 : max_length + 1] = extend_hashes(hashes[:max_length], current_bytes)
        pieces = vocabulary.ids[hashes[1 : max_length + 1]]
        lookback, word_idx = (pieces != NO_PIECE).nonzero()
        if adjacency:
            allowed = adjacency.allow(
                last_ids[position - lookback, word_idx], pieces[lookback, word_idx]
            )
            lookback = lookback[allowed]
            word_idx = word_idx[allowed]
        scores = np.full((n_words, max_length), -np.inf)
        scores[word_idx, lookback] = (
            best_scores[position - lookback, word_idx]
            + vocabulary.scores[pieces[lookback, word_idx]]
        )
        best_lookback = scores.argmax(axis=1)
        max_scores = scores[word_indices, best_lookback]
        has_piece = max_scores > -np.inf
        best_scores[position + 1] = np.where(
            has_piece, max_scores, best_scores[position] + byte_score
        )
        last_ids[position + 1] = np.where(
            has_piece, pieces[best_lookback, word_indices], NO_PIECE
        )
        piece_lengths[position] = best_lookback + 1
    return (
        np.where(
            last_ids[1:] == NO_PIECE, vocabulary.byte_ids[byte_matrix], last_ids[1:]
        ),
        piece_lengths,
    )


def _trace_back(last_ids: np.ndarray, piece_lengths: np.ndarray) -> np.ndarray:
    """Recover the best path by following backpointers from the end of each word."""
    path = np.full_like(last_ids, NO_PIECE)
    word_indices = np.arange(last_ids.shape[1])
    positions = np.full(len(word_indices), len(last_ids) - 1)
    while len(word_indices):
        path[positions, word_indices] = last_ids[positions, word_indices]
        positions -= piece_lengths[positions, word_indices]
        word_indices = word_indices[positions >= 0]
        positions = positions[positions >= 0]
    return path
