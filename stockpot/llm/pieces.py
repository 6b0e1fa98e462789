"""Array-backed SentencePiece vocabulary that supports vectorized lookups."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from stockpot.llm.batches import Ragged, expand_counts
from stockpot.llm.hashing import GOLDEN_GAMMA

NO_PIECE = -1
SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Lookup:
    """Map from sorted 64-bit keys to integers, with a prefilter that rejects most absent keys."""

    keys: np.ndarray
    values: np.ndarray
    missing: int
    possible: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: int) -> "Lookup":
        """Build a lookup that returns ``default`` for any key not in ``keys``."""
        order = np.argsort(keys)
        prefilter = np.zeros(1 << 19, bool)
        prefilter[keys >> 45] = True
        return cls(keys[order], values[order], default, prefilter)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        result = np.full(keys.shape, self.missing, np.int32)
        is_candidate = self.possible.take((keys >> 45).view(np.int64))
        candidates = keys[is_candidate]
        idx = self.keys.searchsorted(candidates, "right") - 1
        result[is_candidate] = np.where(
            self.keys[idx] == candidates, self.values[idx], self.missing
        )
        return result


@dataclass(frozen=True)
class MergeOrder:
    """BPE merge history of each piece, used to check which pieces can be adjacent.

    A sequence of pieces is a valid BPE tokenization if and only if every adjacent pair is (Berglund
    and van der Merwe, 2023). Each piece has one array entry before each of its merges and one after
    the last. An entry holds the current leftmost and rightmost symbols and the next merge's rank.
    """

    first_entries: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_ranks: np.ndarray
    pair_ranks: Lookup

    def may_adjoin(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay the merges of each pair of pieces and check that none crosses their boundary."""
        allowed = np.ones(len(left_ids), bool)
        pairs = np.arange(len(left_ids))
        left = self.first_entries[left_ids]
        right = self.first_entries[right_ids]
        while len(pairs):
            boundary_ranks = self.pair_ranks[
                pair_keys(self.rightmost[left], self.leftmost[right])
            ]
            left_ranks = self.next_ranks[left]
            right_ranks = self.next_ranks[right]
            # Rank ties are broken in favor of the leftmost merge.
            crosses_boundary = (boundary_ranks < left_ranks) & (
                boundary_ranks <= right_ranks
            )
            allowed[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_ranks, right_ranks) < _NO_MERGE_RANK
            )
            is_left = left_ranks <= right_ranks
            pairs = pairs[active]
            left = (left + is_left)[active]
            right = (right + ~is_left)[active]
        return allowed


@dataclass(frozen=True)
class PieceVocabulary:
    """Vocabulary of UTF-8 pieces with literal spaces, plus one fallback piece per byte value."""

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    # Piece ids keyed by the incremental hash of their bytes (see `extend_hashes`).
    ids: Lookup
    longest: int
    # Whether any piece contains a given byte pair, indexed by 256 * byte + next byte.
    joinable: np.ndarray
    merge_order: MergeOrder | None

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ) -> "PieceVocabulary":
        """Build from each id's text and score (BPE merge priority or unigram log-probability)."""
        vocab_size = max(*pieces, *byte_ids) + 1
        surfaces = [b""] * vocab_size
        scores = np.full(vocab_size, min(score for _, score in pieces.values()) - 10.0)
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        for piece_id, (text, score) in pieces.items():
            surfaces[piece_id], scores[piece_id] = text.encode(), score
        merges = _build_merge_order(pieces, vocab_size) if is_bpe else None
        usable_ids = (
            np.flatnonzero(merges.first_entries >= 0)
            if merges
            else np.array(list(pieces))
        )

        surface_array = pa.array(surfaces, pa.binary())
        texts = Ragged.of_bytes(surface_array.take(usable_ids))
        rows, positions = expand_counts(texts.lengths)
        hashes = np.zeros(len(texts), np.uint64)
        for position in range(max_length := int(texts.lengths.max())):
            mask = positions == position
            hashes[rows[mask]] = extend_hashes(hashes[rows[mask]], texts.values[mask])
        joinable = np.zeros((256, 256), bool)
        pair_ends = np.flatnonzero(positions)
        joinable[texts.values[pair_ends - 1], texts.values[pair_ends]] = True
        ids = Lookup.of(hashes, usable_ids, NO_PIECE)
        return cls(
            surface_array,
            scores,
            np.int32(byte_ids),
            ids,
            max_length,
            joinable.ravel(),
            merges,
        )


def load_vocabulary(path: str | None = None, is_bpe: bool = True) -> PieceVocabulary:
    """Load a SentencePiece model, by default from the ``$TOKENIZER_DIR`` directory.

    ``is_bpe`` is true for a BPE model and false for a unigram model. The model must use byte
    fallback and must not normalize text, because encoding would otherwise not round-trip.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " A  ﬁ\t "
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    if not preserves_text or not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{path} must have byte fallback, a leading space and no normalization"
        )
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        piece_id: (
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "),
            model.get_score(piece_id),
        )
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_token_checks)
    }
    return PieceVocabulary.of(pieces, byte_ids, is_bpe)


def extend_hashes(hashes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Update each string hash with one more byte. The empty string hashes to 0."""
    return (hashes + (next_bytes.astype(np.uint64) + 1)) * GOLDEN_GAMMA


def pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Return a unique, well-distributed, non-zero key for each pair of piece ids."""
    return ((left_ids.astype(np.int64) << 32) + right_ids + 1).view(
        np.uint64
    ) * GOLDEN_GAMMA


def _build_merge_order(
    pieces: Mapping[int, tuple[str, float]], vocab_size: int
) -> MergeOrder:
    ids = {text: piece_id for piece_id, (text, _) in pieces.items()}
    score_ranks = np.unique(
        [-score for _, score in pieces.values()], return_inverse=True
    )[1]
    ranks = dict(zip(ids, score_ranks.tolist()))
    first_entries = np.full(vocab_size, -1)
    entries = []
    pairs = []
    for text, piece_id in ids.items():
        splits = ((text[:i], text[i:]) for i in range(1, len(text)))
        pairs += [
            (ids[a], ids[b], ranks[text]) for a, b in splits if a in ids and b in ids
        ]
        if history := _trace_merges(text, ranks):
            first_entries[piece_id] = len(entries)
            entries += [(ids[first], ids[last], rank) for first, last, rank in history]
    left_ids, right_ids, pair_ranks = np.int32(pairs).reshape(-1, 3).T
    pair_lookup = Lookup.of(pair_keys(left_ids, right_ids), pair_ranks, _NO_MERGE_RANK)
    return MergeOrder(first_entries, *np.int32(entries).T.copy(), pair_lookup)


def _trace_merges(text: str, ranks: Mapping[str, int]) -> list[tuple[str, str, int]]:
    """Return the `MergeOrder` entries for one piece, or an empty list if BPE cannot produce it."""
    if not all(character in ranks for character in text):
        return []
    symbols, history = list(text), []
    while len(symbols) > 1:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK) for left, right in pairwise(symbols)
        ]
        if (rank := min(pair_ranks)) == _NO_MERGE_RANK:
            return []
        history.append((symbols[0], symbols[-1], rank))
        idx = pair_ranks.index(rank)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return [*history, (text, text, _NO_MERGE_RANK)]
