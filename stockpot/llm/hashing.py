"""Vectorized 64-bit hashing of words and sliding windows."""

import numpy as np

from stockpot.llm.batches import Ragged, lengths_to_offsets, expand_counts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)


def word_hashes(texts: Ragged) -> Ragged:
    """Split each byte string on ASCII whitespace and hash each word."""
    space_mask = is_space(texts.values)
    is_boundary = np.diff(space_mask, prepend=True, append=True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~space_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    hashes = _span_hashes(texts.values, starts, lengths)
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each row's ``width``-word shingles; a shorter non-empty row yields one shingle."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    # Zero-pad between rows so that short rows still fill a window.
    padded = np.zeros(len(words.values) + len(words) * width, np.uint64)
    padded[np.arange(len(words.values)) + words.owners * width] = words.values
    rows, positions = expand_counts(counts)
    hashes = window_hashes(padded, width)[
        words.offsets[rows] + rows * width + positions
    ]
    return Ragged(hashes, lengths_to_offsets(counts))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` in about log2(width) passes."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * np.uint64(
            pow(int(GOLDEN_GAMMA), current_width, 1 << 64)
        )
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    hashes *= _MULTIPLIERS[0]
    return hashes


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans of bytes, eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    counts = (lengths + 7) // 8
    spans, chunk_idx = expand_counts(counts)
    remaining = lengths[spans] - 8 * chunk_idx
    chunks = (
        uint64_view[starts[spans] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA)
    return np.diff(
        np.append(np.uint64(0), np.cumsum(chunk_hashes))[lengths_to_offsets(counts)]
    )
