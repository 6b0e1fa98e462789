"""Text quality rules based on word counts, repetition and compression ratio.

The compression ratio of prose falls in a fairly narrow band. A much lower ratio indicates
repetition, and a much higher one encoded or random data. Longer texts compress better, so the
thresholds depend on length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.llm.batches import (
    Ragged,
    apply_text_kernel,
    mark_run_starts,
    to_struct_array,
    expand_counts,
)
from stockpot.llm.documents import expand_struct
from stockpot.llm.hashing import GOLDEN_GAMMA, is_space, shingle_hashes, word_hashes

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, band int, repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # (length in bytes, min ratio, max ratio), where the ratio is compressed to uncompressed size.
    # Thresholds for intermediate lengths are interpolated on log length.
    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.35, 1.10),
        (256, 0.32, 0.92),
        (512, 0.28, 0.80),
        (1024, 0.24, 0.73),
        (4096, 0.19, 0.63),
        (16384, 0.16, 0.58),
        (65536, 0.13, 0.55),
    )
    compression_level: int = 3
    chunk_bytes: int = 1024
    # Maximum fraction of a text's chunks outside their band, applied to each side separately.
    max_chunk_share: float = 0.25


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and a rejection ``reason`` for each ``text``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated trigram). ``base_failed`` flags too few words or too many repeated ones.
    ``band`` is -1, 0 or 1 when the overall ``compression_ratio`` is below, within or above its
    band. ``repetitive_share`` and ``incompressible_share`` are the fractions of chunks below and
    above their band, which catch low-quality sections that the overall ratio hides.

    Null and empty texts get zero counts and a null ratio, and are rejected. Long texts are not
    truncated. Rows are evaluated independently, including duplicates, and existing columns with
    these names are overwritten.
    """
    metrics_df = expand_struct(
        docs, apply_text_kernel(partial(_measure, rules=rules), "text", _METRICS_SCHEMA)
    )
    n_words, band = F.col("n_words"), F.col("band")
    is_short = n_words < rules.min_words
    too_many_repeats = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    reason = (
        F.when(is_short, "few_words")
        .when(too_many_repeats, "repeated_words")
        .when(band < 0, "repetitive")
        .when(band > 0, "incompressible")
        .when(F.col("repetitive_share") > rules.max_chunk_share, "repetitive_chunks")
        .when(
            F.col("incompressible_share") > rules.max_chunk_share,
            "incompressible_chunks",
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": is_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _measure(column: pa.Array, rules: QualityRules) -> pa.Array:
    texts = Ragged.of_bytes(column)
    words = word_hashes(texts)
    is_char_start = (texts.values & 0xC0) != 0x80
    return to_struct_array(
        n_words=words.lengths,
        word_chars=texts.count(is_char_start & ~is_space(texts.values)),
        n_symbols=texts.count(_IS_SYMBOL[texts.values]),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text.tobytes()) for text in texts]
        ),
        n_repeat_words=_count_repeated_words(words),
        **_compression_metrics(texts, rules),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    shingles = shingle_hashes(words, _REPEAT_WORDS)
    rows, positions = expand_counts(shingles.lengths)
    keys = shingles.values + rows.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    repeated = order[~(is_run_start & np.roll(is_run_start, -1))]
    shingle_starts = words.offsets[rows[repeated]] + positions[repeated]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[shingle_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return words.count(is_covered)


def _compression_metrics(texts: Ragged, rules: QualityRules) -> dict:
    compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
    lengths = texts.lengths
    chunk_bytes = rules.chunk_bytes
    ratios = np.array([len(compress(text)) for text in texts]) / np.maximum(lengths, 1)
    # Single-chunk texts only get the overall check. Otherwise, align the last chunk to the end.
    chunk_counts = np.where(lengths > chunk_bytes, -(-lengths // chunk_bytes), 0)
    rows, chunk_idx = expand_counts(chunk_counts)
    starts = texts.offsets[rows] + np.minimum(
        chunk_idx * chunk_bytes, lengths[rows] - chunk_bytes
    )
    sizes = np.array(
        [len(compress(texts.values[i : i + chunk_bytes])) for i in starts.tolist()]
    )
    chunk_bands = _compare_to_band(sizes / chunk_bytes, chunk_bytes, rules)

    def compute_chunk_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows[mask], minlength=len(texts)) / np.maximum(
            chunk_counts, 1
        )

    return {
        "compression_ratio": pa.array(ratios, mask=lengths == 0),
        "band": pa.array(
            _compare_to_band(ratios, np.maximum(lengths, 1), rules), mask=lengths == 0
        ),
        "repetitive_share": compute_chunk_share(chunk_bands < 0),
        "incompressible_share": compute_chunk_share(chunk_bands > 0),
    }


def _compare_to_band(
    ratios: np.ndarray, lengths: np.ndarray | int, rules: QualityRules
) -> np.ndarray:
    band_lengths, *bounds = zip(*rules.bands)
    lower, upper = (
        np.interp(np.log(lengths), np.log(band_lengths), bound) for bound in bounds
    )
    return (ratios > upper).astype(np.int32) - (ratios < lower)
