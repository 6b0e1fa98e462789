"""Toxicity scores from a linear model of character n-grams (after Wang and Manning, 2012).

Features are binary n-gram indicators scaled by the naive Bayes log-count ratio, which measures how
much more often an n-gram occurs in toxic texts than in clean ones. Features are not normalized by
length, so an insult has the same weight in a book as in a short comment. ASCII punctuation is
replaced with spaces, so wrapping an insult in symbols does not evade detection.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.batches import (
    Ragged,
    map_chunks,
    lengths_to_offsets,
    apply_text_kernel,
    mark_run_starts,
)
from stockpot.llm.hashing import GOLDEN_GAMMA
from stockpot.llm.optimize import minimize
from stockpot.operators.sizing import ensure_parallelism, checkpoint_to_parquet

# The high bits of a hash identify the n-gram, leaving the low bits free for a row index.
_ROW_BITS = 18
_FILTER_BITS = 18
_NGRAM_BATCH_CHARS = 1 << 15
_COUNT_CHUNK_BYTES = 2 << 20
_SEPARATOR_BYTES = (string.whitespace + string.punctuation).encode()
_SEPARATOR_TABLE = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier."""

    ngram_lengths: tuple[int, ...] = (3, 5, 7)
    # Maximum number of labelled training texts, sampled by id hash. The minority class gets
    # up to half of the sample, and the bias is corrected for this oversampling.
    max_examples: int = 20_000
    # An n-gram becomes a feature if its likelihood-ratio statistic against the label reaches
    # min_evidence and is among the max_features highest.
    min_evidence: float = 16.0
    max_features: int = 2_000
    smoothing: float = 1.0
    ridge: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes and their weights, premultiplied by the log-count ratios."""

    ngram_lengths: tuple[int, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on ``text`` in ``docs``, joined on ``doc_id`` to ``toxic`` (0 or 1) in ``labels``.

    Label rows with nulls are dropped, ids with conflicting labels are treated as toxic, and null
    text is treated as empty. Documents are deduplicated by id. A model trained without toxic
    examples classifies nothing as toxic.
    """
    sampled_labels, log_odds_offset = _sample_labels(labels, settings.max_examples)
    examples = checkpoint_to_parquet(_build_examples(docs, sampled_labels))
    [(n_total, n_toxic)] = examples.agg(F.count("*"), F.count_if("toxic")).collect()
    examples = ensure_parallelism(examples)
    counts = (
        _select_informative_ngrams(examples, n_toxic, n_total - n_toxic, settings)
        .toArrow()
        .sort_by("ngram")
    )
    ngrams, toxic_counts, clean_counts = (
        counts[name].to_numpy() for name in ("ngram", "toxic", "clean")
    )
    log_ratios = np.log(
        (toxic_counts + settings.smoothing) / (n_toxic + 2 * settings.smoothing)
    )
    log_ratios -= np.log(
        (clean_counts + settings.smoothing)
        / (n_total - n_toxic + 2 * settings.smoothing)
    )

    def featurize(texts: pa.Array) -> pa.Array:
        return _extract_features(texts, settings.ngram_lengths, ngrams).to_lists()

    features_df = examples.select(
        "toxic", apply_text_kernel(featurize, "text", "array<int>").alias("features")
    )
    weights, bias = _fit_logistic_regression(
        features_df.toArrow(), log_ratios, settings.ridge
    )
    return ToxicityModel(
        settings.ngram_lengths, ngrams, weights * log_ratios, bias - log_odds_offset
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and the binary label ``predicted``.

    Null or empty text scores the same as text with no known n-grams. Long texts are not truncated.
    Rows are scored independently, including duplicates, and existing output columns are replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, model.ngram_lengths, model.ngrams)
        margins = (
            np.bincount(features.owners, model.weights[features.values], len(features))
            + model.bias
        )
        return pa.array(_sigmoid(margins))

    scored = docs.withColumn("score", apply_text_kernel(score_batch, "text", "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_labels(labels: DataFrame, max_examples: int) -> tuple[DataFrame, float]:
    """Return up to ``max_examples`` labelled ids and the log-odds offset caused by sampling."""
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    class_counts = Counter(dict(doc_labels.groupBy("toxic").count().collect()))
    if class_counts.total() <= max_examples:
        return doc_labels, 0.0
    n_toxic = min(
        class_counts[True], max(max_examples // 2, max_examples - class_counts[False])
    )
    n_clean = max_examples - n_toxic

    def sample_class(label: bool, count: int) -> DataFrame:
        return (
            doc_labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(count)
        )

    odds_ratio = (
        n_toxic * class_counts[False] / (n_clean * class_counts[True])
        if n_toxic and n_clean
        else 1
    )
    return sample_class(True, n_toxic).union(sample_class(False, n_clean)), math.log(
        odds_ratio
    )


def _build_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return (
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).drop("doc_id")
    )


def _select_informative_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> DataFrame:
    """Return the top n-grams by likelihood-ratio statistic, with per-class document counts."""
    count_batch = partial(_count_ngrams, lengths=settings.ngram_lengths)
    counts = (
        map_chunks(
            examples,
            "text",
            count_batch,
            "ngram long, toxic long, clean long",
            _COUNT_CHUNK_BYTES,
        )
        .groupBy("ngram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    doc_freqs = F.col("toxic"), F.col("clean")
    log_likelihood = _log_likelihood(*doc_freqs) + _log_likelihood(
        n_toxic - doc_freqs[0], n_clean - doc_freqs[1]
    )
    g_statistic = 2 * (log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_clean)))
    informative = counts.filter(g_statistic >= settings.min_evidence)
    return informative.orderBy(g_statistic.desc(), "ngram").limit(settings.max_features)


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of the label counts under their empirical distribution."""
    total = sum(counts)
    return sum(
        F.when(count > 0, count * F.log(count / total)).otherwise(0) for count in counts
    )


def _iter_ngram_hashes(
    texts: pa.Array, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of n-gram hashes, with the start and end row of each n-gram."""
    rows = Ragged.of_bytes(pc.utf8_lower(texts))
    normalized = [
        f" {row.tobytes().translate(_SEPARATOR_TABLE).decode()} " for row in rows
    ]
    characters = Ragged(
        np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4"),
        lengths_to_offsets([*map(len, normalized)]),
    )
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), characters.lengths)
    for start in range(0, len(row_ids), _NGRAM_BATCH_CHARS):
        window = slice(start, start + _NGRAM_BATCH_CHARS + max(lengths) - 1)
        code_points = characters.values[window].astype(np.uint64)
        hashes = np.full(len(code_points), GOLDEN_GAMMA)
        for offset in range(max(lengths)):
            hashes = (
                hashes[: len(code_points[offset:])] + code_points[offset:]
            ) * GOLDEN_GAMMA
            if offset + 1 in lengths:
                yield hashes, row_ids[window][: len(hashes)], row_ids[window][offset:]


def _count_ngrams(batch: pa.RecordBatch, lengths: tuple[int, ...]) -> dict:
    pairs = _distinct(
        (hashes >> _ROW_BITS << _ROW_BITS | start_rows)[start_rows == end_rows]
        for hashes, start_rows, end_rows in _iter_ngram_hashes(batch["text"], lengths)
    )
    ngrams = (pairs >> _ROW_BITS).view(np.int64)
    is_toxic = np.asarray(batch["toxic"])[pairs & ((1 << _ROW_BITS) - 1)]
    groups = Ragged(
        is_toxic, np.append(np.flatnonzero(mark_run_starts(ngrams)), len(ngrams))
    )
    toxic_counts = groups.count(is_toxic)
    return {
        "ngram": ngrams[groups.offsets[:-1]],
        "toxic": toxic_counts,
        "clean": groups.lengths - toxic_counts,
    }


def _extract_features(
    texts: pa.Array, lengths: tuple[int, ...], ngrams: np.ndarray
) -> Ragged:
    """Return each text's distinct known n-grams as indices into the sorted ``ngrams`` array."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[ngrams >> (64 - _ROW_BITS - _FILTER_BITS)] = True
    padded_ngrams, matches = np.append(ngrams, -1), []
    for hashes, start_rows, end_rows in _iter_ngram_hashes(texts, lengths):
        candidates = np.flatnonzero(
            prefilter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
        )
        keys = (hashes[candidates] >> _ROW_BITS).view(np.int64)
        indices = np.searchsorted(ngrams, keys)
        is_known = (padded_ngrams[indices] == keys) & (
            start_rows[candidates] == end_rows[candidates]
        )
        matches.append(
            (start_rows[candidates].astype(np.int64) << 32 | indices)[is_known]
        )
    pairs = _distinct(matches)
    return Ragged(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    )


def _distinct(parts: Iterator[np.ndarray] | list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(list(parts))
    values.sort()
    return values[mark_run_starts(values)]


def _fit_logistic_regression(
    examples: pa.Table, log_ratios: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on the scaled features; return weights and bias."""
    rows = pc.list_parent_indices(examples["features"]).to_numpy()
    columns = pc.list_flatten(examples["features"]).to_numpy()
    # Add a synthetic example with no features, labelled clean.
    labels = np.append(examples["toxic"].to_numpy(), False)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = np.bincount(rows, (weights * log_ratios)[columns], len(labels)) + bias
        errors = _sigmoid(margins) - labels
        loss = (
            np.logaddexp(0, margins).sum()
            - margins @ labels
            + ridge / 2 * weights @ weights
        )
        gradient = (
            np.bincount(columns, errors[rows], len(log_ratios)) * log_ratios
            + ridge * weights
        )
        return loss, np.append(gradient, errors.sum())

    solution = minimize(objective, len(log_ratios) + 1, max_steps=200, tolerance=1e-6)
    return solution[:-1], float(solution[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
