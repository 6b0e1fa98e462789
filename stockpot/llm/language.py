"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.batches import (
    Ragged,
    lengths_to_offsets,
    apply_text_kernel,
    to_struct_array,
    expand_counts,
)
from stockpot.llm.byte_network import (
    PADDING,
    ByteNetwork,
    NetworkSettings,
    train_network,
)
from stockpot.llm.documents import expand_struct
from stockpot.llm.hashing import ascii_lower

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Maps a letter's UTF-8 lead byte to its approximate script. All other bytes map to zero,
# including lead bytes used mostly for symbols (C2, E2) and emoji (F0).
_SCRIPTS = np.zeros(256, np.uint8)
_SCRIPTS[ord("a") : ord("z") + 1] = ord("a")
_SCRIPTS[0xC3:0xEE] = np.arange(0xC3, 0xEE)
_SCRIPTS[0xE2] = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, with the languages and scripts seen during training."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int
    scripts: tuple[int, ...] = tuple(np.unique(_SCRIPTS).tolist())


def has_letter(text_col: str) -> Column:
    """Check whether the column ``text_col`` contains a Unicode letter."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def train_language_model(
    labelled: DataFrame,
    max_windows: int = 32_768,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    The network is fitted on at most ``max_windows`` windows, roughly balanced across languages.
    Windows are sampled from anywhere in the texts by content hash, so the model is independent of
    row order and partitioning. If no rows are usable, the model has no languages.
    """
    examples = labelled.select("text", "lang").filter(F.col("lang").isNotNull())
    sample = _sample_windows(examples, max_windows, settings.window_bytes).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None, settings.window_bytes)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = _windows(
        Ragged.of_bytes(sample["window"].combine_chunks()), settings.window_bytes
    )[0]
    network = train_network(windows, labels, settings)
    scripts = np.flatnonzero(np.bincount(_SCRIPTS[windows].ravel())).tolist()
    return LanguageModel(
        tuple(languages), network, settings.window_bytes, tuple(scripts)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability averaged over all bytes of ``text``.

    The network can only predict languages it was trained on and may be overconfident on unseen
    scripts, so the score is scaled by the fraction of letters in known scripts.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Long texts are not truncated, and ties are broken by language name.
    Rows are scored independently, including duplicates. Existing output columns are overwritten.
    """
    valid_text = F.when(has_letter("text"), F.col("text"))
    predict = partial(_predict, model=model)
    return expand_struct(
        docs, apply_text_kernel(predict, valid_text, "lang_pred string, score double")
    )


def _sample_windows(examples: DataFrame, max_windows: int, width: int) -> DataFrame:
    counts = examples.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; are they really languages?"
        )
    rates = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([max_windows / len(counts) / n_texts for _, n_texts in counts]).cast(
            "array<double>"
        ),
    )
    texts = examples.filter(has_letter("text")).select(
        "lang",
        F.col("text").cast("binary").alias("bytes"),
        F.xxhash64("text").alias("seed"),
    )
    jitter = F.pmod("seed", F.lit(1 << 40)) / (1 << 40)
    n_samples = F.least(
        F.floor(rates[F.col("lang")] + jitter), F.ceil(F.length("bytes") / width)
    )
    start = F.pmod(
        F.xxhash64("seed", "draw"), F.greatest(F.length("bytes") - width + 1, F.lit(1))
    )
    return (
        texts.withColumn(
            "draw", F.explode(F.when(n_samples > 0, F.sequence(F.lit(1), n_samples)))
        )
        .select("lang", F.substring("bytes", start + 1, width).alias("window"))
        .distinct()
        .orderBy(F.xxhash64("window"), "lang")
        .limit(max_windows)
    )


def _windows(texts: Ragged, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded ``width``-byte windows, with each window's text index and unpadded length."""
    counts = -(-texts.lengths // width)
    padded = np.full(counts.sum() * width, PADDING, np.uint8)
    for text, start in zip(texts, lengths_to_offsets(counts * width).tolist()):
        padded[start : start + len(text)] = text
    text_idx, window_idx = expand_counts(counts)
    lengths = np.minimum(texts.lengths[text_idx] - window_idx * width, width)
    return ascii_lower(padded).reshape(-1, width), text_idx, lengths


def _predict(column: pa.Array, model: LanguageModel) -> pa.Array:
    texts = Ragged.of_bytes(column)
    probs = np.zeros((len(texts), 1 + len(model.languages)))
    script_coverage = np.zeros(len(texts))
    if model.network is not None:
        windows, text_idx, lengths = _windows(texts, model.window_bytes)
        weights = lengths / texts.lengths[text_idx]
        np.add.at(
            probs[:, 1:], text_idx, model.network.predict(windows) * weights[:, None]
        )
        script_coverage = _known_script_fractions(
            windows, text_idx, len(texts), model.scripts
        )
    labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
    return to_struct_array(
        lang_pred=labels, score=np.minimum(probs.max(axis=1), 1) * script_coverage
    )


def _known_script_fractions(
    windows: np.ndarray, text_idx: np.ndarray, texts: int, scripts: tuple[int, ...]
) -> np.ndarray:
    """Return the fraction of letters in each text's windows that belong to ``scripts``."""
    is_letter = _SCRIPTS > 0
    n_letters, n_unknown = (
        np.bincount(text_idx, np.count_nonzero(mask.take(windows), axis=1), texts)
        for mask in (is_letter, is_letter & ~np.isin(_SCRIPTS, scripts))
    )
    return 1 - n_unknown / np.maximum(n_letters, 1)
