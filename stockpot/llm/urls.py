"""Rule-based URL filtering that falls back to a logistic regression model of host and path.

Features, training gradients and scores are all Spark SQL expressions; no Python runs on executors.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.optimize import minimize
from stockpot.operators.sizing import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlSettings:
    """Training hyperparameters for the URL classifier."""

    ngram_lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 14
    # Maximum number of distinct labelled training URLs, sampled by hash.
    max_examples: int = 20_000
    ridge: float = 0.05
    max_steps: int = 20


@dataclass(frozen=True)
class UrlModel:
    """One weight per n-gram hash bucket, followed by the bias."""

    settings: UrlSettings
    weights: tuple[float, ...]


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def train_url_model(
    labelled: DataFrame, settings: UrlSettings = UrlSettings()
) -> UrlModel:
    """Fit the model to a small table of ``url`` and boolean ``blocked``.

    Rows with nulls are dropped and the rest are deduplicated. A model trained without examples
    scores every URL 0.5, which blocks nothing at the default threshold.
    """
    sample_df = (
        labelled.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "label")
        .limit(settings.max_examples)
    )
    features = _extract_features(
        extract_host("url"), extract_path("url"), settings
    ).alias("features")
    # The sample is small and bounded, so run each optimizer step as one task with no shuffle.
    examples = checkpoint(sample_df.select("label", features)).coalesce(1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = settings.ridge / 2 * weights @ weights
        gradient = settings.ridge * weights
        for bucket, bucket_gradient, bucket_loss in _compute_gradients(
            examples, weights.tolist()
        ).collect():
            gradient[bucket] += bucket_gradient
            loss += bucket_loss
        return loss, gradient

    weights = minimize(
        objective, settings.buckets + 1, settings.max_steps, tolerance=1e-3
    )
    return UrlModel(settings, tuple(weights.tolist()))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule``, ``verdict`` and model ``score``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, URLs
    scoring above the threshold are blocked. A URL that is null or lacks ``://`` is scored with an
    empty host and path. Long URLs are not truncated. Rows are scored independently, including
    duplicates, and existing output columns are replaced.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    conditions = {
        rule: F.concat(F.lit("."), host).endswith(f".{rule.host}")
        & path.startswith(rule.path)
        for rule in sorted_rules
    }
    rule_names = [
        F.when(condition, rule.name) for rule, condition in conditions.items()
    ]
    rule_verdicts = [
        F.when(condition, rule.verdict) for rule, condition in conditions.items()
    ]
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    margin = _margin(_extract_features(host, path, model.settings), model.weights)
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("score", _sigmoid(margin))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _extract_features(host: Column, path: Column, settings: UrlSettings) -> Column:
    """Build sparse (``bucket``, ``value``) features for host n-grams, path n-grams and the bias."""
    bias = F.struct(F.lit(settings.buckets).alias("bucket"), F.lit(1.0).alias("value"))
    return F.concat(
        _ngram_features(host, "host", settings),
        _ngram_features(path, "path", settings),
        F.array(bias),
    )


def _ngram_features(component: Column, namespace: str, settings: UrlSettings) -> Column:
    """Hash a URL component's n-grams, normalized so that a long path cannot outweigh the host."""
    padded = F.concat(F.lit("^"), component, F.lit("$"))
    # A look-ahead finds overlapping matches in one pass over the text.
    patterns = [F.lit(f"(?s)(?=(.{{{length}}}))") for length in settings.ngram_lengths]
    all_ngrams = F.concat(
        *(F.regexp_extract_all(padded, pattern, 1) for pattern in patterns)
    )

    def featurize(ngrams: Column) -> Column:
        value = (1 / F.sqrt(F.size(ngrams))).alias("value")
        return F.transform(ngrams, lambda ngram: F.struct(hash_to_bucket(ngram), value))

    def hash_to_bucket(ngram: Column) -> Column:
        return F.pmod(F.hash(F.lit(namespace), ngram), F.lit(settings.buckets)).alias(
            "bucket"
        )

    # Bind the n-grams to a lambda variable so they are evaluated once, not once per reference.
    return F.transform(F.array(all_ngrams), featurize)[0]


def _margin(features: Column | str, weights: Sequence[float]) -> Column:
    weight_array = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    return F.aggregate(
        features, F.lit(0.0), lambda acc, x: acc + weight_array[x.bucket] * x.value
    )


def _compute_gradients(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each bucket's log-loss gradient and its share of the total loss."""
    margin, label = F.col("margin"), F.col("label")
    loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - margin * label
    )
    return (
        examples.withColumn("margin", _margin("features", weights))
        .withColumns(
            {"error": _sigmoid(margin) - label, "loss": loss / F.size("features")}
        )
        .select("error", "loss", F.inline("features"))
        .groupBy("bucket")
        .agg(F.sum(F.col("error") * F.col("value")), F.sum("loss"))
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
