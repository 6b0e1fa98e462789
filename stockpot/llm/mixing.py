"""Mix sources to target weights by sampling whole documents to fill each word budget exactly."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.llm.documents import deduplicate_by_id, skew_join, word_count
from stockpot.llm.hashing import mix64
from stockpot.llm.subset_sum import fit_budget
from stockpot.operators.ranking import number_rows
from stockpot.operators.sizing import checkpoint_to_parquet

_QUOTAS_SCHEMA = (
    "key array<string>, size long, source_size long, target double, "
    "documents long, epochs long, quota long"
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the input words, up to ``max_epochs`` copies per text."""

    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with null last."""
    sources = checkpoint_to_parquet(docs.select("source").distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the ``copies`` of each document needed for every ``source`` to meet its word target.

    The total volume is allocated in proportion to ``weight`` in ``weights``. Each ``target`` is
    capped at ``max_epochs`` times ``source_size``, and the excess is redistributed. A source is
    repeated for as many full epochs as fit. `subset_sum.fit_budget` fills the remainder from its
    document counts per length, and a seeded hash samples the documents of each length. Each output
    row also has ``doc_id``, ``source``, ``size`` (word count) and ``taken`` (words contributed).

    Null is treated as a regular source. Missing weights default to 0, and a source with several
    weights uses the largest. Null or empty texts have size 0 and no copies, long texts are counted
    in full, and empty input returns no rows. Rows with a null ID are dropped, rows with the same ID
    are deduplicated, and other columns are ignored.
    """
    # Wrap the source in an array to make the join key null-safe.
    key = F.array("source").alias("key")
    deduped = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    doc_sizes = checkpoint_to_parquet(
        deduped.select("doc_id", key, word_count("text").alias("size"))
    )
    lengths = checkpoint_to_parquet(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("documents"))
    )
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = checkpoint_to_parquet(
        lengths.groupBy("key")
        .agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
        .join(weights.groupBy(key).agg(weight), "key", "left")
        .fillna({"weight": 0.0})
    )
    targets = sources.select(
        "key", "source_size", _compute_target_words(sources, settings).alias("target")
    )
    quotas = (
        lengths.join(targets, "key")
        .groupBy("key")
        .applyInArrow(
            lambda group: _compute_source_quotas(group, settings.seed), _QUOTAS_SCHEMA
        )
    )
    ranked = _rank_within_length(
        skew_join(doc_sizes, quotas, ["key", "size"]), settings.seed
    )
    copies = F.col("epochs") + (F.col("place") <= F.col("quota")).cast("long")
    return ranked.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.col("key")[0].alias("source"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to its ``copies`` in ``plan``, preserving all columns."""
    sampled = plan.select(
        F.col("doc_id").alias("wanted_id"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))),
    ).select("wanted_id")
    deduped = deduplicate_by_id(docs)
    return deduped.join(sampled, deduped["doc_id"] == sampled["wanted_id"]).drop(
        sampled["wanted_id"]
    )


def _compute_target_words(sources: DataFrame, settings: MixSettings) -> Column:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until uncapped sources absorb the excess. The loop
    terminates because every iteration but the last caps another source.
    """
    cap = F.col("source_size") * settings.max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        remaining_words = settings.volume * (total_words or 0) - (capped_words or 0)
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return F.least(weight * words_per_weight, cap.cast("double"))
        words_per_weight = remaining_words / uncapped_weight


def _compute_source_quotas(lengths: pa.Table, seed: int) -> pa.Table:
    """Compute a source's quota per document length; n words give at most sqrt(2n) distinct lengths."""
    sizes = lengths["size"].to_numpy()
    counts = lengths["documents"].to_numpy()
    source_words = lengths["source_size"][0].as_py()
    target = lengths["target"][0].as_py()
    epochs, remaining_words = divmod(round(target), max(source_words, 1))
    shuffled_idx = np.argsort(mix64(mix64(sizes.astype(np.uint64)) + np.uint64(seed)))
    shuffled_idx = shuffled_idx[sizes[shuffled_idx] > 0]
    quotas = np.zeros_like(counts)
    quotas[shuffled_idx] = fit_budget(
        sizes[shuffled_idx], counts[shuffled_idx], remaining_words
    )
    return lengths.append_column("epochs", [epochs * (sizes > 0)]).append_column(
        "quota", [quotas]
    )


def _rank_within_length(docs: DataFrame, seed: int) -> DataFrame:
    """Rank documents within each source and size by a seeded hash, starting at 1.

    A group of n documents is split into sqrt(n) shards, keeping window partitions near sqrt(n) rows.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    sharded = checkpoint_to_parquet(
        docs.withColumn("shard", F.pmod(doc_hash, F.floor(F.sqrt("documents"))))
    )
    keys = ["key", "size", "shard"]
    running_total = F.sum("count").over(
        Window.partitionBy("key", "size").orderBy("shard")
    )
    offsets = (
        sharded.groupBy(keys)
        .count()
        .select(*keys, (running_total - F.col("count")).alias("before"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy(keys).orderBy(doc_hash, "doc_id")
    )
    return sharded.join(offsets, keys).withColumn(
        "place", F.col("before") + rank_in_shard
    )
