"""Near-duplicate detection using SuperMinHash LSH, with candidates verified on full shingle sets.

Documents that match in a band share a bucket. Buckets are never expanded into pairs or capped:

1. Documents with identical shingle sets are represented by the one with the lowest ID.
2. Each bucket member is compared with the bucket's lowest-ID member, which resolves most buckets.
3. If a bucket still spans several components, members outside its largest component are compared
   with all its members.
4. If there are many such members, as when pages share a template, two linear passes run first.
   Members with too many unique shingles to match anything are pruned, and the most representative
   member is compared with the rest.

Comparisons run in bounded-size tiles, and a union-find within each tile emits only edges that merge
two components. The resulting groups are the same as if every pair in every bucket were verified.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.batches import (
    Ragged,
    map_groups,
    map_chunks,
    lengths_to_offsets,
    apply_text_kernel,
    mark_run_starts,
    to_struct_array,
)
from stockpot.llm.documents import deduplicate_by_id, skew_join, expand_struct
from stockpot.llm.hashing import ascii_lower, shingle_hashes, word_hashes
from stockpot.llm.superminhash import band_keys, compute_signatures
from stockpot.operators.components import connected_components
from stockpot.operators.sizing import checkpoint_to_parquet

# Block size is the square root of the candidate set's document count, clamped to these bounds.
# Long documents are weighted as one document per _DOCUMENT_SHINGLES shingles.
_MIN_BLOCK, _MAX_BLOCK = 32, 1024
_DOCUMENT_SHINGLES = 1024

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The band count is chosen so that a pair exactly at the threshold shares no bucket with
    probability at most ``max_miss``. This false negative rate falls steeply for more similar pairs.
    ``crowd`` only sets the number of unmatched members above which a bucket is pruned first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_slots: int = 6
    max_miss: float = 3e-7
    crowd: int = 128

    @property
    def bands(self) -> int:
        """Number of bands per signature, each with ``band_slots`` slots."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_slots
        return (
            math.ceil(math.log(self.max_miss, band_miss_prob)) if band_miss_prob else 1
        )


def near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Group documents transitively connected by Jaccard similarity of at least ``min_percent``.

    Each document is represented by the 64-bit hashes of its distinct word shingles, after ASCII
    lowercasing; a text shorter than the shingle width is one shingle. Returns one row per document
    with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in its group) and ``kept``
    (true for the document with that ID).

    Null, empty or blank texts have no shingles and never match. Long texts are not truncated, and
    empty input returns no rows. Rows with a null ID are dropped, rows with the same ID are
    deduplicated, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    signature = apply_text_kernel(
        partial(_compute_signatures, settings=settings), "text", _SIGNATURE_SCHEMA
    )
    signatures = checkpoint_to_parquet(expand_struct(texts, signature).drop("text"))
    duplicates = checkpoint_to_parquet(_find_identical_sets(signatures))
    buckets = signatures.join(duplicates, "doc_id", "left_anti").select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    components = _find_duplicate_groups(buckets, texts, settings).toDF(
        "original", "root"
    )
    # Only look up the originals, since a third of all rows may be duplicates of a single one.
    original_roots = components.toDF("doc_id", "root")
    duplicate_roots = duplicates.join(components, "original", "left")
    roots = original_roots.union(
        duplicate_roots.select("doc_id", F.coalesce("root", "original"))
    )
    component_id = F.coalesce("root", "doc_id")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _find_identical_sets(signatures: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the lowest ID with an identical shingle set."""
    non_empty = signatures.filter(F.col("n_shingles") > 0).select("doc_id", "digest")
    originals = _find_shared_keys(non_empty, "digest", "original")
    pairs = skew_join(non_empty, originals, "digest").select("doc_id", "original")
    return pairs.filter(F.col("doc_id") != F.col("original"))


def _find_shared_keys(rows: DataFrame, key: str, first: str) -> DataFrame:
    """Return each ``key`` shared by multiple documents, with their lowest ID as ``first``."""
    key_counts = rows.groupBy(key).agg(
        F.min("doc_id").alias(first), F.count("*").alias("rows")
    )
    return key_counts.filter(F.col("rows") > 1).drop("rows")


def _find_duplicate_groups(
    buckets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Map each matched non-root ``node`` to ``root``, the lowest ID in its connected component."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    members = checkpoint_to_parquet(
        skew_join(buckets, _find_shared_keys(buckets, "bucket", "pivot"), "bucket")
    )
    texts = checkpoint_to_parquet(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    verify = partial(_verify_candidates, texts=texts, settings=settings)
    pivot_probe_cols = {
        "circle": F.col("pivot"),
        "component": F.col("doc_id"),
        "probes": is_pivot,
    }
    components = checkpoint_to_parquet(
        connected_components(verify(members.withColumns(pivot_probe_cols)))
    )

    candidates = _find_unresolved_buckets(members.filter(~is_pivot), components)
    probe_counts = candidates.filter("probes").groupBy("circle").count()
    oversized = checkpoint_to_parquet(
        probe_counts.filter(F.col("count") > settings.crowd).select("circle")
    )
    if not oversized.isEmpty():
        eligible = _prune_candidates(
            candidates.join(oversized, "circle", "left_semi"), texts, settings
        )
        edges = verify(eligible.withColumn("probes", is_pivot))
        components = checkpoint_to_parquet(
            connected_components(components.union(edges))
        )
        small_sets = candidates.join(oversized, "circle", "left_anti")
        remaining = small_sets.unionByName(
            eligible.filter(~is_pivot).select(small_sets.columns)
        )
        candidates = _find_unresolved_buckets(
            remaining.withColumnRenamed("circle", "bucket"), components
        )
        candidates = _apply_size_filter(candidates, eligible)
    return checkpoint_to_parquet(
        connected_components(components.union(verify(candidates)))
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Merge multi-component buckets into one candidate set (``circle``) per largest component."""
    labelled = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    component = F.coalesce("root", "doc_id").alias("component")
    labelled = checkpoint_to_parquet(
        labelled.select("bucket", "doc_id", "n_shingles", component)
    )
    largest_component = F.max(F.struct("count", "component"))["component"]
    unresolved = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("circle"), F.count("*").alias("components"))
        .filter(F.col("components") > 1)
    )
    candidates = (
        skew_join(labelled, unresolved, "bucket")
        .drop("bucket", "components")
        .distinct()
    )
    return checkpoint_to_parquet(
        candidates.withColumn("probes", F.col("component") != F.col("circle"))
    )


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return candidates that could still match another component, each with its set's ``pivot``.

    A document's overlap with any match is bounded by the shingles it shares with other components.
    This gives ``reach``, an upper bound on the size of a match. The pivot has the largest bound.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        sets = _shingle_sets(batch["text"], settings.shingle_words)
        id_cols = {
            name: batch[name].take(sets.owners) for name in ("doc_id", "component")
        }
        return id_cols | {"shingle": sets.values.view(np.int64)}

    docs = candidates.select("doc_id", "component").distinct().join(texts, "doc_id")
    shingles = map_chunks(
        docs, "text", explode_shingles, "doc_id long, component long, shingle long"
    )
    spans_groups = (F.min("component") != F.max("component")).alias("spans_groups")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_groups).filter("spans_groups")
    )
    overlaps = skew_join(shingles, shared_shingles, "shingle").groupBy("doc_id").count()

    min_percent = settings.min_percent
    overlap = F.col("count")
    size = F.col("n_shingles")
    eligible = candidates.join(overlaps, "doc_id").filter(
        100 * overlap >= min_percent * size
    )
    eligible = checkpoint_to_parquet(
        eligible.withColumn(
            "reach", F.floor(100 * overlap / min_percent) + overlap - size
        )
    )
    pivot = F.max(F.struct("reach", "doc_id"))["doc_id"].alias("pivot")
    set_stats = eligible.groupBy("circle").agg(pivot, F.min(size).alias("smallest"))
    return skew_join(eligible, set_stats, "circle").filter(
        F.col("reach") >= F.col("smallest")
    )


def _apply_size_filter(circles: DataFrame, eligible: DataFrame) -> DataFrame:
    """Drop non-probe members that are too large to match any probe in their candidate set."""
    doc_bounds = eligible.select("doc_id", "reach").distinct()
    max_size = F.max(F.coalesce("reach", F.lit(math.inf))).alias("reach")
    set_bounds = (
        circles.filter("probes")
        .join(doc_bounds, "doc_id", "left")
        .groupBy("circle")
        .agg(max_size)
    )
    is_within_bound = F.col("n_shingles") <= F.col("reach")
    return skew_join(circles, set_bounds, "circle").filter(
        F.col("probes") | is_within_bound
    )


def _verify_candidates(
    circles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare members flagged as ``probes`` with every member of their candidate set (``circle``).

    A candidate set merges the buckets of one document or component, so each text is fetched once
    across all bands. Members are hash-partitioned into blocks, with the probe blocks first. A tile
    pairs a probe block with any block.
    """
    members = circles.select("circle", "doc_id", "n_shingles", "component", "probes")
    members = checkpoint_to_parquet(members.distinct())
    is_probe = F.col("probes")
    block = F.col("block")
    partner = F.col("partner")
    weight = F.greatest(F.col("n_shingles") / _DOCUMENT_SHINGLES, F.lit(1.0))
    block_size = F.least(
        F.greatest(F.sqrt(F.sum(weight)), F.lit(_MIN_BLOCK)), F.lit(_MAX_BLOCK)
    )

    def count_blocks(condition: Column) -> Column:
        n_blocks = F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_size)
        return F.least(n_blocks, F.count_if(condition))

    block_counts = members.groupBy("circle").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("probed"),
        (F.count_if(is_probe) == 1).alias("single_probe"),
    )
    n_probe = F.col("probing")
    n_target = F.col("probed")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(is_probe, F.pmod(doc_hash, n_probe)).otherwise(
        n_probe + F.pmod(doc_hash, n_target)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_probe, n_probe + n_target).otherwise(n_probe) - 1
    )
    tile_id = F.xxhash64("circle", F.least(block, partner), F.greatest(block, partner))
    tiles = (
        skew_join(members, block_counts, "circle")
        .withColumns({"block": block_id, "partner": F.explode(partners)})
        .filter((block != partner) | ~F.col("single_probe"))
        .withColumns(
            {"tile": tile_id, "asks": block <= partner, "answers": block >= partner}
        )
        .select("doc_id", "component", "tile", "asks", "answers")
    )
    verify = partial(_verify_tiles, settings=settings)
    return map_groups(
        tiles.join(texts, "doc_id"), "tile", "text", verify, "node long, root long"
    )


def _shingle_sets(column: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = Ragged.of_bytes(column)
    shingles = shingle_hashes(
        word_hashes(Ragged(ascii_lower(texts.values), texts.offsets)), width
    )
    for row in shingles:
        row.sort()
    is_first = mark_run_starts(shingles.values, shingles.owners)
    return Ragged(
        shingles.values[is_first], lengths_to_offsets(shingles.count(is_first))
    )


def _compute_signatures(texts: pa.Array, settings: NearDuplicateSettings) -> pa.Array:
    sets = _shingle_sets(texts, settings.shingle_words)
    keys = band_keys(
        compute_signatures(sets, settings.bands * settings.band_slots), settings.bands
    )
    non_empty = sets.lengths > 0
    buckets = Ragged(
        keys[non_empty].ravel(), lengths_to_offsets(non_empty * settings.bands)
    ).to_lists()
    digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
    return to_struct_array(n_shingles=sets.lengths, digest=digests, buckets=buckets)


def _verify_tiles(tiles: pa.RecordBatch, settings: NearDuplicateSettings) -> dict:
    sets = _shingle_sets(tiles["text"], settings.shingle_words)
    unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets, sizes = Ragged(shingle_ids, sets.offsets), sets.lengths
    in_probe = np.zeros(len(unique_shingles), np.uint8)
    is_probe, is_target, roots = (
        np.array(tiles[name]) for name in ("asks", "answers", "component")
    )
    bounds = [*np.flatnonzero(mark_run_starts(tiles["tile"].to_numpy())), len(tiles)]
    edges = []
    for start, end in pairwise(bounds):
        tile = slice(start, end)
        shingles = shingle_ids[sets.offsets[start] : sets.offsets[end]]
        offsets = sets.offsets[tile] - sets.offsets[start]
        for probe in start + np.flatnonzero(is_probe[tile]):
            is_candidate = is_target[tile] & (roots[tile] != roots[probe])
            if not is_candidate.any():
                continue
            in_probe[sets[probe]] = 1
            overlap = np.add.reduceat(in_probe.take(shingles), offsets, dtype=np.int64)
            in_probe[sets[probe]] = 0
            is_similar = 100 * overlap >= settings.min_percent * (
                sizes[tile] + sizes[probe] - overlap
            )
            for root in set(roots[tile][is_candidate & is_similar].tolist()):
                edges.append((root, roots[probe]))
                roots[tile][roots[tile] == root] = roots[probe]
    return dict(
        zip(("node", "root"), np.array(edges, np.int64).reshape(-1, 2).T.copy())
    )
