"""Byte-level exact substring deduplication using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned into
small groups such that identical windows of ``min_bytes`` are always co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of ``anchor_bytes``.
   Identical windows share an anchor, as do most adjacent windows, so anchors are counted per run.
2. A run with a unique anchor cannot be a duplicate. Other runs are grouped by a canonical position
   of their anchor, so that all copies of a passage reach the same group as contiguous regions.
3. A suffix array of each group's text finds the windows that duplicate an earlier one.

An anchor with more than ``crowd`` runs is a hot key and is salted across several groups. The first
occurrences in each group are searched again with longer anchors until no hot anchors remain.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.llm.batches import (
    Ragged,
    extract_byte_ranges,
    map_groups,
    map_chunks,
    apply_text_kernel,
    mark_run_starts,
    find_true_runs,
)
from stockpot.llm.documents import deduplicate_by_id
from stockpot.llm.hashing import window_hashes
from stockpot.llm.suffix_array import mark_repeated_windows
from stockpot.operators.sizing import checkpoint_to_parquet

_PIECE_WINDOWS = 1 << 16
_PERIODIC_RUN_WINDOWS = 1 << 10
# Small batches keep a kernel's arrays in the CPU cache.
_HASH_BATCH_BYTES = 1 << 17
_SEARCH_BATCH_BYTES = 1 << 13
# Sample one in this many segments to find the anchors that need salting before the full count.
_PROBE_STRIDE = 64
_MAX_HEAVY_ANCHORS = 100_000

_RUNS_SCHEMA = (
    "anchor long, doc_id long, start long, first int, windows int, shards long"
)
_REGIONS_SCHEMA = "group long, crowded boolean, doc_id long, start long, bytes binary"
_MATCHES_SCHEMA = "doc_id long, start long, end long, bytes binary"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept_bytes binary"


@dataclass(frozen=True)
class PassageSettings:
    """Deduplication settings. ``min_bytes`` sets the minimum match; the rest tune partitioning."""

    min_bytes: int = 100
    anchor_bytes: int = 32
    crowd: int = 512

    def __post_init__(self) -> None:
        if not 2 <= self.anchor_bytes <= self.min_bytes or self.crowd < 4:
            raise ValueError(
                "need 2 <= anchor_bytes <= min_bytes and a crowd of 4 or more"
            )

    def with_longer_anchors(self) -> "PassageSettings":
        """Return a copy with longer, more selective anchors."""
        return replace(self, anchor_bytes=min(2 * self.anchor_bytes, self.min_bytes))


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then start offset. Matches may overlap but never cross
    documents. Returns one row per document with ``doc_id``, ``n_bytes`` (original UTF-8 length),
    the maximal removed ``spans`` (zero-based, end-exclusive), ``kept_bytes``, and those bytes
    decoded as ``text``, where partially removed characters become U+FFFD.

    Null texts are treated as empty, long texts are not truncated, and empty input returns no rows.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    grouped_spans = _find_repeated_spans(texts, settings).groupBy("doc_id")
    spans_by_doc = grouped_spans.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    joined = texts.select("doc_id", _compress_bytes("bytes")).join(
        spans_by_doc, "doc_id", "left"
    )
    cleaned = map_chunks(joined, "packed", _remove_spans, _CLEANED_SCHEMA)
    return cleaned.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_repeated_spans(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return possibly overlapping spans that cover every window with an earlier occurrence."""
    width = settings.min_bytes
    starts = F.sequence(
        F.lit(0).cast("long"), F.length("bytes") - width, F.lit(_PIECE_WINDOWS)
    )
    segments = (
        texts.filter(F.length("bytes") >= width)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "bytes",
            F.substring("bytes", F.col("start") + 1, _PIECE_WINDOWS + width - 1),
        )
    )
    span_dfs = []
    while True:
        regions = _find_candidate_regions(segments, settings)
        search = partial(_search_regions, settings=settings)
        results = map_groups(
            regions, "group", "bytes", search, _MATCHES_SCHEMA, _SEARCH_BATCH_BYTES
        )
        results = checkpoint_to_parquet(results)
        span_dfs.append(results.filter(F.col("bytes").isNull()).drop("bytes"))
        segments = results.filter(F.col("bytes").isNotNull()).drop("end")
        if segments.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        settings = settings.with_longer_anchors()


def _find_candidate_regions(
    segments: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the regions of ``segments`` that may be duplicated, each with its search group key."""
    runs = _build_runs(segments, settings, _find_hot_anchors(segments, settings))
    run_hash = F.xxhash64("doc_id", "start", "first")
    # Hot anchors are already known to repeat, so they can be salted and counted per shard.
    salt = F.pmod(run_hash, "shards")
    salted = runs.withColumn("anchor", F.col("anchor").bitwiseXOR(salt)).repartition(
        "anchor"
    )
    position = F.shiftright(F.xxhash64("doc_id"), 1) + F.col("start") + F.col("first")
    by_anchor = Window.partitionBy("anchor")
    runs_with_counts = salted.select(
        "*",
        F.count("*").over(by_anchor).alias("copies"),
        F.min(position).over(by_anchor).alias("home"),
    )
    # Passages with more copies use narrower position buckets to limit group size.
    bucket_width = F.pow(
        4.0, F.floor(F.log(4.0, settings.crowd * settings.min_bytes / F.col("copies")))
    )
    bucket_key = F.xxhash64(
        F.col("home") - F.pmod("home", bucket_width.cast("long")), bucket_width
    )
    shard_key = F.xxhash64(
        "anchor", F.pmod(F.hash(run_hash), F.ceil(F.col("copies") / settings.crowd))
    )
    is_hot = (F.col("shards") > 1) | (F.col("copies") > settings.crowd)
    group_key = F.when(is_hot, shard_key).otherwise(bucket_key)
    run = F.struct(
        "first", "windows", group_key.alias("group"), is_hot.alias("crowded")
    )
    candidates = (
        runs_with_counts.filter(is_hot | (F.col("copies") > 1))
        .select("doc_id", "start", run.alias("run"))
        .repartition("doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(F.collect_list("run").alias("runs"))
    )
    joined = segments.select("doc_id", "start", _compress_bytes("bytes")).join(
        candidates, ["doc_id", "start"]
    )
    return map_chunks(
        joined,
        "packed",
        partial(_extract_regions, width=settings.min_bytes),
        _REGIONS_SCHEMA,
    )


def _find_hot_anchors(segments: DataFrame, settings: PassageSettings) -> dict[int, int]:
    """Estimate shard counts for the most frequent anchors. Errors affect only performance."""
    sample = segments.filter(
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(_PROBE_STRIDE)) == 0
    )
    counts = _build_runs(sample, settings, {}).groupBy("anchor").count()
    hot_anchors = counts.filter(
        F.col("count") > max(8, settings.crowd // _PROBE_STRIDE)
    )
    top_anchors = (
        hot_anchors.orderBy(F.desc("count"), "anchor")
        .limit(_MAX_HEAVY_ANCHORS)
        .collect()
    )
    runs_per_shard = max(settings.crowd, 8 * _PROBE_STRIDE)
    return {
        anchor: 1 + count * _PROBE_STRIDE // runs_per_shard
        for anchor, count in top_anchors
    }


def _build_runs(
    segments: DataFrame, settings: PassageSettings, shard_counts: dict[int, int]
) -> DataFrame:
    """Return runs of same-anchor windows, with segment offset ``first`` and length ``windows``."""
    sentinel = np.iinfo(np.int64).max
    hot_anchors, hot_shards = np.array(
        sorted({sentinel: 1, **shard_counts}.items())
    ).T.copy()

    def kernel(batch: pa.RecordBatch) -> dict:
        anchors, rows, offsets, n_windows = _compute_anchor_runs(
            Ragged.of_bytes(batch["bytes"]), settings
        )
        hot_idx = np.searchsorted(hot_anchors, anchors)
        return {
            "anchor": anchors,
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": batch["start"].to_numpy()[rows],
            "first": offsets.astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "shards": np.where(hot_anchors[hot_idx] == anchors, hot_shards[hot_idx], 1),
        }

    return map_chunks(segments, "bytes", kernel, _RUNS_SCHEMA, _HASH_BATCH_BYTES)


def _compute_anchor_runs(
    segments: Ragged, settings: PassageSettings
) -> tuple[np.ndarray, ...]:
    """Return the anchor, segment index, first window offset and window count of each run."""
    width = settings.min_bytes
    hashes = window_hashes(segments.values, settings.anchor_bytes).view(np.int64)
    min_hashes = _sliding_minimum(hashes, width - settings.anchor_bytes + 1)
    # A run also ends when its anchor leaves the window, so it never contains duplicate windows.
    is_boundary = np.append(mark_run_starts(min_hashes), True)
    is_boundary[1:] |= hashes[: len(min_hashes)] == min_hashes
    is_boundary[segments.offsets[:-1]] = is_boundary[
        segments.offsets[1:] - width + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = segments.rows_at(boundaries[:-1])
    in_bounds = boundaries[:-1] + width <= segments.offsets[rows + 1]
    starts = boundaries[:-1][in_bounds]
    n_windows = np.diff(boundaries)[in_bounds]
    rows = rows[in_bounds]
    anchors = min_hashes[starts]
    offsets = starts - segments.offsets[rows]
    # Periodic text has one run per period. Two are enough to detect the repeat, so merge the rest.
    is_group_start = mark_run_starts(anchors, rows, offsets // _PERIODIC_RUN_WINDOWS)
    run_idx = np.flatnonzero(is_group_start | np.roll(is_group_start, 1))
    return (
        anchors[run_idx],
        rows[run_idx],
        offsets[run_idx],
        np.add.reduceat(n_windows, run_idx),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_regions(batch: pa.RecordBatch, width: int) -> dict:
    """Merge a segment's adjacent runs that share a group key, and extract their bytes."""
    segments = _decompress_bytes(batch["packed"])
    runs = batch["runs"].flatten()
    rows = pc.list_parent_indices(batch["runs"]).to_numpy()
    starts = segments.offsets[rows] + runs.field("first").to_numpy()
    order = np.argsort(starts)
    starts, runs = starts[order], runs.take(order)
    ends = starts + runs.field("windows").to_numpy()
    is_region_start = mark_run_starts(runs.field("group").to_numpy())
    is_region_start[1:] |= starts[1:] != ends[:-1]
    rows = rows[is_region_start]
    starts = starts[is_region_start]
    ends = ends[np.roll(is_region_start, -1)]
    return {
        "group": runs.field("group").filter(is_region_start),
        "crowded": runs.field("crowded").filter(is_region_start),
        "doc_id": batch["doc_id"].take(rows),
        "start": batch["start"].to_numpy()[rows] + starts - segments.offsets[rows],
        "bytes": extract_byte_ranges(segments.values, starts, ends + width - 1),
    }


def _search_regions(batch: pa.RecordBatch, settings: PassageSettings) -> dict:
    """Return a batch's duplicate spans (null ``bytes``) and unresolved spans (with ``bytes``)."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    regions = Ragged.of_bytes(batch["bytes"])
    width = settings.min_bytes
    region_idx = regions.owners
    is_window = np.arange(len(region_idx)) + width <= regions.offsets[region_idx + 1]
    is_duplicate, is_candidate = _classify_regions(
        batch["bytes"], settings.with_longer_anchors()
    )
    is_repeated = is_window & is_duplicate[region_idx]
    search_mask = is_candidate[region_idx]
    if search_mask.any():
        is_repeated[search_mask] = mark_repeated_windows(
            regions.values[search_mask], is_window[search_mask], width
        )
    is_unresolved = is_window & ~is_repeated & np.asarray(batch["crowded"])[region_idx]

    repeated = find_true_runs(is_repeated)
    unresolved = find_true_runs(is_unresolved)
    starts, ends = np.hstack([repeated, unresolved])
    shifts = (batch["start"].to_numpy() - regions.offsets[:-1])[region_idx[starts]]
    unresolved_bytes = extract_byte_ranges(
        regions.values, unresolved[0], unresolved[1] + width - 1
    )
    return {
        "doc_id": batch["doc_id"].take(region_idx[starts]),
        "start": starts + shifts,
        "end": ends + shifts + width - 1,
        "bytes": pa.concat_arrays(
            [pa.nulls(len(repeated[0]), pa.binary()), unresolved_bytes]
        ),
    }


def _classify_regions(
    regions: pa.Array, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Flag exact duplicates of earlier regions, and other regions that need a suffix array search.

    Every window in a duplicate region repeats. None do in a region whose anchors are all unique.
    """
    encoded = regions.dictionary_encode()
    first_idx = np.unique(encoded.indices, return_index=True)[1]
    anchors, rows, _, _ = _compute_anchor_runs(
        Ragged.of_bytes(encoded.dictionary), settings
    )
    _, anchor_idx, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_duplicate = np.ones(len(regions), bool)
    is_candidate = np.zeros(len(regions), bool)
    is_duplicate[first_idx], is_candidate[first_idx[rows[counts[anchor_idx] > 1]]] = (
        False,
        True,
    )
    return is_duplicate, is_candidate


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Merge each document's overlapping or adjacent spans and remove the bytes they cover."""
    texts = _decompress_bytes(batch["packed"])
    spans = batch["spans"].flatten()
    rows = pc.list_parent_indices(batch["spans"]).to_numpy()
    starts = np.sort(texts.offsets[rows] + spans.field("start").to_numpy())
    ends = np.sort(texts.offsets[rows] + spans.field("end").to_numpy())
    is_span_start = mark_run_starts(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, texts.offsets)
    removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
    merged_spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans),
        "kept_bytes": Ragged(
            texts.values[keep_mask], texts.offsets - removed_before
        ).to_binary(),
    }


def _compress_bytes(column: str) -> Column:
    """Compress ``column`` with zstd, since the shuffle codec leaves prose about 50% larger."""

    def kernel(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(map(compress, Ragged.of_bytes(texts)), pa.binary())

    return apply_text_kernel(kernel, column, "binary").alias("packed")


def _decompress_bytes(compressed: pa.Array) -> Ragged:
    decompress = zstandard.ZstdDecompressor().decompress
    return Ragged.of_bytes(
        pa.array(map(decompress, Ragged.of_bytes(compressed)), pa.large_binary())
    )
