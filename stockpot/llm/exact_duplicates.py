"""Exact deduplication using block IDs, so a hash collision can never drop a document.

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer ID.
Each text becomes a shorter sequence of IDs, and adjacent pairs are encoded the same way until one
ID remains (after Karp, Miller and Rosenberg, 1972). Hashes are only used to partition the blocks
for sorting; equality is decided by comparing bytes.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.llm.batches import Ragged, map_chunks, expand_counts
from stockpot.llm.documents import deduplicate_by_id, skew_join
from stockpot.operators.sizing import checkpoint_to_parquet

# Block ID layout, from the low bits up: level, sort bucket, rank within the bucket.
_LEVEL_BITS = 6
_BUCKET_BITS = 24
_NAME_DIGITS = 16
_CHUNK_BYTES = 32 << 20

_BLOCKS_SCHEMA = "doc_id long, slot long, first_id long, first_slot long, block binary"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents with equal text after `normalize_whitespace`, keeping the lowest ``doc_id``.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``identity``, the ID of its text within this table. Null and empty texts are equal, long texts
    are compared in full, and empty input returns no rows. Rows with a null ID are dropped, rows
    with the same ID are deduplicated, and other columns are ignored.
    """
    text_ids = assign_text_ids(docs, block_bytes)
    groups = text_ids.groupBy("identity").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_join(
        text_ids, groups.filter(F.col("group_size") > 1), "identity", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "identity",
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Map each ``doc_id`` to an integer ``identity`` that uniquely identifies its normalized text."""
    sequences = deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), normalize_whitespace("text").alias("sequence")
    )
    resolved = []
    for level in count():
        width = 2 * _NAME_DIGITS if level else block_bytes
        encoded = checkpoint_to_parquet(_assign_block_ids(sequences, width, level))
        is_single_block = F.size("names") == 1
        identity = F.col("names")[0].alias("identity")
        resolved.append(encoded.filter(is_single_block).select("doc_id", identity))
        hex_ids = F.transform(
            "names", lambda block_id: F.lpad(F.hex(block_id), _NAME_DIGITS, "0")
        )
        sequence = F.array_join(hex_ids, "").alias("sequence")
        sequences = encoded.filter(~is_single_block).select("doc_id", sequence)
        if sequences.isEmpty():
            return reduce(DataFrame.union, resolved)


def _assign_block_ids(sequences: DataFrame, width: int, level: int) -> DataFrame:
    """Encode each ``sequence`` as ``names``, the IDs of its ``width``-byte blocks.

    Within a chunk of rows, only the first occurrence of a block has its bytes shuffled for sorting;
    duplicates inherit its ID afterwards. This avoids skew when a text has millions of copies.
    """
    # Sort so that a retried task picks the same first occurrences.
    ordered = sequences.sortWithinPartitions("doc_id")
    blocks = map_chunks(
        ordered,
        "sequence",
        partial(_split_into_blocks, width=width),
        _BLOCKS_SCHEMA,
        _CHUNK_BYTES,
    )
    is_first = F.col("block").isNotNull()
    bucket_hash = F.when(is_first, F.xxhash64("block")).otherwise(
        F.xxhash64("doc_id", "slot")
    )
    bucketed = blocks.withColumn(
        "bucket", F.pmod(bucket_hash, F.lit(1 << _BUCKET_BITS))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("bucket").orderBy(F.asc_nulls_last("block"))
    )
    packed = F.shiftleft(rank.cast("long"), _BUCKET_BITS) + F.col("bucket")
    with_ids = bucketed.withColumn(
        "name", F.when(is_first, F.shiftleft(packed, _LEVEL_BITS) + level)
    )
    block_id = F.max("name").over(Window.partitionBy("first_id", "first_slot"))
    ordered_ids = F.sort_array(F.collect_list(F.struct("slot", "name")))["name"]
    return (
        with_ids.withColumn("name", block_id)
        .groupBy("doc_id")
        .agg(ordered_ids.alias("names"))
    )


def _split_into_blocks(batch: pa.RecordBatch, width: int) -> dict:
    """Return each block's position and that of its first occurrence; duplicates have null bytes."""
    sequences = Ragged.of_bytes(batch["sequence"])
    rows, slots = expand_counts(np.maximum(1, -(-sequences.lengths // width)))
    block_offsets = np.append(
        sequences.offsets[rows] + slots * width, len(sequences.values)
    )
    encoded = Ragged(sequences.values, block_offsets).to_binary().dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_idx = np.unique(codes, return_index=True)[1][codes]
    doc_ids = batch["doc_id"].to_numpy()[rows]
    return {
        "doc_id": doc_ids,
        "slot": slots,
        "first_id": doc_ids[first_idx],
        "first_slot": slots[first_idx],
        "block": encoded.dictionary.take(
            pa.array(codes, mask=first_idx != np.arange(len(codes)))
        ),
    }
