"""Co-partition item blocks with their queries when both sides are too large to broadcast.

Rows are serialized in batches ("packs") of one binary value each, so the shuffle handles about
1,000 times fewer records. Each task holds one item block in memory and streams its shard of the
queries against it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.matrices import MAX_TASKS, Columns, map_batches, iter_slices
from stockpot.operators.packing import is_packed
from stockpot.operators.sizing import Measured, count_task_slots
from stockpot.settings import get_block_rows

# Items and queries per task, each as a multiple of the configured block size. Shuffle volume falls
# in proportion, while query memory stays at one configured block.
_TASK_BLOCKS = 8
# Packed rows are small enough that a task can process more of them and still use less memory.
_PACKED_TASK_BLOCKS = 64
_TASKS_PER_CORE = 2

# Yields (block ID, batch) pairs that route subsets of the input rows to an item block.
Router = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, pa.RecordBatch]]]

_PACKS_PER_BLOCK = 16
_PACKS_SCHEMA = "first long, last long, is_query boolean, pack binary"


def rows_per_task(df: DataFrame) -> int:
    """Return the number of rows to send to each task from one side of a search."""
    num_blocks = _PACKED_TASK_BLOCKS if is_packed(df) else _TASK_BLOCKS
    return num_blocks * get_block_rows(df.sparkSession)


def items_per_block(items: Measured) -> int:
    """Return the number of ``items`` per block.

    A block is replicated to every task that handles its queries, and a query to every block. Packed
    rows are about the same size on both sides, so a square task grid minimizes replication.
    """
    spark = items.frame.sparkSession
    max_rows = rows_per_task(items.frame)
    if not is_packed(items.frame):
        return max_rows
    num_blocks = round(math.sqrt(_TASKS_PER_CORE * count_task_slots(spark)))
    return min(max_rows, max(get_block_rows(spark), math.ceil(items.rows / num_blocks)))


def meet(
    items: DataFrame,
    queries: DataFrame,
    route: Router,
    demand: np.ndarray,
    kernel: Callable[[pa.Table, list[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    portion_blocks: int = 1,
) -> DataFrame:
    """Apply ``kernel`` to chunks of the queries routed to each block and all of that block's items.

    ``items`` must have its key first, plus ``block`` and ``bucket`` columns; the kernel receives
    them sorted by ``bucket``. ``demand`` holds the query count per block. ``queries`` must be
    checkpointed so that a retried task produces the same packs. ``portion_blocks`` is the chunk
    size as a multiple of the configured block size.
    """
    spark = items.sparkSession
    block_rows = get_block_rows(spark)
    shard_rows = min(
        rows_per_task(queries), _queries_per_task(demand, count_task_slots(spark))
    )
    shard_offsets = np.append(0, np.cumsum(-(-demand // shard_rows)))
    broadcast_offsets = spark.sparkContext.broadcast(shard_offsets)

    def build_packs(
        routed: Iterator[tuple[int, pa.RecordBatch]], is_query: bool
    ) -> Iterator[Columns]:
        """Serialize rows, assigning items to all shards of their block and queries round-robin."""
        counters = np.full(
            len(broadcast_offsets.value), TaskContext.get().partitionId()
        )
        for block, batch in routed:
            start, end = broadcast_offsets.value[block : block + 2]
            for row_slice in (
                iter_slices(len(batch), block_rows // _PACKS_PER_BLOCK)
                if end > start
                else ()
            ):
                counters[block] += 1
                target_shard = start + counters[block] % (end - start)
                shard_range = (
                    (target_shard, target_shard) if is_query else (start, end - 1)
                )
                values = *shard_range, is_query, _serialize_batch(batch[row_slice])
                yield dict(zip(("first", "last", "is_query", "pack"), zip(values)))

    packs_df = map_batches(
        items,
        lambda batches: build_packs(_split_by_block(batches), False),
        _PACKS_SCHEMA,
    ).union(
        map_batches(
            queries, lambda batches: build_packs(route(batches), True), _PACKS_SCHEMA
        )
    )
    shard_ids = F.sequence("first", "last").cast("array<int>")
    partitioned_df = (
        packs_df.select(F.explode(shard_ids).alias("shard"), "is_query", "pack")
        .repartitionById(int(shard_offsets[-1].clip(1, MAX_TASKS)), "shard")
        .sortWithinPartitions("shard", "is_query")
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard_packs in groupby(_deserialize_packs(batches), itemgetter(0)):
            item_batches = []
            for is_query, packs in groupby(shard_packs, itemgetter(1)):
                tables = map(itemgetter(2), packs)
                if is_query:
                    for query_chunk in coalesce_tables(
                        tables, portion_blocks * block_rows
                    ):
                        yield from kernel(query_chunk, item_batches)
                else:
                    item_batches = (
                        pa.concat_tables(tables)
                        .sort_by("bucket")
                        .to_batches(block_rows)
                    )

    return map_batches(partitioned_df, process_partition, schema)


def _queries_per_task(demand: np.ndarray, num_slots: int) -> int:
    """Return the query count that justifies another task, and thus another copy of the block.

    Queries that skip most blocks are cheap, so the task count drops to as few as one per slot.
    """
    unpruned_per_task = demand.max() * len(demand) / (_TASKS_PER_CORE * num_slots)
    return math.ceil(min(unpruned_per_task, demand.sum() / num_slots)) or 1


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in (unsorted.sort_by("block") for unsorted in batches):
        runs = np.unique(
            batch["block"].to_numpy(), return_index=True, return_counts=True
        )
        yield from (
            (block, batch.slice(start, size)) for block, start, size in zip(*runs)
        )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    # Token indices compress well, while floating-point vectors barely do.
    compress = batch["vector"].type in (pa.binary(), pa.large_binary())
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_packs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.Table]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for shard, is_query, pack in zip(*batch.columns):
            table = pa.ipc.open_stream(pack.as_py(), options=options).read_all()
            yield shard.as_py(), is_query.as_py(), table


def coalesce_tables(tables: Iterable[pa.Table], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate ``tables`` into chunks of at least ``min_rows`` rows; the last may be smaller."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        if (row_count := row_count + len(table)) >= min_rows:
            yield pa.concat_tables(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_tables(buffer)
