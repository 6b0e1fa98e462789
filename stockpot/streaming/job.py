"""Shared streaming job support: output directories, checkpointing and exactly-once writes."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockpot.operators.sizing import checkpoint, count_task_slots
from stockpot.session import batched_listing, configured
from stockpot.sources.folders import new_scratch_path
from stockpot.sources.store import StoredTable

# By default, Spark skips files over a week older than the latest one; these jobs need every file.
UNLIMITED_FILE_AGE = "36500d"
MAX_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """Base class for streaming jobs that update tables in ``folder`` and resume from a checkpoint.

    Each micro-batch writes its own version and reads prior state only from earlier versions. When
    Spark retries a failed batch, tables that already have that version skip the write and the rest
    apply it, so no records are lost or double-counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *sources: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start processing ``sources``, passing ``trigger`` to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Version 0 is reserved for a table's initial load.
            self.update(checkpoint(batch_df), batch_id + 1)

        writer = (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return `result`."""
        with batched_listing(self.spark):
            self.start(*sources, availableNow=True).awaitTermination()
        return self.result()

    def backfill(self, *logs: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay ``logs`` through `catch_up` in at least ``num_batches`` micro-batches.

        Spark cannot coalesce state partitions, so their number is based on the size of the logs.
        """
        input_partitions = max(log.rdd.getNumPartitions() for log in logs)
        streams = [
            _replay_log(
                log, num_batches, math.ceil(input_partitions / num_batches) or 1
            )
            for log in logs
        ]
        shuffle_partitions = max(input_partitions, count_task_slots(self.spark))
        with configured(
            self.spark, {"spark.sql.shuffle.partitions": shuffle_partitions}
        ):
            return self.catch_up(*streams)

    def table(
        self, name: str, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> StoredTable:
        """Return the stored table ``name`` in the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}", key, order=order)

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def update(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the given ``schema``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``stream_df`` on the integer column ``key``.

    Spark shuffles all rows with the same key to one task. Deduplicating within each Arrow batch
    first prevents a hot key from stalling the stream.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates([key])


def _replay_log(log: DataFrame, num_batches: int, files_per_batch: int) -> DataFrame:
    """Stream ``log`` from evenly sized, unordered files; no job depends on arrival order."""
    folder = new_scratch_path(log.sparkSession, "replay")
    log.repartition(num_batches * files_per_batch).write.parquet(folder)
    return read_parquet_stream(
        log.sparkSession, folder, log.schema, min(files_per_batch, MAX_FILES_PER_BATCH)
    )
