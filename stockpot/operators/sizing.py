"""Helpers for checkpointing, estimating table sizes for broadcasts, and tuning parallelism."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stockpot.settings import get_broadcast_bytes
from stockpot.sources.folders import new_scratch_path, get_checkpoint_folder


@dataclass(frozen=True)
class Measured:
    """A DataFrame that is cheap to re-read, with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.bytes <= get_broadcast_bytes(self.frame.sparkSession)

    @cached_property
    def fetched(self) -> pa.Table:
        """The rows collected to the driver as an Arrow table. Requires `is_small`."""
        if not self.is_small:
            raise ValueError(f"a table of {self.bytes} bytes is too large to fetch")
        return self.frame.toArrow().combine_chunks()

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed."""
        return Measured(self.frame.toDF(*columns), self.rows, self.bytes)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_totals(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and collect numeric ``aggregates`` as observed metrics to save a job."""
    observed = rows.observe("totals", *aggregates)
    checkpointed = checkpoint(observed)
    # An Observation object would make the session unserializable, which breaks MLlib models.
    metrics = observed._jdf.queryExecution().observedMetrics().get("totals")
    if metrics.isEmpty():
        return checkpointed, list(checkpointed.agg(*aggregates).first())
    return checkpointed, [metrics.get().get(i) for i in range(len(aggregates))]


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back, for iterative self-joins.

    A regular checkpoint inherits Spark's size estimate, which each self-join iteration squares.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame | Measured) -> Measured:
    """Checkpoint and count ``rows``, estimating size from actual string and array lengths."""
    if isinstance(rows, Measured):
        return rows
    checkpointed, (row_count, size_bytes) = checkpoint_with_totals(
        rows, *_size_aggregates(rows)
    )
    return Measured(checkpointed, row_count, size_bytes or 0)


def measure_stored(rows: DataFrame | Measured) -> Measured:
    """Like `measure`, but skip the checkpoint for data that is already cheap to re-read."""
    if isinstance(rows, Measured):
        return rows
    row_count, size_bytes = rows.agg(*_size_aggregates(rows)).first()
    return Measured(rows, row_count, size_bytes or 0)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint with fewer partitions than task slots; otherwise no-op."""
    # Getting the partition count of an adaptive plan would execute all of its shuffles.
    if rows._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return rows
    task_slots = count_task_slots(rows.sparkSession)
    return (
        rows
        if rows.rdd.getNumPartitions() >= task_slots
        else rows.repartition(task_slots)
    )


def ensure_joint_parallelism(rows: DataFrame, num_scans: int) -> DataFrame:
    """Apply `ensure_parallelism` unless ``num_scans`` concurrent scans fill all task slots."""
    repartitioned = ensure_parallelism(rows)
    if (
        repartitioned is rows
        or num_scans * rows.rdd.getNumPartitions()
        >= count_task_slots(rows.sparkSession)
    ):
        return rows
    return repartitioned


def count_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for small, compute-heavy data that Spark must not coalesce."""
    return max(
        count_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _size_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.count("*"), F.sum(F.expr(size_sql))


def _byte_size_sql(expr: str, dtype: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        sizes = (
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in dtype
        )
        return " + ".join(["16L", *sizes])
    if isinstance(dtype, ArrayType):
        element, acc = f"element{depth}", f"total{depth}"
        element_sql = _byte_size_sql(element, dtype.elementType, depth + 1)
        if element not in element_sql:
            return f"24L + coalesce(array_size({expr}), 0) * ({element_sql})"
        return f"coalesce(aggregate({expr}, 24L, ({acc}, {element}) -> {acc} + {element_sql}), 8L)"
    return "8L"
