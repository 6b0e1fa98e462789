"""Utilities for running NumPy kernels on Spark's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.settings import SCORE_DECIMALS

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

MAX_TASKS = 100_000

_GATHER_BATCH_ELEMENTS = 1 << 17


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix; ``dim`` is the width for empty input."""
    if len(vectors) == 0:
        return np.empty((0, dim or 0))
    if len(pc.unique(pc.list_value_length(vectors))) > 1:
        raise ValueError("vectors of different lengths cannot be compared")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot products of two matrices."""
    return np.einsum("ij,ij->i", left, right)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row."""
    return np.sqrt(row_dot_products(matrix, matrix))


def normalize_rows(matrix: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """L2-normalize each row, writing to ``out`` if provided. Zero rows stay zero."""
    norms = row_norms(matrix)
    return np.divide(matrix, np.where(norms > 0, norms, 1.0)[:, None], out=out)


def cosine_similarities(left: np.ndarray, right: np.ndarray | list) -> pa.Array:
    """Compute row-wise cosine similarity, broadcasting ``right``; null if either row is zero."""
    right = np.broadcast_to(right, left.shape)
    norms = row_norms(left) * row_norms(right)
    return pa.array(
        row_dot_products(left, right) / np.where(norms > 0, norms, 1), mask=norms == 0
    )


def segment_sums(
    matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum consecutive segments of ``matrix[row_indices]`` with the given ``lengths``."""
    sums = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        segment_ids = np.flatnonzero(lengths == length)
        for batch in iter_slices(
            len(segment_ids),
            _GATHER_BATCH_ELEMENTS // max(int(length) * matrix.shape[1], 1),
        ):
            batch_segments = segment_ids[batch]
            sums[batch_segments] = matrix[
                row_indices[starts[batch_segments, None] + np.arange(length)]
            ].sum(axis=1)
    return sums


def group_sums(
    matrix: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum rows by group id, where ids range from 0 to ``num_groups - 1``."""
    return segment_sums(
        matrix,
        np.argsort(group_ids, kind="stable"),
        np.bincount(group_ids, minlength=num_groups),
    )


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def compared(scores: np.ndarray) -> np.ndarray:
    """Round scores to the precision used for thresholds and ranking."""
    return np.round(scores, SCORE_DECIMALS)


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Split ``range(length)`` into slices of up to ``max(1, step)`` elements."""
    step = max(1, step)
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def batch_to_columns(batch: pa.RecordBatch | pa.Table) -> dict[str, pa.Array]:
    """Return a batch's columns by name, for kernels that add columns to their input."""
    return dict(zip(batch.schema.names, batch.columns))


def extend_schema(schema: StructType, extra_ddl: str) -> StructType:
    """Append the fields in ``extra_ddl`` to ``schema``, replacing any with the same name."""
    extra_schema = StructType.fromDDL(extra_ddl)
    return StructType(
        [field for field in schema if field.name not in extra_schema.names]
        + extra_schema.fields
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through ``kernel``, which yields the columns of ``schema`` by name."""
    schema, arrow_schema = _resolve_schemas(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if len(batch)):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``kernel`` to each group. Callers must bound the group size."""
    schema, arrow_schema = _resolve_schemas(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _build_arrow_table(kernel(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    num_groups: int,
    kernel: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` (0 to ``num_groups - 1``) and apply ``kernel``.

    Callers must keep groups bounded and similar in size, with bounded output. Groups are assigned
    to partitions round-robin, since hash partitioning would give some tasks several and others none.
    """
    schema, arrow_schema = _resolve_schemas(schema)

    def apply_kernel(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return _build_arrow_table(kernel(left_group, right_group), arrow_schema)

    def group_by_key(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
        aliased_df = df.withColumn(key, F.col(key).cast("int")).toDF(*df.columns)
        return aliased_df.repartitionById(
            min(max(num_groups, 1), MAX_TASKS), key
        ).groupBy(key)

    return (
        group_by_key(left_df)
        .cogroup(group_by_key(right_df))
        .applyInArrow(apply_kernel, schema)
    )


def _build_arrow_table(chunks: Iterable[Columns], arrow_schema: pa.Schema) -> pa.Table:
    tables = [pa.table(columns, arrow_schema) for columns in chunks]
    return pa.concat_tables(tables) if tables else arrow_schema.empty_table()


def _resolve_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark_schema, to_arrow_schema(spark_schema)
