"""Ragged NumPy arrays for text, and helpers for applying kernels in size-bounded chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64

Kernel = Callable[[pa.RecordBatch], dict[str, np.ndarray | pa.Array]]


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``values`` to row indices."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert numeric rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of ``True``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the ``[start, end)`` byte ranges as an Arrow binary array."""
    raw_bytes = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([raw_bytes[start:end] for start, end in spans], pa.binary())


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(Ragged.of_bytes(texts).lengths + _ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a text column as an Arrow UDF, returning one value per row."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    # Mark as nondeterministic so Spark doesn't re-evaluate the UDF in every filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(text)


def map_chunks(
    df: DataFrame,
    payload_col: str,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel``, which returns columns by name, to chunks sized by ``payload_col`` bytes."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch[payload_col], chunk_bytes):
                yield pa.record_batch(kernel(batch[chunk_slice]))

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    key: str,
    payload_col: str,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_chunks`, but keep rows with the same integer ``key`` in the same chunk.

    This avoids one kernel call per group when most groups are tiny. Callers must bound group size.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_group(batches, key, payload_col, chunk_bytes):
            yield pa.record_batch(kernel(chunk))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(apply_kernel, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, payload_col: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    remaining_bytes = chunk_bytes
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = Ragged.of_bytes(batch[payload_col]).offsets
        group_starts = np.flatnonzero(mark_run_starts(keys))[int(keys[0] == last_key) :]
        group_offsets, cursor = offsets[group_starts], 0
        while (
            group_idx := np.searchsorted(
                group_offsets, offsets[cursor] + remaining_bytes
            )
        ) < len(group_starts):
            yield pa.concat_batches(
                [*buffered, batch[cursor : group_starts[group_idx]]]
            )
            buffered = []
            remaining_bytes = chunk_bytes
            cursor = group_starts[group_idx]
        buffered.append(batch[cursor:])
        remaining_bytes -= offsets[-1] - offsets[cursor]
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)
