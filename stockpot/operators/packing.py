"""Compact encoding of vectors as lists of token indices.

A 100-dimensional vector takes 800 bytes, while ten token indices take 20. Either side of a search
can therefore hold those indices in a binary ``vector`` column. Spark stores and shuffles this
packed form, and each task sums the token vectors only for the rows it is about to score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from stockpot.functions.matrices import segment_sums, to_matrix
from stockpot.operators.sizing import Measured
from stockpot.settings import get_broadcast_bytes


@dataclass(frozen=True)
class Packing:
    """Decodes packed vectors with the broadcast token table ``model``; arrays are read as is."""

    model: Broadcast | None = None
    size: int = 0

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode ``vectors`` into the rows of a float64 matrix, preserving their directions."""
        if len(vectors) == 0 or vectors.type not in (pa.binary(), pa.large_binary()):
            return to_matrix(vectors)
        return segment_sums(self.tokens, *self.lists(vectors))

    @property
    def tokens(self) -> np.ndarray:
        """The model's embedding matrix, with one row per token."""
        return to_matrix(self.model.value["vector"], self.size)

    def lists(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``vectors`` into flattened row indices into `tokens` and each list's length."""
        index_dtype = np.min_scalar_type(len(self.model.value))
        packed = vectors.cast(pa.large_binary())
        packed = (
            packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
        )
        _, offsets_buffer, data_buffer = packed.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
        )
        token_indices = np.frombuffer(
            data_buffer[byte_offsets[0] : byte_offsets[-1]], index_dtype
        )
        return token_indices, np.diff(byte_offsets) // token_indices.itemsize

    def unpacked_bytes(self, df: DataFrame) -> int:
        """Return the number of extra bytes a row of ``df`` needs when unpacked."""
        return 8 * self.size if is_packed(df) else 0

    def are_few(self, table: Measured) -> bool:
        """Return whether ``table`` fits within the broadcast threshold when fully unpacked."""
        total_bytes = table.bytes + table.rows * self.unpacked_bytes(table.frame)
        return total_bytes <= get_broadcast_bytes(table.frame.sparkSession)


ARRAYS_ONLY = Packing()


def pack(token_indices: np.ndarray, offsets: np.ndarray, vocab_size: int) -> pa.Array:
    """Encode each slice of ``token_indices`` between consecutive ``offsets`` as a packed vector."""
    downcast_indices = token_indices.astype(np.min_scalar_type(vocab_size))
    byte_offsets = offsets.astype(np.int32) * downcast_indices.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(downcast_indices)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_packed(df: DataFrame) -> bool:
    """Return whether the ``vector`` column of ``df`` is packed."""
    return isinstance(df.schema["vector"].dataType, BinaryType)
