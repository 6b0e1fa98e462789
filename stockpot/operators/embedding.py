"""Token embedding models and operators that embed token lists as vectors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpot.functions.matrices import (
    Columns,
    batch_to_columns,
    map_batches,
    map_cogroups,
    row_norms,
    segment_positions,
    segment_sums,
    to_matrix,
    to_list_array,
    extend_schema,
)
from stockpot.operators.joins import shuffled_join
from stockpot.operators.packing import ARRAYS_ONLY, Packing, pack
from stockpot.operators.sizing import Measured, count_task_slots, measure
from stockpot.settings import VECTOR_SIZE, get_block_rows

# Process lists in chunks of about this many tokens, so long lists cannot exhaust memory.
_CHUNK_TOKENS = 16_384
_BLOCK_BYTES = 8 << 20

Result = TypeVar("Result")


@dataclass(frozen=True)
class TokenLists:
    """A chunk of rows within a task, with the in-vocabulary (known) tokens of their lists.

    ``tokens`` is the flattened array of those tokens and ``known_counts`` the count per list.
    ``places`` is each token's index in its list, and ``positions`` its row in the embedding
    ``matrix``.
    """

    rows: pa.RecordBatch
    token_counts: np.ndarray
    known_counts: np.ndarray
    tokens: pa.Array
    places: np.ndarray
    positions: np.ndarray
    matrix: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent row index of each known token."""
        return np.repeat(np.arange(len(self.rows)), self.known_counts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each list in ``tokens``, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.known_counts)]).astype(np.int32)

    def lowest(self, values: np.ndarray) -> pa.Array:
        """Return the index in ``tokens`` of each list's first minimum, or null if it has none."""
        order = np.append(np.lexsort((values, self.owners)), 0)
        return pa.array(order[self.offsets[:-1]], mask=self.known_counts == 0)

    def sums(self) -> np.ndarray:
        """Sum the token vectors of each list."""
        return segment_sums(self.matrix, self.positions, self.known_counts)

    def packed(self) -> pa.RecordBatch:
        """Return the rows with a non-zero vector sum, each with its list as a packed ``vector``."""
        # The first two dimensions nearly always prove a sum is non-zero, avoiding the full sum.
        is_nonzero = segment_sums(
            self.matrix[:, :2], self.positions, self.known_counts
        ).any(axis=1)
        maybe_zero = ~is_nonzero
        positions = self.positions[maybe_zero[self.owners]]
        counts = self.known_counts[maybe_zero]
        is_nonzero[maybe_zero] = segment_sums(self.matrix, positions, counts).any(
            axis=1
        )
        vectors = pack(self.positions, self.offsets, len(self.matrix))
        return pa.record_batch(
            batch_to_columns(self.rows) | {"vector": vectors}
        ).filter(is_nonzero)

    def known_lists(self) -> pa.ListArray:
        """Return the known tokens as one list per row."""
        return pa.ListArray.from_arrays(self.offsets, self.tokens)


class TokenModel:
    """An embedding table with one ``vector`` per ``token``, plus its training settings.

    A model within the broadcast limit is broadcast. A larger one stays distributed: input rows are
    partitioned into blocks, and each block is cogrouped with only the vectors of its own tokens.
    """

    def __init__(self, vectors: DataFrame, settings: dict | None = None):
        self.vectors = vectors.select("token", F.col("vector").cast("array<double>"))
        self.settings = dict(settings or {})

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> "TokenModel":
        """Extract the model from a fitted MLlib pipeline whose last stage is Word2Vec."""
        stage = pipeline.stages[-1]
        vectors = stage.getVectors().select(
            F.col("word").alias("token"), vector_to_array("vector").alias("vector")
        )
        settings = {
            "method": "MLlib skip-gram with hierarchical softmax",
            "vector_size": stage.getVectorSize(),
            "window": stage.getWindowSize(),
            "min_count": stage.getMinCount(),
            "passes": stage.getMaxIter(),
            "step_size": stage.getStepSize(),
            "max_sentence_length": stage.getMaxSentenceLength(),
            "seed": stage.getSeed(),
        }
        return cls(vectors, settings)

    @property
    def size(self) -> int:
        """The embedding dimension."""
        return self._shape.longest or self.settings.get("vector_size", VECTOR_SIZE)

    @property
    def fingerprint(self) -> int:
        """An order-independent hash of all tokens and their vectors."""
        return self._shape.fingerprint or 0

    @property
    def measured(self) -> Measured:
        """The embedding table with its row count and estimated size, for use in joins."""
        stats = self._shape
        size_bytes = stats.tokens * (8 * self.size + 40) + (stats.text_bytes or 0)
        return Measured(self.vectors, stats.tokens, size_bytes)

    def embed(
        self, df: DataFrame, column: str, keep_tokens: bool = True, packed: bool = False
    ) -> DataFrame:
        """Add ``token_count``, ``known_count``, ``vector`` and ``norm`` for a token list column.

        The vector is the mean over all tokens, with unknown tokens as zeros: repeats add weight,
        and unknown tokens reduce its magnitude without changing its direction. A null or empty
        list gets the zero vector.
        If ``keep_tokens`` is false, ``column`` is dropped to avoid serializing it back to Spark.
        If ``packed`` is true, the vector uses the format of `packed`, for a search with `packing`.
        """
        is_packed = packed and self.measured.is_small
        kernel, dtype = (
            (_packed_means, "binary") if is_packed else (_mean_vectors, "array<double>")
        )
        new_fields = f"token_count int, known_count int, vector {dtype}, norm double"
        base_df = df if keep_tokens else df.drop(column)
        return self.map_lists(
            df, column, kernel, extend_schema(base_df.schema, new_fields)
        )

    def packed(self, df: DataFrame, column: str) -> DataFrame:
        """Prepare ``df`` for search by replacing the token list column with a packed ``vector``.

        Rows with a zero vector are dropped. The search requires this model's `packing`. A model
        too large to broadcast falls back to array vectors.
        """
        base_df = df.drop(column)
        if self.measured.is_small:
            schema = extend_schema(base_df.schema, "vector binary")
            return self.map_lists(
                df, column, lambda lists: batch_to_columns(lists.packed()), schema
            )
        embedded = self.embed(df, column, keep_tokens=False)
        return embedded.filter(F.col("norm") > 0).select(*base_df.columns, "vector")

    @property
    def packing(self) -> Packing:
        """The state that tasks need to decode the vectors produced by `packed`."""
        return (
            Packing(self._broadcast, self.size)
            if self.measured.is_small
            else ARRAYS_ONLY
        )

    def map_lists(
        self,
        df: DataFrame,
        column: str,
        kernel: Callable[[TokenLists], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Look up vectors for the token lists in ``column`` and apply ``kernel`` to each chunk."""
        if self.measured.is_small:
            return map_batches(df, self.task_kernel(column, kernel), schema)
        dim = self.size

        def process_block(block: pa.Table, vectors: pa.Table) -> Iterator[Columns]:
            return map(kernel, _lookup_tokens(block.to_batches(), column, vectors, dim))

        blocks, num_blocks = _assign_blocks(df)
        block_vectors = shuffled_join(
            distinct_block_tokens(blocks, column), self.vectors, "token"
        )
        return map_cogroups(
            blocks, block_vectors, "block", num_blocks, process_block, schema
        )

    def task_kernel(
        self, column: str, kernel: Callable[[TokenLists], Result]
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Result]]:
        """Wrap ``kernel`` as a batch function for any task. The model must be broadcastable."""
        if not self.measured.is_small:
            raise ValueError("this model is too large to be sent to every task")
        vectors_bc, dim = self._broadcast, self.size
        return lambda batches: map(
            kernel, _lookup_tokens(batches, column, vectors_bc.value, dim)
        )

    @cached_property
    def _shape(self) -> Row:
        [stats] = self.vectors.selectExpr(
            "count(*) AS tokens",
            "min(coalesce(array_size(vector), 0)) AS shortest",
            "max(array_size(vector)) AS longest",
            "sum(octet_length(token)) AS text_bytes",
            "bit_xor(xxhash64(token, vector)) AS fingerprint",
        ).collect()
        if stats.shortest != stats.longest:
            raise ValueError(
                f"model vectors must have one length, not {stats.shortest} to {stats.longest}"
            )
        return stats

    @cached_property
    def _broadcast(self) -> Broadcast:
        sc = self.vectors.sparkSession.sparkContext
        return sc.broadcast(self.vectors.toArrow().combine_chunks())


def _assign_blocks(df: DataFrame) -> tuple[DataFrame, int]:
    """Add an evenly distributed ``block`` ID and return the result with the block count.

    Duplicate rows are spread across blocks too, and wide rows increase the block count.
    """
    spark = df.sparkSession
    measured = measure(df)
    num_blocks = max(
        count_task_slots(spark),
        measured.rows // get_block_rows(spark),
        measured.bytes // _BLOCK_BYTES,
    )
    block_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_blocks)
    return measured.frame.withColumn("block", block_id), num_blocks


def distinct_block_tokens(blocks: DataFrame, column: str) -> DataFrame:
    """Return distinct (``block``, ``token``) pairs. Even frequent tokens get one row per block."""
    return blocks.select("block", F.explode(column).alias("token")).distinct()


def _lookup_tokens(
    batches: Iterable[pa.RecordBatch], column: str, vectors: pa.Table, dim: int
) -> Iterator[TokenLists]:
    """Look up each batch's tokens in ``vectors`` and split the batch into chunks."""
    matrix = to_matrix(vectors["vector"], dim)
    for batch in filter(len, batches):
        lengths = pc.list_value_length(batch[column]).fill_null(0).to_numpy()
        tokens = pc.list_flatten(batch[column])
        vocab_idx = (
            pc.index_in(tokens, value_set=vectors["token"]).fill_null(-1).to_numpy()
        )
        in_vocab = vocab_idx >= 0
        row_idx = np.repeat(np.arange(len(batch)), lengths)
        counts = np.bincount(row_idx[in_vocab], minlength=len(batch))
        tokens = tokens.filter(in_vocab)
        vocab_idx = vocab_idx[in_vocab]
        list_positions = segment_positions(lengths)[in_vocab]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        boundaries = np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_TOKENS)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            rows = slice(start, end)
            span = slice(offsets[start], offsets[end])
            token_fields = tokens[span], list_positions[span], vocab_idx[span]
            yield TokenLists(
                batch[rows], lengths[rows], counts[rows], *token_fields, matrix
            )


def _mean_vectors(lists: TokenLists) -> Columns:
    means = lists.sums() / np.maximum(lists.token_counts, 1)[:, None]
    return batch_to_columns(lists.rows) | {
        "token_count": lists.token_counts,
        "known_count": lists.known_counts,
        "vector": to_list_array(means),
        "norm": row_norms(means),
    }


def _packed_means(lists: TokenLists) -> Columns:
    vectors = pack(lists.positions, lists.offsets, len(lists.matrix))
    return _mean_vectors(lists) | {"vector": vectors}
