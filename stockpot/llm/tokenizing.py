"""SentencePiece encoding and decoding for DataFrames."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.llm.batches import (
    Ragged,
    lengths_to_offsets,
    apply_text_kernel,
    to_struct_array,
)
from stockpot.llm.documents import expand_struct
from stockpot.llm.pieces import PieceVocabulary
from stockpot.llm.viterbi import segment

# Each distinct word is segmented once per chunk, so larger chunks save work.
_CHUNK_BYTES = 4 << 20

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, round_trip boolean"


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to ``text``).

    The ids match the SentencePiece library, except that a literal U+2581 uses byte fallback because
    the library irreversibly converts it to a space. A null text gets null ids and an empty text an
    empty list; both have 0 tokens. Long texts are not truncated. Rows are encoded independently,
    including duplicates, and existing columns with these names are overwritten.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        ids = encode(texts, vocabulary)
        round_trips = pc.equal(
            _decode_bytes(ids, vocabulary), texts.cast(pa.binary()).fill_null(b"")
        )
        token_counts = ids.value_lengths().fill_null(0).cast(pa.int64())
        return to_struct_array(
            token_ids=ids, n_tokens=token_counts, round_trip=round_trips
        )

    return expand_struct(
        docs, apply_text_kernel(kernel, "text", _ENCODED_SCHEMA, _CHUNK_BYTES)
    )


def decode_documents(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting that column if it exists.

    Null ids produce a null text. Control tokens, null elements and out-of-vocabulary ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD. Rows are decoded independently.
    """

    def kernel(ids: pa.Array) -> pa.Array:
        return decode(ids, vocabulary)

    return docs.withColumn("text", F.arrow_udf(kernel, "string")("token_ids"))


def encode(texts: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    """Encode each text as a list of piece ids."""
    text_bytes = Ragged.of_bytes(texts)
    is_nonempty = text_bytes.lengths > 0
    data = np.insert(text_bytes.values, text_bytes.offsets[:-1][is_nonempty], ord(" "))
    offsets = lengths_to_offsets(text_bytes.lengths + is_nonempty)
    # Split into words wherever no piece spans the byte pair: at spaces and most punctuation.
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Ragged(data, boundaries).to_binary().dictionary_encode()
    pieces = (
        segment(Ragged.of_bytes(words.dictionary), vocabulary)
        .to_lists()
        .take(words.indices)
    )
    piece_offsets = pieces.offsets.take(np.searchsorted(boundaries, offsets))
    return pa.ListArray.from_arrays(piece_offsets, pieces.values, mask=texts.is_null())


def decode(ids: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    """Decode each list of piece ids to text."""
    texts = [
        data.decode(errors="replace")
        for data in _decode_bytes(ids, vocabulary).to_pylist()
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))


def _decode_bytes(ids: pa.Array, vocabulary: PieceVocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_invalid = (flat_ids < 0) | (flat_ids >= len(vocabulary.surfaces))
    pieces = Ragged.of_bytes(
        vocabulary.surfaces.take(pa.array(flat_ids, mask=is_invalid))
    )
    offsets = pieces.offsets[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    # Strip the leading space that encoding adds to each text.
    has_leading_space = np.diff(offsets) > 0
    has_leading_space[has_leading_space] = pieces.values[
        offsets[:-1][has_leading_space]
    ] == ord(" ")
    data = np.delete(pieces.values, offsets[:-1][has_leading_space])
    return Ragged(data, offsets - lengths_to_offsets(has_leading_space)).to_binary()
