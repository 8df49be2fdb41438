"""Byte-level BPE encoding and decoding of whole documents. Token ids match tiktoken's without special tokens.

No shuffle is needed. The vocabulary, whose size is fixed by its rank file, is broadcast, and each worker reuses its
cache of merged slices across tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortvalue.llm.arrays import (
    SLICE_BYTES,
    iter_row_slices,
    pack,
    pack_lists,
    iter_text_slices,
    unpack,
    unpack_lists,
)
from cohortvalue.llm.corpus import DOC_ID, TEXT, map_batches, share, sanitize_text
from cohortvalue.llm.merges import ID_TYPE, Vocabulary
from cohortvalue.llm.pretokenize import slice_offsets

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

TOKEN_IDS = "ids"
SLICE_BYTE_OFFSETS = "slice_byte_offsets"
SLICE_ID_OFFSETS = "slice_id_offsets"
DECODED = "decoded"

_OFFSET_COLUMNS = (SLICE_BYTE_OFFSETS, SLICE_ID_OFFSETS)


def load_vocabulary(
    filename: str = MULTILINGUAL_RANKS_FILE, folder: str | None = None
) -> Vocabulary:
    """Load a rank file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"], filename))


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids`` and the byte and token start offsets of each slice.

    Unlike individual tokens, slices always contain whole characters, so the ids can safely be split and decoded at
    these offsets. ``packed`` returns the ids as one binary value of little-endian 32-bit integers, the layout that
    training data loaders memory-map. ``decoded`` adds the output of ``decode``, computed in the same pass.

    Null or empty text produces no ids, long text is not truncated, and ties between pairs merge leftmost first.
    Duplicate rows and null document ids are kept, other columns are dropped, and empty input returns no rows.
    """
    broadcast_vocab = share(docs_df.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch[TEXT]):
                encoded = pa.record_batch(
                    {
                        DOC_ID: batch[DOC_ID][row_slice],
                        **_encode_texts(
                            batch[TEXT][row_slice], broadcast_vocab.value, packed
                        ),
                    }
                )
                yield (
                    encoded.append_column(
                        DECODED, _decode_texts(encoded, broadcast_vocab.value)
                    )
                    if decoded
                    else encoded
                )

    ddl_fields = [
        f"{TOKEN_IDS} {'binary' if packed else 'array<int>'}",
        *(f"{name} array<int>" for name in _OFFSET_COLUMNS),
    ]
    ddl_fields += [f"{DECODED} binary"] * decoded
    schema = StructType(
        [docs_df.schema[DOC_ID], *StructType.fromDDL(", ".join(ddl_fields))]
    )
    return map_batches(docs_df.select(DOC_ID, sanitize_text()), encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed or unpacked ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    Null ids decode to no bytes, and an out-of-vocabulary id raises an error. If the offset columns from ``encode``
    are present, each slice must decode to its original byte offset, which detects a vocabulary mismatch.
    """
    broadcast_vocab = share(encoded_df.sparkSession, vocabulary)
    offset_cols = (
        _OFFSET_COLUMNS if set(_OFFSET_COLUMNS) <= set(encoded_df.columns) else ()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(
                _unpack_ids(batch[TOKEN_IDS])[1], SLICE_BYTES
            ):
                yield pa.record_batch(
                    {
                        DOC_ID: batch[DOC_ID][row_slice],
                        DECODED: _decode_texts(batch[row_slice], broadcast_vocab.value),
                    }
                )

    ids_col = (
        F.col(TOKEN_IDS)
        if dict(encoded_df.dtypes)[TOKEN_IDS] == "binary"
        else F.array_compact(TOKEN_IDS).alias(TOKEN_IDS)
    )
    schema = StructType(
        [encoded_df.schema[DOC_ID], *StructType.fromDDL(f"{DECODED} binary")]
    )
    return map_batches(
        encoded_df.select(DOC_ID, ids_col, *offset_cols), decode_batches, schema
    )


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, packed: bool
) -> dict[str, pa.Array]:
    data, text_byte_offsets = unpack(texts)
    slice_byte_offsets = slice_offsets(data, text_byte_offsets)
    ids, slice_id_offsets = unpack(
        vocabulary.encode(pack(data, slice_byte_offsets)), ID_TYPE
    )
    text_slice_offsets = np.searchsorted(slice_byte_offsets, text_byte_offsets)

    def to_relative_offsets(offsets: np.ndarray) -> pa.Array:
        relative_offsets = offsets[:-1] - np.repeat(
            offsets[text_slice_offsets[:-1]], np.diff(text_slice_offsets)
        )
        return pack_lists(relative_offsets.astype(np.int32), text_slice_offsets)

    return {
        TOKEN_IDS: (pack if packed else pack_lists)(
            ids, slice_id_offsets[text_slice_offsets]
        ),
        SLICE_BYTE_OFFSETS: to_relative_offsets(slice_byte_offsets),
        SLICE_ID_OFFSETS: to_relative_offsets(slice_id_offsets),
    }


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return unpack_lists(ids) if pa.types.is_list(ids.type) else unpack(ids, ID_TYPE)


def _decode_texts(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.Array:
    ids, text_id_offsets = _unpack_ids(batch[TOKEN_IDS])
    in_range = not len(ids) or (0 <= ids.min() and ids.max() < len(vocabulary.tokens))
    if not in_range or (tokens := vocabulary.tokens.take(ids)).null_count:
        raise ValueError("Some ids are not in the vocabulary")
    data, token_byte_offsets = unpack(tokens)
    text_byte_offsets = token_byte_offsets[text_id_offsets]
    if SLICE_ID_OFFSETS in batch.column_names:
        slice_id_offsets, text_slice_offsets = unpack_lists(batch[SLICE_ID_OFFSETS])
        slice_counts = np.diff(text_slice_offsets)
        decoded_offsets = token_byte_offsets.take(
            slice_id_offsets + np.repeat(text_id_offsets[:-1], slice_counts),
            mode="clip",
        )
        if not np.array_equal(
            decoded_offsets - np.repeat(text_byte_offsets[:-1], slice_counts),
            batch[SLICE_BYTE_OFFSETS].flatten(),
        ):
            raise ValueError("The ids do not decode to the slices that were encoded")
    return pack(data, text_byte_offsets)
