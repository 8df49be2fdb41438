"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortvalue.llm.arrays import pack, unpack
from cohortvalue.llm.characters import (
    LETTER,
    NUMBER,
    character_offsets,
    class_table,
    decode_utf8,
)

SPACE = 0x20

_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ASCII_NON_ALNUM_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class WordBuffer:
    """The words of a batch of texts in one buffer, each followed by a single space, so any n-gram is a slice.

    Word ``i`` starts at byte ``starts[i]``, and text ``t`` contains words ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> WordBuffer:
        """Split on ASCII whitespace, without normalization."""
        return cls._between_spaces(*_translate_bytes(texts, _WHITESPACE_TO_SPACES))

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> WordBuffer:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls.between_blanks(pc.ascii_lower(texts))

    @classmethod
    def folded(cls, texts: pa.Array) -> WordBuffer:
        """Apply NFKC normalization and case folding, then split into runs of Unicode letters and numbers."""
        normalized = [
            unicodedata.normalize("NFKC", text).casefold()
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        data, offsets = _translate_bytes(
            pa.array(normalized, pa.string()), _ASCII_NON_ALNUM_TO_SPACES
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        is_separator = ~np.isin(
            class_table()[decode_utf8(non_ascii_bytes)], (LETTER, NUMBER)
        )
        data[
            non_ascii_indices[
                np.repeat(is_separator, np.diff(character_offsets(non_ascii_bytes)))
            ]
        ] = SPACE
        return cls._between_spaces(data, offsets)

    @classmethod
    def _between_spaces(cls, data: np.ndarray, text_offsets: np.ndarray) -> WordBuffer:
        in_word = data != SPACE
        is_trailing_space = np.roll(in_word, 1) & ~in_word
        compacted = data[in_word | is_trailing_space]
        starts = np.flatnonzero(np.append(True, compacted == SPACE))
        return cls(
            compacted,
            starts,
            np.searchsorted(np.flatnonzero(is_trailing_space), text_offsets),
        )

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        return pack(self.data, self.starts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, with trailing spaces, and each word's index into that vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and map every byte through ``table``. Return the bytes and text offsets."""
    data, offsets = unpack(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets
