"""Vectorized UTF-8 encoding, decoding and Unicode character classification."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortvalue.llm.arrays import pack

OTHER, LETTER, NUMBER, WHITE = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
_WHITE_SPACE += (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_SURROGATES = slice(0xD800, 0xE000)


def decode_utf8(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes to code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def encode_utf8(code_points: np.ndarray) -> np.ndarray:
    """Encode 32-bit code points as UTF-8 bytes."""
    return np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in valid UTF-8, followed by the total byte length."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


@cache
def class_table() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Letters and numbers are categories L and N in Arrow's Unicode tables.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[_SURROGATES] = 0
    data = encode_utf8(code_points)
    characters = pack(data, character_offsets(data)).cast(pa.string())
    classes = np.full(len(code_points), OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[list(_WHITE_SPACE)] = WHITE
    return classes
