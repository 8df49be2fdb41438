"""Test the vectorized word tokenizers against row-by-row tokenization."""

import re
import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortvalue.llm.arrays import iter_row_slices, lengths_to_offsets
from cohortvalue.llm.words import WordBuffer

TEXTS_STRATEGY = st.lists(
    st.text("aZÉßﬁ漢😀9٣.,_’— \t\n\r\x00\x1c ", max_size=12), max_size=5
)


def listed(word_buffer):
    flat_words = [
        word.decode().removesuffix(" ") for word in word_buffer.to_arrow().to_pylist()
    ]
    return [
        flat_words[start:end]
        for start, end in zip(word_buffer.offsets, word_buffer.offsets[1:])
    ]


def make_sliced_array(texts):
    return pa.array(["left out", *texts], pa.string())[1:]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_whitespace_splitting_and_lowercasing_are_ascii_only(texts):
    assert listed(WordBuffer.between_blanks(make_sliced_array(texts))) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    expected_lowercase = [
        [word.decode() for word in text.encode().lower().split()] for text in texts
    ]
    assert (
        listed(WordBuffer.lower_cased(make_sliced_array(texts))) == expected_lowercase
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_casefolded_words_are_alphanumeric_runs(texts):
    expected = [
        re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).casefold())
        for text in texts
    ]
    assert listed(WordBuffer.folded(make_sliced_array(texts))) == expected


def test_row_slices_cover_all_rows_and_isolate_oversized_rows():
    offsets = lengths_to_offsets(np.array([2, 3, 0, 99, 1, 0]))
    assert list(iter_row_slices(offsets, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
