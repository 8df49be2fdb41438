"""Tests for BPE: pre-tokenization is checked against the reference regex, and token ids against tiktoken."""

import hashlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cohortvalue.llm import bpe, merges, queries
from cohortvalue.llm.arrays import pack, unpack
from cohortvalue.llm.characters import LETTER, NUMBER, WHITE, class_table
from cohortvalue.llm.merges import Vocabulary
from cohortvalue.llm.pretokenize import slice_offsets
from tests.compare import get_physical_plan
from tests.llm.samples import EDGE_CASE_DOCS, documents, sorted_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=PRETOKENIZER_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoding(vocabulary.ranks).encode_ordinary


def pretokenize_texts(texts):
    data, offsets = unpack(pa.array(texts, pa.string()))
    return pack(data, slice_offsets(data, offsets))


def encode_text(vocabulary, text):
    return unpack(vocabulary.encode(pretokenize_texts([text])), merges.ID_TYPE)[
        0
    ].tolist()


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("'sl1! \n", repeat=length)
    ]
    matches = [
        match.encode()
        for text in texts
        for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pretokenize_texts(texts).to_pylist() == matches


@pytest.mark.parametrize(
    "kind, pattern", [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    matched = bytes(
        make_tiktoken_encoding(BYTE_RANKS, pattern).encode_ordinary(all_chars)
    ).decode()
    assert np.flatnonzero(class_table() == kind).tolist() == list(map(ord, matched))


@given(text=st.text() | st.text("'strevmldS  \n\t \x1c1٣.é漢😀"))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, text):
    assert encode_text(vocabulary, text) == expected_ids(text)


@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    unit=st.text("ab", min_size=1, max_size=9),
)
@settings(deadline=None)
def test_short_and_long_slices_match_tiktoken_for_arbitrary_ranks(tokens, unit):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    for text in (unit, unit * 7, unit * 100):
        assert encode_text(Vocabulary(ranks), text) == make_tiktoken_encoding(
            ranks
        ).encode_ordinary(text)


def test_full_cache_does_not_change_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(merges, "CACHED_SLICES", 2)
    for text in ("alpha beta gamma", " beta gamma delta", " delta alpha"):
        assert encode_text(vocabulary, text) == expected_ids(text)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids, packed):
    encoded = bpe.encode(
        documents(spark, EDGE_CASE_DOCS, clashing=True), vocabulary, packed=packed
    )
    rows = encoded.select("doc_id", "ids").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids)
        for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, expected_ids(text or "")) for doc_id, text in EDGE_CASE_DOCS
    )
    expected_texts = sorted_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS
    )
    assert sorted_rows(bpe.decode(encoded, vocabulary)) == expected_texts


def test_byte_and_id_offsets_align_with_slice_boundaries(
    spark, vocabulary, expected_ids
):
    text = "It's 漢字  😀!"
    row = (
        bpe.encode(
            documents(spark, [(0, "before"), (1, text)], partitions=1), vocabulary
        )
        .filter("doc_id = 1")
        .first()
    )
    ids_by_slice = [ids.tolist() for ids in np.split(row.ids, row.slice_id_offsets[1:])]
    assert ids_by_slice == [
        expected_ids(piece) for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert row.slice_byte_offsets == [0, 2, 4, 11, 12]


def test_decode_rejects_mismatched_and_out_of_vocabulary_ids(spark, vocabulary):
    encoded = bpe.encode(
        documents(spark, [(1, "a remarkable text")], partitions=1), vocabulary
    )
    with pytest.raises(PythonException, match="do not decode to the slices"):
        bpe.decode(encoded.withColumn("ids", F.reverse("ids")), vocabulary).collect()
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(
            spark.sql("SELECT 1 AS doc_id, array(60000) AS ids"), vocabulary
        ).collect()


def test_handles_null_ids_invalid_utf8_and_empty_input(spark, vocabulary):
    assert (
        bpe.decode(spark.sql("SELECT 1 AS doc_id, NULL::ARRAY<INT> AS ids"), vocabulary)
        .first()
        .decoded
        == b""
    )
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, X'61FF62'::STRING AS text")
    assert (
        bpe.encode(invalid_df, vocabulary, decoded=True).first().decoded
        == "a�b".encode()
    )
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_round_trip_query_hashes_every_document_without_shuffle(
    spark, small_dir, expected_ids
):
    def compute_count_and_digests(text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, small_dir)
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    assert sorted_rows(result) == sorted_rows(
        (doc["doc_id"], *compute_count_and_digests(doc["text"])) for doc in docs
    )
    assert "Exchange" not in get_physical_plan(result)
